"""Find connected components without shuffling every edge of a dense component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.operators.graph import connected_components
from clipyard.operators.joins import shuffle_join


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one per node, pointing to the smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each linked ``node`` the smallest ``id`` in its component as ``component_id``.

    ``nodes`` has one row per ``node``, and ``edges`` has the columns ``src`` and ``dst``.
    """
    members = shuffle_join(
        connected_components(edges), nodes.select("node", "id"), "node"
    )
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    return shuffle_join(members, component_ids, "component").select(
        "node", "component_id"
    )
