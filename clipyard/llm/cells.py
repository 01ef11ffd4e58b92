"""Partition vectors into cells by cosine similarity, using hierarchical spherical k-means.

Each cell is split recursively by its own k-means, so the number of cells scales with the data while
each task holds only a bounded sample or a bounded number of centroids. A vector near a boundary is
also assigned to the neighboring cells.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from clipyard.llm.arrays import to_list_array
from clipyard.llm.tasks import make_portable
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize

_LLOYD_STEPS = 8
_ASSIGNMENT_BATCH_SIZE = 4096
# Well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


class CellIndex(NamedTuple):
    """Configuration for partitioning vectors into cells.

    A cell is split into one child per ``cell_size`` vectors, up to ``fan_out`` per level. Centroids
    are fitted on a deterministic sample of about ``sample_size`` of its vectors, and every vector is
    then assigned to at most ``probes`` cells. More probes improve recall.
    """

    cell_size: int = 128
    fan_out: int = 256
    sample_size: int = 8192
    probes: int = 6


def assign_cells(points: DataFrame, threshold: float, index: CellIndex) -> DataFrame:
    """Return one row per ``node`` with its ``cells``, all descendants of its initial ``cell``.

    Two vectors with a cosine similarity of at least ``threshold`` share a cell unless the ``probes``
    limit is hit. ``core`` is the nearest cell if the vector is within half the threshold angle of its
    centroid, and null otherwise, so any two vectors with the same core meet the threshold.
    """
    vectors = points.select("node", "embedding")
    assignments = points.select("node", "cell", "embedding")
    sizes = _compute_cell_sizes(assignments)
    max_size = sizes.agg(F.max("size")).first()[0] or 1
    members = materialize(_split_cells(assignments, sizes, threshold, index), "cells")
    for _ in range(1, math.ceil(math.log(max_size / index.cell_size, index.fan_out))):
        assignments = members.select("node", explode("nearest.cell").alias("cell"))
        child_cells = _split_cells(
            assignments.join(vectors, "node"),
            _compute_cell_sizes(assignments),
            threshold,
            index,
        )
        ranked = sort_array(flatten(collect_list("nearest")), asc=False)
        nearest = F.slice(ranked, 1, index.probes).alias("nearest")
        members = materialize(child_cells.groupBy("node").agg(nearest), "cells")
    nearest_cell = col("nearest")[0]
    core = when(
        nearest_cell["cosine"] >= math.sqrt((1 + threshold) / 2) + _MARGIN,
        nearest_cell["cell"],
    )
    return members.select(
        "node", col("nearest.cell").alias("cells"), core.alias("core")
    )


def normalize_embeddings(rows: pa.Table) -> np.ndarray:
    """Return the ``embedding`` column as a float64 matrix with L2-normalized rows."""
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_cell_sizes(assignments: DataFrame) -> DataFrame:
    """Count rows per cell, materializing the result so Spark can decide whether to broadcast it."""
    return materialize(
        assignments.groupBy("cell").agg(count("*").alias("size")), "cell-sizes"
    )


def _split_cells(
    assignments: DataFrame, sizes: DataFrame, threshold: float, index: CellIndex
) -> DataFrame:
    """Split each cell and return every row's ``nearest`` child cells, most similar first."""
    vectors = skew_join(assignments, sizes, "cell")
    hashed = vectors.withColumn("draw", xxhash64("cell", "embedding"))
    sample = hashed.filter(pmod("draw", col("size")) < index.sample_size)
    fit_fn = make_portable(lambda rows: _fit_centroids(rows, threshold, index))
    centroids = sample.groupBy("cell").applyInArrow(
        fit_fn, "cell string, size long, centroids binary"
    )
    n_blocks = ceil(col("size") / _ASSIGNMENT_BATCH_SIZE)
    block_id = pmod(xxhash64("node"), n_blocks)
    all_block_ids = sequence(lit(0), n_blocks - 1)
    blocks = vectors.withColumn("block", block_id).groupBy("cell", "block")
    replicated_centroids = centroids.withColumn(
        "block", explode(all_block_ids)
    ).groupBy("cell", "block")
    probe_fn = partial(_probe_cells, threshold=threshold, probes=index.probes)
    return blocks.cogroup(replicated_centroids).applyInArrow(
        make_portable(lambda rows, fitted: probe_fn(rows, fitted)),
        "node long, nearest array<struct<cosine: double, cell: string>>",
    )


def _fit_centroids(sample: pa.Table, threshold: float, index: CellIndex) -> pa.Table:
    vectors = normalize_embeddings(sample.sort_by("draw"))
    n_clusters = min(
        index.fan_out, math.ceil(sample["size"][0].as_py() / index.cell_size)
    )
    centroids = vectors[:n_clusters]
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        # Drop near-duplicate centroids, which would only split a cluster of duplicates.
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
    fitted = sample.select(["cell", "size"]).slice(0, 1)
    return fitted.append_column("centroids", pa.array([centroids.tobytes()]))


def _probe_cells(
    rows: pa.Table, fitted: pa.Table, threshold: float, probes: int
) -> pa.Table:
    """Find each vector's nearest cell, plus those whose boundary is within half the threshold distance.

    If two matching vectors lie on opposite sides of a boundary, at least one is that close to it.
    """
    vectors = normalize_embeddings(rows)
    centroids = np.frombuffer(fitted["centroids"][0].as_py()).reshape(
        -1, vectors.shape[1]
    )
    cosines = vectors @ centroids.T
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :probes]
    cosines = np.take_along_axis(cosines, nearest, axis=1)
    centroid_distances = _cosine_to_distance(centroids @ centroids.T)[
        nearest[:, :1], nearest
    ]
    is_assigned = (
        cosines[:, :1] - cosines
        <= centroid_distances * _cosine_to_distance(threshold) / 2
    )
    cell_ids = pa.array([f"{fitted['cell'][0]}/{i}" for i in range(len(centroids))])
    row_indices = np.nonzero(is_assigned)[0]
    cells = cell_ids.take(nearest[is_assigned])
    child_cells = to_list_array(
        row_indices, len(rows), cosine=cosines[is_assigned], cell=cells
    )
    return pa.table(
        {
            "node": rows["node"],
            "nearest": child_cells.cast(pa.list_(child_cells.type.value_type)),
        }
    )


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
