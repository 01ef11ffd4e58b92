"""Distributed list ranking for linked lists of any length, with no single-task traversal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_add,
    when,
)

from clipyard.operators.joins import skew_join, union_all
from clipyard.operators.lineage import materialize


def traverse_chains(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from the head of each chain, with their distance from it.

    ``nodes`` has one row per non-null ``chain`` and ``node``, with the ``next`` node (null at the
    tail), ``is_head`` and a ``weight``. Chains may have dangling pointers, cycles or incoming
    branches. The result has ``chain``, ``node``, ``steps`` from the head, and ``weight_before``,
    the cumulative weight of the preceding nodes.

    Uses pointer doubling: each node points ``stride`` steps ahead, and each iteration doubles both
    the stride and the ranked prefix, so a chain of n nodes takes about log2(n) iterations.
    Completed chains are filtered out, so later iterations process only the long ones.
    """
    zero_if_head = when(col("is_head"), lit(0).cast("bigint"))
    state = nodes.select(
        "chain",
        "node",
        col("next").alias("ahead"),
        col("weight").cast("bigint").alias("span"),
        zero_if_head.alias("steps"),
        zero_if_head.alias("weight_before"),
    )
    stride, ranked_dfs = 1, [state.filter("steps = 0")]
    while True:
        # A chain with fewer than `stride` ranked nodes has ended or hit a cycle.
        active_chains = state.filter(col("steps") == stride - 1)
        if active_chains.isEmpty():
            return union_all(ranked_dfs).drop("ahead", "span")
        active_nodes = skew_join(state, active_chains, "chain", "left_semi")
        state = materialize(_pointer_jump(active_nodes, stride), "chains")
        ranked_dfs.append(state.filter(col("steps") >= stride))
        stride *= 2


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Rank the nodes one stride past those already ranked, and double each pointer's distance."""
    targets = state.select(
        "chain",
        col("node").alias("ahead"),
        col("ahead").alias("beyond"),
        col("span").alias("target_span"),
    )
    source_row = struct(
        col("node"),
        col("beyond").alias("ahead"),
        coalesce(try_add("span", "target_span"), lit(0)).alias("span"),
        col("steps"),
        col("weight_before"),
    )
    target_row = struct(
        col("ahead").alias("node"),
        lit(None).alias("ahead"),
        lit(None).alias("span"),
        (col("steps") + stride).alias("steps"),
        (col("weight_before") + col("span")).alias("weight_before"),
    )
    reaches_target = col("steps").isNotNull() & col("target_span").isNotNull()
    updates = when(reaches_target, array(source_row, target_row)).otherwise(
        array(source_row)
    )
    # Cycles revisit nodes; keep the first visit, which has the minimum steps and weight.
    return (
        skew_join(state, targets, ["chain", "ahead"], "left")
        .select("chain", inline(updates))
        .groupBy("chain", "node")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("ahead", "span", "steps", "weight_before")
            ]
        )
    )
