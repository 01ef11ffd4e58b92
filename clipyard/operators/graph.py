"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``.

Each pass runs a few joins and aggregations and materializes the result to shared storage, so query
plans stay small and losing an executor costs at most one pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from clipyard.operators.joins import anti_join, semi_join, shuffle_join, skew_join
from clipyard.operators.lineage import materialize, materialize_with_counts

_RANK_STEPS_PER_PASS = 7
# A multiple of 2 and 3, the most common lengths of closed cycles.
_EXTRAPOLATION_STEP = 6
_PASSES_WITHOUT_SHORTCUTS = 6
_MAX_BRANCHES = 4
# Longer shortcuts could overflow the hop count.
_MAX_DOUBLINGS = 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with the smallest id in its ``component``.

    Edges are rewired towards the smallest id until each component is a star, which takes few
    passes even for long chains (Kiveris et al., "Connected Components in MapReduce and Beyond").
    """
    endpoints = greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    ordered_edges = materialize(edges.filter("src <> dst").select(*endpoints), "links")
    while True:
        centres, (conflict_count,) = materialize_with_counts(
            _find_star_centres(ordered_edges), [col("torn")], "centres"
        )
        if not conflict_count:
            return centres.selectExpr("node", "centre AS component")
        ordered_edges = materialize(
            _small_star(_large_star(ordered_edges, centres)), "links"
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank (``rank``) of each ``node`` within a relative error of ``tolerance``.

    Ranks sum to 1. ``edges`` must be distinct, with both endpoints in ``nodes``. A dangling node
    distributes its rank uniformly, as teleportation does. Both only scale the solution of
    ``score = 1 + damping * inflow``, so that equation is iterated and normalised once at the end.

    The largest absolute score change in a step bounds the relative error of every score.
    Normalising may double the error, so the convergence threshold is half the tolerance.
    """
    weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    # Zero-weight self-loops keep nodes with no incoming edges in every step's result.
    self_loops = nodes.select("node", "node", lit(0.0))
    weighted_edges = shuffle_join(edges.select("src", "dst"), weights, "src")
    transitions = materialize(weighted_edges.union(self_loops), "edges")

    scores = nodes.select("node", lit(1.0).alias("score"), lit(1.0).alias("change"))
    for step in count(1):
        scores = _propagate_scores(scores, transitions)
        if step == _EXTRAPOLATION_STEP:
            scores = _extrapolate(scores, damping**step)
        if step % _RANK_STEPS_PER_PASS == 0:
            scores = materialize(scores, "ranks")
            if scores.filter(F.abs("change") > tolerance / 2).isEmpty():
                break
    total_score = scores.agg(F.sum("score")).scalar()
    return scores.select("node", (col("score") / total_score).alias("rank"))


def breadth_first(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``sources``, with its shortest distance in ``hops``.

    After the first few passes, shortcut edges are added along paths with low out-degree. Their
    length doubles each pass, so a chain of n edges takes about 2 log2(n) passes. Each shortcut
    represents a real path, and a node re-enters the frontier if a shorter path to it is found.
    """
    weighted_edges = materialize(
        edges.select("src", "dst", lit(1).alias("length")), "edges"
    )
    sources = sources.selectExpr("node", "0 AS hops", "true AS new")
    visited = materialize(sources.distinct(), "starts")
    for pass_index in count():
        frontier = visited.filter("new").withColumnRenamed("node", "src")
        if frontier.isEmpty():
            return visited.drop("new")
        if pass_index == _PASSES_WITHOUT_SHORTCUTS:
            remaining_edges = anti_join(
                weighted_edges, visited.withColumnRenamed("node", "dst"), "dst"
            )
            weighted_edges = shortcuts = materialize(remaining_edges, "edges")
        if (
            0 <= pass_index - _PASSES_WITHOUT_SHORTCUTS < _MAX_DOUBLINGS
            and not shortcuts.isEmpty()
        ):
            shortcuts = materialize(_build_shortcuts(shortcuts), "shortcuts")
            weighted_edges = weighted_edges.unionByName(shortcuts)
        candidates = skew_join(weighted_edges, frontier, "src").selectExpr(
            "dst", "hops + length", "true"
        )
        previous = visited.withColumn("new", lit(False))
        shortest = (
            previous.union(candidates)
            .groupBy("node")
            .agg(F.min(struct("hops", "new")).alias("best"))
        )
        visited = materialize(shortest.select("node", "best.*"), "reached")


def _build_shortcuts(edges: DataFrame) -> DataFrame:
    """Combine pairs of consecutive edges into shortcuts through nodes with low out-degree."""
    low_degree_nodes = (
        edges.groupBy("src").count().filter(col("count") <= _MAX_BRANCHES)
    )
    first_edges = semi_join(edges, low_degree_nodes, "src")
    second_edges = first_edges.selectExpr("src AS dst", "dst AS beyond")
    paths = skew_join(first_edges, second_edges, "dst").filter("src <> beyond")
    return paths.selectExpr("src", "beyond AS dst", "2 * length AS length").distinct()


def _propagate_scores(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """Run one PageRank iteration, propagating both scores and their deltas along the edges."""
    return (
        shuffle_join(shares, scores.withColumnRenamed("node", "src"), "src")
        .groupBy(col("dst").alias("node"))
        .agg(
            expr("1 + sum(share * score) AS score"),
            expr("sum(share * change) AS change"),
        )
    )


def _extrapolate(scores: DataFrame, decay: float) -> DataFrame:
    """Remove the slowest-decaying error term, caused by rank cycling within closed subgraphs.

    That term has been scaled by exactly ``decay`` since all values were initialised to 1
    (Haveliwala et al., "Computing PageRank using Power Extrapolation").
    """
    return scores.withColumns(
        {c: (col(c) - decay) / (1 - decay) for c in ("score", "change")}
    )


def _find_star_centres(edges: DataFrame) -> DataFrame:
    """Find the smallest id (``centre``) among each ``node`` and its neighbours.

    ``torn`` flags nodes that still belong to more than one star.
    """
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    has_conflict = F.min("low") != F.max("low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("centre"), has_conflict.alias("torn")
    )


def _large_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its centre. May return duplicate edges."""
    joined_df = shuffle_join(edges, centres.withColumnRenamed("node", "low"), "low")
    return joined_df.selectExpr("high", "centre AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = shuffle_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), "high"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()
