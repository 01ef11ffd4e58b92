"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells.

Identical vectors are deduplicated before comparison. Each cell is split into blocks, and each pair
of blocks (a tile) is one matrix product in a task. The task emits only a count and one link per
vector, so the pairs of a large group are never materialized as rows.

A large group of near-duplicates tends to have a centroid near its centre. The triangle inequality
guarantees that all vectors in that cell's core are linked, so their mutual links are counted
directly and they are multiplied only with vectors outside the core.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.llm.arrays import distinct
from clipyard.llm.cells import CellIndex, assign_cells, normalize_embeddings
from clipyard.llm.groups import to_star_edges, assign_component_ids
from clipyard.llm.rows import materialize_with_row_ids
from clipyard.llm.tasks import make_portable
from clipyard.operators.joins import skew_join, union_all
from clipyard.operators.lineage import materialize

_NO_CORE = ""


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: CellIndex = CellIndex(),
    block_size: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if they have the same ``label``, share a cell of ``index``, and have an
    ``embedding`` cosine similarity of at least ``threshold`` in double precision. Each component is
    identified by its smallest id, and the row with that id is marked as kept.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different dimensions never link; identical ones always
    do. Duplicate rows link to each other and are all returned. A component's id is null only if all
    its ids are null. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine, from -1 to 1.")
    rows = vectors.select("vec_id", "label", "embedding")
    is_valid = _is_valid_vector()
    # Join results back to rows on a 128-bit hash to avoid shuffling the vectors twice.
    hash_cols = {
        f"hash_{seed}": xxhash64(lit(seed), "label", "embedding") for seed in range(2)
    }
    by_vector = rows.filter(is_valid).groupBy("label", "embedding")
    points = by_vector.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    points = materialize_with_row_ids(
        points.withColumns(hash_cols), "points"
    ).withColumnRenamed("row", "node")

    roots = points.withColumn(
        "cell", to_json(struct("label", F.size("embedding").alias("d")))
    )
    members = assign_cells(roots, threshold, index).fillna({"core": _NO_CORE})
    ranges = materialize(_compute_block_ranges(members, points, block_size), "blocks")
    tiles = _build_tiles(members, points, ranges)
    compare = make_portable(lambda tile: _compare_tile(tile, threshold))
    links = tiles.groupBy("cell", "low", "high").applyInArrow(
        compare, "src long, dst long, n long"
    )
    links = materialize(links, "links").unionByName(
        _build_core_links(members, points, ranges)
    )

    partial_stats = [
        points.selectExpr("node", "id", "copies - 1 AS n", *hash_cols),
        links.selectExpr("src AS node", "n"),
        assign_component_ids(points, links).withColumnRenamed("component_id", "id"),
    ]
    min_aggs = [F.min(name).alias(name) for name in ("id", *hash_cols)]
    node_stats = (
        union_all(partial_stats).groupBy("node").agg(F.sum("n").alias("n"), *min_aggs)
    )
    results = skew_join(
        rows.filter(is_valid).withColumns(hash_cols), node_stats, list(hash_cols)
    )
    component_id = coalesce("id", "vec_id")
    return union_all([results, rows.filter(~is_valid)]).select(
        "vec_id",
        zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def compute_link_recall(
    vectors: DataFrame, threshold: float = 0.93, index: CellIndex = CellIndex()
) -> float:
    """Return the link recall of ``index``, for tuning it on a moderately sized table.

    The ground truth comes from an exhaustive comparison within each label. Recall is 1 if there
    are no true links.
    """
    found, expected = (
        group_similar_embeddings(vectors, threshold, cell_index)
        .agg(F.sum("n_links"))
        .first()[0]
        for cell_index in (index, CellIndex(cell_size=sys.maxsize))
    )
    return found / expected if expected else 1.0


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _compute_block_ranges(
    members: DataFrame, points: DataFrame, block_size: int
) -> DataFrame:
    """Compute the row count, smallest node and block range of each (``cell``, ``core``) group.

    A group spans ``own`` of the cell's ``total`` blocks, ending at block ``last``. A core larger
    than one block gets dedicated blocks and is flagged ``apart``; all other vectors share the
    cell's first blocks.
    """
    assignments = members.join(points, "node").withColumn("cell", explode("cells"))
    aggs = (
        count("*").alias("size"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("first"),
    )
    size = col("size")
    window = Window.partitionBy("cell")
    is_large_core = (col("core") != _NO_CORE) & (size > block_size)
    n_dedicated = when(is_large_core, ceil(size / block_size)).otherwise(0)
    n_shared = ceil(
        F.sum(when(is_large_core, 0).otherwise(size)).over(window) / block_size
    )
    end_offset = when(
        is_large_core, F.sum(n_dedicated).over(window.orderBy("core"))
    ).otherwise(0)
    block_cols = {
        "apart": is_large_core,
        "own": when(is_large_core, n_dedicated).otherwise(n_shared),
        "last": n_shared + end_offset - 1,
        "total": n_shared + F.sum(n_dedicated).over(window),
    }
    return assignments.groupBy("cell", "core").agg(*aggs).withColumns(block_cols)


def _build_core_links(
    members: DataFrame, points: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Link each node of a multi-node core to the smallest; ``n`` counts the other nodes' rows."""
    core_members = members.filter(col("core") != _NO_CORE).join(points, "node")
    linked = skew_join(core_members, ranges.filter("cell = core AND size > 1"), "core")
    return linked.selectExpr("node AS src", "first AS dst", "rows - copies AS n")


def _build_tiles(members: DataFrame, points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (``low``, ``high``) of its cells that includes its block.

    The dedicated blocks of a core are not paired with each other. ``earlier`` lists the vector's
    core and preceding cells, which take precedence over this cell when counting links.
    """
    core_key = when(col("core") != _NO_CORE, concat(lit("core of "), "core"))
    preceding_cells = F.filter("cells", lambda cell: cell < col("cell"))
    block = col("last") - pmod(xxhash64("node"), col("own"))
    # Iteration starts after the range and wraps around, so the range's own blocks come last.
    n_tiles = col("total") - when(col("apart"), col("own")).otherwise(0)
    other_block = (col("last") + col("step")) % col("total")
    return (
        skew_join(
            members.withColumn("cell", explode("cells")), ranges, ["cell", "core"]
        )
        .withColumn("earlier", array_compact(array_append(preceding_cells, core_key)))
        .filter(n_tiles > 0)
        .join(points.select("node", "copies", "embedding"), "node")
        .withColumns({"block": block, "step": explode(sequence(lit(1), n_tiles))})
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select(
            "cell", "low", "high", "block", "node", "copies", "embedding", "earlier"
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare the vectors in a tile and return one edge per linked vector.

    ``dst`` is the smallest node reachable from ``src`` within the tile, and ``n`` is the number of
    rows linked to ``src``.
    """
    vectors = normalize_embeddings(tile)
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    matches = vectors[left] @ vectors[right].T >= threshold
    if low == high:
        matches = np.triu(matches, 1)
    left_mask = matches.any(axis=1)
    right_mask = matches.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    matches = matches[np.ix_(left_mask, right_mask)]

    # Count each pair once: in its shared core if it has one, otherwise in its first shared cell.
    earlier = _multi_hot_encode(
        tile["earlier"].take(np.append(left, right)).combine_chunks()
    )
    left_idx, right_idx = np.nonzero(
        matches & (earlier[: len(left)] @ earlier[len(left) :].T == 0)
    )
    left_idx = left[left_idx]
    right_idx = right[right_idx]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    np.add.at(counts, left_idx, copies[right_idx])
    np.add.at(counts, right_idx, copies[left_idx])
    order = np.argsort(nodes)
    linked_nodes, roots = to_star_edges(nodes[left_idx], nodes[right_idx])
    n = counts[order[np.searchsorted(nodes, linked_nodes, sorter=order)]]
    return pa.table({"src": linked_nodes, "dst": roots, "n": n})


def _multi_hot_encode(lists: pa.Array) -> np.ndarray:
    """Return an indicator matrix with one row per list and one column per distinct value."""
    values, codes = distinct(lists.flatten())
    indicators = np.zeros((len(lists), len(values)), np.float32)
    indicators[np.arange(len(lists)).repeat(lists.value_lengths()), codes] = 1
    return indicators
