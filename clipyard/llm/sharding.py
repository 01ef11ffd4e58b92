"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child is scored by a hash of the row's key and
the child's name, scaled by its weight, and the lowest score wins (Weil et al., "CRUSH: Controlled,
Scalable, Decentralized Placement of Replicated Data"). Sibling scores are independent, so
reweighting never moves a row between two subtrees whose weights are unchanged.

The tree can *reserve* weight for future shards, which are scored like any other. When a reserved
shard wins within a subtree, the subtree's score is penalized by the gap between that shard and its
best open shard. Opening a shard therefore affects no other shard's score: it takes its share of the
rows from all other shards, and no rows move between existing shards.

All logic uses native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from clipyard.llm.columns import typed_literal, temp_column_name

_RANGES_PER_PARTITION = 16
_CHILD_SCHEMA = (
    "name: string, weight: double, place: int, is_open: boolean, has_reserve: boolean"
)


class Shard(NamedTuple):
    """A leaf of the shard tree. Unless reserved, it receives rows in proportion to ``weight``."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    is_reserved: bool = False


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially.

    The rest of the last region is reserved, so adding a shard only moves rows to the new shard.
    """
    per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            1.0,
            n >= n_shards,
        )
        for n in range(math.ceil(n_shards / per_region) * per_region)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``, which is cast to string. Null is a valid key.

    Shards with weight 0 receive no rows. The result is independent of the order of ``tree``.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("Weights must be finite and not negative.")
    shards = sorted(shard for shard in tree if shard.weight)
    if all(shard.is_reserved for shard in shards):
        raise ValueError("At least one shard must be open and have a weight.")
    levels, subtrees = [], [shards]
    for depth in (1, 2, 3):
        children_by_parent, subtrees = _build_tree_level(subtrees, depth)
        levels.append(children_by_parent)
    seed = xxhash64(key.cast("string"))
    selected_index = lit(0)
    for depth in range(len(levels)):
        selected_index = _select_child(seed, levels[depth:], selected_index)["place"]
    return typed_literal([shard.number for shard in shards], "array<int>")[
        selected_index
    ]


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same ``key`` share a shard; use the text column to colocate duplicates. Slots are
    ordered by a hash of the first ``order`` column, giving a deterministic shuffle, and then by the
    ``order`` columns. Each shard is split into hash ranges that are numbered in parallel rather
    than by a single task.

    Nulls are treated as regular values, duplicate rows get adjacent slots, and empty input returns
    no rows. All input columns are preserved regardless of value length, except that existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    sharded_df = df.withColumn("shard", shard_for_key(col(key), tree))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = math.ceil(
        _RANGES_PER_PARTITION * n_partitions / len(tree)
    ).bit_length()
    sort_hash = xxhash64(order[0])
    range_col = temp_column_name(sharded_df)
    bucketed_df = sharded_df.withColumn(
        range_col, struct("shard", shiftright(sort_hash, 64 - range_bits))
    )

    # One row per hash range: a few dozen per partition or a few per shard, regardless of data size.
    offset_col = f"{range_col}_ahead"
    running_count = F.sum("count").over(
        Window.partitionBy(f"{range_col}.shard").orderBy(range_col)
    )
    offsets_df = (
        bucketed_df.groupBy(range_col)
        .count()
        .select(range_col, (running_count - col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(sort_hash, *order)
    )
    joined_df = bucketed_df.join(broadcast(offsets_df), range_col)
    return joined_df.withColumn("slot", col(offset_col) + row_number - 1).drop(
        range_col, offset_col
    )


def _build_tree_level(
    parents: list[list[Shard]], depth: int
) -> tuple[Column, list[list[Shard]]]:
    """Return a literal of each parent's children, and each child's shards indexed by ``place``."""
    children_by_parent, subtrees = [], []
    for parent in parents:
        children_by_parent.append([])
        for path, shards in groupby(parent, key=lambda shard: shard[:depth]):
            subtrees.append(list(shards))
            reserved_flags = [shard.is_reserved for shard in subtrees[-1]]
            child = {
                "name": repr(path),
                "weight": math.fsum(shard.weight for shard in subtrees[-1]),
                "place": len(subtrees) - 1,
                "is_open": not all(reserved_flags),
                "has_reserve": any(reserved_flags),
            }
            children_by_parent[-1].append(child)
    return (
        typed_literal(children_by_parent, f"array<array<struct<{_CHILD_SCHEMA}>>>"),
        subtrees,
    )


def _select_child(
    seed: Column, levels: Sequence[Column], parent_index: Column
) -> Column:
    """Return the score (``time``) and index (``place``) of the lowest-scoring open child."""

    def score_child(child: Column) -> Column:
        score = _draw_exponential(seed, child)
        child_index = child["place"]
        if lower_levels := levels[1:]:
            min_score = array_min(
                transform(
                    lower_levels[0][child_index],
                    lambda node: _draw_exponential(seed, node),
                )
            )
            penalty = _select_child(seed, lower_levels, child_index)["time"] - min_score
            score += when(child["has_reserve"], penalty).otherwise(0.0)
        return struct(score.alias("time"), child_index.alias("place"))

    open_children = F.filter(levels[0][parent_index], lambda child: child["is_open"])
    return array_min(transform(open_children, score_child))


def _draw_exponential(seed: Column, child: Column) -> Column:
    """Draw an exponential score whose chance of being lowest is proportional to child weight."""
    uniform = (shiftrightunsigned(xxhash64(seed, child["name"]), 11) + 1) / 2**53
    return -log(uniform) / child["weight"]
