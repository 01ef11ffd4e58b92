"""Test key distribution, slot assignment and rebalancing in the shard tree."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from clipyard.llm import queries
from clipyard.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows

NUM_KEYS = 40_000
BALANCED_TREE = build_uniform_tree(12)


def count_shard_moves(spark, old_tree, new_tree):
    shard_cols = [shard_for_key(col("id"), tree) for tree in (old_tree, new_tree)]
    return {
        (old, new): n
        for old, new, n in spark.range(NUM_KEYS).groupBy(*shard_cols).count().collect()
    }


def reweight_tree(weights):
    return [
        shard._replace(weight=weights.get(shard.number, 1.0)) for shard in BALANCED_TREE
    ]


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    slots = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert_rows_equal([(row.shard, row.slot) for row in rows], slots)


def reference_shard(key, tree):
    """Compute each leaf's arrival time top-down and return the earliest non-reserved shard."""
    seed = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)
    seed = xxh64_intdigest(seed.to_bytes(8, "little"), 42)

    def iter_arrival_times(shards, depth, start):
        children = defaultdict(list)
        for shard in shards:
            children[repr(shard[:depth])].append(shard)
        draws = {
            name: -math.log(((xxh64_intdigest(name.encode(), seed) >> 11) + 1) / 2**53)
            / sum(shard.weight for shard in subtree)
            for name, subtree in children.items()
        }
        for name, subtree in children.items():
            time = start + draws[name] - min(draws.values())
            yield from (
                iter_arrival_times(subtree, depth + 1, time)
                if depth < 3
                else [(time, subtree[0])]
            )

    return min(
        (time, s.number)
        for time, s in iter_arrival_times(tree, 1, 0)
        if not s.is_reserved
    )[1]


def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard(spark):
    trees = [build_uniform_tree(count) for count in range(1, 18)]
    rows = (
        spark.range(8000)
        .select(*[shard_for_key(col("id"), tree) for tree in trees])
        .collect()
    )
    for key, row in enumerate(rows):
        assert all(
            after in (before, new)
            for new, (before, after) in enumerate(pairwise(row), 1)
        )
        assert key % 40 or list(row) == [reference_shard(key, tree) for tree in trees]
    for count, shards in enumerate(zip(*rows), 1):
        assert Counter(shards) == pytest.approx(
            dict.fromkeys(range(count), 8000 / count), rel=0.15
        )


def test_grown_shard_matches_assignment_with_one_more_shard(spark, tmp_path):
    rows = [*edge_case_rows(), *[(n, f"text {n}") for n in range(300)]]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for count in (8, 9):
        trees = build_uniform_tree(count), build_uniform_tree(count + 1)
        expected = [
            (
                i,
                len(data) + 1,
                zlib.crc32(data),
                "key",
                *[reference_shard(i, tree) for tree in trees],
            )
            for i, data in [(i, (text or "").encode()) for i, text in rows]
        ]
        assert_rows_equal(
            queries.shard_manifest(spark, str(tmp_path), count).drop("slot"), expected
        )


def test_distribution_matches_weights_regardless_of_tree_order(spark):
    tree = reweight_tree({0: 4.0, 1: 0.0, 5: 0.5, 11: 2.5})
    counts = count_shard_moves(spark, tree, tree[::-1])
    expected = {
        (s.number, s.number): NUM_KEYS * s.weight / 15 for s in tree if s.weight
    }
    assert counts == pytest.approx(expected, rel=0.08)


@pytest.mark.parametrize(
    "after, may_move",
    [
        (reweight_tree({0: 1.5, 1: 0.5}), lambda old, new: (old, new) == (1, 0)),
        (reweight_tree({0: 1.5, 3: 0.5}), lambda old, new: old < 4 and new < 4),
        (reweight_tree({5: 3.0}), lambda old, new: 4 <= new < 8),
        (build_uniform_tree(13), lambda old, new: new == 12),
    ],
)
def test_rebalancing_is_limited_to_changed_subtrees(spark, after, may_move):
    moves = [
        pair
        for pair in count_shard_moves(spark, BALANCED_TREE, after)
        if pair[0] != pair[1]
    ]
    assert moves and all(may_move(*pair) for pair in moves)


def test_colocates_duplicates_and_assigns_slots_to_edge_cases(
    spark, many_partitions, settings
):
    rows = [
        *edge_case_rows(),
        *[(n, "copy" if n % 3 else f"text {n}") for n in range(300)],
    ]
    docs_df = documents(spark, rows)
    assigned = assign_shards(
        docs_df, build_uniform_tree(4), "text", ["doc_id", "text"]
    ).collect()
    settings({"spark.sql.shuffle.partitions": "11"})
    reassigned = assign_shards(
        docs_df.repartition(7), build_uniform_tree(4), "text", ["doc_id", "text"]
    ).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in assigned], rows)
    assert_rows_equal(assigned, reassigned)
    assert_contiguous_slots(assigned)
    assert len({(row.text, row.shard) for row in assigned}) == len(
        {text for _, text in rows}
    )
    assert {row["count"] for row in assigned} == {"extra"}
    assert assign_shards(documents(spark, []), BALANCED_TREE).collect() == []


@pytest.mark.parametrize(
    "tree", [[], BALANCED_TREE + BALANCED_TREE[:1], reweight_tree({0: -1.0})]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), tree)


def test_shard_manifest_on_sample_tables(spark, sample):
    texts = queries.read(spark, sample, "documents").select("doc_id", "text").collect()
    rows = queries.shard_manifest(spark, sample).collect()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for i, text in texts
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
