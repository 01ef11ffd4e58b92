"""Similarity joins return exactly the same pairs as a brute-force comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clipyard.operators import similarity
from clipyard.operators.similarity import near_duplicates, overlapping_sets
from tests.compare import assert_rows_equal


def connected_components(pairs):
    components = set()
    for a, b, *_ in pairs:
        overlapping = {component for component in components if component & {a, b}}
        components = components - overlapping | {frozenset({a, b}).union(*overlapping)}
    return components


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(3, Fraction(1, 20)), (1, Fraction(1, 3))]
)
@pytest.mark.parametrize("crowd", [12, 100])
def test_overlapping_sets_with_hot_keys_and_ties(
    spark, monkeypatch, min_shared, min_jaccard, crowd
):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 4)
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    rng = random.Random(3)
    sizes = [2, 4, 9, 30, 200]
    sets = {
        n: {int(rng.paretovariate(0.25)) % 5000 for _ in range(rng.choice(sizes))}
        for n in range(90)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    df = spark.createDataFrame(
        [(n, m) for n in sets for m in sets[n]], "set_id int, member int"
    )
    assert len(expected) > 20
    assert_rows_equal(overlapping_sets(df, min_shared, min_jaccard), expected)
    if crowd < len(sets):
        spanning_pairs = overlapping_sets(
            df, min_shared, min_jaccard, spanning=True
        ).collect()
        assert set(spanning_pairs) <= set(expected) and connected_components(
            spanning_pairs
        ) == connected_components(expected)


def test_hot_keys_count_towards_overlap_without_generating_candidates(spark):
    """Joining on a member of every set, such as a bot, would produce five billion rows."""
    rare_member = greatest("id", lit(1))
    members = explode(array(lit(-1), lit(-2), rare_member)).alias("member")
    df = spark.range(100_000).select(col("id").alias("set_id"), members)
    assert_rows_equal(overlapping_sets(df, 3, Fraction(1, 20)), [(0, 1, 3, 1.0)])


def test_hot_keys_meeting_min_shared_pair_only_small_sets(spark):
    """Three shared members match sets with a combined size up to 63; only two are that small."""
    size = when(col("id") < 2, 31).otherwise(33 + col("id") % 20)
    position = explode(sequence(lit(1), size)).alias("place")
    member = expr("IF(place <= 3, -place, set_id * 100 + place) AS member")
    df = (
        spark.range(100_000)
        .select(col("id").alias("set_id"), position)
        .select("set_id", member)
    )
    assert_rows_equal(overlapping_sets(df, 3, Fraction(1, 20)), [(0, 1, 3, 3 / 59)])


def test_spanning_mode_reduces_hot_key_clique_to_star_graph(spark):
    members = explode(array(lit(-1), lit(-2), lit(-3), "id")).alias("member")
    df = spark.range(20_000).select(col("id").alias("set_id"), members)
    pairs_df = overlapping_sets(df, 3, Fraction(1, 20), spanning=True)
    assert_rows_equal(pairs_df, [(0, n, 3, 3 / 5) for n in range(1, 20_000)])


@pytest.mark.parametrize("most_paired", [5, 32])
def test_near_duplicates_with_large_groups_of_exact_duplicates(
    spark, monkeypatch, most_paired
):
    monkeypatch.setattr(similarity, "_MOST_PAIRED_TOKENS", most_paired)
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 4)
    rng = random.Random(4)
    records = [
        (rng.sample("abcdefghijkl", rng.randint(1, 12)), rng.randint(-8, 8))
        for _ in range(400)
    ]
    records += [(list("abcde"), 0)] * 20 + [(list("dcba"), 2)] * 10
    records += [(list("abc"), extreme) for extreme in (2**63 - 1, 2**63 - 3, -(2**63))]
    expected = [
        (a, b, len({*x} & {*y}) / len({*x, *y}))
        for (a, (x, m)), (b, (y, n)) in itertools.combinations(enumerate(records), 2)
        if abs(m - n) <= 2 and 5 * len({*x} & {*y}) >= 4 * len({*x, *y})
    ]
    df = spark.createDataFrame(
        [(n, *record) for n, record in enumerate(records)],
        "id int, tokens array<string>, measure bigint",
    )
    assert_rows_equal(near_duplicates(df, Fraction(4, 5), 2), expected)


def test_episodes_of_same_series_are_not_compared(spark):
    """The episodes have the same duration and share every token except the episode number."""
    episode_number = greatest("id", lit(1)).cast("string")
    tokens = array(*map(lit, ["the", "daily", "show", "episode"]), episode_number)
    df = spark.range(100_000).withColumns({"tokens": tokens, "measure": lit(60)})
    assert_rows_equal(near_duplicates(df, Fraction(4, 5), 2), [(0, 1, 1.0)])


def test_candidate_pairs_for_long_titled_series_are_spread_across_partitions(
    spark, monkeypatch
):
    joined_dfs = []

    def join_blocks_spy(*args, original_join=similarity._join_blocks):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(similarity, "_join_blocks", join_blocks_spy)
    tokens = array(*map(lit, "abcdefgh"), col("id").cast("string"))
    df = spark.range(1500).withColumns({"tokens": tokens, "measure": lit(60)})
    near_duplicates(df, Fraction(4, 5), 2)
    counts_df = joined_dfs[0].filter("a < b").groupBy(spark_partition_id()).count()
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 1500 * 1499 // 2 > 3 * max(partition_sizes)


def test_signature_count_grows_linearly_with_title_length(spark):
    title_df = spark.range(1).selectExpr(
        "id AS variant", "array_repeat('word', 2000) AS tokens"
    )
    assert (
        similarity._build_signatures(
            title_df, Fraction(4, 5), [lit(0)], lit(False)
        ).count()
        == 402
    )
