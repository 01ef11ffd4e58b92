"""Exact Jaccard similarity joins that avoid an all-pairs comparison.

Both use prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"):
with members sorted by ascending frequency, two sets that share k members must share one outside the
last k - 1 of each. Candidate pairs are therefore generated only from the rarer members, while
similarity is computed over all members. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    try_subtract,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize

# Target rows per block when pair generation is salted to spread it across tasks.
_BLOCK_SIZE = 100
# Members of at least this many sets are "frequent": their pairs are pruned by position and size.
_CROWD = 100
# Rows with more tokens use single-token signatures, since they would have too many token pairs.
_MOST_PAIRED_TOKENS = 32


def overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    spanning: bool = False,
) -> DataFrame:
    """Find pairs of similar sets, given distinct rows of ``set_id`` and ``member``.

    Returns ``set_a`` < ``set_b``, their ``shared`` member count and their ``jaccard`` similarity.
    Sets are never collected into a single row or task, so they can be arbitrarily large.

    With ``spanning``, cliques such as those created by bots are pruned to a subset of pairs that
    preserves connectivity, which is sufficient for community detection.
    """
    memberships = materialize(memberships, "memberships")
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    members_with_degree = skew_join(memberships, degrees, "member")
    cutoffs = _compute_prefix_cutoffs(members_with_degree, min_shared, min_jaccard)
    members = skew_join(
        members_with_degree.filter("degree > 1"), cutoffs, ["set_id", "degree"]
    )
    members = materialize(members, "members")

    def meets_thresholds(shared_count: Column) -> Column:
        union_size = col("a.size") + col("b.size") - shared_count
        return (shared_count >= min_shared) & _meets_ratio(
            shared_count, min_jaccard, union_size
        )

    # Set a has the lower cutoff. Every shared member below that cutoff is counted here, so only
    # a's common members need a lookup in b, and only if the pair can still meet the thresholds.
    cooccurrences = _rare_member_candidates(
        members.filter("degree < cutoff")
    ).selectExpr("a", "b", "1 AS counted")
    frequent_members = members.filter(col("in_prefix") & (col("degree") >= _CROWD))
    if not frequent_members.isEmpty():
        if spanning:
            frequent_members = skew_join(
                frequent_members, _mark_representatives(members), "set_id", "left"
            ).fillna({"leads": False})
        else:
            frequent_members = frequent_members.withColumn("leads", lit(True))
        cooccurrences = cooccurrences.union(
            _frequent_member_candidates(frequent_members, meets_thresholds).selectExpr(
                "a", "b", "0"
            )
        )
    candidates = (
        cooccurrences.filter(meets_thresholds(least("a.size", "b.size")))
        .groupBy("a", "b")
        .agg(F.sum("counted").alias("shared"))
        .filter(meets_thresholds(col("shared") + col("a.common")))
    )
    common_members = members.filter("degree >= cutoff").select("set_id", "member")
    lookups = skew_join(
        candidates.select("*", "a.set_id"), common_members, "set_id", "left"
    )
    return (
        lookups.withColumn("set_id", col("b.set_id"))
        .join(
            members.selectExpr("set_id", "member", "true AS found"),
            ["set_id", "member"],
            "left",
        )
        .groupBy("a", "b")
        .agg((F.max("shared") + F.count("found")).alias("shared"))
        .filter(meets_thresholds(col("shared")))
        .select(
            least("a.set_id", "b.set_id").alias("set_a"),
            greatest("a.set_id", "b.set_id").alias("set_b"),
            "shared",
            expr("shared / (a.size + b.size - shared)").alias("jaccard"),
        )
    )


def near_duplicates(
    df: DataFrame, min_jaccard: Fraction, max_distance: int
) -> DataFrame:
    """Find row pairs with similar ``tokens`` whose ``measure`` differs by at most ``max_distance``.

    ``df`` has a unique ``id``, an array of distinct ``tokens`` and an integer ``measure``. Returns
    ``id_a`` < ``id_b`` and their ``jaccard`` similarity. Identical rows are deduplicated into one
    *variant* for comparison and expanded back to their ids at the end.
    """
    content_hash = sha2(to_json(struct(sort_array("tokens"), "measure")), 256)
    df = materialize(df.withColumn("variant", unhex(content_hash)), "token-sets")
    variants = materialize(_build_variants(df), "variants")
    matches = _find_similar_variants(variants, min_jaccard, max_distance).union(
        variants.filter("copies > 1").select(
            "variant", "blocks", "variant", "blocks", lit(1.0)
        )
    )

    variant_rows = skew_join(df, variants.select("variant", "blocks"), "variant")
    matches = _expand_group_pairs(matches, variant_rows, "variant")
    return matches.filter("variant_a <> variant_b OR id_a < id_b").select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "jaccard",
    )


def _compute_prefix_cutoffs(
    members_with_degree: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute prefix filter statistics per set and member degree.

    ``rest`` counts the set's members of that degree or higher, and ``in_prefix`` flags degrees in
    its prefix. Each row also has the set's ``size`` and its number of ``common`` members (degree >=
    ``cutoff``), which are excluded from co-occurrence counting. The windows run over a set's
    distinct degrees, of which there are at most sqrt(2n) for n input rows.
    """
    set_window = Window.partitionBy("set_id")
    suffix_size = col("rest")
    size = col("size")
    degree = col("degree")
    prefix_cutoff = F.max(when(col("in_prefix"), degree)).over(set_window) + 1
    common_count = F.max(when(degree >= col("cutoff"), suffix_size)).over(set_window)
    return (
        members_with_degree.groupBy("set_id", "degree")
        .count()
        .withColumn("rest", F.sum("count").over(set_window.orderBy(degree.desc())))
        .withColumn("size", F.sum("count").over(set_window))
        .filter(size >= min_shared)
        .withColumn(
            "in_prefix",
            (suffix_size >= min_shared) & _meets_ratio(suffix_size, min_jaccard, size),
        )
        .withColumn("cutoff", least(prefix_cutoff, lit(_CROWD)))
        .withColumn("common", zeroifnull(common_count))
        .drop("count")
    )


def _set_profile() -> Column:
    return struct("cutoff", "set_id", "size", "common")


def _rare_member_candidates(rare_members: DataFrame) -> DataFrame:
    """Return pairs of set profiles ``a`` < ``b``, one row per member that is rare in both sets."""
    return _self_join_on_member(
        rare_members.withColumn("id", _set_profile()), "degree"
    ).filter("a < b")


def _mark_representatives(members: DataFrame) -> DataFrame:
    """Among sets with identical frequent members, flag the smallest as representative (``leads``).

    Any set that matches one of them on those members alone also matches the representative.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)]
    return (
        members.filter(col("degree") >= _CROWD)
        .groupBy("set_id", "size")
        .agg(array(*hashes).alias("crowds"))
        .groupBy("crowds")
        .agg(F.min(struct("size", "set_id")).alias("smallest"))
        .select("smallest.set_id", lit(True).alias("leads"))
    )


def _frequent_member_candidates(
    frequent_members: DataFrame, meets_thresholds: Callable[[Column], Column]
) -> DataFrame:
    """Return set profiles ``a`` < ``b`` that could match if their rarest shared member is frequent.

    Their overlap is bounded by the smaller suffix size (``rest``). The bound is checked once per
    pair of *classes* (sets with equal ``size`` and ``rest``), so sets that fail it are never
    paired. At least one set in each pair is a representative (``leads``).
    """
    class_key = struct("member", "size", "rest", "leads")
    classified_sets = frequent_members.select(class_key, _set_profile()).toDF(
        "class", "id"
    )
    classes = (
        classified_sets.groupBy("class")
        .count()
        .withColumn("blocks", _block_count("count"))
    )
    member_classes = classes.select(
        "class.member", struct("class", "blocks", "class.size").alias("id")
    )
    class_pairs = (
        _self_join_on_member(
            skew_join(
                member_classes, member_classes.groupBy("member").count(), "member"
            ),
            "count",
        )
        .filter(meets_thresholds(least("a.class.rest", "b.class.rest")))
        .filter("a.class.leads OR b.class.leads")
        .select("a.class", "a.blocks", "b.class", "b.blocks")
        .toDF("class_a", "blocks_a", "class_b", "blocks_b")
    )
    pairs = _expand_group_pairs(
        class_pairs, skew_join(classified_sets, classes, "class"), "class"
    )
    return pairs.selectExpr("id_a AS a", "id_b AS b").filter("a < b")


def _self_join_on_member(df: DataFrame, group_size_col: str) -> DataFrame:
    """Return all ``id`` pairs (``a``, ``b``) that share a ``member``, using a salted self-join."""
    sized_df = df.withColumn("blocks", _block_count(group_size_col))
    salted_df = sized_df.select("member", _assign_block("id"), col("id").alias("a"))
    replicated_df = sized_df.select(
        "member", _explode_blocks("blocks"), col("id").alias("b")
    )
    return _join_blocks(salted_df, replicated_df, ["member", "block"])


def _expand_group_pairs(pairs: DataFrame, df: DataFrame, group_col: str) -> DataFrame:
    """Expand group pairs into row pairs (``id_a``, ``id_b``), using joins salted by block."""
    for side in ("a", "b"):
        join_keys = [f"{group_col}_{side}", f"block_{side}"]
        salted_ids = df.select(group_col, _assign_block("id"), "id").toDF(
            *join_keys, f"id_{side}"
        )
        replicated_pairs = pairs.withColumn(
            f"block_{side}", _explode_blocks(f"blocks_{side}")
        )
        pairs = _join_blocks(replicated_pairs, salted_ids, join_keys)
    return pairs


def _build_variants(df: DataFrame) -> DataFrame:
    """Return one row per variant, with its row count and tokens sorted by ascending frequency."""
    variants = df.groupBy(
        "variant", sort_array("tokens").alias("tokens"), "measure"
    ).count()
    tokens = variants.select(
        "variant", "measure", "count", explode("tokens").alias("token")
    )
    degrees = tokens.groupBy("token").agg(F.count("*").alias("degree"))
    return (
        skew_join(tokens, degrees, "token")
        .groupBy("variant", "measure", col("count").alias("copies"))
        .agg(
            sort_array(collect_list(struct("degree", "token")))["token"].alias("tokens")
        )
        .withColumn("blocks", _block_count("copies"))
    )


def _find_similar_variants(
    variants: DataFrame, min_jaccard: Fraction, max_distance: int
) -> DataFrame:
    """Return pairs of distinct variants that meet the Jaccard and distance thresholds."""

    def bucket_measure(offset: int) -> Column:
        return expr(
            f"(CAST(measure AS DECIMAL(20)) + {offset}) DIV {2 * max_distance + 1}"
        )

    # Side a is the smaller set. It needs a higher overlap ratio, so its prefix is shorter.
    size = array_size("tokens")
    is_short = size <= _MOST_PAIRED_TOKENS
    can_match_short = _meets_ratio(lit(_MOST_PAIRED_TOKENS), min_jaccard, size)
    nearby_buckets = [bucket_measure(-max_distance), bucket_measure(max_distance)]
    signatures_a = _build_signatures(
        variants, 2 * min_jaccard / (1 + min_jaccard), [bucket_measure(0)], is_short
    )
    signatures_b = _build_signatures(
        variants, min_jaccard, nearby_buckets, can_match_short
    )
    block_counts = (
        signatures_a.groupBy("signature")
        .count()
        .withColumn("blocks", _block_count("count"))
    )
    skewed_signatures = materialize(block_counts.filter("blocks > 1"), "crowded")

    def salt_signatures(df: DataFrame, block: Column, side: str) -> DataFrame:
        sized_df = skew_join(df, skewed_signatures, "signature", "left").fillna(
            {"blocks": 1}
        )
        return sized_df.select("signature", block, col("profile").alias(side))

    salted_df = salt_signatures(signatures_a, _assign_block("profile"), "a")
    replicated_df = salt_signatures(signatures_b, _explode_blocks("blocks"), "b")
    pairs = (
        _join_blocks(salted_df, replicated_df, ["signature", "block"])
        .filter("a < b")
        .selectExpr("a.variant AS variant_a", "b.variant AS variant_b")
        .distinct()
    )
    details = variants.select("variant", struct("tokens", "measure", "blocks"))
    for side in ("a", "b"):
        pairs = pairs.join(details.toDF(f"variant_{side}", side), f"variant_{side}")

    shared_count = array_size(array_intersect("a.tokens", "b.tokens"))
    union_size = array_size("a.tokens") + array_size("b.tokens") - shared_count
    within_distance = try_subtract("a.measure", "b.measure").between(
        -max_distance, max_distance
    )
    return (
        pairs.filter(
            within_distance & _meets_ratio(shared_count, min_jaccard, union_size)
        )
        .select(
            "variant_a", "a.blocks", "variant_b", "b.blocks", shared_count / union_size
        )
        .toDF("variant_a", "blocks_a", "variant_b", "blocks_b", "jaccard")
    )


def _build_signatures(
    variants: DataFrame,
    overlap_ratio: Fraction,
    cells: list[Column],
    use_token_pairs: Column,
) -> DataFrame:
    """Hash each pair of a variant's prefix tokens with each measure bucket in ``cells``.

    Extending the prefix by one token guarantees that similar sets share two prefix tokens. Pairs
    match by chance far less often than single tokens, even in a small vocabulary. An empty sentinel
    token is appended to every set so that single-token sets also form a pair. Only variants that
    satisfy ``use_token_pairs`` get pair signatures; long variants get single-token signatures,
    either in addition or instead.
    """
    size = array_size("tokens")
    min_shared = ceil(size * overlap_ratio.numerator / overlap_ratio.denominator).cast(
        "int"
    )
    offset = col("position") + (size <= _MOST_PAIRED_TOKENS).cast("int")
    second_tokens = F.slice(
        "prefix", offset + 1, when(use_token_pairs, F.size("prefix")).otherwise(1)
    )
    return (
        variants.withColumn(
            "prefix", F.slice(array_append("tokens", ""), 1, size - min_shared + 2)
        )
        .withColumns({"profile": struct(size, "variant"), "cells": array(*cells)})
        .select("*", posexplode("prefix").alias("position", "first"))
        .withColumn("second", explode(second_tokens))
        .withColumn("cell", explode(array_distinct("cells")))
        .select(xxhash64("first", "second", "cell").alias("signature"), "profile")
    )


def _join_blocks(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join with an explicit partition count so AQE does not coalesce the small input partitions."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )


def _block_count(group_size_col: str) -> Column:
    return ceil(col(group_size_col) / _BLOCK_SIZE)


def _assign_block(id_col: str) -> Column:
    return (pmod(xxhash64(id_col), col("blocks")) + 1).alias("block")


def _explode_blocks(blocks: str) -> Column:
    return explode(sequence(lit(1), blocks)).alias("block")


def _meets_ratio(count: Column, share: Fraction, total: Column) -> Column:
    """Check whether ``count >= share * total`` using exact integer arithmetic."""
    return count * share.denominator >= total * share.numerator
