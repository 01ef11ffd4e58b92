"""Recommend channels to commenters based on author-channel interactions.

This module keys channels by popularity ``rank``, which is more compact than the channel ID and also
serves as a tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from clipyard.learning.support import report_quality
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize
from clipyard.operators.ordered import running_totals
from clipyard.operators.ranking import top_per_group
from clipyard.plans.views import join_video_channels, comments_with_author
from clipyard.storage.warehouse import Source, open_warehouse

# The level reassigned in each label propagation pass: individual authors or whole groups.
_PASS_LEVELS = ("author", "group", "group")
# Modularity resolution: two groups merge if their interactions with each other's channels exceed
# this multiple of the amount expected by chance.
_RESOLUTION = 4
# Added to each group's author count to down-weight very small groups.
_SMOOTHING = 5
# Fixed-point scale for weights and shares. Integer sums do not depend on row order.
_SCALE = 1_000_000


def recommend_channels(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2024-01-01",
    limit: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Recommend channels that each commenter has not commented on before ``cutoff``.

    Authors are clustered into audience groups by the set of channels they comment on. Label
    propagation starts with one group per channel, so the number of communities is determined by the
    data. Each author belongs to one group, which ranks all channels by its authors' total weight on
    them (with no minimum), then by popularity. The top ``limit`` unseen channels in that ranking
    are recommended. Each interaction joins to one label per pass and no channel pairs are
    generated, so the cost is linear in the number of interactions.

    The hit rates of the model and of a popularity baseline, evaluated on comments from ``cutoff``
    onwards, are written to ``output``.
    """
    warehouse = open_warehouse(spark, source)
    is_training = col("first_at") < lit(cutoff).cast("timestamp_ntz")
    interactions_df = materialize(
        join_video_channels(
            comments_with_author(warehouse).dropna(subset="published_at"), warehouse
        )
        .groupBy("author", "channel_id")
        .agg(F.min("published_at").alias("first_at")),
        "visits",
    )
    popularity_df = materialize(
        _rank_by_popularity(interactions_df.filter(is_training)), "popularity"
    )
    ranked_interactions_df = skew_join(
        interactions_df, popularity_df, "channel_id"
    ).drop("channel_id")
    train_df = materialize(
        _with_weights(ranked_interactions_df.filter(is_training)), "training"
    )

    group_recommendations_df = _recommend_from_groups(
        *_cluster_audiences(train_df), limit
    )
    candidates = array_union(coalesce("inferred", array()), "popular")
    recommendations_df = materialize(
        _find_lowest_missing(train_df, ["author"], "rank", limit)
        .withColumnRenamed("absent", "popular")
        .join(group_recommendations_df, "author", "left")
        .select("author", "popular", F.slice(candidates, 1, limit).alias("offered")),
        "offers",
    )
    metrics_df = _compute_hit_rates(
        ranked_interactions_df.filter(~is_training), recommendations_df
    )
    report_quality("recommend_channels", metrics_df, output)
    exploded_df = recommendations_df.select(
        "author", posexplode("offered").alias("position", "rank")
    )
    return skew_join(exploded_df, popularity_df, "rank").select(
        "author", (col("position") + 1).alias("place"), "channel_id"
    )


def _rank_by_popularity(interactions_df: DataFrame) -> DataFrame:
    """Assign each channel a 1-based ``rank`` by descending author count."""
    counts_df = (
        interactions_df.groupBy("channel_id")
        .count()
        .selectExpr("*", "1 AS one", "true AS all")
    )
    ranked_df = running_totals(
        counts_df, ["all"], [desc("count"), "channel_id"], ["one"]
    )
    return ranked_df.select("channel_id", col("running_one").alias("rank"))


def _with_weights(interactions_df: DataFrame) -> DataFrame:
    """Split a fixed ``weight`` evenly across each author's interactions, so bots cannot dominate.

    Each author's ``group`` is initialized to the rank of their most popular channel.
    """
    authors_df = interactions_df.groupBy("author").agg(
        ceil(_SCALE / count("*")).alias("weight"), F.min("rank").alias("group")
    )
    return skew_join(interactions_df.select("author", "rank"), authors_df, "author")


def _cluster_audiences(interactions_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster authors into groups using label propagation.

    Each pass labels every channel with its highest-scoring group. Individual authors (first pass)
    or whole groups (later passes) then move to the best of their channels' labels. A group's score
    is its weight divided by the square root of its size, which stops a popular channel's group from
    absorbing all authors.

    Returns the interactions with each author's final ``group``, and the group-channel affinities
    (``taste``).
    """
    for level in _PASS_LEVELS:
        affinities_df = materialize(
            _compute_group_affinities(interactions_df), "tastes"
        )
        group_sizes_df = affinities_df.groupBy("group").agg(
            (F.sum("taste") / _SCALE + _SMOOTHING).alias("size")
        )
        affinities_with_size_df = skew_join(affinities_df, group_sizes_df, "group")
        labels_df = materialize(
            _assign_channel_labels(affinities_with_size_df), "labels"
        )
        total_weight = affinities_df.agg(F.sum("taste") / _SCALE).scalar()
        reassignments_df = (
            _find_best_groups(interactions_df, labels_df)
            if level == "author"
            else _find_group_merges(affinities_with_size_df, labels_df, total_weight)
        )
        joined_df = skew_join(
            interactions_df, reassignments_df.select(level, "best"), level, "left"
        )
        interactions_df = joined_df.withColumn("group", coalesce("best", "group")).drop(
            "best"
        )
        interactions_df = materialize(interactions_df, "members")
    return interactions_df, _compute_group_affinities(interactions_df)


def _compute_group_affinities(interactions_df: DataFrame) -> DataFrame:
    """Sum interaction weights per group and channel as ``taste``.

    Single-channel authors are excluded because they provide no co-occurrence signal.
    """
    multi_channel_df = interactions_df.filter(col("weight") < _SCALE)
    return multi_channel_df.groupBy("group", "rank").agg(F.sum("weight").alias("taste"))


def _assign_channel_labels(affinities_df: DataFrame) -> DataFrame:
    """Set each channel's ``label`` to its highest-scoring group.

    Also returns that group's size and its ``share`` of the channel's total weight (``audience``).
    """
    label = expr("struct(group AS label, size AS label_size, taste AS share)")
    best_label = max_by(label, expr("struct(taste / sqrt(size), -group)")).alias("best")
    channels_df = affinities_df.groupBy("rank").agg(
        best_label, F.sum("taste").alias("audience")
    )
    return channels_df.select("rank", "audience", "best.*")


def _find_best_groups(interactions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Find each author's ``best`` group, based on its summed audience share of their channels.

    The author's own weight is excluded to avoid a bias towards their current group.
    """
    leave_one_out_share = expr(
        f"share - if(label = group AND weight < {_SCALE}, weight, 0)"
    )
    scores_df = (
        skew_join(interactions_df, labels_df, "rank")
        .filter(leave_one_out_share > 0)
        .groupBy("author", col("label").alias("best"), "label_size")
        .agg(F.sum(ceil(leave_one_out_share / col("audience") * _SCALE)).alias("tie"))
    )
    return top_per_group(
        scores_df, ["author"], [expr("tie / sqrt(label_size)").desc(), "best"], 1
    )


def _find_group_merges(
    affinities_df: DataFrame, labels_df: DataFrame, total_weight: Column
) -> DataFrame:
    """Find the ``best`` larger group to merge each group into, by highest positive modularity gain.

    Reassigning authors one at a time would leave small communities fragmented in a local optimum.
    """
    source_group = struct("size", "group")
    target_group = expr("struct(label_size AS size, label AS group)")
    expected_weight = 2 * col("smaller.size") * col("larger.size") / total_weight
    gains_df = (
        skew_join(affinities_df, labels_df, "rank")
        .filter("group <> label")
        .groupBy(
            least(source_group, target_group).alias("smaller"),
            greatest(source_group, target_group).alias("larger"),
        )
        .agg((F.sum("taste") / _SCALE).alias("tie"))
        .select(
            "smaller.group", "larger.group", col("tie") - _RESOLUTION * expected_weight
        )
        .toDF("group", "best", "gain")
    )
    return top_per_group(
        gains_df.filter("gain > 0"), ["group"], [desc("gain"), "best"], 1
    )


def _recommend_from_groups(
    interactions_df: DataFrame, affinities_df: DataFrame, limit: int
) -> DataFrame:
    """Return up to ``limit`` unseen channels per author, ordered by descending group affinity."""
    countable_df = affinities_df.withColumn("one", lit(1))
    numbered_df = running_totals(
        countable_df, ["group"], [desc("taste"), "rank"], ["one"]
    )
    rankings_df = materialize(
        numbered_df.selectExpr("group", "rank", "running_one AS place"), "rankings"
    )
    seen_df = skew_join(interactions_df, rankings_df, ["group", "rank"])
    unseen_df = _find_lowest_missing(seen_df, ["author", "group"], "place", limit)
    candidates_df = unseen_df.select(
        "author", "group", explode("absent").alias("place")
    )
    return (
        skew_join(candidates_df, rankings_df, ["group", "place"])
        .groupBy("author")
        .agg(
            sort_array(collect_list(struct("place", "rank")))["rank"].alias("inferred")
        )
    )


def _find_lowest_missing(
    df: DataFrame, keys: list[str], rank_column: str, limit: int
) -> DataFrame:
    """Return, per key, the ``limit`` lowest positive integers not in ``rank_column`` as ``absent``.

    The n-th missing value is n plus the count of existing values below it, which are those preceded
    by fewer than n missing values. This searches a ranking to any depth without cross joining it to
    the authors. The last values may exceed the length of the ranking.
    """
    existing_df = df.select(
        *keys, col(rank_column).alias("number"), lit(1).alias("one")
    )
    missing_exprs = [
        expr(f"{n} + count_if(number - running_one < {n})") for n in range(1, limit + 1)
    ]
    numbered_df = running_totals(existing_df, keys, ["number"], ["one"])
    return numbered_df.groupBy(*keys).agg(array(*missing_exprs).alias("absent"))


def _compute_hit_rates(test_df: DataFrame, recommendations_df: DataFrame) -> DataFrame:
    """Compute model and baseline hit rates over authors who later commented on a new channel."""
    metric_columns = {"hit_rate": "offered", "baseline_hit_rate": "popular"}
    hit_exprs = [
        expr(f"int(bool_or(array_contains({c}, rank))) AS {c}")
        for c in metric_columns.values()
    ]
    return (
        skew_join(test_df, recommendations_df, "author")
        .groupBy("author")
        .agg(*hit_exprs)
        .agg(
            count("*").alias("authors"),
            *[avg(c).alias(name) for name, c in metric_columns.items()],
        )
    )
