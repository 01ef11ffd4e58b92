"""Audience analytics: commenter activity, retention, comment delay and channel overlap.

A comment is attributed to every channel that lists its video. Authors are identified by exact
display name; comments without one are excluded from author-based metrics.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    year,
)

from clipyard.functions.clock import seconds_between
from clipyard.model import CHANNELS, COMMENTS
from clipyard.operators.distribution import median_of_ranked, ranked_values
from clipyard.operators.graph import connected_components
from clipyard.operators.joins import skew_join
from clipyard.operators.ranking import top_per_group
from clipyard.operators.similarity import overlapping_sets
from clipyard.plans.views import join_video_channels, comments_with_author, uploads
from clipyard.storage.warehouse import Source, open_warehouse, read_table

_SECONDS_PER_DAY = 86400


def top_commenters(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return each channel's top commenters with comment count, video count and last comment time."""
    warehouse = open_warehouse(spark, source)
    comments = join_video_channels(
        comments_with_author(warehouse).dropna(subset="comment_id"), warehouse
    )
    group_keys = ["channel_id", "author"]
    # Two distinct counts plus a max would expand each row 3x; unpivoting only expands it 2x.
    activity = (
        comments.unpivot(
            [*group_keys, "published_at"], ["comment_id", "video_id"], "kind", "id"
        )
        .groupBy(*group_keys, (col("kind") == "video_id").alias("is_video"), "id")
        .agg(F.max("published_at").alias("published_at"))
        .groupBy(*group_keys)
        .agg(
            count_if(~col("is_video")).alias("comment_total"),
            count_if("is_video").alias("video_total"),
            F.max("published_at").alias("last_comment_at"),
        )
    )
    ranked = top_per_group(
        activity, ["channel_id"], [desc("comment_total"), "author"], limit
    )
    return ranked.select("channel_id", "place", *activity.columns[1:])


def commenter_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each author's first comment."""
    month = trunc(col("published_at").cast("date"), "month").alias("month")
    activity = (
        comments_with_author(open_warehouse(spark, source))
        .select("author", month)
        .dropna()
    )
    # In both windows, a partition has at most one row per month, even for the most active author.
    cohort_month = F.min("month").over(Window.partitionBy("author"))
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    months_later = (
        12 * (year("month") - year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        activity.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", col("active_authors") / col("cohort_size"))
    )


def comment_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's median publish-to-comment delay and share of comments within 24h."""
    warehouse = open_warehouse(spark, source)
    comments = (
        warehouse.read(COMMENTS)
        .dropna(subset=["video_id", "comment_id", "published_at"])
        .groupBy("video_id", "comment_id")
        .agg(F.min("published_at").alias("written_at"))
    )
    delay = seconds_between(col("published_at"), col("written_at"))
    joined = skew_join(comments, uploads(warehouse, "published_at"), "video_id")
    first_day_count = when(col("delay") < _SECONDS_PER_DAY, col("copies")).otherwise(0)
    return (
        ranked_values(joined.withColumn("delay", delay), ["channel_id"], "delay")
        .groupBy("channel_id")
        .agg(
            F.sum("copies").alias("comment_total"),
            median_of_ranked("delay").alias("median_delay_s"),
            (F.sum(first_day_count) / F.sum("copies")).alias("first_day_share"),
        )
    )


def approx_audience_size(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate distinct commenters per channel and year; a null year marks the all-time total.

    A theta sketch keeps the ``2 ** precision`` smallest author hashes. It is exact up to that
    cardinality, typically within 1% above it, and unaffected by row order or duplicates.
    Sketches are built per video and then merged, which avoids shuffling author names.
    """
    warehouse = open_warehouse(spark, source)
    sketches = (
        comments_with_author(warehouse)
        .dropna(subset="published_at")
        .groupBy("video_id", year("published_at").alias("comment_year"))
        .agg(theta_sketch_agg("author", precision).alias("sketch"))
    )
    grouping_sets = [["channel_id", "comment_year"], ["channel_id"]]
    return (
        join_video_channels(sketches, warehouse)
        .groupingSets(grouping_sets, "channel_id", "comment_year")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", precision)).alias("authors")
        )
    )


def audience_overlap(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return all channel pairs whose commenter overlap meets ``min_shared`` and ``min_jaccard``.

    All authors are counted, including bots that comment on nearly every channel.
    """
    pairs = overlapping_sets(_read_audiences(spark, source), min_shared, min_jaccard)
    return pairs.toDF("channel_a", "channel_b", "shared_authors", "jaccard")


def audience_communities(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Assign each channel a community: its connected component in the audience overlap graph."""
    pairs = overlapping_sets(
        _read_audiences(spark, source), min_shared, min_jaccard, spanning=True
    )
    edges = pairs.selectExpr("set_a AS src", "set_b AS dst")
    components = connected_components(edges).toDF("channel_id", "community_id")
    sizes = components.groupBy("community_id").agg(count("*").alias("community_size"))
    return (
        read_table(spark, source, CHANNELS)
        .join(skew_join(components, sizes, "community_id"), "channel_id", "left")
        .select(
            "channel_id",
            coalesce("community_id", "channel_id").alias("community_id"),
            coalesce("community_size", lit(1)).alias("community_size"),
        )
    )


def _read_audiences(spark: SparkSession, source: Source) -> DataFrame:
    warehouse = open_warehouse(spark, source)
    comments = join_video_channels(comments_with_author(warehouse), warehouse)
    return comments.selectExpr("channel_id AS set_id", "author AS member").distinct()
