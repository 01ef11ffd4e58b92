"""Channel and video performance metrics.

Channels are identified by id, and a channel's videos are the distinct stored videos in its
playlists. Duplicate playlist items are ignored, and a shared video counts toward each channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    collect_list,
    count,
    desc,
    lit,
    nvl2,
    sort_array,
    when,
    year,
)

from clipyard.functions.numbers import exact_mean, exact_sum, ratio, total, widened
from clipyard.model import CHANNELS, VIDEOS
from clipyard.operators.distribution import (
    approx_quantiles,
    median_of_ranked,
    value_counts,
)
from clipyard.operators.joins import skew_join
from clipyard.operators.ordered import with_lookback_columns, running_totals
from clipyard.operators.ranking import top_per_group
from clipyard.plans.views import listing_channels, stored_comment_counts, uploads
from clipyard.storage.warehouse import Source, open_warehouse, read_table

RANKED_COUNTERS = {
    "view_count": "views",
    "like_count": "likes",
    "comment_count": "comments",
}
BENCHMARKED_COLUMNS = ("view_count", "like_count", "comment_count", "duration_s")
BENCHMARK_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Inclusive duration bounds for medium-length videos (4 to 20 minutes).
MEDIUM_LENGTH_S = (240, 1200)


def channel_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each channel's uploads, views, likes, comments, mean duration and latest upload."""
    warehouse = open_warehouse(spark, source)
    videos = warehouse.read(VIDEOS).join(
        stored_comment_counts(warehouse), "video_id", "left"
    )
    count_aggs = {
        "video_count": count("*"),
        "video_views": total("view_count"),
        "video_likes": total("like_count"),
        "reported_comments": total("comment_count"),
        "stored_comments": total("stored_comments"),
    }
    summaries = (
        skew_join(listing_channels(warehouse), videos, "video_id")
        .groupBy("channel_id")
        .agg(
            *[aggregate.alias(name) for name, aggregate in count_aggs.items()],
            ratio(exact_sum("like_count"), exact_sum("view_count")).alias("like_rate"),
            exact_mean("duration_s").alias("avg_duration_s"),
            F.max("published_at").alias("last_upload_at"),
        )
    )
    channels = warehouse.read(CHANNELS).select("channel_id", "channel_name")
    zero_if_no_videos = {name: nvl2("video_count", name, lit(0)) for name in count_aggs}
    return channels.join(summaries, "channel_id", "left").withColumns(zero_if_no_videos)


def top_videos_per_channel(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each channel's most viewed, most liked and most commented videos."""
    metrics = (
        uploads(open_warehouse(spark, source), "video_name", *RANKED_COUNTERS)
        .withColumnsRenamed(RANKED_COUNTERS)
        .unpivot(
            ["channel_id", "video_id", "video_name"], None, "metric", "metric_value"
        )
        .dropna(subset="metric_value")
    )
    order_by = [desc("metric_value"), "video_id"]
    ranked = top_per_group(metrics, ["channel_id", "metric"], order_by, limit)
    return ranked.select(
        "channel_id", "metric", "place", "video_id", "video_name", "metric_value"
    )


def engagement_by_length(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median views and per-view like and comment rates by length and caption status."""
    medium_min_s, medium_max_s = MEDIUM_LENGTH_S
    duration = col("duration_s")
    has_views = col("view_count") > 0
    length_band = (
        when(duration.isNull(), "unknown")
        .when(duration < medium_min_s, "short")
        .when(duration <= medium_max_s, "medium")
        .otherwise("long")
    )
    group_keys = ["length_band", "caption_status"]
    by_view_count = (
        read_table(spark, source, VIDEOS)
        .withColumn("length_band", length_band)
        .groupBy(*group_keys, "view_count")
        .agg(
            count("*").alias("videos"),
            count("view_count").alias("copies"),
            *[
                exact_sum(when(has_views, col(c))).alias(n)
                for c, n in RANKED_COUNTERS.items()
            ],
        )
    )
    return (
        running_totals(by_view_count, group_keys, ["view_count"], ["copies"])
        .groupBy(*group_keys)
        .agg(
            F.sum("videos").alias("video_count"),
            median_of_ranked("view_count").alias("median_views"),
            ratio(F.sum("likes"), F.sum("views")).alias("like_rate"),
            ratio(F.sum("comments"), F.sum("views")).alias("comment_rate"),
        )
    )


def breakout_videos(
    spark: SparkSession, source: Source, history: int = 10, min_lift: int = 10
) -> DataFrame:
    """Find videos with at least ``min_lift`` times their channel's trailing median views.

    The median is taken over the ``history`` preceding uploads.
    """
    videos = uploads(
        open_warehouse(spark, source), "published_at", "view_count"
    ).dropna()
    windowed = with_lookback_columns(
        videos,
        ["channel_id"],
        ["published_at", "video_id"],
        history,
        lambda window: {
            "earlier": collect_list("view_count").over(window.rowsBetween(-history, -1))
        },
    )
    sorted_views = sort_array("earlier")
    twice_median = widened(sorted_views[(history - 1) // 2]) + widened(
        sorted_views[history // 2]
    )
    return (
        windowed.withColumn(
            "twice", when(array_size("earlier") == history, twice_median)
        )
        .filter(
            (col("twice") > 0) & (2 * widened("view_count") >= min_lift * col("twice"))
        )
        .withColumn("baseline_views", col("twice").cast("double") / 2)
        .select("channel_id", "video_id", "view_count", "baseline_views")
        .withColumn("lift", col("view_count") / col("baseline_views"))
    )


def view_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos.

    Returns the top video's share, the minimum number of videos that account for 80% of views, and
    the Gini coefficient. All three are derived from ranks and running totals, without a self-join.
    """
    videos = uploads(open_warehouse(spark, source), "view_count").filter(
        "view_count >= 0"
    )
    value = widened("view_count")
    freq = col("copies")
    counts = value_counts(videos, ["channel_id"], "view_count").withColumn(
        "views", value * freq
    )
    ranked = running_totals(
        counts, ["channel_id"], [desc("view_count")], ["copies", "views"]
    )

    # In the sum of pairwise differences, a video's views are added once for each lower-ranked video
    # and subtracted once for each higher-ranked video.
    num_above = col("running_copies") - freq
    num_below = col("total_copies") - col("running_copies")
    pairwise_diff_sum = F.sum(col("views") * (num_below - num_above))
    # Scale by 5 to keep the 80% (4/5) threshold in integer arithmetic.
    scaled_shortfall = 4 * col("total_views") - 5 * (
        col("running_views") - col("views")
    )
    videos_needed = (
        when(scaled_shortfall <= 0, 0)
        .when(scaled_shortfall >= 5 * col("views"), freq)
        .otherwise(call_function("div", scaled_shortfall - 1, 5 * value) + 1)
    )
    video_count = F.sum("copies")
    total_views = F.sum("views")
    return (
        ranked.filter("total_views > 0")
        .groupBy("channel_id")
        .agg(
            video_count.alias("video_count"),
            ratio(F.max("view_count"), total_views).alias("top_share"),
            F.sum(videos_needed).alias("videos_for_80_percent"),
            (ratio(pairwise_diff_sum, total_views) / video_count).alias("gini"),
        )
    )


def approx_video_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each video metric per publication year.

    Estimates come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    videos = read_table(spark, source, VIDEOS).dropna(subset="published_at")
    videos_with_year = videos.withColumn("upload_year", year("published_at"))
    estimates = approx_quantiles(
        videos_with_year,
        ["upload_year"],
        BENCHMARKED_COLUMNS,
        BENCHMARK_QUANTILES,
        accuracy,
    )
    return estimates.withColumnRenamed("count", "video_count")
