"""Channel upload volume and cadence metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lag, month, year

from clipyard.functions.clock import seconds_between, week_number
from clipyard.functions.numbers import exact_sum, total
from clipyard.model import VIDEOS
from clipyard.operators.distribution import median_of_ranked, ranked_values
from clipyard.operators.joins import union_all
from clipyard.operators.ordered import with_lookback_columns
from clipyard.plans.views import listing_channels, uploads
from clipyard.storage.warehouse import Source, open_warehouse


def upload_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up uploads, publishing channels and views by month, by year and overall.

    Yearly subtotals have a null month, and the grand total also has a null year. Each video is
    counted once, regardless of how many channels list it.
    """
    warehouse = open_warehouse(spark, source)
    period = {
        "upload_year": year("published_at"),
        "upload_month": month("published_at"),
    }
    listed_video_ids = listing_channels(warehouse).select("video_id").distinct()
    video_totals = (
        warehouse.read(VIDEOS)
        .join(listed_video_ids, "video_id", "left_semi")
        .withColumns(period)
        .groupBy(*period)
        .agg(count("*").alias("videos"), exact_sum("view_count").alias("views"))
    )
    channels = (
        uploads(warehouse, "published_at")
        .withColumns(period)
        .select(*period, "channel_id")
    )
    monthly = union_all([video_totals, channels.distinct()]).dropna(
        subset="upload_year"
    )

    measures = [
        total("videos").alias("video_count"),
        countDistinct("channel_id").alias("channel_count"),
        total("views").alias("total_views"),
    ]
    # Aggregate the grand total separately, because grouping sets return no rows for empty input.
    by_period = monthly.groupingSets([list(period), ["upload_year"]], *period)
    return union_all([by_period.agg(*measures), monthly.agg(*measures)])


def upload_cadence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's median and longest upload gap, and its longest weekly streak."""
    videos = uploads(open_warehouse(spark, source), "published_at").dropna()
    published_at = col("published_at")
    gaps = with_lookback_columns(
        videos,
        ["channel_id"],
        ["published_at", "video_id"],
        1,
        lambda window: {
            "gap": seconds_between(lag(published_at).over(window), published_at)
        },
    )
    gap_stats = (
        ranked_values(gaps, ["channel_id"], "gap")
        .groupBy("channel_id")
        .agg(
            (F.sum("copies") + 1).alias("uploads"),
            median_of_ranked("gap").alias("median_gap_s"),
            F.max("gap").cast("double").alias("longest_gap_s"),
        )
    )
    return gap_stats.join(_longest_streaks(gaps), "channel_id")


def _longest_streaks(videos: DataFrame) -> DataFrame:
    """Return the length of each channel's longest run of consecutive weeks with an upload.

    Uses gaps and islands: week number minus row number is constant within a streak. Each window
    partition holds only one row per week.
    """
    weeks = videos.select(
        "channel_id", week_number(col("published_at")).alias("week")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("channel_id").orderBy("week"))
    return (
        weeks.withColumn("streak", col("week") - row_number)
        .groupBy("channel_id", "streak")
        .count()
        .groupBy("channel_id")
        .agg(F.max("count").cast("int").alias("longest_streak_weeks"))
    )
