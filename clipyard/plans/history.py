"""Change history and growth metrics derived from repeated fetches of videos and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    struct,
    try_subtract,
    zeroifnull,
)

from clipyard.functions.numbers import ratio
from clipyard.model import CHANNELS, COMMENT_POLLS, PLAYLIST_ITEMS, RESPONSES
from clipyard.operators.joins import semi_join, skew_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.operators.ordered import (
    collapse_runs,
    with_lookback_columns,
    running_totals,
)
from clipyard.operators.ranking import last_per_group, top_per_group
from clipyard.sources.endpoints import COMMENT_THREADS
from clipyard.sources.harvest import LISTING_ENDPOINTS, Harvest, video_observations
from clipyard.sources.records import FETCH_ORDER, read_records
from clipyard.storage.paths import scratch_path
from clipyard.storage.table import PartitionedTable, publish
from clipyard.storage.warehouse import Source, open_warehouse, read_table


def video_title_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every version of each fetched video's title with its validity period (SCD Type 2)."""
    observations = video_observations(read_table(spark, source, RESPONSES))
    titles = observations.select("video_id", *FETCH_ORDER, "video_name").distinct()
    history = collapse_runs(titles, ["video_id"], FETCH_ORDER, "video_name").select(
        "video_id",
        col("run_no").cast("int").alias("version_no"),
        "video_name",
        col("fetched_at").alias("valid_from"),
        col("next_run_at").alias("valid_to"),
        col("run_length").alias("observations"),
    )
    return publish(history, output, "title-history")


def comment_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each comment edited between polls, with first/last seen times.

    Reads the harvest responses and ``comment_polls``, if that table exists. Reverting to an earlier
    text creates a new version; being absent from a poll does not end the current version.
    """
    warehouse = open_warehouse(spark, source)
    source_tables = [
        RESPONSES,
        *[COMMENT_POLLS] * warehouse.table(COMMENT_POLLS).exists(),
    ]
    items = union_all(
        read_records(warehouse.read(table), [COMMENT_THREADS]).withColumn(
            "landing", lit(index)
        )
        for index, table in enumerate(source_tables)
    )
    keys = ["comment_id"]
    order_by = ["fetched_at", "response_id", "landing"]
    text_col = "comment_text"
    deduplicated = last_per_group(
        items.filter("valid"), [*keys, *order_by], ["item_no"]
    )
    observations = materialize(
        deduplicated.select(*keys, *order_by, "video_id", text_col), "sightings"
    )
    # Few comments are ever edited, and only those need to be sorted.
    edit_flags = observations.groupBy(*keys).agg(
        (F.min(text_col) != F.max(text_col)).alias("is_edited")
    )

    def flag_changes(window: WindowSpec) -> dict[str, Column]:
        return {
            "changes": (~col(text_col).eqNullSafe(lag(text_col).over(window))).cast(
                "int"
            )
        }

    edited_comments = semi_join(observations, edit_flags.filter("is_edited"), keys)
    flagged = with_lookback_columns(edited_comments, keys, order_by, 1, flag_changes)
    return (
        running_totals(flagged, keys, order_by, ["changes"])
        .groupBy(*keys, col("running_changes").cast("int").alias("version_no"))
        .agg(
            max_by("video_id", "changes").alias("video_id"),
            F.max(text_col).alias(text_col),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("sightings"),
        )
    )


def daily_view_growth(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each video's latest counters per fetch day, with deltas from the previous snapshot.

    Snapshots are stored in ``output``, partitioned by day. Each run overwrites only the partitions
    that its harvest covers, so deltas can be computed across harvests.
    """
    snapshots = _daily_snapshots(spark, source, "view_count", "like_count")
    output_path = output or scratch_path(spark, "daily-snapshots")
    table = PartitionedTable(spark, output_path, snapshots.schema, "fetch_day")
    table.append(snapshots.hint("rebalance", "fetch_day"))
    return table.read().withColumns(
        {
            "gap_days": datediff("fetch_day", _previous_value("fetch_day")),
            "view_gain": _counter_delta("view_count"),
            "like_gain": _counter_delta("like_count"),
        }
    )


def trending_videos(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return each day's top videos by day-over-day view gain."""
    gains = (
        _daily_snapshots(spark, source, "video_name", "view_count")
        .withColumns(
            {
                "previous_day": _previous_value("fetch_day"),
                "view_gain": _counter_delta("view_count"),
            }
        )
        .filter("datediff(fetch_day, previous_day) = 1 AND view_gain > 0")
    )
    ranked = top_per_group(gains, ["fetch_day"], [desc("view_gain"), "video_id"], limit)
    return ranked.select("fetch_day", "place", "video_id", "video_name", "view_gain")


def channel_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute subscriber, view and upload growth by comparing stored channels with the harvest."""
    warehouse = open_warehouse(spark, source)
    harvest = Harvest.open(spark, source, LISTING_ENDPOINTS)
    join_keys = list(PLAYLIST_ITEMS.key)
    new_uploads = (
        harvest.playlist_items()
        .select(*join_keys)
        .distinct()
        .join(
            warehouse.read(PLAYLIST_ITEMS).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        .groupBy(col("playlist_id").alias("uploads_playlist_id"))
        .agg(count("*").alias("new_uploads"))
    )
    stored = warehouse.read(CHANNELS).select(
        "channel_id", struct("subscriber_count", "view_count").alias("stored")
    )
    joined = harvest.channels().join(stored, "channel_id")
    subscriber_gain = try_subtract("subscriber_count", "stored.subscriber_count")
    return skew_join(joined, new_uploads, "uploads_playlist_id", "left").select(
        "channel_id",
        "channel_name",
        subscriber_gain.alias("subscriber_gain"),
        try_subtract("view_count", "stored.view_count").alias("view_gain"),
        ratio(subscriber_gain, col("stored.subscriber_count")).alias(
            "subscriber_growth"
        ),
        zeroifnull("new_uploads").alias("new_uploads"),
    )


def _daily_snapshots(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    observations = video_observations(read_table(spark, source, RESPONSES))
    with_fetch_day = observations.withColumn(
        "fetch_day", col("fetched_at").cast("date")
    )
    latest = last_per_group(with_fetch_day, ["video_id", "fetch_day"], FETCH_ORDER)
    return latest.select("video_id", "fetch_day", *columns)


def _previous_value(column: str) -> Column:
    """Return the video's previous snapshot value. Window partitions have at most one row per day."""
    return lag(column).over(Window.partitionBy("video_id").orderBy("fetch_day"))


def _counter_delta(counter: str) -> Column:
    return try_subtract(counter, _previous_value(counter))
