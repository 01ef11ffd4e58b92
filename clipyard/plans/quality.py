"""Data quality checks that return every violation instead of failing on the first.

Parquet does not enforce primary key, foreign key or length constraints, so these jobs check them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    when,
)

from clipyard.functions.numbers import ratio
from clipyard.model import (
    CHANNELS,
    COMMENTS,
    KEYED_TABLES,
    PLAYLIST_ITEMS,
    PLAYLISTS,
    RESPONSES,
    STORED_TABLES,
    VIDEOS,
    TableSpec,
)
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import flag_present, union_all
from clipyard.operators.profile import profile_columns
from clipyard.plans.views import stored_comment_counts
from clipyard.sources.endpoints import (
    CHANNEL_PROFILES,
    COMMENTS_PER_VIDEO,
    ENDPOINTS,
    VIDEO_DETAILS,
    Endpoint,
)
from clipyard.sources.records import by_endpoint, read_records
from clipyard.sources.responses import current_responses
from clipyard.storage.table import publish
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

# Foreign key relationships, as (referencing table, join key, referenced table).
LINKS = {
    "playlist_channel": (PLAYLISTS, "channel_id", CHANNELS),
    "entry_playlist": (PLAYLIST_ITEMS, "playlist_id", PLAYLISTS),
    "entry_video": (PLAYLIST_ITEMS, "video_id", VIDEOS),
    "comment_video": (COMMENTS, "video_id", VIDEOS),
    "video_entry": (VIDEOS, "video_id", PLAYLIST_ITEMS),
}

# The target relational schema limits the length of all string columns except UNLIMITED_TEXT, and
# stores NARROW_INTEGERS as 32-bit integers.
UNLIMITED_TEXT = {CHANNELS: ("description",), COMMENTS: ("comment_text",)}
NARROW_INTEGERS = {
    CHANNELS: ("view_count",),
    VIDEOS: ("like_count", "favorite_count", "comment_count", "duration_s"),
}


def check_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming channel, playlist and video ids that are null, duplicated or already stored."""
    warehouse = open_warehouse(spark, source)
    keys_by_endpoint = {
        CHANNEL_PROFILES: create_map(
            lit(CHANNELS.name), "channel_id", lit(PLAYLISTS.name), "uploads_playlist_id"
        ),
        VIDEO_DETAILS: create_map(lit(VIDEOS.name), "video_id"),
    }
    key_columns = ["table_name", "key_value"]
    stored_keys = union_all(
        warehouse.read(table).select(lit(table.name), *table.key).toDF(*key_columns)
        for table in KEYED_TABLES
    )
    return (
        _read_items_to_validate(warehouse, list(keys_by_endpoint))
        .select(explode(by_endpoint(keys_by_endpoint)).alias(*key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("incoming"))
        .transform(flag_present, stored_keys, key_columns, "is_stored")
        .filter("key_value IS NULL OR incoming > 1 OR is_stored")
    )


def check_fields(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find missing fields and malformed counters or timestamps in the current responses' items.

    Invalid items are written to the quarantine at ``output`` with their payloads and errors.
    """
    invalid_items = (
        _read_items_to_validate(open_warehouse(spark, source), ENDPOINTS)
        .filter("NOT valid")
        .select("response_id", "endpoint", "request_id", "item_no", "faults", "payload")
    )
    quarantined = publish(invalid_items, output, "quarantine")
    return quarantined.select("response_id", "endpoint", "item_no", inline("faults"))


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values missing from the referenced table, with a row count for each."""
    warehouse = open_warehouse(spark, source)

    def find_orphans(
        name: str, child: TableSpec, column: str, parent: TableSpec
    ) -> DataFrame:
        child_keys = (
            warehouse.read(child)
            .filter(col(column).isNotNull())
            .groupBy(column)
            .count()
        )
        parent_keys = warehouse.read(parent).select(column).distinct()
        orphans = child_keys.join(parent_keys, column, "left_anti").select(
            lit(name), "*"
        )
        return orphans.toDF("link_name", "missing_id", "row_count")

    return union_all(find_orphans(name, *link) for name, link in LINKS.items())


def check_target_limits(
    spark: SparkSession, source: Source, max_length: int = 255
) -> DataFrame:
    """Find stored values that exceed the target schema's string length or 32-bit integer limits."""
    warehouse = open_warehouse(spark, source)

    def find_violations(table: TableSpec) -> DataFrame:
        exprs: dict[str, Column] = {}
        for column, data_type in table.types.items():
            value = col(column)
            if data_type == "string" and column not in UNLIMITED_TEXT.get(table, ()):
                exprs[column] = when(
                    length(value) > max_length, length(value).cast("bigint")
                )
            elif column in NARROW_INTEGERS.get(table, ()):
                exprs[column] = when(~value.between(-(2**31), 2**31 - 1), value)
        return (
            warehouse.read(table)
            .select(lit(table.name), table.columns[0], *exprs.values())
            .toDF("table_name", "row_key", *exprs)
            .unpivot(["table_name", "row_key"], list(exprs), "column_name", "found")
            .filter(col("found").isNotNull())
        )

    return union_all(map(find_violations, STORED_TABLES))


def src_table_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Verify every stored column's type, then return its row, null and distinct counts."""
    warehouse = open_warehouse(spark, source)
    run_concurrently(spark, warehouse.verify, STORED_TABLES)
    return profile_columns(
        {table.name: warehouse.read(table) for table in STORED_TABLES}
    )


def comment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each video's reported and stored comment counts to detect failed comment fetches.

    ``shortfall`` is the number of missing comments, with the expected count capped at the
    per-video limit for a single load.
    """
    warehouse = open_warehouse(spark, source)
    reported = col("comment_count")
    stored = coalesce("stored_comments", lit(0))
    expected = least(reported, lit(COMMENTS_PER_VIDEO))
    return (
        warehouse.read(VIDEOS)
        .join(stored_comment_counts(warehouse), "video_id", "left")
        .select(
            "video_id",
            reported.alias("reported"),
            stored.alias("stored_comments"),
            when(reported.isNotNull(), greatest(expected, stored) - stored).alias(
                "shortfall"
            ),
            ratio(stored, reported).alias("coverage"),
        )
    )


def _read_items_to_validate(
    warehouse: Warehouse, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Read the current responses' items, valid or not, with only the first per channel response."""
    responses = current_responses(warehouse.read(RESPONSES))
    return read_records(responses, endpoints, {CHANNEL_PROFILES: 1}).filter(
        "item_no IS NOT NULL"
    )
