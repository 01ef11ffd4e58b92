"""Running aggregates of the response stream: video counters, comment archive and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from clipyard.functions.clock import hour_start
from clipyard.functions.strict_json import parse_object
from clipyard.model import COMMENTS, RESPONSES, TableSpec
from clipyard.operators.ranking import last_per_group
from clipyard.sources.endpoints import COMMENT_THREADS
from clipyard.sources.harvest import video_observations
from clipyard.sources.records import FETCH_ORDER, FETCH_ORDER_TYPES, read_records
from clipyard.sources.responses import is_from_endpoint, succeeded
from clipyard.storage.warehouse import Source, open_warehouse
from clipyard.streaming.runner import StreamSource, IncrementalTable, stream_output

_OBSERVATION = (
    "struct<fetched_at timestamp_ntz, response_id bigint, item_no int, views bigint>"
)

VIDEO_COUNTERS = TableSpec(
    "video_counters",
    key=("video_id",),
    types={
        "video_id": "string",
        "observations": "bigint",
        "first": _OBSERVATION,
        "latest": _OBSERVATION,
        "peak_views": "bigint",
    },
)
COMMENT_ARCHIVE = TableSpec(
    "comment_archive",
    key=("comment_id",),
    types={
        **COMMENTS.types,
        "first_seen_at": "timestamp_ntz",
        "sightings": "bigint",
        **FETCH_ORDER_TYPES,
    },
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    key=("endpoint", "hour_start"),
    types={
        "endpoint": "string",
        "hour_start": "timestamp_ntz",
        "responses": "bigint",
        "failed": "bigint",
        "unreadable": "bigint",
    },
)


def stream_video_counters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the first, latest and peak view counts of every fetched video."""
    warehouse = stream_output(spark, output)
    counters = IncrementalTable(warehouse.table(VIDEO_COUNTERS), _merge_counters)
    stream = StreamSource(spark, source, [RESPONSES], files_per_batch, interval)
    stream.run(_extract_observations, counters.add, warehouse)
    return read_video_counters(spark, warehouse)


def read_video_counters(spark: SparkSession, output: Source) -> DataFrame:
    """Read the current result of ``stream_video_counters``, which may still be running."""
    counters = IncrementalTable(
        open_warehouse(spark, output).table(VIDEO_COUNTERS), _merge_counters
    )
    return counters.read().select(
        "video_id",
        "observations",
        col("first.fetched_at").alias("first_at"),
        col("first.views").alias("first_views"),
        col("latest.fetched_at").alias("latest_at"),
        col("latest.views").alias("latest_views"),
        "peak_views",
    )


def stream_comment_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Archive the comments from every page of every poll, deduplicated to their latest version.

    ``sightings`` is the number of responses that contained the comment.
    """
    warehouse = stream_output(spark, output)
    archive = IncrementalTable(warehouse.table(COMMENT_ARCHIVE), _merge_comment_archive)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        comments = read_records(batch_df, [COMMENT_THREADS]).filter("valid")
        deduplicated = last_per_group(
            comments, ["response_id", "comment_id"], ["item_no"]
        )
        tracking_columns = {"first_seen_at": col("fetched_at"), "sightings": lit(1)}
        archive.add(deduplicated.withColumns(tracking_columns), batch_id)

    def filter_threads(responses: DataFrame) -> DataFrame:
        return responses.filter(is_from_endpoint(COMMENT_THREADS)).dropDuplicates(
            ["response_id"]
        )

    StreamSource(spark, source, [RESPONSES], files_per_batch, interval).run(
        filter_threads, process_batch, warehouse
    )
    return read_comment_archive(spark, warehouse)


def read_comment_archive(spark: SparkSession, output: Source) -> DataFrame:
    """Read the current result of ``stream_comment_archive``, which may still be running."""
    archive = IncrementalTable(
        open_warehouse(spark, output).table(COMMENT_ARCHIVE), _merge_comment_archive
    )
    return archive.read().drop(*FETCH_ORDER)


def stream_fetch_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count responses, failures and bodies that are not JSON objects, per endpoint and hour."""
    warehouse = stream_output(spark, output)
    health = IncrementalTable(warehouse.table(FETCH_HEALTH), _merge_hourly_counts)
    stream = StreamSource(spark, source, [RESPONSES], files_per_batch, interval)
    stream.run(_extract_fetch_outcomes, health.add, warehouse)
    return read_fetch_health(spark, warehouse)


def read_fetch_health(spark: SparkSession, output: Source) -> DataFrame:
    """Read the current result of ``stream_fetch_health``, which may still be running."""
    health = IncrementalTable(
        open_warehouse(spark, output).table(FETCH_HEALTH), _merge_hourly_counts
    )
    return health.read().withColumn(
        "failure_rate", expr("(failed + unreadable) / responses")
    )


def _extract_observations(responses: DataFrame) -> DataFrame:
    observation = struct(*FETCH_ORDER, col("view_count").alias("views"))
    return (
        video_observations(responses)
        .select("video_id", *FETCH_ORDER, "view_count")
        .dropDuplicates(["response_id", "item_no"])
        .select("video_id", lit(1), observation, observation, "view_count")
        .toDF(*VIDEO_COUNTERS.columns)
    )


def _extract_fetch_outcomes(responses: DataFrame) -> DataFrame:
    outcomes = responses.select(
        "response_id",
        "endpoint",
        hour_start(col("fetched_at")).alias("hour_start"),
        lit(1).alias("responses"),
        (~succeeded()).cast("int").alias("failed"),
        (succeeded() & parse_object(col("body")).isNull())
        .cast("int")
        .alias("unreadable"),
    )
    return outcomes.dropDuplicates(["response_id"])


def _merge_counters(parts: DataFrame) -> DataFrame:
    return parts.groupBy("video_id").agg(
        F.sum("observations").alias("observations"),
        F.min("first").alias("first"),
        F.max("latest").alias("latest"),
        F.max("peak_views").alias("peak_views"),
    )


def _merge_comment_archive(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("comment_id").agg(
        F.max(struct(*FETCH_ORDER, *COMMENTS.columns[1:])).alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.sum("sightings").alias("sightings"),
    )
    return merged.select("*", "latest.*").select(*COMMENT_ARCHIVE.columns)


def _merge_hourly_counts(parts: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("responses", "failed", "unreadable")]
    return parts.groupBy(*FETCH_HEALTH.key).agg(*counts)
