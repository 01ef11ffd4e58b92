"""Flatten a harvest into typed rows for all of its channels, without loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from clipyard.operators.chains import traverse_chains
from clipyard.operators.lineage import materialize
from clipyard.sources.endpoints import COMMENT_THREADS, PLAYLIST_PAGES
from clipyard.sources.harvest import LISTING_ENDPOINTS, Harvest, uploads_playlists
from clipyard.storage.table import publish
from clipyard.storage.warehouse import Source


def src_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid profile for each fetched channel."""
    return Harvest.open(spark, source).channels()


def src_playlists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the uploads playlist of each fetched channel, with its owner."""
    return uploads_playlists(src_channels(spark, source))


def src_playlist_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return all valid items from the ingested uploads playlist pages, including duplicates."""
    return Harvest.open(spark, source, LISTING_ENDPOINTS).playlist_items()


def src_video_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the video IDs for detail and comment lookups, one row per playlist item."""
    return Harvest.open(spark, source, LISTING_ENDPOINTS).video_ids()


def src_videos(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid details for each listed video."""
    return Harvest.open(spark, source, LISTING_ENDPOINTS).videos()


def src_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid top-level comments among the first 50 for each listed video."""
    return Harvest.open(spark, source, LISTING_ENDPOINTS).comments()


def src_page_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether all pages of each uploads playlist were ingested."""
    return Harvest.open(spark, source, LISTING_ENDPOINTS).page_audit()


def src_comment_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the listed videos whose comment fetch fully or partially failed, with the reason.

    Reports the most severe of ``http_error``, ``bad_json``, ``missing_field`` and ``bad_time``.
    """
    harvest = Harvest.open(spark, source, LISTING_ENDPOINTS)
    records = harvest.records(COMMENT_THREADS, harvest.video_ids())
    is_missing_items = col("item_count").isNull()
    has_missing_field = is_missing_items | array_contains("faults.problem", "missing")
    validation_error = when(bool_or(has_missing_field), "missing_field").otherwise(
        "bad_time"
    )
    rejects = (
        records.filter(is_missing_items | col("faults").isNotNull())
        .groupBy("request_id")
        .agg(coalesce(F.max("failure"), validation_error).alias("reason"))
    )
    return publish(rejects, output, "comment-rejects")


def playlist_order(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the video order of each fetched playlist by following its page tokens.

    Traversal starts at the first page and stops at a missing, unparseable or already visited page.
    """
    records = (
        Harvest.open(spark, source).records(PLAYLIST_PAGES).filter("failure IS NULL")
    )
    valid_items = collect_list(when(col("valid"), struct("item_no", "video_id")))
    # Each group is one page. Tokens are prefixed to reserve the empty string for the first page.
    pages = materialize(
        records.groupBy("endpoint", "request_id", "page_token", "next_token")
        .agg(sort_array(valid_items)["video_id"].alias("video_ids"))
        .select(
            col("request_id").alias("chain"),
            coalesce(concat(lit(":"), "page_token"), lit("")).alias("node"),
            concat(lit(":"), "next_token").alias("next"),
            col("page_token").isNull().alias("is_head"),
            array_size("video_ids").alias("weight"),
            "video_ids",
        ),
        "pages",
    )
    return (
        pages.join(traverse_chains(pages), ["chain", "node"])
        .select("*", posexplode("video_ids").alias("position", "video_id"))
        .select(
            col("chain").alias("playlist_id"),
            (col("weight_before") + col("position") + 1).alias("entry_no"),
            (col("steps") + 1).cast("int").alias("page_no"),
            "video_id",
        )
    )
