"""Jobs that report how each raw duration, counter and timestamp is converted.

These jobs process all readable responses, including superseded ones, and both valid and invalid
items, so they show the conversion results for everything the API has returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from clipyard.functions.conversions import to_clock_time, to_counter, to_seconds
from clipyard.model import RESPONSES
from clipyard.sources.endpoints import (
    CHANNEL_PROFILES,
    COMMENT_THREADS,
    VIDEO_DETAILS,
    Endpoint,
)
from clipyard.sources.records import by_endpoint, read_items
from clipyard.storage.warehouse import Source, read_table


def normalize_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each video duration to seconds, both as stored and with whole days included."""
    raw = col("item.duration_s").alias("duration_text")
    text = col("duration_text")
    return _item_values(spark, source, [VIDEO_DETAILS], raw).withColumns(
        {
            "duration_s": to_seconds(text),
            "with_days_s": to_seconds(text, include_days=True),
        }
    )


def normalize_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each video and channel counter and label it ``ok``, ``absent`` or ``malformed``.

    An absent video counter defaults to 0. Malformed values become null, so they are never mistaken
    for a real zero.
    """
    endpoints = [VIDEO_DETAILS, CHANNEL_PROFILES]
    counters = by_endpoint(
        {endpoint: _named_counters(endpoint) for endpoint in endpoints}
    )
    outcome = (
        when(col("text").isNull(), "absent")
        .when(col("counter_value").isNull(), "malformed")
        .otherwise("ok")
    )
    return (
        _item_values(spark, source, endpoints, counters.alias("counters"))
        .select("response_id", "item_no", inline("counters"))
        .withColumn("counter_value", to_counter(coalesce("text", "fallback")))
        .withColumn("outcome", outcome)
        .drop("text", "fallback")
    )


def normalize_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each channel, video and comment publication time as a timestamp without time zone."""
    endpoints = [CHANNEL_PROFILES, VIDEO_DETAILS, COMMENT_THREADS]
    raw = col("item.published_at").alias("published_text")
    raw_timestamps = _item_values(spark, source, endpoints, raw)
    return raw_timestamps.withColumn(
        "published_at", to_clock_time(col("published_text"))
    )


def _item_values(
    spark: SparkSession, source: Source, endpoints: list[Endpoint], value: Column
) -> DataFrame:
    """Select ``value`` per item, deduplicating after parsing to avoid shuffling response bodies."""
    items = read_items(read_table(spark, source, RESPONSES), endpoints).filter(
        "item_no IS NOT NULL"
    )
    return items.select("response_id", "item_no", value).distinct()


def _named_counters(endpoint: Endpoint) -> Column:
    counters = [
        struct(
            lit(field.path.rpartition(".")[2]).alias("counter_name"),
            col(f"item.{field.column}").alias("text"),
            lit(field.default).cast("string").alias("fallback"),
        )
        for field in endpoint.fields
        if field.convert is to_counter
    ]
    return array(*counters)
