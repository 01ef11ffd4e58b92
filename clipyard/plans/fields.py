"""Profile API response fields to detect schema drift that fixed JSON paths in loads would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, inline

from clipyard.functions.json_text import count_fields
from clipyard.model import RESPONSES
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.operators.ranking import last_per_group
from clipyard.sources.responses import succeeded
from clipyard.storage.warehouse import Source, read_table

_FIELD_STATS_SCHEMA = (
    "array<struct<path: string, json_type: string, occurrences: bigint>>"
)


def discover_response_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return every JSON path and type per endpoint, with its frequency and first/last seen times.

    Each successful response whose body is a single JSON object counts once, even if superseded.
    Paths have the form ``$.items[].id``. ``occurrences`` counts values, ``responses`` counts bodies
    with at least one such value, and ``response_share`` is their fraction of the endpoint's bodies.
    """
    successful = read_table(spark, source, RESPONSES).filter(succeeded())
    deduplicated = last_per_group(successful, RESPONSES.key, ["fetched_at"])
    # Many bodies have the same shape, so aggregate by shape before exploding into fields.
    shape_counts = (
        with_columns_computed_once(deduplicated, {"shape": count_fields(col("body"))})
        .groupBy("endpoint", "shape")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "min(fetched_at) AS first",
                    "max(fetched_at) AS last",
                ],
            )
        )
    )
    field_stats = materialize(
        shape_counts.select("*", inline(from_json("shape", _FIELD_STATS_SCHEMA)))
        .groupBy("endpoint", "path", "json_type")
        .agg(
            F.sum(col("n") * col("occurrences")).alias("occurrences"),
            F.sum("n").alias("responses"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        ),
        "fields",
    )
    body_counts = field_stats.filter("path = '$'").selectExpr(
        "endpoint", "responses AS bodies"
    )
    return skew_join(field_stats, body_counts, "endpoint").selectExpr(
        "endpoint",
        "path",
        "json_type",
        "occurrences",
        "responses",
        "responses / bodies AS response_share",
        "first_seen_at",
        "last_seen_at",
    )
