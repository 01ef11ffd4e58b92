"""Spark session tuning. These settings affect performance only, not results."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # AQE measures skew in bytes and underestimates hot keys because they compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A load generates more classes than the default codegen cache holds, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "clipyard") -> SparkSession.Builder:
    """Return a builder with ``SETTINGS``; the caller or cluster sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
