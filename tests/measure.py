"""Measure bytes read, written and shuffled in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes read by Hadoop file systems while ``action`` runs."""

    def get_total_bytes() -> int:
        file_system_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        return sum(
            stats.getBytesRead() for stats in file_system_class.getAllStatistics()
        )

    # Disable vectored reads because they bypass the file system counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        before = get_total_bytes()
        action()
        return get_total_bytes() - before
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def bytes_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes written by Hadoop file systems while ``action`` runs."""

    def get_total_bytes() -> int:
        file_system_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        return sum(
            stats.getBytesWritten() for stats in file_system_class.getAllStatistics()
        )

    before = get_total_bytes()
    action()
    return get_total_bytes() - before


def bytes_shuffled(collected_df: DataFrame) -> int:
    """Return the total shuffle data size in bytes for an already collected DataFrame."""
    stages = (
        collected_df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .valuesIterator()
    )
    total = 0
    while stages.hasNext():
        if (stage := stages.next()).nodeName() == "ShuffleQueryStage":
            total += stage.plan().metrics().apply("dataSize").value()
    return total
