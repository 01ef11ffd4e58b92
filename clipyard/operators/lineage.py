"""Control how often Spark evaluates an intermediate result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count_if, inline, struct

from clipyard.storage.paths import scratch_path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    The result survives executor loss, truncates the lineage, and gives the planner its actual size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_counts(
    rows: DataFrame, conditions: Sequence[Column], label: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and count the rows matching each condition in the same pass."""
    observation = Observation()
    counts = {
        f"count_{i}": count_if(condition) for i, condition in enumerate(conditions)
    }
    materialized_df = materialize(
        rows.observe(observation, *[counts[name].alias(name) for name in counts]), label
    )
    return materialized_df, [observation.get[name] for name in counts]


def with_columns_computed_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a projected expression into every filter that references it, but a
    generator acts as an optimization barrier.
    """
    if not columns:
        return rows
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(struct_col)))
