"""Join helpers that let adaptive query execution (AQE) split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

_MAX_PARTITIONS = 2**31 - 1

Keys = str | Sequence[str]


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``left``.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same key just
    before or after the join silently disables that optimization, so this join shares its
    partitioning with neither. Spark still broadcasts a side that is small enough at runtime.
    """
    return _with_unknown_partitioning(
        _with_unknown_partitioning(left).join(
            _with_unknown_partitioning(right), _key_names(on), how
        )
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, so that neither side is broadcast.

    Spark estimates sizes from compressed files and ignores the rows added by an explode, so it may
    broadcast data far too large for one process. In a loop, this happens on every iteration.
    """
    return skew_join(left, right.hint("merge"), on, how)


def semi_join(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key exists in ``others``. Either side may be skewed."""
    return skew_join(rows, _distinct_keys(others, on), on, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key is null or not in ``others``. Either side may be skewed."""
    return skew_join(rows, _distinct_keys(others, on), on, "left_anti")


def flag_present(rows: DataFrame, others: DataFrame, on: Keys, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's join key exists in ``others``.

    Only ``others`` may be skewed. In exchange, the join can reuse its inputs' partitioning.
    """
    flagged_keys = _distinct_keys(others, on).withColumn(flag, lit(True))
    return rows.join(flagged_keys, _key_names(on), "left").withColumn(
        flag, col(flag).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _with_unknown_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the partitioning of ``rows`` from the planner without merging or moving partitions."""
    return rows.coalesce(_MAX_PARTITIONS)


def _distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    return rows.select(*_key_names(on)).distinct()


def _key_names(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
