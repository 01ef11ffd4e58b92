"""Scalable order statistics (medians and quantiles) for arbitrarily large groups.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. These
operators pre-aggregate to value counts and derive ranks from distributed running totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize
from clipyard.operators.ordered import running_totals

# Beyond this magnitude, a double cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``copies``) of each distinct non-null value per group."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_counts`` with ``running_copies`` (by ascending value) and ``total_copies``."""
    return running_totals(
        value_counts(df, keys, value_col), keys, [value_col], ["copies"]
    )


def median_of_ranked(value_col: str) -> Column:
    """Aggregate ``ranked_values`` to the median: the middle value or mean of the middle two."""
    midpoint = col("total_copies") / 2
    is_middle = midpoint.between(
        col("running_copies") - col("copies"), col("running_copies")
    )
    return avg(when(is_middle, col(value_col).cast("double")))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute the ``count`` and approximate quantiles per group and integer column (``metric``).

    Rows with null ``keys`` are dropped. Each estimate is an actual value from its group, with a
    relative rank error of at most ``1 / accuracy``.
    """
    group_cols = [*keys, "metric"]
    indices = range(len(quantiles))

    def unpivot_metrics(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot(list(keys), list(columns), "metric", "value").dropna()

    # Spark's quantile sketches store doubles, so values that would lose precision are ranked
    # exactly instead. File statistics let that second scan skip data with no such values.
    value, count = col("value"), col("count")
    safe_value = when(~_exceeds_double_precision(value), value)
    summaries = (
        unpivot_metrics(df)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("count"),
            percentile_approx(value, list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            F.min(safe_value).alias("lowest"),
            F.max(safe_value).alias("highest"),
        )
    )
    estimates = [
        least(greatest(get("estimates", i), "lowest"), "highest") for i in indices
    ]
    has_large_value = reduce(
        or_, [_exceeds_double_precision(col(column)) for column in columns]
    )
    large_values = unpivot_metrics(df.filter(has_large_value)).filter(
        _exceeds_double_precision(value)
    )
    if not large_values.isEmpty():
        summaries = materialize(summaries, "summaries")
        rank_offset = when(value > 0, count - col("total_copies")).otherwise(0)
        last_rank = col("running_copies") + rank_offset
        rank_bounds = last_rank - col("copies") + 1, last_rank
        target_ranks = [greatest(ceil(count * q), lit(1)) for q in quantiles.values()]
        exact = array(
            *[F.max(when(rank.between(*rank_bounds), value)) for rank in target_ranks]
        )
        ranked_df = skew_join(
            ranked_values(large_values, group_cols, "value"), summaries, group_cols
        )
        summaries = summaries.join(
            ranked_df.groupBy(*group_cols).agg(exact.alias("exact")), group_cols, "left"
        )
        estimates = [coalesce(get("exact", i), estimates[i]) for i in indices]
    return summaries.select(*group_cols, count, *estimates).toDF(
        *group_cols, "count", *quantiles
    )


def _exceeds_double_precision(value: Column) -> Column:
    return ~value.between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT)
