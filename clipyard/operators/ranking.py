"""Top-N selection per group.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each
map task emits only its local top rows per group, so no task receives an entire skewed group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, adding a 1-based row number as ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted ascending by ``order``."""
    return top_per_group(df, keys, [desc(name) for name in order], 1).drop("place")
