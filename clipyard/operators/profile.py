"""Column profiling with exact distinct counts, shuffling long strings only if they may repeat.

Short strings are grouped by value and long strings by a 64-bit hash. A hash that occurs once
represents exactly one string. A repeated hash may be a collision, so a second scan compares those
strings in full. It selects them with a fixed-size bitmap filter, because joining on the repeated
hashes would shuffle every string once there are too many hashes to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    countDistinct,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.operators.joins import union_all
from clipyard.operators.lineage import materialize

_SHORT_BYTES = 32
# About a million 64-bit words. False positives rise as the bitmap fills, but counts stay exact.
_FILTER_BITS = 1 << 26


def profile_columns(
    tables: Mapping[str, DataFrame], hash_fn: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Count rows, nulls and distinct non-null values per ``table_name`` and ``column_name``."""
    table_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    value = col("value")
    is_long = octet_length("value") > _SHORT_BYTES
    unpivoted_df = union_all(
        _unpivot_columns(table, df, table_columns) for table, df in tables.items()
    )
    unpivoted_df = unpivoted_df.withColumn(
        "digest", when(is_long, hash_fn(value).cast("bigint"))
    )
    word_index = shiftright(pmod("digest", lit(_FILTER_BITS)), 6)
    bit_mask = expr("shiftleft(1L, int(digest & 63))")

    partial_counts = materialize(
        unpivoted_df.groupBy(
            "column_no", when(~is_long, value).alias("value"), "digest"
        )
        .count()
        .groupBy("column_no", when(col("count") > 1, word_index).alias("word"))
        .agg(
            F.sum("count").alias("row_count"),
            expr(
                "sum(count) FILTER (WHERE value IS NULL AND digest IS NULL) AS null_count"
            ),
            expr("count(value) + count(digest) AS distinct_count"),
            bit_or(bit_mask).alias("bits"),
        ),
        "tallies",
    )
    bitmap = (
        partial_counts.dropna(subset="word")
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    collision_counts = (
        unpivoted_df.withColumn("word", word_index)
        .join(broadcast(bitmap), "word")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
        .groupBy("column_no", "digest")
        .agg((countDistinct("value") - 1).alias("distinct_count"))
    )

    labels = array(*[array(lit(table), lit(column)) for table, column in table_columns])
    column_indices = partial_counts.sparkSession.range(
        len(table_columns), numPartitions=1
    ).toDF("column_no")
    count_cols = ["row_count", "null_count", "distinct_count"]
    label = labels[col("column_no")]
    return (
        union_all([column_indices, partial_counts, collision_counts])
        .groupBy("column_no")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
        .select(
            label[0].alias("table_name"), label[1].alias("column_name"), *count_cols
        )
    )


def _unpivot_columns(
    table: str, df: DataFrame, table_columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot ``df`` to a string ``value`` and the index of its column in ``table_columns``."""
    structs = [
        struct(
            lit(table_columns.index((table, column))).alias("column_no"),
            col(column).cast("string").alias("value"),
        )
        for column in df.columns
    ]
    return df.select(inline(array(*structs)))
