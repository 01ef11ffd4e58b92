"""Test that a task holds roughly one slice of its partition in memory at a time."""

import pytest
from pyspark.sql.functions import expr, lit

from clipyard.llm.tasks import SLICE_SIZE, map_slices, with_computed

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("apply", [with_computed, map_slices])
def test_large_partition_is_split_into_small_arrow_batches(spark, apply):
    def measure_batch_size(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    df = spark.newSession().range(2000, numPartitions=1)
    sizes_df = apply(
        df, expr("rpad(string(id), 10000, 'a')"), measure_batch_size, "bytes bigint"
    )
    count, max_bytes = sizes_df.selectExpr("count(bytes)", "max(bytes)").first()
    assert count == 2000
    assert max_bytes < 2 * SLICE_SIZE


def test_preserves_configured_session_batch_size(spark, settings):
    settings({MAX_BATCH_BYTES_KEY: "5000000"})
    with_computed(
        spark.range(1), lit("a"), lambda texts: [texts], "copy string"
    ).collect()
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "5000000"
