"""Run NumPy code over the rows of a partition in slices of bounded size.

Values are never split, so task memory scales with the slice size or the largest value. To maintain
this bound, Arrow batches are capped at the slice size unless the session already sets a limit.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.llm.columns import temp_column_name

SLICE_SIZE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Task = TypeVar("Task", bound=Callable)
Columns = Sequence[pa.Array | np.ndarray]
Compute = Callable[[pa.Array], Columns]
Stream = Callable[[Iterator[pa.Array]], Iterator[Columns]]


def make_portable(task: Task) -> Task:
    """Register this package for pickling by value, so executors can run ``task`` without it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return task


def with_computed(
    rows: DataFrame,
    source: Column,
    compute: Compute,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``source``, one result per row.

    Existing columns with the same names are overwritten. Only ``source`` is sent to Python.
    """
    return with_streamed(rows, source, partial(map, compute), schema, slice_size)


def with_streamed(
    rows: DataFrame,
    source: Column,
    stream: Stream,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Like ``with_computed``, but ``stream`` may buffer slices before yielding each result."""
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in stream(
            values for batch in batches for values in slices(batch, slice_size)
        ):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()
        _release_memory()

    # Wrap the UDF in a generator so Spark does not re-evaluate it for each filter on its result.
    computed = explode(
        array(arrow_udf(make_portable(process_batches), spark_schema)(source))
    )
    result_col = temp_column_name(rows)
    output_columns = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(result_col, computed)
        .withColumns(output_columns)
        .drop(result_col)
    )


def map_slices(
    rows: DataFrame,
    source: Column,
    compute: Compute,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``compute`` to each slice of ``source``, producing any number of rows per slice."""
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in slices(batch.column(0), slice_size):
                yield _to_record_batch(compute(values), arrow_schema)
        _release_memory()

    return rows.select(source.alias("source")).mapInArrow(
        make_portable(process_batches), schema
    )


def slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Split an array of non-null strings or lists every ``slice_size`` bytes or elements, roughly.

    Structs are sized by their first field.
    """
    sized_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(sized_values.type)
        else pc.binary_length
    )
    lengths = length_fn(sized_values).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_SIZE`` bytes unless a limit is already configured.

    The default allows 64 MB per batch, and both the JVM and Python hold off-heap copies. Spark only
    reads the limit when a plan executes, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE)


def _release_memory() -> None:
    """Release unused memory, since each pool in a reused worker would stay at its peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=layout.names).cast(layout)
