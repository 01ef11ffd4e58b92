"""Skew-tolerant window operations for arbitrarily large groups.

A window function sorts each group in a single task. These operators first range-partition the table
by group keys and sort order into similarly sized "slices". A small group fits in one slice, while a
skewed group spans many. Windows then run per group and slice, and the small amount of state needed
from other slices is carried across the boundaries.

Rows that tie on ``order`` cannot be split across slices, so the sort key should be unique within a
group. Null keys form a group like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clipyard.operators.lineage import materialize
from clipyard.operators.ranking import top_per_group

_SLICE = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows of their group.

    ``build_columns`` takes the window, ascending by ``order``, and returns the new columns by name.
    """
    padded_df = _with_overlap_rows(
        _assign_slices(df, keys, order), keys, order, lookback
    )
    windowed_df = padded_df.withColumns(
        dict(build_columns(_within_slice_window(keys, order)))
    )
    return windowed_df.filter("_own").drop("_own", _SLICE)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_x`` and ``total_x`` for each column ``x`` in ``sum_cols``.

    ``running_x`` is the cumulative sum including the current row, and ``total_x`` is the group
    total. The summed columns must not contain nulls.
    """
    sliced_df = _assign_slices(df, keys, order)
    subtotals = sliced_df.groupBy(*keys, _SLICE).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    slice_window = _within_slice_window(keys, order)
    cross_slice_window = _cross_slice_window(keys)
    carry_cols, result_cols = {}, {}
    for name in sum_cols:
        carry_cols[f"_earlier_{name}"] = F.sum(name).over(
            cross_slice_window.rowsBetween(*_PRECEDING_FRAME)
        )
        carry_cols[f"_total_{name}"] = F.sum(name).over(
            cross_slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        running_sum = F.sum(name).over(slice_window.rowsBetween(*_CUMULATIVE_FRAME))
        subtotal = F.sum(name).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
        result_cols[f"running_{name}"] = running_sum + zeroifnull(f"_earlier_{name}")
        result_cols[f"total_{name}"] = coalesce(f"_total_{name}", subtotal)
    joined_df = _with_carry(sliced_df, subtotals, keys, carry_cols)
    return joined_df.withColumns(result_cols).drop(_SLICE, *carry_cols)


def running_minimum(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its group's minimum through the current row, ignoring nulls."""
    sliced_df = _assign_slices(df, keys, order)
    slice_minima = sliced_df.groupBy(*keys, _SLICE).agg(
        F.min(value_col).alias(value_col)
    )
    preceding_min = F.min(value_col).over(
        _cross_slice_window(keys).rowsBetween(*_PRECEDING_FRAME)
    )
    running_min = F.min(value_col).over(
        _within_slice_window(keys, order).rowsBetween(*_CUMULATIVE_FRAME)
    )
    joined_df = _with_carry(sliced_df, slice_minima, keys, {"_earlier": preceding_min})
    return joined_df.withColumn(value_col, least(running_min, "_earlier")).drop(
        _SLICE, "_earlier"
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_col`` to its first row.

    Adds ``run_no`` (1-based within the group), ``run_length`` and ``next_run_at``, which is the
    first ``order`` column at the start of the next run, or null for the group's last run.
    """
    slice_window = _within_slice_window(keys, order)

    def mark_run_starts(input_df: DataFrame) -> DataFrame:
        is_run_start = ~struct(value_col).eqNullSafe(
            lag(struct(value_col)).over(slice_window)
        )
        return (
            input_df.withColumn("_starts", is_run_start)
            .filter("_own")
            .withColumn("_rows_ahead", row_number().over(slice_window) - 1)
            .withColumn(
                "_rows", count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
            )
        )

    # Only a slice's last group can continue into the next, so one group per slice is broadcast.
    padded_df = _with_overlap_rows(_assign_slices(df, keys, order), keys, order, 1)
    boundary_groups = padded_df.filter("NOT _own").select(struct(*keys).alias("_group"))
    boundary_df = padded_df.join(
        broadcast(boundary_groups), struct(*keys) == col("_group"), "left_semi"
    )
    summaries, carry_cols = _compute_run_carry(
        mark_run_starts(boundary_df), keys, order[0]
    )

    run_end = coalesce(lead("_rows_ahead").over(slice_window), "_last_run_end", "_rows")
    return _with_carry(
        mark_run_starts(padded_df).filter("_starts"), summaries, keys, carry_cols
    ).select(
        *df.columns,
        (row_number().over(slice_window) + zeroifnull("_earlier_runs")).alias("run_no"),
        (run_end - col("_rows_ahead")).alias("run_length"),
        coalesce(lead(order[0]).over(slice_window), "_later_run_at").alias(
            "next_run_at"
        ),
    )


def _compute_run_carry(
    marked_df: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return per-slice summaries and the carry expressions to evaluate over them.

    The expressions give the number of runs before a slice and where its last run ends: at the
    first run start in a later slice, or at the end of the group. That end is a row offset from
    the slice's own first row.
    """
    cross_slice_window = _cross_slice_window(keys)
    preceding_window = cross_slice_window.rowsBetween(*_PRECEDING_FRAME)
    following_window = (
        Window.partitionBy(*keys).orderBy(desc(_SLICE)).rowsBetween(*_PRECEDING_FRAME)
    )
    run_start = struct(col("_rows_ahead").alias("offset"), col(time_col).alias("at"))
    summaries = (
        marked_df.groupBy(*keys, _SLICE)
        .agg(
            count("*").alias("_size"),
            count_if("_starts").alias("_runs"),
            F.min(when(col("_starts"), run_start)).alias("_first"),
        )
        .withColumn("_origin", zeroifnull(F.sum("_size").over(preceding_window)))
    )
    next_start = F.min(col("_origin") + col("_first.offset")).over(following_window)
    group_end = F.sum("_size").over(cross_slice_window.rowsBetween(*_UNBOUNDED_FRAME))
    return summaries, {
        "_earlier_runs": F.sum("_runs").over(preceding_window),
        "_last_run_end": coalesce(next_start, group_end) - col("_origin"),
        "_later_run_at": F.min("_first.at").over(following_window),
    }


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign slice ids. Range boundaries are sampled, so materialize to keep them stable."""
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned_df.withColumn(_SLICE, spark_partition_id()), "slices"
    )


def _within_slice_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(*order)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over slice summaries, which have at most one row per group and slice."""
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _with_overlap_rows(
    sliced_df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Pad each slice with copies of the ``lookback`` rows before it, with ``_own`` set to false.

    Every range boundary is a sampled row, so no interior slice is empty and the required rows are
    in the tails of the ``lookback`` preceding slices.
    """
    tails = top_per_group(
        sliced_df, [_SLICE], [desc(name) for name in (*keys, *order)], lookback
    )
    target_slice = explode(sequence(col(_SLICE) + 1, col(_SLICE) + lookback))
    overlap_df = (
        tails.drop("place")
        .withColumn(_SLICE, target_slice)
        .withColumn("_own", lit(False))
    )
    return sliced_df.withColumn("_own", lit(True)).unionByName(overlap_df)


def _with_carry(
    sliced_df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    carry_cols: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``carry_cols`` over ``summaries`` and join them to groups that span slices.

    A boundary splits at most one group, so at most two rows per slice are broadcast, regardless of
    data size. The columns are null for groups contained in a single slice.
    """
    join_key = struct(*keys, _SLICE).alias("_part")
    spans_slices = (
        count("*").over(_cross_slice_window(keys).rowsBetween(*_UNBOUNDED_FRAME)) > 1
    )
    carry_df = (
        summaries.withColumns({**carry_cols, "_spans": spans_slices})
        .filter("_spans")
        .select(join_key, *carry_cols)
    )
    return (
        sliced_df.select("*", join_key)
        .join(broadcast(carry_df), "_part", "left")
        .drop("_part")
    )
