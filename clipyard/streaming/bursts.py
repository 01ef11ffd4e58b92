"""Sessionize each video's comments into bursts, even if they arrive years out of order.

Comments are bucketed into time slots as long as the session gap, so all comments in a slot belong
to the same session and only their count and min/max timestamps need to be stored. A video therefore
has at most one row per slot regardless of comment volume, and sessions are built by merging nearby
slots. A burst is a session with at least ``min_comments`` comments.

Each batch extends the stored bursts. A session too small to be stored spans only a few slots, so
the batch reads just the slots and bursts near its own timestamps. Both tables are sorted by time,
which lets the scan skip all other Parquet pages.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, desc, floor, lit, log2

from clipyard.functions.clock import minute_number, minutes
from clipyard.model import COMMENTS, TableSpec
from clipyard.operators.joins import semi_join, union_all
from clipyard.storage.warehouse import Source, open_warehouse
from clipyard.streaming.runner import StreamSource, IncrementalTable, stream_output

_PERIOD_TYPES = {
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "comment_total": "bigint",
}
# Integer copies of the period bounds: Spark can skip Parquet pages on these, not on timestamp_ntz.
_MINUTE_TYPES = {"first_minute": "bigint", "last_minute": "bigint"}

SLOTS = TableSpec(
    "comment_slots",
    key=("video_id", "slot"),
    types={"video_id": "string", "slot": "bigint", **_PERIOD_TYPES, **_MINUTE_TYPES},
)
BURSTS = TableSpec(
    "comment_bursts",
    key=("video_id", "started_at"),
    types={"video_id": "string", **_PERIOD_TYPES, **_MINUTE_TYPES},
)


def stream_comment_bursts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    gap_minutes: int = 30,
    min_comments: int = 3,
) -> DataFrame:
    """Track each video's comment bursts, using a session gap of ``gap_minutes``."""
    warehouse = stream_output(spark, output)
    slots = IncrementalTable(warehouse.table(SLOTS), _merge_slots)
    bursts = IncrementalTable(warehouse.table(BURSTS), _merge_bursts)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots.add(batch_df, batch_id)
        new_slots = slots.added(batch_id)
        time_filter = _time_range_filter(new_slots, gap_minutes * max(1, min_comments))
        old_slots, old_bursts = (
            semi_join(
                table.parts_before(batch_id).filter(time_filter), new_slots, "video_id"
            )
            for table in (slots, bursts)
        )
        old_periods = _drop_nested_periods(
            union_all([_merge_periods(old_slots, "slot"), old_bursts])
        )
        updated_bursts = _find_updated_bursts(old_periods, new_slots, gap_minutes)
        bursts.add(
            updated_bursts.filter(col("comment_total") >= min_comments), batch_id
        )

    def assign_slots(comments: DataFrame) -> DataFrame:
        slot = floor(minute_number(col("published_at")) / gap_minutes)
        return (
            comments.select("video_id", "comment_id", "published_at")
            .dropna()
            .dropDuplicates()
            .select("video_id", slot, "published_at", "published_at", lit(1))
            .toDF(*SLOTS.key, *_PERIOD_TYPES)
        )

    StreamSource(spark, source, [COMMENTS], files_per_batch, interval).run(
        assign_slots, process_batch, warehouse
    )
    return read_comment_bursts(spark, warehouse)


def read_comment_bursts(spark: SparkSession, output: Source) -> DataFrame:
    """Read the current result of ``stream_comment_bursts``, which may still be running."""
    bursts = IncrementalTable(
        open_warehouse(spark, output).table(BURSTS), _merge_bursts
    )
    return bursts.read().drop(*_MINUTE_TYPES)


def _time_range_filter(slots: DataFrame, margin: int) -> Column:
    """Build a predicate matching every period within ``margin`` minutes of any of ``slots``.

    The slots are summarized as a few dozen time ranges, narrowest around the newest slot, so the
    predicate may also match some false positives.
    """
    age = slots.agg(F.max("slot")).scalar() - col("slot")
    age_buckets = slots.withColumn("era", floor(2 * log2(1 + age))).groupBy("era")
    first, last = map(col, _MINUTE_TYPES)
    ranges = age_buckets.agg(F.min(first) - margin, F.max(last) + margin).collect()
    return reduce(
        or_,
        [(last >= start) & (first <= end) for _, start, end in ranges],
        last.isNull(),
    )


def _merge_slots(parts: DataFrame) -> DataFrame:
    return _sort_by_time(_merge_periods(parts, "slot"))


def _merge_bursts(parts: DataFrame) -> DataFrame:
    """Drop stale bursts. Bursts only grow or merge, so a stale one is nested in its replacement."""
    return _sort_by_time(_drop_nested_periods(parts))


def _sort_by_time(periods: DataFrame) -> DataFrame:
    bounds = [minute_number(col(column)) for column in ("started_at", "ended_at")]
    return periods.withColumns(dict(zip(_MINUTE_TYPES, bounds))).sortWithinPartitions(
        "first_minute"
    )


def _merge_periods(
    periods: DataFrame, group_column: str, *extra_aggs: Column
) -> DataFrame:
    return periods.groupBy("video_id", group_column).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("comment_total").alias("comment_total"),
        *extra_aggs,
    )


def _drop_nested_periods(periods: DataFrame) -> DataFrame:
    """Drop periods contained in another period. Assumes periods are either disjoint or nested."""
    return (
        _with_max_previous_end(periods)
        .filter("reach IS NULL OR reach < ended_at")
        .drop("reach")
    )


def _find_updated_bursts(
    old_periods: DataFrame, new_slots: DataFrame, gap_minutes: int
) -> DataFrame:
    """Sessionize old periods and new slots, and return the sessions that contain a new slot."""
    periods = _with_max_previous_end(
        union_all([old_periods, new_slots.withColumn("is_new", lit(True))])
    )
    exceeds_gap = col("started_at") > col("reach") + minutes(gap_minutes)
    session_id = count_if(exceeds_gap).over(
        Window.partitionBy("video_id").orderBy("started_at")
    )
    is_updated = bool_or("is_new").alias("has_grown")
    sessions = _merge_periods(
        periods.withColumn("chain", session_id), "chain", is_updated
    )
    return sessions.filter("has_grown").select("video_id", *_PERIOD_TYPES)


def _with_max_previous_end(periods: DataFrame) -> DataFrame:
    """Add ``reach``, the maximum end time of the video's preceding periods.

    Periods are ordered by start time, with ties broken by descending comment count.
    """
    window = Window.partitionBy("video_id").orderBy("started_at", desc("comment_total"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return periods.withColumn("reach", F.max("ended_at").over(preceding_window))
