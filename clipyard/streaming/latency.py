"""Match users' channel requests to their responses and measure the latency.

A stream-stream join would need a watermark to emit unmatched requests, and would pair every request
for a popular channel with each of its responses. Instead, both streams are unioned into one
timeline, where each request is matched to the channel's next response (a forward as-of join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from clipyard.functions.clock import minute_number, minutes, seconds_between
from clipyard.model import CHANNEL_REQUESTS, RESPONSES, TableSpec
from clipyard.operators.joins import semi_join, union_all
from clipyard.operators.ordered import running_minimum
from clipyard.sources.endpoints import CHANNEL_PROFILES
from clipyard.sources.responses import is_from_endpoint, succeeded
from clipyard.storage.warehouse import Source, open_warehouse
from clipyard.streaming.runner import StreamSource, IncrementalTable, stream_output

# An event is a request if it has a ticket_id, and a response otherwise.
TIMELINE = TableSpec(
    "timeline",
    key=("ticket_id", "channel_id", "at"),
    types={"ticket_id": "bigint", "channel_id": "string", "at": "timestamp_ntz"},
)
TRACKED_REQUESTS = TableSpec(
    "orders",
    key=("ticket_id",),
    types={**CHANNEL_REQUESTS.types, "answered_at": "timestamp_ntz"},
)


def stream_request_latency(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    within_minutes: int = 10,
) -> DataFrame:
    """Track every request, with its response time and latency if answered ``within_minutes``."""
    warehouse = stream_output(spark, output)
    timeline = IncrementalTable(
        warehouse.table(TIMELINE), lambda events: events.distinct()
    )
    requests = IncrementalTable(warehouse.table(TRACKED_REQUESTS), _merge_requests)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timeline.add(batch_df, batch_id)
        candidates = _find_nearby_events(
            timeline.added(batch_id), timeline.parts(), within_minutes
        )
        requests.add(_match_requests_to_responses(candidates, within_minutes), batch_id)

    stream = StreamSource(
        spark, source, [CHANNEL_REQUESTS, RESPONSES], files_per_batch, interval
    )
    stream.run(_build_events, process_batch, warehouse)
    return read_request_latency(spark, warehouse)


def read_request_latency(spark: SparkSession, output: Source) -> DataFrame:
    """Read the current result of ``stream_request_latency``, which may still be running."""
    requests = IncrementalTable(
        open_warehouse(spark, output).table(TRACKED_REQUESTS), _merge_requests
    )
    latency = seconds_between(col("requested_at"), col("answered_at"))
    return requests.read().withColumn("latency_s", latency.cast("double"))


def _build_events(orders: DataFrame, responses: DataFrame) -> DataFrame:
    response_events = responses.filter(
        is_from_endpoint(CHANNEL_PROFILES) & succeeded()
    ).select(col("request_id").alias("channel_id"), col("fetched_at").alias("at"))
    return union_all([orders.toDF(*TIMELINE.columns), response_events])


def _find_nearby_events(
    new_events: DataFrame, timeline: DataFrame, within_minutes: int
) -> DataFrame:
    """Return ``new_events`` and a superset of the same-channel events close enough to match."""
    # Literal bounds let the scan skip files outside the time range.
    bounds = new_events.select(
        F.min("at").cast("string"), F.max("at").cast("string")
    ).first()
    min_time, max_time = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    tolerance = minutes(within_minutes)
    bucket = floor(minute_number(col("at")) / within_minutes)
    events_in_range = timeline.filter(
        col("at").between(min_time - tolerance, max_time + tolerance)
    )
    affected_buckets = new_events.withColumn(
        "cell", explode(sequence(bucket - 1, bucket + 1))
    )
    candidates = semi_join(
        events_in_range.withColumn("cell", bucket),
        affected_buckets,
        ["channel_id", "cell"],
    )
    return new_events.unionByName(candidates.drop("cell")).distinct()


def _match_requests_to_responses(events: DataFrame, within_minutes: int) -> DataFrame:
    """Find each request's next response by scanning its channel's events in reverse time order."""
    event_time = col("at")
    is_request = col("ticket_id").isNotNull()
    sort_order = [event_time.desc(), asc_nulls_first("ticket_id")]
    with_response_time = events.withColumn("response_at", when(~is_request, event_time))
    response_at = col("response_at")
    answered_at = when(response_at <= event_time + minutes(within_minutes), response_at)
    matched = running_minimum(
        with_response_time, ["channel_id"], sort_order, "response_at"
    )
    return (
        matched.filter(is_request)
        .select(*TIMELINE.columns, answered_at)
        .toDF(*TRACKED_REQUESTS.columns)
    )


def _merge_requests(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*CHANNEL_REQUESTS.columns).agg(
        F.min("answered_at").alias("answered_at")
    )
