"""Harvest monitoring: requested channels, failed fetches and pending requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    countDistinct,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    when,
)

from clipyard.functions.text import CHANNEL_ID_PATTERN, is_non_empty
from clipyard.model import CHANNEL_REQUESTS, CHANNELS, RESPONSES
from clipyard.operators.joins import flag_present, semi_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.operators.ordered import collapse_runs
from clipyard.sources.endpoints import (
    CHANNEL_PROFILES,
    COMMENT_THREADS,
    ENDPOINTS,
    PLAYLIST_PAGES,
    VIDEO_DETAILS,
    Endpoint,
)
from clipyard.sources.harvest import ITEM_LIMITS, Harvest
from clipyard.sources.responses import REQUEST, is_from_endpoint, succeeded
from clipyard.storage.table import publish
from clipyard.storage.warehouse import Source, read_table


def select_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize tickets per requested ID and flag whether it is stored, fetched and loadable."""
    responses = read_table(spark, source, RESPONSES)
    profiles = Harvest(responses).records(CHANNEL_PROFILES)
    requested = (
        _read_channel_requests(spark, source)
        .groupBy("channel_id")
        .agg(
            countDistinct("ticket_id").alias("tickets"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    ids_by_flag = {
        "is_stored": read_table(spark, source, CHANNELS).select("channel_id"),
        "is_fetched": responses.filter(is_from_endpoint(CHANNEL_PROFILES)).select(
            "request_id"
        ),
        "is_loadable": profiles.filter("valid").select("channel_id"),
    }
    for flag, ids in ids_by_flag.items():
        requested = flag_present(requested, ids.toDF("channel_id"), "channel_id", flag)
    return requested


def suggest_channel_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest likely channel IDs for each user input that does not match a known channel.

    Loads match IDs exactly, so extra whitespace, a URL, a list of IDs or the wrong case loads
    nothing. A channel is known if it is stored or has a valid profile in the harvest.
    """
    fetched = Harvest.open(spark, source).records(CHANNEL_PROFILES).filter("valid")
    stored = read_table(spark, source, CHANNELS)
    known_ids = materialize(
        union_all([fetched, stored]).select("channel_id").distinct(), "known-ids"
    )
    requested = (
        _read_channel_requests(spark, source)
        .groupBy("channel_id")
        .agg(countDistinct("ticket_id"))
    )
    extracted_ids = array_distinct(
        regexp_extract_all(lower("typed_text"), lit(CHANNEL_ID_PATTERN), 0)
    )
    candidates = (
        requested.join(known_ids, "channel_id", "left_anti")
        .toDF("typed_text", "tickets")
        .withColumn("folded", explode(extracted_ids))
    )
    matches = candidates.join(
        known_ids.withColumn("folded", lower("channel_id")), "folded"
    )
    return matches.select("typed_text", "channel_id", "tickets")


def refetch_worklist(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the API requests for requested channels that still have no parseable response.

    ``reason`` is ``never_fetched``, ``http_error`` or ``bad_json``; ``attempts`` counts the
    responses so far, so the fetcher can stop retrying requests that keep failing.
    """
    responses = read_table(spark, source, RESPONSES)
    # Skip the items of video details and comments; only their parse status is needed.
    harvest = Harvest(
        responses, ENDPOINTS, {**ITEM_LIMITS, VIDEO_DETAILS: 0, COMMENT_THREADS: 0}
    )
    required = _get_required_requests(
        harvest, _read_channel_requests(spark, source)
    ).withColumn("needed", lit(True))
    fetched = responses.select(*REQUEST, "response_id")
    failed = harvest.parsed.filter("failure IS NOT NULL")

    # Match all three inputs in one aggregation, which unlike a join treats null tokens as equal.
    attempts = countDistinct("response_id")
    reason = (
        when(attempts == 0, "never_fetched")
        .when(bool_or(col("failure") == "http_error"), "http_error")
        .when(bool_or(col("failure") == "bad_json"), "bad_json")
    )
    worklist = (
        union_all([required, fetched, failed.select(*REQUEST, "failure")])
        .groupBy(*REQUEST)
        .agg(
            when(bool_or("needed"), reason).alias("reason"), attempts.alias("attempts")
        )
        .dropna(subset="reason")
    )
    return publish(worklist, output, "worklist")


def fetch_failure_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run of consecutive fetch failures per request, with its recovery time."""
    fetches = (
        read_table(spark, source, RESPONSES)
        .select(*REQUEST, "fetched_at", "response_id", (~succeeded()).alias("failed"))
        .distinct()
    )
    runs = collapse_runs(fetches, REQUEST, ["fetched_at", "response_id"], "failed")
    return runs.filter("failed").select(
        col("response_id").alias("first_response_id"),
        *REQUEST,
        col("fetched_at").alias("started_at"),
        col("run_length").alias("failures"),
        col("next_run_at").alias("recovered_at"),
    )


def api_call_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count API calls per endpoint and day, and how many returned no new data.

    Calls are subject to a daily quota. A call is wasted if it ``failed`` or was ``unchanged``,
    meaning an earlier call for the same request returned the same body.
    """
    fingerprint = struct(succeeded().alias("ok"), sha2("body", 256)).alias("answer")
    calls = (
        read_table(spark, source, RESPONSES)
        .groupBy(
            *REQUEST, fingerprint, col("fetched_at").cast("date").alias("fetch_day")
        )
        .agg(countDistinct("response_id").alias("calls"))
    )
    # Each window partition has at most one row per day.
    first_day = F.min("fetch_day").over(Window.partitionBy(*REQUEST, "answer"))
    return (
        calls.withColumn("new", (col("fetch_day") == first_day).cast("int"))
        .groupBy("endpoint", "fetch_day")
        .agg(
            F.sum("calls").alias("calls"),
            expr("sum(IF(answer.ok, 0, calls))").alias("failed"),
            expr("sum(IF(answer.ok, calls - new, 0))").alias("unchanged"),
        )
        .withColumn("wasted_share", expr("(failed + unchanged) / calls"))
    )


def _read_channel_requests(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, CHANNEL_REQUESTS).filter(
        is_non_empty(col("channel_id"))
    )


def _get_required_requests(harvest: Harvest, channel_requests: DataFrame) -> DataFrame:
    """Derive the channels' required API requests from the harvest so far; may return duplicates."""
    channels = semi_join(harvest.channels(), channel_requests, "channel_id")
    pages = harvest.records(PLAYLIST_PAGES, channels.select("uploads_playlist_id"))
    next_page = _request_struct(PLAYLIST_PAGES, "request_id", "next_token")
    follow_up_requests = array(
        when(col("next_token").isNotNull(), next_page),
        when(col("valid"), _request_struct(VIDEO_DETAILS, "video_id")),
        when(col("valid"), _request_struct(COMMENT_THREADS, "video_id")),
    )
    return (
        channel_requests.select(
            _request_struct(CHANNEL_PROFILES, "channel_id").alias("request")
        )
        .union(channels.select(_request_struct(PLAYLIST_PAGES, "uploads_playlist_id")))
        .union(pages.select(explode(follow_up_requests)).dropna())
        .select("request.*")
    )


def _request_struct(
    endpoint: Endpoint, id_column: str, token_column: str | None = None
) -> Column:
    token = col(token_column) if token_column else lit(None).cast("string")
    fields = lit(endpoint.name), col(id_column), token
    return struct(*[field.alias(name) for name, field in zip(REQUEST, fields)])
