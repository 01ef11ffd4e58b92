"""Filter and deduplicate raw API responses.

A *request* is identified by its endpoint, requested ID and page token. It may have been fetched
many times, and each *response* may have been delivered more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from clipyard.operators.joins import semi_join
from clipyard.operators.ranking import top_per_group
from clipyard.sources.endpoints import Endpoint

REQUEST = ("endpoint", "request_id", "page_token")


def succeeded() -> Column:
    """Check for HTTP status 200, treating a null status (no response) as false."""
    return col("status").eqNullSafe(200)


def is_from_endpoint(*endpoints: Endpoint) -> Column:
    return col("endpoint").isin([endpoint.name for endpoint in endpoints])


def filter_by_request_ids(df: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Keep responses or records whose ``request_id`` is in the single-column ``request_ids``."""
    return semi_join(df, request_ids.toDF("request_id"), "request_id")


def current_responses(
    responses: DataFrame, request_key: Sequence[str] = REQUEST
) -> DataFrame:
    """Return each request's latest successful response, or its latest failure if none succeeded."""
    order_by = [succeeded().desc(), desc("fetched_at"), desc("response_id")]
    return top_per_group(responses, request_key, order_by, 1).drop("place")
