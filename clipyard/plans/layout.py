"""Optimize a harvest's storage layout for loading a small subset of channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, octet_length, zeroifnull

from clipyard.model import CHANNEL_REQUESTS, RESPONSES
from clipyard.operators.joins import union_all
from clipyard.sources.index import KeptIndex, merge_responses
from clipyard.sources.landing import MALFORMED_LINES, ParquetLanding
from clipyard.storage.paths import find_paths, scratch_path
from clipyard.storage.table import MissingTableError
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse


def organize_harvest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Copy a plain Parquet harvest, partitioning it by endpoint and request, and index it.

    In ingestion order, a channel's responses span many files, so even a small load scans many files
    in full. With the copy in ``output``, it reads only the relevant pages. All responses and
    channel requests are copied unchanged, including duplicates and nulls. Later runs ingest only
    new files and resume any interrupted run.

    Returns per-endpoint statistics for the copy: rows (``row_total``), distinct responses
    (``response_total``), body size (``body_bytes``) and indexed request IDs (``indexed_ids``).
    """
    harvest = Warehouse(spark, output or scratch_path(spark, "harvest"))
    folders = {
        spec: f"{source}/{spec.name}.parquet" for spec in (RESPONSES, CHANNEL_REQUESTS)
    }
    if not (source_paths := find_paths(spark, folders[RESPONSES])):
        raise MissingTableError(f"There are no responses at {folders[RESPONSES]}.")
    if set(source_paths) & set(harvest.table(RESPONSES).paths()):
        raise ValueError("The output must be another folder than the source.")
    ParquetLanding(harvest, folders).take_up()

    body_size = zeroifnull(octet_length("body")).alias("size")
    responses = harvest.read(RESPONSES).select("endpoint", "response_id", body_size)
    return (
        union_all([responses, KeptIndex(harvest).ids_asked()])
        .groupBy("endpoint")
        .agg(
            count("size").alias("row_total"),
            countDistinct("response_id").alias("response_total"),
            F.sum("size").alias("body_bytes"),
            countDistinct("request_id").alias("indexed_ids"),
        )
    )


def compact_harvest(spark: SparkSession, store: Source) -> DataFrame:
    """Compact small commits from frequent ingestion and return the paths that can be expired.

    Each ingestion adds a commit, and every load must check all of them. Run this periodically
    between ingestions to limit their number. A large commit is rewritten only once an equal amount
    of new data has arrived, and bodies are not reparsed. Streams reread merged rows as duplicates.

    Expire the paths only after the latest ingestion finishes: an interrupted one needs its commits.
    """
    harvest = open_warehouse(spark, store)
    merge_responses(harvest)
    for spec in (CHANNEL_REQUESTS, MALFORMED_LINES):
        harvest.table(spec).tidy()
    return harvest.superseded_paths([RESPONSES, CHANNEL_REQUESTS, MALFORMED_LINES])
