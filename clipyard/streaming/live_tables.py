"""Upsert responses into the five tables; parent and child records may arrive in any order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from clipyard.model import CHANNELS, PLAYLISTS, QUARANTINE, RESPONSES, TableSpec
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import skew_join
from clipyard.operators.ranking import last_per_group
from clipyard.plans.views import channel_videos, stored_comment_counts
from clipyard.sources.endpoints import ENDPOINTS
from clipyard.sources.harvest import ITEM_LIMITS, without_later_comment_pages
from clipyard.sources.records import (
    FETCH_ORDER,
    FETCH_ORDER_TYPES,
    read_records,
    rejected_records,
)
from clipyard.sources.responses import is_from_endpoint
from clipyard.storage.warehouse import Source, Warehouse
from clipyard.streaming.runner import StreamSource, IncrementalTable, stream_output


class LiveWarehouse(Warehouse):
    """The tables maintained by ``stream_ingest``, usable as the source for any report.

    Rows are stored with their fetch order and deduplicated to the latest version per key, so a
    late-arriving response never overwrites a newer one.
    """

    # Without a suffix, a plain Warehouse would open these directories and read superseded rows too.
    folder_suffix = "_versions"
    has_plain_tables = False

    def running(self, spec: TableSpec) -> IncrementalTable:
        if spec == QUARANTINE:
            return IncrementalTable(self.table(spec), lambda df: df.distinct())
        versioned_spec = replace(spec, types={**spec.types, **FETCH_ORDER_TYPES})
        return IncrementalTable(
            self.table(versioned_spec),
            lambda df: last_per_group(
                df.select(*versioned_spec.columns), spec.key, FETCH_ORDER
            ),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.running(spec).read().select(*spec.columns)

    def absorb(self, responses: DataFrame, batch_id: int) -> None:
        """Upsert the valid records of a batch into the tables and quarantine the rest."""
        parallelism = self.spark.sparkContext.defaultParallelism
        if responses.rdd.getNumPartitions() < parallelism / 2:
            # A batch with few files would leave most of the cluster idle during parsing.
            responses = responses.repartition(parallelism)
        records = read_records(
            without_later_comment_pages(responses), ENDPOINTS, ITEM_LIMITS
        )
        updates = {
            endpoint.table: records.filter(is_from_endpoint(endpoint) & col("valid"))
            for endpoint in ENDPOINTS
        }
        profiles = updates[CHANNELS]
        updates[PLAYLISTS] = profiles.withColumn(
            "playlist_id", col("uploads_playlist_id")
        )
        updates[QUARANTINE] = rejected_records(records)
        records.persist()
        try:
            records.count()
            run_concurrently(
                self.spark,
                lambda spec: self.running(spec).add(updates[spec], batch_id),
                updates,
            )
        finally:
            records.unpersist()


def stream_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream all responses into five tables; return the listed videos with their comment counts."""
    warehouse = LiveWarehouse(spark, stream_output(spark, output).location)
    stream = StreamSource(spark, source, [RESPONSES], files_per_batch, interval)
    stream.run(lambda responses: responses, warehouse.absorb, warehouse)
    videos = channel_videos(spark, warehouse)
    return skew_join(
        videos, stored_comment_counts(warehouse), "video_id", "left"
    ).select(
        "channel_id",
        "channel_name",
        "playlist_id",
        "video_id",
        "video_name",
        "view_count",
        zeroifnull("stored_comments").alias("stored_comments"),
    )
