"""End-to-end scheduled job that incrementally loads the five tables from the landing directory.

The warehouse also retains every landed response and channel request. Requests stay active, so a
channel whose pages arrive over several runs is loaded as soon as they are complete. Each run
reprocesses only the channels that its batch could affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from clipyard.model import CHANNEL_REQUESTS, RESPONSES, STORED_TABLES, TableSpec
from clipyard.operators.joins import anti_join, semi_join, skew_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.plans.ingest import ingest
from clipyard.sources.endpoints import CHANNEL_PROFILES, COMMENT_THREADS, PLAYLIST_PAGES
from clipyard.sources.index import KeptIndex, hash_of
from clipyard.sources.landing import Landing, delivery_tag, last_delivery
from clipyard.sources.responses import is_from_endpoint
from clipyard.storage.buckets import HASH
from clipyard.storage.paths import scratch_path
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

LOAD_LOG = TableSpec(
    "load_log",
    key=("table_name", "row_key", "run_no"),
    types={"table_name": "string", "row_key": "string", "run_no": "int"},
)
# Channels and videos whose rows have also arrived under another id. Otherwise unrelated responses
# can change how these conflicts resolve, so every run re-evaluates them.
CONFLICTING_IDS = TableSpec("contested_ids", key=(HASH,), types={HASH: "bigint"})


def scheduled_load(
    spark: SparkSession, landing: str, store: Source | None = None
) -> DataFrame:
    """Ingest newly landed files and load the missing rows for all channels requested so far.

    ``landing`` contains JSON Lines files under ``api_responses`` and ``channel_requests``. The
    tables in ``store`` end up as if all responses and requests so far had been loaded into them.
    Corrupt lines go to ``damaged_lines``, invalid records to ``quarantine``, and inserted keys to
    ``load_log``.

    Runs are numbered from 1, including runs with no new data. An interrupted run is resumed by the
    next call under its original number. Returns the keys inserted by all runs so far, each with its
    ``run_no``, plus its row count (``copies``) and any ``view_count`` read back from the table.
    """
    warehouse = open_warehouse(spark, store or scratch_path(spark, "warehouse"))
    for spec in STORED_TABLES:
        warehouse.table(spec).create_if_absent()
    landing_dirs = {
        spec: f"{landing}/{spec.name}" for spec in (RESPONSES, CHANNEL_REQUESTS)
    }
    landing_zone = Landing(warehouse, landing_dirs)
    load_log = warehouse.table(LOAD_LOG)
    for run_no in landing_zone.deliveries(last_delivery(load_log), at_least_one=True):
        pending = landing_zone.delivered(CHANNEL_REQUESTS, run_no)
        if not landing_zone.delivered(RESPONSES, run_no).isEmpty():
            pending = pending.unionByName(
                _find_affected_channel_requests(warehouse, run_no, pending)
            )
        pending = materialize(pending.select("channel_id").distinct(), "due")
        if not pending.isEmpty():
            ingest(warehouse, warehouse, pending, tag=delivery_tag(run_no))
        load_log.tidy()
        load_log.append(_inserted_keys(warehouse, run_no), delivery_tag(run_no))
    return union_all(
        _read_back_logged_rows(warehouse, spec, load_log.read())
        for spec in STORED_TABLES
    )


def _find_affected_channel_requests(
    warehouse: Warehouse, run_no: int, pending: DataFrame
) -> DataFrame:
    """Find channel requests not in ``pending`` for which this run's responses may add rows."""
    index = KeptIndex(warehouse)
    new_entries = index.entries_of(
        warehouse.table(RESPONSES).tagged_paths(delivery_tag(run_no))[-1]
    )
    conflicts = warehouse.table(CONFLICTING_IDS)
    conflicts.tidy()
    conflicts.append(_find_new_conflicting_ids(index, new_entries))
    requests = warehouse.read(CHANNEL_REQUESTS).dropna(subset="channel_id")
    requests = anti_join(requests, pending, "channel_id")
    if requests.isEmpty():
        return requests
    keys = (
        new_entries.dropna(subset="piece")
        .select(hash_of("request_id"))
        .union(conflicts.read())
    )
    for parent_endpoint in (PLAYLIST_PAGES, CHANNEL_PROFILES):
        parent_keys = index.entries(keys, [parent_endpoint]).select(
            hash_of("request_id")
        )
        keys = materialize(keys.union(parent_keys).distinct(), "keys")
    return semi_join(requests.select("*", hash_of("channel_id")), keys, HASH).drop(HASH)


def _find_new_conflicting_ids(index: KeptIndex, new_entries: DataFrame) -> DataFrame:
    """Return id hashes of items received under another id and of videos that share a comment."""
    comments = new_entries.filter(
        is_from_endpoint(COMMENT_THREADS) & col("piece").isNull()
    )
    matches = index.entries(comments, [COMMENT_THREADS])
    video_hash = hash_of("request_id")
    flags = matches.groupBy(HASH).agg(
        (F.min(video_hash) != F.max(video_hash)).alias("is_shared")
    )
    conflicting_videos = semi_join(matches, flags.filter("is_shared"), HASH).select(
        video_hash
    )
    return conflicting_videos.union(
        new_entries.filter("is_stray").select(HASH)
    ).distinct()


def _inserted_keys(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Build load log rows from the run's commits, including those of an interrupted attempt."""

    def read_inserted_keys(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        inserted = table.read_paths(table.tagged_paths(delivery_tag(run_no)))
        return inserted.select(lit(spec.name), concat_ws("/", *spec.key), lit(run_no))

    return union_all(
        read_inserted_keys(spec).toDF(*LOAD_LOG.columns) for spec in STORED_TABLES
    )


def _read_back_logged_rows(
    warehouse: Warehouse, spec: TableSpec, load_log: DataFrame
) -> DataFrame:
    view_count = (
        col("view_count") if "view_count" in spec.columns else lit(None).cast("bigint")
    )
    stored = warehouse.read(spec).dropna(subset=list(spec.key))
    with_row_key = stored.withColumn("row_key", concat_ws("/", *spec.key))
    logged_keys = load_log.filter(col("table_name") == spec.name).distinct()
    return (
        skew_join(with_row_key, logged_keys, "row_key")
        .groupBy(*LOAD_LOG.columns, *spec.key)
        .agg(count("*").alias("copies"), F.max(view_count).alias("view_count"))
        .drop(*spec.key)
    )
