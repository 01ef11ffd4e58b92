"""Jobs that update or delete stored rows to keep a warehouse in sync with later harvests.

Each job reads the harvest in ``source`` and modifies the warehouse ``store`` or, if omitted, a
private copy of the tables in ``source``. Each table is updated in a single commit, and only if it
has changes, so an interrupted job can safely be rerun. That commit is a patch containing the
changed rows and the ids of deleted rows. Only the two compaction jobs rewrite a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from clipyard.functions.strict_json import row_as_json
from clipyard.model import (
    CHANNELS,
    COMMENTS,
    PLAYLIST_ITEMS,
    PLAYLISTS,
    QUARANTINE,
    RESPONSES,
    STORED_TABLES,
    VIDEOS,
    TableSpec,
)
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import semi_join, skew_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.sources.endpoints import CHANNEL_PROFILES, VIDEO_DETAILS
from clipyard.sources.harvest import LISTING_ENDPOINTS, Harvest, video_observations
from clipyard.sources.records import get_latest_valid_records
from clipyard.storage.quarantine import as_rejects
from clipyard.storage.warehouse import (
    Source,
    Warehouse,
    open_target,
    open_warehouse,
    read_table,
)


def upsert_channels(
    spark: SparkSession, source: Source, store: Source | None = None
) -> DataFrame:
    """Upsert channel profiles and return the table with each row's outcome."""
    incoming = Harvest.open(spark, source).channels()
    return upsert(open_target(spark, source, store), CHANNELS, incoming)


def upsert_videos(
    spark: SparkSession, source: Source, store: Source | None = None
) -> DataFrame:
    """Upsert each fetched video's latest valid record; return the table with each row's outcome."""
    observations = video_observations(read_table(spark, source, RESPONSES))
    incoming = get_latest_valid_records(observations, VIDEO_DETAILS)
    return upsert(open_target(spark, source, store), VIDEOS, incoming)


def upsert(warehouse: Warehouse, spec: TableSpec, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into a keyed table and return the table with an ``outcome`` per row.

    ``incoming`` must have one row per key. The outcome is ``inserted``, ``updated`` or
    ``unchanged``. Unchanged rows are not written.
    """
    table, key = warehouse.table(spec), list(spec.key)
    stored = table.read()
    row_struct = struct(*spec.columns)
    outcome = when(col("old").isNull(), "inserted").when(
        col("old") != row_struct, "updated"
    )
    joined = incoming.join(stored.select(*key, row_struct.alias("old")), key, "left")
    changes = materialize(
        joined.select(*spec.columns, outcome.alias("outcome")).dropna(subset="outcome"),
        "changes",
    )

    updated = changes.filter(col("outcome") == "updated")
    if not updated.isEmpty():
        table.patch(changes.drop("outcome"), updated.select(*key))
    elif not changes.isEmpty():
        table.append(changes.drop("outcome"))
    merged = table.read().join(changes.select(*key, "outcome"), key, "left")
    return merged.fillna({"outcome": "unchanged"})


def sync_playlist_items(
    spark: SparkSession, source: Source, store: Source | None = None
) -> DataFrame:
    """Sync stored playlist items with the harvest and return the added and removed items.

    Partially fetched playlists are left unchanged, because videos that appear to be missing may be
    on the pages that were not fetched.
    """
    harvest = Harvest.open(spark, source, LISTING_ENDPOINTS)
    table = open_target(spark, source, store).table(PLAYLIST_ITEMS)
    key = list(PLAYLIST_ITEMS.key)
    stored = table.read()
    combined = union_all(
        [
            harvest.playlist_items().withColumn("landed", lit(True)),
            stored.dropna(subset=key).select(*key, lit(False).alias("landed")),
        ]
    )
    outcome = when(bool_and("landed"), "added").when(~bool_or("landed"), "removed")
    changes = materialize(
        semi_join(combined, harvest.page_audit().filter("complete"), "playlist_id")
        .groupBy(*key)
        .agg(F.min("channel_id").alias("channel_id"), outcome.alias("outcome"))
        .dropna(subset="outcome"),
        "changes",
    )

    added = changes.filter(col("outcome") == "added").select(*PLAYLIST_ITEMS.columns)
    removed = changes.filter(col("outcome") == "removed")
    if not removed.isEmpty():
        table.patch(added, removed.select(*key))
    elif not added.isEmpty():
        table.append(added)
    return changes.drop("channel_id")


def compact_comments(
    spark: SparkSession, source: Source, store: Source | None = None
) -> DataFrame:
    """Deduplicate comments by id; return the retained rows with their prior row and variant counts.

    There is no way to tell which variant is newer, so the row with the most non-null columns is
    kept, with ties going to the greatest column values. Rows without an id are quarantined.
    """
    warehouse = open_target(spark, source, store)
    table = warehouse.table(COMMENTS)
    stored = table.read()
    has_id = col("comment_id").isNotNull()
    non_null_count = sum(
        col(column).isNotNull().cast("int") for column in COMMENTS.columns
    )
    deduplicated = materialize(
        stored.filter(has_id)
        .groupBy(*COMMENTS.columns)
        .count()
        .groupBy("comment_id")
        .agg(
            F.max(struct(non_null_count.alias("filled"), *COMMENTS.columns)).alias(
                "kept"
            ),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )
        .select(
            *[f"kept.{column}" for column in COMMENTS.columns], "copies", "variants"
        ),
        "compacted",
    )

    # The tag prevents quarantining the same rows twice after a failure between the two writes.
    quarantine = warehouse.table(QUARANTINE)
    tag = f"{COMMENTS.name}-{table.version()}"
    if not quarantine.has_commit(tag):
        without_id = stored.filter(~has_id).select(
            row_as_json(COMMENTS.columns).alias("payload")
        )
        quarantine.append(as_rejects(without_id, COMMENTS, "missing:comment_id"), tag)
    table.replace(deduplicated.select(*COMMENTS.columns))
    return deduplicated


def purge_closed_channels(
    spark: SparkSession, source: Source, store: Source | None = None
) -> DataFrame:
    """Delete closed channels and cascade the delete to rows that only they reference.

    A channel is closed if its current response is readable and has no items; a failed fetch does
    not imply closure. Returns the ``removed`` and ``remaining`` row counts for each table.
    """
    warehouse = open_target(spark, source, store)
    before = {table: warehouse.read(table) for table in STORED_TABLES}
    purge_ids = find_ids_to_purge(Harvest.open(spark, source), before)

    # Delete from child tables first, so a retry can derive the same ids from the remaining parents.
    for spec in reversed(STORED_TABLES):
        table, (ids, id_column) = warehouse.table(spec), purge_ids[spec]
        if not semi_join(before[spec], ids, id_column).isEmpty():
            table.patch(table.no_rows(), ids.select(id_column).dropna())
    return union_all(
        _summarize_deletions(t, before[t], warehouse.read(t)) for t in STORED_TABLES
    )


def compact_tables(spark: SparkSession, store: Source) -> DataFrame:
    """Compact the stored tables that have patches and return the paths that can now be expired.

    Compaction avoids joining the patches at read time. Deleted rows stay on disk until the
    returned paths are removed.
    """
    warehouse = open_warehouse(spark, store)
    run_concurrently(spark, lambda spec: warehouse.table(spec).compact(), STORED_TABLES)
    return warehouse.superseded_paths(STORED_TABLES)


def find_ids_to_purge(
    harvest: Harvest, tables: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, tuple[DataFrame, str]]:
    """Map each table to the ids to delete for closed channels and the column to match them on."""
    not_found = (
        harvest.records(CHANNEL_PROFILES)
        .filter("page_token IS NULL AND failure IS NULL AND item_no IS NULL")
        .select(col("request_id").alias("channel_id"))
    )
    closed = materialize(
        not_found.join(tables[CHANNELS], "channel_id", "left_semi"), "closed"
    )
    playlists = semi_join(tables[PLAYLISTS], closed, "channel_id")
    orphaned_videos = materialize(
        skew_join(
            tables[PLAYLIST_ITEMS].drop("channel_id"), playlists, "playlist_id", "left"
        )
        .groupBy("video_id")
        .agg(bool_and(col("channel_id").isNotNull()).alias("all_removed"))
        .filter("all_removed"),
        "unlisted",
    )
    return {
        CHANNELS: (closed, "channel_id"),
        PLAYLISTS: (closed, "channel_id"),
        PLAYLIST_ITEMS: (playlists, "playlist_id"),
        VIDEOS: (orphaned_videos, "video_id"),
        COMMENTS: (orphaned_videos, "video_id"),
    }


def _summarize_deletions(
    table: TableSpec, before: DataFrame, after: DataFrame
) -> DataFrame:
    flags = before.select(lit(False).alias("remains")).union(after.select(lit(True)))
    remaining_count = count_if("remains")
    return flags.select(
        lit(table.name).alias("table_name"),
        (count_if(~col("remains")) - remaining_count).alias("removed"),
        remaining_count.alias("remaining"),
    )
