"""Sync all five tables with a harvest in one run and log the changes.

All changes are first written to a write-ahead journal in a single commit, which records every
changed key and its new rows. Applying a journal is idempotent, so a run that finds an unfinished
journal replays it and produces the same tables and change log as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    expr,
    first,
    forall,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from clipyard.model import (
    CHANNEL_REQUESTS,
    PLAYLIST_ITEMS,
    PLAYLISTS,
    STORED_TABLES,
    TableSpec,
)
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import anti_join, semi_join, skew_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.plans.candidates import Candidates
from clipyard.plans.ingest import find_candidates
from clipyard.plans.maintenance import find_ids_to_purge
from clipyard.storage.quarantine import set_aside
from clipyard.storage.warehouse import Source, Warehouse, open_target, open_warehouse

CHANGE_LOG = TableSpec(
    "change_log",
    key=("table_name", "row_key"),
    types={
        "table_name": "string",
        "row_key": "string",
        "outcome": "string",
        "rows_before": "bigint",
        "rows_after": "bigint",
    },
)
# Each entry holds a changed ``key`` with its row counts, one of its new rows (in the column named
# after its table), or both.
JOURNAL = TableSpec(
    "refresh_journal",
    key=("table_name", "key"),
    types={
        "table_name": "string",
        "key": "array<string>",
        "rows_before": "bigint",
        "rows_after": "bigint",
        **{table.name: f"struct<{table.ddl}>" for table in STORED_TABLES},
    },
)

_UNFINISHED = "unfinished"
_INSERT_ONLY_TABLES = (PLAYLISTS, PLAYLIST_ITEMS)

# The ids to delete for closed channels, and the column to match them on.
_PurgeIds = tuple[DataFrame, str]


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    store: Source | None = None,
    channel_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Insert, update and delete rows in all five tables to match a harvest; return the change log.

    For the requested channels, new rows are inserted and existing channel, video and comment rows
    are overwritten. Items no longer in a fully fetched playlist are deleted, as are closed channels
    and the rows that only they reference. The log, also saved as the ``change_log`` table, has a
    row for each changed key, excluding keys that contain a null.
    """
    warehouse = open_target(spark, source, store)
    journal = warehouse.table(JOURNAL)
    is_resumed = journal.latest_tag() == _UNFINISHED
    if is_resumed:
        _apply(warehouse, journal.read_commit(_UNFINISHED), again=True)

    harvest = open_warehouse(spark, source)
    requested_channels = (
        harvest.read(CHANNEL_REQUESTS) if channel_ids is None else channel_ids
    )
    candidates = find_candidates(harvest, warehouse, requested_channels)
    steps = [
        lambda: set_aside(warehouse, materialize(candidates.rejects(), "rejects")),
        lambda: _plan(
            {table: warehouse.read(table) for table in STORED_TABLES}, candidates
        ),
    ]
    _, planned_changes = run_concurrently(spark, lambda step: step(), steps)
    (journal.append if is_resumed else journal.replace)(planned_changes, _UNFINISHED)
    _apply(warehouse, journal.read_commit(_UNFINISHED))

    warehouse.table(CHANGE_LOG).replace(_build_change_log(journal.read()))
    journal.replace(journal.no_rows())
    return warehouse.read(CHANGE_LOG)


def _key(table: TableSpec) -> Column:
    """Combine the table's key columns into one array column for null-safe comparison."""
    return array(*table.key).alias("key")


def _plan(stored: Mapping[TableSpec, DataFrame], candidates: Candidates) -> DataFrame:
    def stage(table: TableSpec) -> DataFrame:
        df = candidates.rows(table)
        # Dropping the flag lets Spark prune the join that computes it.
        return materialize(
            df if table in _INSERT_ONLY_TABLES else df.drop("is_stored"), "staged"
        )

    spark = stored[PLAYLISTS].sparkSession
    staged = dict(zip(stored, run_concurrently(spark, stage, stored)))
    stored_items = stored[PLAYLIST_ITEMS].dropna(subset="video_id")
    stored_items = semi_join(
        stored_items, candidates.complete_playlists(), "playlist_id"
    )
    removed_items = anti_join(stored_items, staged[PLAYLIST_ITEMS], PLAYLIST_ITEMS.key)

    incoming = staged | {
        table: staged[table].filter("NOT is_stored") for table in _INSERT_ONLY_TABLES
    }
    to_remove = incoming | {PLAYLIST_ITEMS: materialize(removed_items, "unlisted")}
    merged = {
        table: union_all([anti_join(df, to_remove[table], table.key), incoming[table]])
        for table, df in stored.items()
    }
    purge_ids = find_ids_to_purge(candidates.harvest.whole(), merged)

    def build_journal_entries(table: TableSpec) -> DataFrame:
        df = stored[table]
        to_delete = semi_join(df, *purge_ids[table])
        if table == PLAYLIST_ITEMS:
            to_delete = to_delete.unionByName(
                anti_join(to_remove[table], *purge_ids[table])
            )
        updatable = df.limit(0) if table in _INSERT_ONLY_TABLES else df
        upserts = _journal_upserts(table, updatable, incoming[table], purge_ids[table])
        deletes = _journal_deletes(
            table, df, to_delete, incoming[table], purge_ids[table]
        )
        return union_all([upserts, deletes]).withColumn("table_name", lit(table.name))

    return union_all(run_concurrently(spark, build_journal_entries, stored))


def _journal_upserts(
    table: TableSpec, stored: DataFrame, incoming: DataFrame, purge_ids: _PurgeIds
) -> DataFrame:
    """Build journal entries for the keys changed by upserting ``incoming`` (one row per key).

    Stored values only matter for keys with exactly one stored row, so it is safe to compare against
    an arbitrary row per key.
    """
    (ids, id_column), key = purge_ids, list(table.key)
    values = struct(*[name for name in table.columns if name not in key])
    before = stored.groupBy(*key).agg(
        count("*").alias("copies"), first(values).alias("old")
    )
    # A small key set is broadcast and pushed below the aggregation; a large one reuses its shuffle.
    before = before.join(incoming, key, "left_semi")
    purge_flags = ids.select(id_column).distinct().withColumn("is_doomed", lit(True))
    is_kept = col("is_doomed").isNull()
    return (
        skew_join(incoming, purge_flags, id_column, "left")
        .join(before, key, "left")
        .withColumns(
            {"rows_before": zeroifnull("copies"), "rows_after": is_kept.cast("bigint")}
        )
        .filter(
            expr("rows_before <> rows_after") | is_kept & ~values.eqNullSafe(col("old"))
        )
        .withColumn(table.name, when(is_kept, struct(*table.columns)))
        .select(_key(table), "rows_before", "rows_after", table.name)
    )


def _journal_deletes(
    table: TableSpec,
    stored: DataFrame,
    deletes: DataFrame,
    incoming: DataFrame,
    purge_ids: _PurgeIds,
) -> DataFrame:
    """Build journal entries for keys with stored rows in ``deletes`` and no ``incoming`` row."""

    def find_affected_keys(other_rows: DataFrame) -> DataFrame:
        return (
            union_all([deletes, other_rows.withColumn("stays", lit(True))])
            .groupBy(*table.key)
            .agg(count("*").alias("rows_before"), count("stays").alias("rows_after"))
            .filter("rows_after < rows_before")
            .join(incoming, list(table.key), "left_anti")
            .select(_key(table), "rows_before", "rows_after")
        )

    # If the purge column is part of the key, all rows with that key are deleted together.
    if purge_ids[1] in table.key:
        return find_affected_keys(stored.limit(0))
    affected_keys = materialize(
        find_affected_keys(anti_join(stored, *purge_ids)), "shrunk"
    )
    remaining_keys = materialize(affected_keys.filter("rows_after > 0"), "remaining")
    rows = semi_join(stored.select("*", _key(table)), remaining_keys, "key")
    retained = anti_join(rows, *purge_ids).select(
        "key", struct(*table.columns).alias(table.name)
    )
    return union_all([affected_keys, retained])


def _apply(warehouse: Warehouse, journal: DataFrame, again: bool = False) -> None:
    """Apply the journal to each table, writing only the rows of changed keys.

    Existing keys are normally identified from the journal's row counts. When replaying after an
    interruption (``again``), they are looked up in the table instead.
    """
    for spec in STORED_TABLES:
        entries = journal.filter(col("table_name") == spec.name)
        table = warehouse.table(spec)
        if entries.isEmpty():
            continue
        new_rows = entries.dropna(subset=spec.name).select(f"{spec.name}.*")
        if again:
            stale_keys = semi_join(table.read().select(_key(spec)), entries, "key")
        else:
            stale_keys = entries.filter("rows_before > 0")
        if stale_keys.isEmpty():
            table.append(new_rows)
        else:
            key_columns = [
                col("key")[i].alias(column) for i, column in enumerate(spec.key)
            ]
            table.patch(new_rows, stale_keys.select(*key_columns))


def _build_change_log(journal: DataFrame) -> DataFrame:
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    outcome = when(rows_before == 0, "inserted").when(rows_after == 0, "deleted")
    changed_keys = journal.dropna(subset="rows_before").filter(forall("key", isnotnull))
    log_columns = {
        "row_key": array_join("key", "/"),
        "outcome": outcome.otherwise("updated"),
    }
    return changed_keys.withColumns(log_columns).select(*CHANGE_LOG.columns)
