"""Run streaming queries that write each micro-batch to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipyard.model import TableSpec
from clipyard.storage.paths import escape_glob, scratch_path
from clipyard.storage.table import Table, is_split
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

Merge = Callable[[DataFrame], DataFrame]

_POLL_INTERVAL_SECONDS = 2

# Deduplication state grows without bound, so it is too large for the executor heaps.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class IncrementalTable:
    """A merge-on-read table of partial results, combined by ``merge``.

    ``merge`` must preserve the table's columns and accept its own output. Each batch is merged on
    its own and appended, and reads merge across commits. The newest commits are compacted into one
    when there are at least ``compact_after`` and the oldest of them is no larger than the rest
    combined. This avoids rewriting a large commit until an equal amount of new data has arrived,
    and keeps the number of live commits logarithmic in the table size.
    """

    def __init__(self, table: Table, merge: Merge, compact_after: int = 8):
        self._table = table
        self._merge = merge
        self._compact_after = compact_after

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge and append a batch idempotently, skipping a replay of the last committed batch."""
        if self._table.latest_tag() == _batch_tag(batch_id):
            # The batch must still be evaluated so that its rows are recorded in the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        self._compact()
        self._table.append(self._merge(batch_df), _batch_tag(batch_id))

    def added(self, batch_id: int) -> DataFrame:
        """Read the rows committed by the given batch."""
        return self._table.read_commit(_batch_tag(batch_id))

    def parts_before(self, batch_id: int) -> DataFrame:
        """Read the unmerged rows that precede the latest batch, whether or not it is committed."""
        paths = self._table.paths()
        is_committed = self._table.latest_tag() == _batch_tag(batch_id)
        return self._table.read_paths(paths[:-1] if is_committed else paths)

    def parts(self) -> DataFrame:
        """Read the unmerged rows, so the caller can filter them before merging."""
        return self._table.read() if self._table.exists() else self._table.no_rows()

    def read(self) -> DataFrame:
        """Read the current merged result. A single commit needs no further merging."""
        paths = self._table.paths()
        return (
            self._table.read_paths(paths)
            if len(paths) == 1
            else self._merge(self.parts())
        )

    def _compact(self) -> None:
        if paths := self._table.mergeable_paths(self._compact_after):
            self._table.replace_from(
                paths[0], self._merge(self._table.read_paths(paths))
            )


def stream_output(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse for a stream's tables and checkpoint at ``output`` or a scratch path."""
    return Warehouse(spark, output or scratch_path(spark, "stream"))


class StreamSource:
    """A streaming source over the base Parquet and completed commits of ``tables`` in ``source``.

    Spark's file source cannot distinguish complete from incomplete commits, so it is given only the
    live paths. With an ``interval``, the query is restarted from its checkpoint when they change.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        tables: Sequence[TableSpec],
        files_per_batch: int | None = None,
        interval: str | None = None,
    ):
        self._source = open_warehouse(spark, source)
        if not self._source.has_plain_tables:
            raise ValueError(f"A stream cannot follow a {type(source).__name__}.")
        self._tables = tables
        self._files_per_batch = files_per_batch
        self._interval = interval

    def run(
        self,
        transform: Callable[..., DataFrame],
        process_batch: Callable[[DataFrame, int], None],
        output: Warehouse,
    ) -> None:
        """Combine the table streams with ``transform`` and pass each batch to ``process_batch``."""
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        while True:
            paths = self._live_paths()
            stream = transform(*map(self._follow, self._tables, paths))
            writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
            with _use_rocksdb_state_store(stream.sparkSession):
                query = writer.start(checkpointLocation=f"{output.location}/checkpoint")
            try:
                if self._runs_to_its_end(query, paths):
                    return
            finally:
                query.stop()

    def _runs_to_its_end(self, query: StreamingQuery, paths: list[list[str]]) -> bool:
        """Wait for the query; return True if it terminates, or False if it needs a restart.

        A polling query is restarted when its paths change, once it has made progress or is idle.
        """
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            can_restart = query.lastProgress or not query.status["isTriggerActive"]
            if self._interval and can_restart and self._live_paths() != paths:
                return False
        return True

    def _live_paths(self) -> list[list[str]]:
        return [self._source.existing_paths(table) for table in self._tables]

    def _follow(self, table: TableSpec, paths: Sequence[str]) -> DataFrame:
        reader = self._source.spark.readStream.schema(table.ddl)
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        return reader.parquet(
            _build_glob_pattern(paths), recursiveFileLookup=any(map(is_split, paths))
        )


def _build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob matching exactly ``paths``, since a file stream accepts one path or pattern."""
    escaped_paths = [escape_glob(path) for path in paths]
    root = commonprefix(escaped_paths).rpartition("/")[0] + "/"
    if root == "/" or root.endswith("://"):
        raise ValueError(
            f"A stream cannot follow a table on several file systems: {paths}."
        )
    return f"{root}{{{','.join(path.removeprefix(root) for path in escaped_paths)}}}"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this block, without overriding existing session config."""
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"
