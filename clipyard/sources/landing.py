"""Ingest JSON Lines from the fetcher's landing folder, one response or channel request per line.

A *delivery* is the batch of new files discovered by one run. The files are first recorded in a
manifest, then each table gets one commit tagged with the delivery. This lets the next run resume an
interrupted one. Ingested files are never reopened and can be archived.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    countDistinct,
    lit,
    struct,
    trim,
    when,
)

from clipyard.functions.strict_json import parse_object
from clipyard.model import CHANNEL_REQUESTS, RESPONSES, TableSpec
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import anti_join, union_all
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.sources.index import KeptIndex, append_responses, hash_of
from clipyard.sources.responses import REQUEST, current_responses
from clipyard.storage.paths import escape_glob, find_paths, list_files, scratch_path
from clipyard.storage.table import Table
from clipyard.storage.warehouse import Warehouse

LANDED_FILES = TableSpec(
    "landed_files",
    key=("path", "length"),
    types={
        "path": "string",
        "length": "bigint",
        "table_name": "string",
        "delivery": "int",
    },
)
MALFORMED_LINES = TableSpec(
    "damaged_lines",
    key=(),
    types={"file": "string", "line": "string", "reason": "string"},
)
CURRENT_RESPONSES = TableSpec(
    "current_responses",
    key=REQUEST,
    types={**dict.fromkeys(REQUEST), **RESPONSES.types, "attempts": "bigint"},
)

_REQUIRED_COLUMNS = {
    RESPONSES: ("response_id", "endpoint", "request_id", "fetched_at"),
    CHANNEL_REQUESTS: ("ticket_id", "requested_at"),
}
_DELIVERY_TAG_PREFIX = "delivery-"


def delivery_tag(delivery_id: int) -> str:
    return f"{_DELIVERY_TAG_PREFIX}{delivery_id}"


def last_delivery(table: Table) -> int:
    """Return the ID of the latest delivery committed to the table, or 0 if there is none."""
    return next(
        (
            int(tag.removeprefix(_DELIVERY_TAG_PREFIX))
            for tag in table.tags()
            if tag.startswith(_DELIVERY_TAG_PREFIX)
        ),
        0,
    )


class Landing:
    """Recursively ingests each of ``folders`` into its corresponding table in ``warehouse``.

    Files should be published atomically; names starting with a dot or underscore are skipped. A
    file whose size has changed is ingested again, which may duplicate rows but never loses data.
    """

    def __init__(self, warehouse: Warehouse, folders: Mapping[TableSpec, str]):
        self._harvest = warehouse
        self._folders = folders
        self._filled = [*folders, MALFORMED_LINES]
        self._manifest = warehouse.table(LANDED_FILES)

    def deliveries(
        self, last_completed_id: int, at_least_one: bool = False
    ) -> Iterator[int]:
        """Ingest each delivery after ``last_completed_id`` and yield its ID for further processing.

        Any interrupted delivery is resumed first, followed by one containing the new files. If
        there is neither and ``at_least_one`` is set, an empty delivery is created.
        """
        delivery_id = last_delivery(self._manifest)
        if delivery_id > last_completed_id:
            at_least_one = False
            self._store(delivery_id)
            yield delivery_id
        files = self._new_files()
        if at_least_one or not files.isEmpty():
            delivery_id += 1
            self._manifest.tidy()
            self._manifest.append(
                files.withColumn("delivery", lit(delivery_id)),
                delivery_tag(delivery_id),
            )
            self._store(delivery_id)
            yield delivery_id

    def take_up(self) -> None:
        """Ingest all pending deliveries, for callers that need no per-delivery processing."""
        last_completed_id = min(
            last_delivery(self._harvest.table(spec)) for spec in self._filled
        )
        list(self.deliveries(last_completed_id, at_least_one=not last_completed_id))

    def delivered(self, spec: TableSpec, delivery_id: int) -> DataFrame:
        """Return the valid rows that a delivery committed to a table."""
        return self._harvest.table(spec).read_commit(delivery_tag(delivery_id))

    def _new_files(self) -> DataFrame:
        spark = self._harvest.spark
        listings = [
            list_files(spark, [folder]).selectExpr(
                "path", "length", f"'{spec.name}' AS table_name"
            )
            for spec, folder in self._folders.items()
            if find_paths(spark, folder)
        ]
        ingested = self._manifest.read_paths(self._manifest.paths())
        return anti_join(
            union_all([ingested.limit(0), *listings]), ingested, LANDED_FILES.key
        )

    def _store(self, delivery_id: int) -> None:
        """Commit the delivery to each table that does not have it yet.

        Files with malformed lines are identified while writing valid rows; only those are reread.
        """
        spark = self._harvest.spark
        get_table = self._harvest.table
        tag = delivery_tag(delivery_id)
        files = self._manifest.read_commit(tag).collect()
        pending = [
            spec
            for spec in self._filled
            if last_delivery(get_table(spec)) < delivery_id
        ]
        observations = {
            spec: Observation() for spec in self._folders if spec in pending
        }

        def read_lines(spec: TableSpec) -> DataFrame:
            paths = [
                escape_glob(file.path) for file in files if file.table_name == spec.name
            ]
            return self._read(paths, spec)

        def write_valid_lines(spec: TableSpec) -> None:
            malformed_files = collect_set(when(col("reason").isNotNull(), col("file")))
            lines = (
                read_lines(spec)
                .drop("line")
                .observe(observations[spec], malformed_files.alias("files"))
            )
            lines = lines.filter("reason IS NULL")
            if spec == RESPONSES:
                append_responses(
                    self._harvest, lines, sum(file.length for file in files), tag
                )
            else:
                get_table(spec).append(lines.select(*spec.columns), tag)

        def read_malformed_lines(spec: TableSpec) -> DataFrame:
            lines = (
                read_lines(spec)
                .dropna(subset="reason")
                .select(*MALFORMED_LINES.columns)
            )
            # Spark prunes empty stages from the plan, along with their observed metrics.
            if spec not in observations or self.delivered(spec, delivery_id).isEmpty():
                return lines
            return lines.filter(col("file").isin(observations[spec].get["files"]))

        run_concurrently(spark, write_valid_lines, observations)
        if MALFORMED_LINES in pending:
            get_table(MALFORMED_LINES).append(
                union_all(map(read_malformed_lines, self._folders)), tag
            )

    def _read(self, paths: list[str], spec: TableSpec) -> DataFrame:
        """Read files into rows with the columns of both the target table and ``damaged_lines``."""
        return _parse_lines(self._harvest.spark.read.text(paths), spec)


class ParquetLanding(Landing):
    """Ingests Parquet files that already have the target table's columns, without validation."""

    def _read(self, paths: list[str], spec: TableSpec) -> DataFrame:
        null_error_columns = dict.fromkeys(
            MALFORMED_LINES.columns, lit(None).cast("string")
        )
        return (
            self._harvest.table(spec).read_paths(paths).withColumns(null_error_columns)
        )


def read_landed_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest new landing files and return each request's current response and attempt count.

    The harvest is written to ``output`` and updated incrementally by later runs. ``api_responses``
    holds all valid lines, organized and indexed so that a few channels can be loaded efficiently.
    ``damaged_lines`` holds lines that are not a single complete response envelope.
    ``current_responses`` holds the result; each run upserts only requests with new responses.
    """
    if not find_paths(spark, source):
        raise FileNotFoundError(f"There is no landing folder at {source}.")
    warehouse = Warehouse(spark, output or scratch_path(spark, "landed"))
    landing = Landing(warehouse, {RESPONSES: source})
    target = warehouse.table(CURRENT_RESPONSES)
    for delivery_id in landing.deliveries(
        last_delivery(target), at_least_one=not target.exists()
    ):
        index = KeptIndex(warehouse)
        new_responses = landing.delivered(RESPONSES, delivery_id)
        if target.exists():
            updates = _recompute_current_responses(index, new_responses)
            target.patch(
                updates, new_responses.select("request_id"), delivery_tag(delivery_id)
            )
        else:
            responses = warehouse.read(RESPONSES)
            target.append(
                _with_attempts(responses, responses), delivery_tag(delivery_id)
            )
    return target.read()


def _recompute_current_responses(
    index: KeptIndex, new_responses: DataFrame
) -> DataFrame:
    """Recompute current responses and attempt counts for the request IDs in ``new_responses``.

    Earlier response bodies are read only for IDs where an earlier response is still current.
    """
    history = index.responses(new_responses.select(hash_of("request_id"))).drop("body")
    history = materialize(history, "attempts")
    still_current = anti_join(current_responses(history), new_responses, "response_id")
    previous = index.responses(
        materialize(still_current.select(hash_of("request_id")), "keys")
    )
    return _with_attempts(new_responses.unionByName(previous), history)


def _with_attempts(candidates: DataFrame, history: DataFrame) -> DataFrame:
    # A struct join key matches null page tokens and lets both sides reuse their partitioning.
    request_key = struct(*REQUEST).alias("request")
    attempts = history.groupBy(request_key).agg(
        countDistinct("response_id").alias("attempts")
    )
    current = current_responses(candidates.select("*", request_key), ["request"])
    return current.join(attempts, "request").select(*CURRENT_RESPONSES.columns)


def _parse_lines(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse non-blank lines into table columns plus ``file``, ``line`` and any error ``reason``."""
    lines = text.select("value", "_metadata.file_path").toDF("line", "file")
    lines = lines.filter(trim("line") != "")
    parsed = with_columns_computed_once(
        lines, {"row": parse_object(col("line"), spec.ddl)}
    )
    null_checks = [
        when(col("row")[name].isNull(), f"missing:{name}")
        for name in _REQUIRED_COLUMNS[spec]
    ]
    reason = coalesce(when(col("row").isNull(), "bad_json"), *null_checks)
    columns = [f"row.{name}" for name in spec.columns]
    return parsed.select("file", "line", reason.alias("reason"), *columns)
