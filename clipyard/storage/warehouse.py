"""Read, branch and validate a directory of tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from clipyard.model import STORED_TABLES, TableSpec
from clipyard.operators.concurrency import run_concurrently
from clipyard.storage.paths import scratch_path
from clipyard.storage.table import MissingTableError, Table

logger = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Warehouse:
    """The tables under ``location``; ``origins`` maps table names to their base data paths."""

    folder_suffix = ""
    # Whether table files can be read without merging row versions, as a streaming source requires.
    has_plain_tables = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        origins: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._origins = dict(origins or {})

    def table(self, spec: TableSpec) -> Table:
        folder = f"{self.location}/{spec.name}{self.folder_suffix}"
        return Table(self.spark, folder, spec.ddl, self._origins.get(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def branch(self, specs: Iterable[TableSpec] = STORED_TABLES) -> Warehouse:
        """Create a shallow clone of the current tables in a new scratch directory.

        The clone references the same immutable files, so no data is copied. Writes to either
        warehouse are invisible to the other.
        """
        origins = {spec.name: self.table(spec).paths() for spec in specs}
        return type(self)(self.spark, scratch_path(self.spark, "warehouse"), origins)

    @property
    def is_branch(self) -> bool:
        return bool(self._origins)

    def superseded_paths(self, specs: Iterable[TableSpec]) -> DataFrame:
        """Return each obsolete ``path`` with its ``table_name``, for a retention job to expire."""
        rows = [
            (spec.name, path)
            for spec in specs
            for path in self.table(spec).superseded_paths()
        ]
        return self.spark.createDataFrame(rows, "table_name string, path string")

    def existing_paths(self, spec: TableSpec) -> list[str]:
        paths = self.table(spec).paths()
        if not paths:
            raise MissingTableError(f"{self.location} has no table {spec.name}.")
        return paths

    def stored_types(self, spec: TableSpec) -> dict[str, str]:
        """Return the column types inferred from the table's files, in column order."""
        return dict(self.spark.read.parquet(*self.existing_paths(spec)).dtypes)

    def verify(self, spec: TableSpec) -> None:
        """Validate every live commit against the declared schema.

        Raise on a missing or mistyped column, which could otherwise be read as nulls.
        """

        def validate_schema(path: str) -> None:
            actual_types = dict(self.spark.read.parquet(path).dtypes)
            mismatches = [
                f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in spec.types.items()
                if actual_types.get(column) != expected_type
            ]
            if mismatches:
                raise SchemaMismatchError(
                    f"Table {spec.name}: {'; '.join(mismatches)} in {path}."
                )

        run_concurrently(self.spark, validate_schema, self.existing_paths(spec))


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Open the warehouse at the path ``source``, or return ``source`` if it is a warehouse."""
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def read_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    return open_warehouse(spark, source).read(spec)


def open_target(spark: SparkSession, source: Source, store: Source | None) -> Warehouse:
    """Open the warehouse to write to: ``store`` if given, or a shallow clone of ``source``."""
    if store is None:
        logger.info("No store was given, so this is a trial run on a private copy.")
        return open_warehouse(spark, source).branch()
    return open_warehouse(spark, store)
