"""Parquet tables with atomic writes, so an interrupted job never exposes partial data.

Every write goes to a new numbered subdirectory, a *commit*, and becomes visible once Spark has
written its ``_SUCCESS`` marker there::

    videos.parquet                          optional plain Parquet base data
    videos/0000/00/00000001-append/
    videos/0000/00/00000002-replace/        supersedes everything before it
    videos/0000/00/00000003-append/         no marker: an incomplete write, which readers ignore
    videos/0000/00/00000004-append.split/   partitioned into subdirectories for selective reads
    videos/0000/00/00000005-append.patch/   also deletes the earlier rows whose keys are in its
        _deleted/video_id/                  hidden subdirectory
    videos/0000/00/00000009-since4/         supersedes the commits from 4 onward

Commits are sharded into directories of 100 and searched newest first, so finding the live commits
does not require listing the full history. The table directory is not itself a Parquet dataset;
pass ``Table.paths`` to external readers, after running ``Table.compact`` if there are patches. A
table created in the flat layout, with directories like ``videos/commit=00000001-append/``, keeps
those commits and writes new ones in the current layout.

Files are never modified or deleted, so a DataFrame reads a consistent snapshot and a job can
overwrite the table it reads. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import math
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from clipyard.operators.joins import skew_join, union_all
from clipyard.storage.paths import find_paths, scratch_path, stored_bytes

_DIGIT = "[0-9]"
_COMMIT_GLOB = f"{_DIGIT * 8}-*"
_SINCE = "since"
_FLAT_PREFIX = "commit="
_PATCH, _SPLIT = ".patch", ".split"
_DELETED = "_deleted"
_COMMIT_NAME_PATTERN = re.compile(
    r"(?:commit=)?(\d{8})-(append|replace|since\d+)(\.[a-z]+|)-?(.*)"
)
_MIN_COMMITS_TO_MERGE = 8

logger = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Layout(NamedTuple):
    """The partition columns and Parquet writer options for a commit."""

    folders: Sequence[str]
    options: Mapping[str, object]


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    form: str
    tag: str

    @classmethod
    def at(cls, path: str) -> _Commit:
        number, *rest = _COMMIT_NAME_PATTERN.fullmatch(
            posixpath.basename(path)
        ).groups()
        return cls(path, int(number), *rest)


def is_commit(path: str) -> bool:
    """Return whether a table path is an immutable commit rather than plain Parquet base data."""
    return _COMMIT_NAME_PATTERN.fullmatch(posixpath.basename(path)) is not None


def is_split(path: str) -> bool:
    return is_commit(path) and _Commit.at(path).form == _SPLIT


def is_patch(path: str) -> bool:
    return is_commit(path) and _Commit.at(path).form == _PATCH


class Table:
    """A table stored in ``folder``, using the Parquet paths in ``origin`` as base data if given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        origin: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self._origin = origin

    def paths(self) -> list[str]:
        """Return the Parquet paths in the current snapshot, oldest first."""
        commits = self._live_commits()
        base_paths = (
            [] if commits and commits[0].kind == "replace" else self._origin_paths()
        )
        return base_paths + [commit.path for commit in commits]

    def exists(self) -> bool:
        return bool(self.paths())

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return next((commit.number for commit in self._commits()), 0)

    def tags(self) -> Iterator[str]:
        """Return the tags of all completed commits, newest first. A merge has an empty tag."""
        return (commit.tag for commit in self._commits())

    def latest_tag(self) -> str | None:
        return next(self.tags(), None)

    def has_commit(self, tag: str) -> bool:
        """Return whether a commit with this tag has completed, so a retry can skip the write."""
        return tag in self.tags()

    def tagged_paths(self, tag: str) -> list[str]:
        """Return the paths of all completed commits with this tag, live or not, oldest first."""
        return [commit.path for commit in self._commits() if commit.tag == tag][::-1]

    def superseded_paths(self) -> list[str]:
        """Return the obsolete paths owned by this table, for a retention job to expire."""
        version = self.version()
        owned_paths = self._origin_paths() if self._origin is None else []
        owned_paths += [
            attempt.path for attempt in self._attempts() if attempt.number < version
        ]
        live_paths = set(self.paths())
        return [path for path in owned_paths if path not in live_paths]

    def read(self) -> DataFrame:
        """Read the current snapshot using the declared schema."""
        paths = self.paths()
        if not paths:
            raise MissingTableError(f"There is no table at {self.folder}.")
        return self.read_paths(paths)

    def read_commit(self, tag: str) -> DataFrame:
        """Read the latest commit with this tag."""
        return self.read_paths(
            [next(commit.path for commit in self._commits() if commit.tag == tag)]
        )

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``, given oldest first, excluding rows deleted by a later patch."""
        patch_indices = [
            index for index, path in enumerate(paths) if index and is_patch(path)
        ]
        if not patch_indices:
            return self._scan(paths)
        *older_dfs, latest_df = (
            self._scan(paths[start:end]).withColumn("_place", lit(start))
            for start, end in pairwise([0, *patch_indices, len(paths)])
        )
        return (
            self.undeleted(union_all(older_dfs), paths)
            .unionByName(latest_df)
            .drop("_place")
        )

    def deleted_columns(self, paths: Sequence[str]) -> set[str]:
        """Return the columns used as delete keys by the patches in ``paths``."""
        return {column for columns in self._markers(paths) for column in columns}

    def undeleted(self, df: DataFrame, paths: Sequence[str]) -> DataFrame:
        """Filter out rows deleted by a patch that follows their ``_place`` index in ``paths``."""
        for columns, tombstones in self._markers(paths).items():
            key = struct(*columns).alias("_key")
            deletions = tombstones.groupBy(key).agg(F.max("_place").alias("_deleted"))
            joined = skew_join(df.select("*", key), deletions, "_key", "left")
            df = joined.filter("_deleted IS NULL OR _deleted <= _place").drop(
                "_key", "_deleted"
            )
        return df

    def no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.replace(self.no_rows())

    def append(
        self, df: DataFrame, tag: str = "", layout: Layout | None = None
    ) -> None:
        """Append ``df`` atomically."""
        self._commit(df, "append", tag, layout)

    def patch(self, df: DataFrame, deleted: DataFrame, tag: str = "") -> None:
        """Delete the existing rows that match ``deleted`` and append ``df`` in one commit.

        Rows are matched on the columns of ``deleted`` with null-safe equality. Only the delete keys
        and new rows are written; readers apply them with one join regardless of the patch count.
        """
        self.tidy()
        self._commit(df, "append", tag, deleted=[deleted])

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, "replace", tag)

    def replace_from(
        self, path: str, df: DataFrame, layout: Layout | None = None
    ) -> None:
        """Replace the commit at ``path`` and all later commits with ``df``.

        Data that those commits superseded or deleted is not restored.
        """
        first_commit = _Commit.at(path)
        paths = self.paths()
        kind = (
            f"{_SINCE}{first_commit.number}"
            if first_commit.kind == "append"
            else first_commit.kind
        )
        tombstones = (
            self._markers(paths[paths.index(path) :]) if path != paths[0] else {}
        )
        self._commit(
            df, kind, "", layout, [keys.drop("_place") for keys in tombstones.values()]
        )

    def mergeable_paths(self, min_commits: int = _MIN_COMMITS_TO_MERGE) -> list[str]:
        """Return the paths of the newest commits that are eligible for compaction, if any.

        There must be at least ``min_commits``, with the oldest no larger than the rest combined.
        This avoids rewriting a large commit until an equal amount of new data has arrived, and
        keeps the number of live commits logarithmic in the table size.
        """
        paths = [commit.path for commit in self._live_commits()]
        start_indices = range(len(paths) - min_commits + 1)
        sizes = (
            [stored_bytes(self.spark, path) for path in paths] if start_indices else []
        )
        return next(
            (paths[i:] for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), []
        )

    def tidy(self, order: Sequence[str] = ()) -> None:
        """Compact the ``mergeable_paths`` into one commit, sorting each file by ``order``."""
        if paths := self.mergeable_paths():
            df = self.read_paths(paths).hint("rebalance")
            self.replace_from(
                paths[0], df.sortWithinPartitions(*order) if order else df
            )

    def compact(self) -> None:
        """If the table has patches, rewrite it as one commit with their deletes applied."""
        if any(map(is_patch, self.paths())):
            self.replace(self.read(), self.latest_tag() or "")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        scans = [
            self.spark.read.schema(self.schema).parquet(
                *scan_paths, recursiveFileLookup=recursive
            )
            for recursive in (False, True)
            if (scan_paths := [path for path in paths if is_split(path) == recursive])
        ]
        return union_all(scans or [self.no_rows()])

    def _markers(self, paths: Sequence[str]) -> dict[tuple[str, ...], DataFrame]:
        """Return tombstones grouped by key columns, each with its patch's index as ``_place``."""
        tombstones = defaultdict(list)
        for index, path in enumerate(paths):
            for folder in (
                find_paths(self.spark, f"{path}/{_DELETED}/*") if is_patch(path) else []
            ):
                columns = tuple(posixpath.basename(folder).split("-"))
                keys = (
                    self.spark.read.schema(self.schema).parquet(folder).select(*columns)
                )
                tombstones[columns].append(keys.withColumn("_place", lit(index)))
        return {columns: union_all(dfs) for columns, dfs in tombstones.items()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        tag: str = "",
        layout: Layout | None = None,
        deleted: Sequence[DataFrame] = (),
    ) -> None:
        number = f"{1 + next((attempt.number for attempt in self._attempts()), 0):08d}"
        suffix = _PATCH if deleted else _SPLIT if layout else ""
        name = "-".join(filter(None, [number, kind + suffix, tag]))
        path = f"{self.folder}/{number[:4]}/{number[4:6]}/{name}"
        writer = self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if layout:
            writer = writer.partitionBy(*layout.folders).options(**layout.options)
        # Write the data last so that its _SUCCESS marker also commits the deletes.
        for keys in deleted:
            keys.distinct().write.parquet(f"{path}/{_DELETED}/{'-'.join(keys.columns)}")
            writer = writer.mode("append")
        writer.parquet(path)
        logger.info("Committed %s to %s", name, self.folder)

    def _origin_paths(self) -> list[str]:
        if self._origin is None:
            return find_paths(self.spark, f"{self.folder}.parquet")
        return list(self._origin)

    def _live_commits(self) -> list[_Commit]:
        live_commits, commits = [], self._commits()
        while commit := next(commits, None):
            live_commits.append(commit)
            if commit.kind == "replace":
                break
            if commit.kind.startswith(_SINCE):
                commits = self._commits(below=int(commit.kind.removeprefix(_SINCE)))
        return live_commits[::-1]

    def _attempts(self) -> Iterator[_Commit]:
        for prefix in self._shelves():
            yield from map(_Commit.at, self._newest_first(f"{prefix}{_COMMIT_GLOB}"))

    def _commits(self, below: float = math.inf) -> Iterator[_Commit]:
        for prefix in self._shelves(below):
            success_markers = self._newest_first(f"{prefix}{_COMMIT_GLOB}/_SUCCESS")
            commits = (
                _Commit.at(posixpath.dirname(marker)) for marker in success_markers
            )
            yield from (commit for commit in commits if commit.number < below)

    def _shelves(self, below: float = math.inf) -> Iterator[str]:
        """Lazily yield each shard's path prefix, newest first, then the flat layout's prefix."""
        for parent_dir in self._newest_first(f"{self.folder}/{_DIGIT * 4}"):
            if (base_number := 10_000 * int(posixpath.basename(parent_dir))) < below:
                for shard_dir in self._newest_first(f"{parent_dir}/{_DIGIT * 2}"):
                    if base_number + 100 * int(posixpath.basename(shard_dir)) < below:
                        yield f"{shard_dir}/"
        yield f"{self.folder}/{_FLAT_PREFIX}"

    def _newest_first(self, pattern: str) -> list[str]:
        return find_paths(self.spark, pattern)[::-1]


class PartitionedTable(Table):
    """A table partitioned by ``column``, where an append acts as a dynamic partition overwrite.

    Only the given rows are written: each partition is read from the latest commit that contains it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, column: str
    ):
        super().__init__(spark, folder, schema, origin=())
        self.column = column

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        latest_paths = {
            posixpath.basename(partition): partition
            for commit in paths
            for partition in find_paths(self.spark, f"{commit}/by_{self.column}=*")
        }
        return (
            super().read_paths(list(latest_paths.values()))
            if latest_paths
            else self.no_rows()
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Partition by a copy of the column so that the data files retain the original."""
        partition_column = f"by_{self.column}"
        return df.withColumn(partition_column, df[self.column]).write.partitionBy(
            partition_column
        )


def publish(df: DataFrame, folder: str | None, label: str = "output") -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back.

    If ``folder`` is not given, write to a scratch directory named after ``label``.
    """
    spark = df.sparkSession
    table = Table(spark, folder or scratch_path(spark, label), df.schema)
    table.replace(df)
    return table.read()
