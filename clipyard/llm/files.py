"""File writes and byte-range reads from tasks, which Spark data sources lack for arbitrary formats.

I/O uses Arrow's file systems: shared mounts, HDFS, S3, Google Cloud Storage and Azure.
Credentials come from the executors' environment.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from clipyard.storage.paths import hadoop_path

_BUFFER_BYTES = 1 << 20
_SEARCH_BYTES = 1 << 16


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so tasks and the driver resolve the same location."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def create_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(fs_path, compression=None)


class FileBytes(AbstractContextManager):
    """A file reader with ``bytes``-like slicing and search that keeps only a buffer in memory."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_filesystem(path)
        self._file = file_system.open_input_file(fs_path)
        self._size = self._file.size()
        self._origin, self._buffer = 0, b""

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._origin or stop > self._origin + len(self._buffer):
            self._origin = start
            self._buffer = self._file.read_at(max(stop - start, _BUFFER_BYTES), start)
        return self._buffer[start - self._origin : stop - self._origin]

    def find(self, pattern: bytes, start: int) -> int:
        for offset in range(start, self._size, _SEARCH_BYTES):
            if (
                index := self[offset : offset + _SEARCH_BYTES + len(pattern)].find(
                    pattern
                )
            ) >= 0:
                return offset + index
        return -1


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
