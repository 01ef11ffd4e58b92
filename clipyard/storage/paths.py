"""Path utilities for any file system that Spark can read."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared folder, grouped by application for cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/clipyard-{app_id}/{label}-{uuid.uuid4().hex}"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, glob = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list data files' ``path``, ``length`` and ``_metadata`` without opening them."""
    files = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    file_metadata = files.select("path", "length", "_metadata")
    return file_metadata.coalesce(spark.sparkContext.defaultParallelism)


def modified_at(spark: SparkSession, path: str) -> int:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getFileStatus(jvm_path).getModificationTime()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _process_temp_folder()


@cache
def _process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="clipyard-")
