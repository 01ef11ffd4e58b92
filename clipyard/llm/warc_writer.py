"""Write web pages as Zstandard-compressed WARC archives.

An archive begins with its dictionary in a skippable frame and has one frame per record, as in the
IIPC's "Zstandard Compression for WARC Files". Each task streams its records into uniquely named
files. The job then commits a manifest of those files and their frame-aligned byte ranges. The
manifest is the source of truth: files from failed tasks are ignored, and the output is incomplete
until it is committed.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial, reduce
from itertools import chain, pairwise

import pyarrow as pa
import zstandard
from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import UnknownException, convert_exception
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    to_json,
    when,
)

from clipyard.llm.files import create_file, qualify_path
from clipyard.llm.tasks import make_portable
from clipyard.llm.warc import (
    ARCHIVE_SUFFIX,
    CONTENT_ID_HEADER,
    DICTIONARY_MAGIC,
    MANIFEST_FOLDER,
    MANIFEST_TABLE,
    PAGE_ID_HEADER,
    RANGES_SCHEMA,
)
from clipyard.operators.joins import skew_join
from clipyard.storage.paths import find_paths, hadoop_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_RANGE_BYTES = 8 << 20
_MULTIPLE_FAILURES_ERROR = "[STAGE_MATERIALIZATION_MULTIPLE_FAILURES]"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    becomes a ``response`` record and the others become ``revisit`` records. Output rolls over to a
    new archive at ``archive_bytes``. Records are dated ``captured_at``, which defaults to now.

    Null html is written as an empty payload, and payloads are never truncated. A null or empty url
    is written as ``about:blank``, and whitespace in urls is percent-encoded. Null ids sort lowest.
    Duplicate rows get distinct record ids, extra columns are ignored, and empty input produces no
    records.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    record = _build_record(date.strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = _with_originals(_build_captures(pages), revisit_bytes).select(
        record.alias("record")
    )
    spark = pages.sparkSession
    if find_paths(spark, folder):
        raise FileExistsError(f"Archives need a new folder, but {folder} exists.")
    file_system, manifest_path = hadoop_path(spark, f"{folder}/{MANIFEST_FOLDER}")
    file_system.mkdirs(manifest_path)
    write_fn = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        archive_bytes=archive_bytes,
    )
    # The manifest has only one row per few megabytes, so it is fastest to read as a single file.
    writer = (
        records.mapInArrow(make_portable(write_fn), RANGES_SCHEMA).repartition(1).write
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    try:
        writer.parquet(f"{folder}/{MANIFEST_TABLE}")
    except Py4JJavaError as error:
        # Two stages read the pages. If both fail at once, unwrap and raise the underlying error.
        if (error.java_exception.getMessage() or "").startswith(
            _MULTIPLE_FAILURES_ERROR
        ):
            cause = convert_exception(error.java_exception.getCause())
            if not isinstance(cause, UnknownException):
                raise cause from error
        raise


def _build_captures(pages: DataFrame) -> DataFrame:
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    uri = reduce(
        lambda acc, c: replace(acc, lit(c), lit(f"%{ord(c):02X}")), "\t\n\r ", url
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select("page_id", uri.alias("uri"), payload.alias("payload"))
    # Payload digests use SHA-1, which is not collision-resistant, so deduplicate on SHA-256.
    capture = F.struct("page_id", "uri", sha2("payload", 256).alias("content"))
    return captures.select(capture.alias("capture"), "payload")


def _with_originals(captures: DataFrame, revisit_bytes: int) -> DataFrame:
    """For captures sharing a payload, add their ``original`` and its uniqueness flag ``is_single``.

    Payloads are shuffled by capture, so duplicate content is spread across partitions.
    """
    candidates = (
        captures.filter(length("payload") >= revisit_bytes).groupBy("capture").count()
    )
    candidates = candidates.withColumn("content", col("capture.content"))
    last = F.max(
        F.struct(col("capture").alias("original"), expr("count = 1 AS is_single"))
    )
    groups = candidates.groupBy("content").agg(
        last.alias("last"), count("*").alias("captures")
    )
    originals = groups.filter("captures > 1").select("content", "last.*")
    duplicates = skew_join(candidates, originals, "content").drop("content", "count")
    joined = skew_join(captures, duplicates, "capture", "left")
    return joined.withColumn("serial", monotonically_increasing_id())


def _build_record(date: str) -> Column:
    """Serialize a WARC record. Its id depends on ``serial`` unless revisits must reference it."""
    capture = col("capture")
    original = col("original")
    is_single = col("is_single")
    is_revisit = capture != original
    unique_id = _record_id(F.struct(capture, "serial"), date)
    original_id = when(is_single, _record_id(original, date))
    http_headers = format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast(
        "binary"
    )
    block = when(is_revisit, http_headers).otherwise(concat(http_headers, "payload"))
    warc_headers = _format_headers(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": coalesce(when(~is_revisit, original_id), unique_id),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("capture.uri"),
            PAGE_ID_HEADER: col("capture.page_id"),
            CONTENT_ID_HEADER: original["content"],
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, original_id),
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(block),
        }
    )
    return concat(warc_headers.cast("binary"), block, lit(b"\r\n\r\n"))


def _format_headers(headers: Mapping[str, Column]) -> Column:
    """Format the version line, one line per non-null header, and a trailing blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _record_id(capture: Column, date: str) -> Column:
    """Derive a version 8 UUID from a hash of the date and capture."""
    digest = sha2(concat(lit(date), to_json(capture)), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition using a dictionary trained on its first records; yield manifest rows."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    samples = _take_bytes(records, _TRAINING_BYTES)
    dictionary = _train_dictionary(samples)
    dict_frame = b""
    if dictionary:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dict_frame = struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(samples, records))
    ranges = iter(
        lambda: b"".join(_take_bytes(frames, min(_RANGE_BYTES, archive_bytes))), b""
    )
    for first_range in ranges:
        yield _write_archive(
            folder, chain([dict_frame + first_range], ranges), archive_bytes
        )


def _write_archive(
    folder: str, ranges: Iterator[bytes], target_bytes: int
) -> pa.RecordBatch:
    """Write ranges to a new file until it reaches ``target_bytes``; return their manifest rows."""
    name = f"pages-{uuid.uuid4().hex}{ARCHIVE_SUFFIX}"
    bounds = [0]
    with create_file(f"{folder}/{name}") as file:
        for frames in ranges:
            bounds.append(bounds[-1] + file.write(frames))
            if bounds[-1] >= target_bytes:
                break
    file_info = {"archive": name, "size": bounds[-1]}
    return pa.RecordBatch.from_pylist(
        [file_info | {"start": a, "end": b} for a, b in pairwise(bounds)]
    )


def _take_bytes(chunks: Iterator[bytes], num_bytes: int) -> list[bytes]:
    """Consume chunks until they total at least ``num_bytes`` or the iterator is exhausted."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if (num_bytes := num_bytes - len(chunk)) <= 0:
            break
    return buffer


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the archive's optional dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return None
