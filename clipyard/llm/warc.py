"""Read Zstandard-compressed WARC archives.

An archive may begin with a dictionary in a skippable frame. All other frames are either skippable
or contain exactly one record, so a corrupt frame loses only that record. Files are also splittable:
each task loads the dictionary and then streams one byte range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    sequence,
    sha1,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.llm.files import FileBytes, qualify_path
from clipyard.llm.tasks import SLICE_SIZE, make_portable
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize
from clipyard.storage.paths import find_paths, list_files

ARCHIVE_SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "WARC-Page-ID"
# Shared by a response and its revisits, even when duplicate pages leave no unique record to refer to.
CONTENT_ID_HEADER = "WARC-Content-ID"
# The writer creates this subfolder first and commits the table inside it last.
MANIFEST_FOLDER = "_manifest"
MANIFEST_TABLE = f"{MANIFEST_FOLDER}/ranges"
RANGES_SCHEMA = "archive string, size bigint, start bigint, end bigint"

# Magic numbers for skippable frames (the first of 16), dictionary frames and regular frames.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
_CHUNK_BYTES = 4096
_RECORDS_SCHEMA = """archive string, offset bigint, length bigint, headers map<string, string>,
    payload binary, error string"""


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed, or a folder of archives is incomplete."""


_CORRUPTION_ERRORS = (ArchiveError, zstandard.ZstdError)


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 30,
    range_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives in ``folder`` into a DataFrame with one row per record.

    ``archive``, ``offset`` and ``length`` locate the record's frame. ``headers`` has lowercase
    names, with repeated headers joined by commas. ``payload`` is the content block without any
    HTTP headers.

    Validates the frame checksum, WARC version, mandatory headers, declared length and digests. A
    frame that is invalid or decompresses to more than ``max_record_bytes`` produces a row with only
    its location and an ``error``, and reading resumes at the next frame. Empty files produce no
    rows. File size is unlimited: a task holds only one record and a small buffer in memory.

    A folder created by ``write_archives`` is read using its manifest. An uncommitted manifest raises
    ``ArchiveError``; an archive that is missing or has changed size produces an ``error`` row.
    In any other folder, ``*.warc.zst`` files are split at the first valid record after every
    ``range_bytes``. A split point inside an archive nested in a record produces an ``error`` row.
    """
    if not find_paths(spark, f"{folder}/{MANIFEST_FOLDER}"):
        ranges = _split_into_ranges(spark, folder, range_bytes)
    elif find_paths(spark, f"{folder}/{MANIFEST_TABLE}/_SUCCESS"):
        ranges = spark.read.schema(RANGES_SCHEMA).parquet(f"{folder}/{MANIFEST_TABLE}")
        path = concat_ws("/", lit(qualify_path(spark, folder)), "archive")
        ranges = ranges.withColumn("archive", path)
    else:
        raise ArchiveError(f"The writing of the archives in {folder} has not finished.")
    (total_bytes,) = ranges.selectExpr("zeroifnull(sum(end - start))").first()
    num_partitions = max(
        total_bytes // range_bytes, spark.sparkContext.defaultParallelism
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
    read_fn = make_portable(
        partial(_read_ranges, layout=arrow_schema, limit=max_record_bytes)
    )
    return ranges.repartition(num_partitions).mapInArrow(read_fn, _RECORDS_SCHEMA)


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit in ``records``, resolving revisits to their responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to``, the page that a revisit duplicates. Size and digest are computed from the actual
    payload and are null for a revisit whose response is missing. Raises ``ArchiveError`` if any
    record has an error.
    """
    headers = col("headers")
    join_key_headers = CONTENT_ID_HEADER.lower(), "warc-refers-to", "warc-record-id"
    metadata = records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        coalesce(*[headers[name] for name in join_key_headers]).alias("holder"),
        concat("archive", lit(" at byte "), "offset", lit(": "), "error").alias(
            "damage"
        ),
    )
    metadata = materialize(metadata, "records")
    if error_row := metadata.select("damage").dropna().first():
        raise ArchiveError(error_row.damage)
    responses = metadata.where("record_type = 'response'")
    payloads = responses.select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = skew_join(revisits, payloads.distinct(), "holder", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "holder", "damage"
    )


def _split_into_ranges(spark: SparkSession, folder: str, range_bytes: int) -> DataFrame:
    """Split files into byte ranges with a null ``size``, which tasks align to frame boundaries."""
    files = list_files(spark, [folder]).where(col("path").endswith(ARCHIVE_SUFFIX))
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    return (
        files.where("length > 0")
        .select(col("path").alias("archive"), starts.alias("start"))
        .withColumns(
            {"size": lit(None).cast("bigint"), "end": col("start") + range_bytes}
        )
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema, limit: int
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for byte_range in batch.to_pylist():
            for row in _read_range(**byte_range, limit=limit):
                rows.append({"archive": byte_range["archive"], **row})
                if (
                    size := size + row["length"] + len(row.get("payload", b""))
                ) > SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)


def _read_range(
    archive: str, size: int | None, start: int, end: int, limit: int
) -> Iterator[dict]:
    try:
        with FileBytes(archive) as data:
            if size not in (None, len(data)):
                raise ArchiveError(
                    f"the archive has {len(data)} bytes instead of {size}"
                )
            decompressor = zstandard.ZstdDecompressor()
            # A corrupt dictionary is reported when the range containing it is read.
            with suppress(*_CORRUPTION_ERRORS):
                decompressor = _create_decompressor(data, limit)
            if size is None:
                start, end = (
                    _find_record_boundary(decompressor, data, offset, limit)
                    for offset in (start, end)
                )
            yield from _read_frames(decompressor, data, start, end, limit)
    except (ArchiveError, FileNotFoundError) as error:
        yield {"offset": start, "length": end - start, "error": str(error)}


def _read_frames(
    decompressor: zstandard.ZstdDecompressor,
    data: FileBytes,
    start: int,
    stop: int,
    limit: int,
) -> Iterator[dict]:
    while start < stop:
        end = None
        try:
            if _read_uint32(data, start) & ~0xF == SKIPPABLE_MAGIC:
                end = _find_skippable_frame_end(data, start)
                if start == 0:
                    decompressor = _create_decompressor(data, limit)
            else:
                content, end = _decode_frame(decompressor, data, start, limit)
                yield {"offset": start, "length": end - start, **_parse_record(content)}
        except _CORRUPTION_ERRORS as error:
            end = end or _find_next_frame(data, start)
            yield {"offset": start, "length": end - start, "error": str(error)}
        start = end
    if start > stop:
        raise ArchiveError("the range ends within a frame; read with larger ranges")


def _find_record_boundary(
    decompressor: zstandard.ZstdDecompressor, data: FileBytes, offset: int, limit: int
) -> int:
    """Find the first valid record at or after ``offset``. Adjacent ranges get the same boundary."""
    while 0 < offset < len(data):
        with suppress(*_CORRUPTION_ERRORS):
            _parse_record(_decode_frame(decompressor, data, offset, limit)[0])
            break
        offset = _find_next_frame(data, offset)
    return min(offset, len(data))


def _find_next_frame(data: FileBytes, start: int) -> int:
    offset = data.find(_FRAME_MAGIC, start + 1)
    return offset if offset > 0 else len(data)


def _read_uint32(data: FileBytes, start: int) -> int:
    return int.from_bytes(data[start : start + 4], "little")


def _find_skippable_frame_end(data: FileBytes, start: int) -> int:
    end = start + 8 + _read_uint32(data, start + 4)
    if end > len(data):
        raise ArchiveError("a skippable frame is cut off")
    return end


def _create_decompressor(data: FileBytes, limit: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the first frame's (possibly compressed) dictionary, if any."""
    default_decompressor = zstandard.ZstdDecompressor()
    if _read_uint32(data, 0) != DICTIONARY_MAGIC:
        return default_decompressor
    content = data[8 : _find_skippable_frame_end(data, 0)]
    if content.startswith(_FRAME_MAGIC):
        content, _ = _decode_frame(default_decompressor, content, 0, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    data: FileBytes | bytes,
    start: int,
    limit: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``start`` and return its content and end offset."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    end = start
    while not decoder.eof:
        if not (chunk := data[end : end + _CHUNK_BYTES]):
            raise ArchiveError("the frame is cut off")
        content += decoder.decompress(chunk)
        end += len(chunk)
        if len(content) > limit:
            raise ArchiveError(f"the frame holds more than {limit} bytes")
    return bytes(content), end - len(decoder.unused_data)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    headers = _parse_headers(raw_headers.decode(errors="replace"))
    block = body[: int(headers["content-length"])]
    if body[len(block) :] != b"\r\n\r\n":
        raise ArchiveError("the record does not end where Content-Length says")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit":
        _check_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "payload": payload}


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("the record does not begin with a known WARC version")
    headers = {}
    for line in lines:
        if not (header := _HEADER_PATTERN.fullmatch(line)):
            raise ArchiveError("a header line is malformed")
        name = header[1].lower()
        value = header[2].rstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    requires_target = headers.get("warc-type") in _TYPES_WITH_TARGET
    for name in _MANDATORY_HEADERS + ("warc-target-uri",) * requires_target:
        if not headers.get(name):
            raise ArchiveError(f"the header {name} is missing")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("Content-Length is no number")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("WARC-Date is no UTC time")
    return headers


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against a base16 or base32 digest. Unknown algorithms are skipped."""
    algorithm, _, declared = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if declared.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"the content does not match {name}")
