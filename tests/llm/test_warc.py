"""Test WARC reading and writing with round trips and manually built archives."""

import base64
import hashlib
import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
import zstandard
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, raise_error

from clipyard.llm import queries, warc
from clipyard.llm.warc import DICTIONARY_MAGIC, ArchiveError, index_pages, read_archives
from clipyard.llm.warc_writer import write_archives
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_matches_definition, frame, generate_text


def pages(spark, rows):
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def record(block=b"hello", version="WARC/1.0", **header_overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2024-02-29T12:00:00Z",
        "WARC-Target-URI": "http://example.org/",
        "Content-Length": len(block),
        **{name.replace("_", "-"): value for name, value in header_overrides.items()},
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{version}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path, many_partitions):
    large, small = "é" * 500, "é" * 499 + "e"
    # A synthetic page and URL that mimic the enclosing WARC format.
    warc_like_html = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00P*M\x18\x00\x00\x00\x00"
    )
    rows = [
        *[(n, f"http://example.org/{n}", large) for n in (1, 9, 2, 2, None)],
        *[(n, "", small) for n in (3, 4)],
        (5, None, None),
        (6, "http://example.org/a b\r\nWARC-Type: revisit", ""),
        (7, "http://example.org/é ", warc_like_html),
        *[(8, "http://example.org/long", generate_text("long", 400_000))] * 2,
    ]
    write_archives(pages(spark, rows), str(tmp_path / "out"))
    records_df = read_archives(spark, str(tmp_path / "out"))

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 9
        type_and_ref = ("revisit", 9) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert_rows_equal(
        index_pages(records_df),
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )
    headers = [row.headers for row in records_df.select("headers").collect()]
    record_types = {h["warc-record-id"]: h["warc-type"] for h in headers}
    assert len(record_types) == len(rows)
    assert {
        record_types[h["warc-refers-to"]] for h in headers if "warc-profile" in h
    } == {"response"}
    target_uris = {h["warc-target-uri"] for h in headers}
    assert {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    } < target_uris


def test_archives_are_readable_by_standard_zstd_decoder(spark, tmp_path):
    rows = [
        (n, "http://example.org/", f"<p>{generate_text(n, 200)}</p>")
        for n in range(150)
    ]
    write_archives(pages(spark, rows), str(tmp_path / "out"), archive_bytes=10_000)
    files, decompressed = list((tmp_path / "out").glob("[!.]*.warc.zst")), b""
    for data in (file.read_bytes() for file in files):
        magic, size = struct.unpack_from("<II", data)
        assert magic == DICTIONARY_MAGIC
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
            data, read_across_frames=True
        )
        decompressed += reader.readall()
    assert len(files) > 3
    assert all(
        f"\r\n\r\n{html}\r\n\r\n".encode() in decompressed for _, _, html in rows
    )


def test_corruption_is_isolated_to_affected_record(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    valid_frame = compress(record(WARC_Block_Digest=digest, Note="folded\r\n  line"))
    # These frames are deliberately corrupted for the test.
    corrupt_frames = {
        "Content-Length says": compress(record(Content_Length=4)),
        "does not end": compress(record() + record()),
        "no number": compress(record(Content_Length="five")),
        "warc-date is missing": compress(record(WARC_Date=None)),
        "no UTC time": compress(record(WARC_Date="yesterday")),
        "WARC version": compress(record(version="HTTP/1.1")),
        "malformed": compress(record(Note="x\r\nno colon")),
        "warc-block-digest": compress(record(b"hullo", WARC_Block_Digest=digest)),
        "more than 1000 bytes": compress(record(bytes(2000))),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "frame descriptor": b"junk between frames",
        "cut off": valid_frame[:-9],
    }
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(valid_frame + data for data in corrupt_frames.values())
    )
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path), max_record_bytes=1000)
    rows = records_df.orderBy("offset").collect()

    assert len(rows) == 2 * len(corrupt_frames)
    assert {
        (row.payload, row.headers["note"], row.length, row.error) for row in rows[::2]
    } == {(b"hello", "folded line", len(valid_frame), None)}
    assert [
        message
        for message, row in zip(corrupt_frames, rows[1::2])
        if message not in row.error
    ] == []
    with pytest.raises(ArchiveError, match="a.warc.zst at byte"):
        index_pages(records_df)


def test_revisit_resolves_when_original_is_duplicated(spark, tmp_path):
    write_archives(
        pages(spark, [(n, "", "x" * 1000) for n in (1, 2, 2)]), str(tmp_path / "a b%20")
    )
    index_df = index_pages(read_archives(spark, str(tmp_path / "a b%20")))
    expected = [(1, 1000, "revisit", 2), *[(2, 1000, "response", None)] * 2]
    assert_rows_equal(index_df.drop("payload_digest"), expected)


def test_reports_incomplete_writes_and_missing_files_but_ignores_orphan_files(
    spark, tmp_path
):
    pages_df = spark.range(0, 250, 1, 5).selectExpr(
        "id AS page_id", "'' AS url", "hex(id) AS html"
    )
    incomplete_dir = tmp_path / "stopped"
    complete_dir = tmp_path / "whole"
    with pytest.raises(SparkRuntimeException):
        write_archives(
            pages_df.filter(assert_true(col("page_id") < 249).isNull()),
            str(incomplete_dir),
        )
    with pytest.raises(ArchiveError, match="not finished"):
        read_archives(spark, str(incomplete_dir))

    write_archives(pages_df, str(complete_dir), archive_bytes=2000)
    missing_file, truncated_file, *_ = complete_dir.glob("*.warc.zst")
    (complete_dir / "from-a-lost-task.warc.zst").write_bytes(missing_file.read_bytes())
    assert index_pages(read_archives(spark, str(complete_dir))).count() == 250
    missing_file.unlink()
    truncated_file.write_bytes(b"")
    assert read_archives(spark, str(complete_dir)).dropna(subset="error").count() == 2
    (complete_dir / warc.MANIFEST_TABLE / "_SUCCESS").unlink()
    with pytest.raises(ArchiveError, match="not finished"):
        read_archives(spark, str(complete_dir))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(complete_dir))


def test_concurrent_stage_failures_raise_underlying_error(spark, tmp_path, monkeypatch):
    with pytest.raises(SparkRuntimeException) as exc_info:
        spark.range(1).select(raise_error("bad page")).collect()
    # Simulate the failure, since a real one depends on stage timing.
    message = "[STAGE_MATERIALIZATION_MULTIPLE_FAILURES] Multiple failures (2)"
    multi_stage_error = spark._jvm.org.apache.spark.SparkException(
        message, exc_info.value._origin
    )

    def fail_write(*_):
        raise Py4JJavaError("The write failed.", multi_stage_error)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_write)
    with pytest.raises(SparkRuntimeException, match="bad page"):
        write_archives(pages(spark, []), str(tmp_path / "out"))


def test_returns_each_record_and_error_exactly_once_for_any_range_size(spark, tmp_path):
    dictionary = zstandard.ZstdCompressionDict(record() * 3)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    blocks = [random.Random(n).randbytes(n * 37 % 900) for n in range(40)]
    # Every seventh record is deliberately malformed for the test.
    frames = [
        compress(record(b, "WARC/1.1" if n % 7 else "?")) for n, b in enumerate(blocks)
    ]
    (tmp_path / "a.warc.zst").write_bytes(dictionary_frame + b"".join(frames))
    full_read, *split_reads = (
        sorted(
            read_archives(spark, str(tmp_path), range_bytes=size)
            .drop("headers")
            .collect()
        )
        for size in (1 << 20, 1000, 97)
    )
    assert [row.payload for row in full_read] == [
        b if n % 7 else None for n, b in enumerate(blocks)
    ]
    assert split_reads == [full_read, full_read]


def test_reads_range_over_two_gigabytes_with_bounded_memory(tmp_path):
    frame_bytes = zstandard.compress(record())
    skip_bytes = 3 << 30
    with open(tmp_path / "large.warc.zst", "wb") as file:
        file.write(struct.pack("<II", warc.SKIPPABLE_MAGIC, skip_bytes))
        file.seek(8 + skip_bytes)
        size = file.tell() + file.write(frame_bytes * 100)
    tracemalloc.start()
    rows = list(warc._read_range(f"file:{file.name}", size, 0, size, limit=1000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [row["payload"] for row in rows] == [b"hello"] * 100 and peak < 4 << 20


def test_archived_pages_on_sample_tables(spark, sample):
    assert_matches_definition(
        queries.archived_pages(spark, sample), sample, "archived_pages"
    )


def test_handles_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert index_pages(read_archives(spark, str(tmp_path / "out"))).collect() == []
