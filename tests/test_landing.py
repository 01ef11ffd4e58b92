"""Test that each landing file is ingested once. All responses, including malformed ones, are synthetic."""

from datetime import timedelta

import pytest

from clipyard.model import RESPONSES
from clipyard.sources.landing import (
    CURRENT_RESPONSES,
    MALFORMED_LINES,
    read_landed_responses,
)
from clipyard.storage.paths import stored_bytes
from clipyard.storage.warehouse import Warehouse
from clipyard.streaming.runner import StreamSource
from tests.builders import START, write_landing_file, response
from tests.compare import assert_rows_equal


@pytest.fixture
def harvest(spark, tmp_path):
    return Warehouse(spark, tmp_path / "harvest")


@pytest.fixture
def land(spark, tmp_path, harvest):
    def ingest():
        current_df = read_landed_responses(
            spark, str(tmp_path / "landing"), harvest.location
        )
        return current_df.select(
            "endpoint", "request_id", "page_token", "body", "attempts"
        )

    return ingest


def test_rerun_ingests_only_new_files(spark, tmp_path, harvest, land):
    def run_stream():
        def collect_batch(batch_df, _):
            batches.append(sorted(row.body for row in batch_df.collect()))

        source = StreamSource(spark, harvest, [RESPONSES])
        source.run(lambda df: df, collect_batch, Warehouse(spark, tmp_path / "stream"))

    batches = []
    duplicate = response("videos", "twice", body="same")
    first = [
        response("videos", name, body="old")
        for name in ("newer", "failed", "late", "quiet")
    ]
    first += [
        duplicate,
        response("captions", "newer", body="other", page_token="t"),
        "{cut",
    ]
    second = [
        duplicate,
        response("videos", "newer", body="new"),
        response("videos", "failed", body="error", status=500),
        response("videos", "late", body="older", fetched_at=START - timedelta(days=1)),
        response("videos", "fresh", body="first"),
    ]
    old_file = write_landing_file(tmp_path / "landing", first)
    land()
    run_stream()
    old_file.write_bytes(b"?" * old_file.stat().st_size)
    write_landing_file(
        tmp_path / "landing" / "day=2", [*second, "{}"], "odd [name] {1,2}%20.jsonl"
    )
    assert_rows_equal(
        land(),
        [
            ("videos", "newer", None, "new", 2),
            ("videos", "failed", None, "old", 2),
            ("videos", "late", None, "old", 2),
            ("videos", "quiet", None, "old", 1),
            ("videos", "twice", None, "same", 1),
            ("videos", "fresh", None, "first", 1),
            ("captions", "newer", "t", "other", 1),
        ],
    )
    run_stream()
    assert batches[1:] == [sorted(row["body"] for row in second)]
    malformed_df = harvest.read(MALFORMED_LINES).select("line", "reason")
    assert_rows_equal(
        malformed_df, [("{cut", "bad_json"), ("{}", "missing:response_id")]
    )
    rewritten_df = harvest.table(CURRENT_RESPONSES).read_commit("delivery-2")
    assert rewritten_df.filter("request_id = 'quiet'").isEmpty()

    bytes_before = stored_bytes(spark, harvest.location)
    land()
    assert stored_bytes(spark, harvest.location) == bytes_before


def test_ingest_with_missing_directory_empty_directory_and_growing_file(tmp_path, land):
    with pytest.raises(FileNotFoundError):
        land()
    (tmp_path / "landing").mkdir()
    assert land().isEmpty()
    rows = [response("videos", name, body="") for name in "ab"]
    for count in (1, 2):
        write_landing_file(tmp_path / "landing", rows[:count], "growing.jsonl")
        assert_rows_equal(
            land(), [("videos", name, None, "", 1) for name in "ab"[:count]]
        )
