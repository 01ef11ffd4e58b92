"""Scheduled runs load data once it is ready. All responses and channel requests are synthetic."""

import pytest

from clipyard.model import CHANNEL_REQUESTS, QUARANTINE, RESPONSES, VIDEOS
from clipyard.plans import schedule
from clipyard.plans.schedule import LOAD_LOG, scheduled_load
from clipyard.sources.landing import MALFORMED_LINES, Landing
from clipyard.storage.warehouse import Warehouse
from tests.builders import (
    channel_item,
    comment_item,
    playlist_item,
    write_landing_file,
    order,
    response,
    video_item,
    build_channel_responses,
)
from tests.compare import assert_rows_equal
from tests.measure import bytes_read
from tests.stopping import stopped_at


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, tmp_path / "store")


@pytest.fixture
def run(spark, tmp_path, store):
    def land_and_load(responses=(), requested_channels=()):
        if responses:
            write_landing_file(tmp_path / "landing" / "api_responses", responses)
        if requested_channels:
            requests = [
                dict(zip(CHANNEL_REQUESTS.columns, order(name)))
                for name in requested_channels
            ]
            write_landing_file(tmp_path / "landing" / "channel_requests", requests)
        return scheduled_load(spark, str(tmp_path / "landing"), store).drop(
            "table_name"
        )

    return land_and_load


def test_channel_requests_persist_across_empty_and_interrupted_runs(run, store):
    def build_page(video_id, **tokens):
        return response(
            "playlistItems", "p-c", [playlist_item("c", "p-c", video_id)], **tokens
        )

    video_responses = [
        response("videos", v, [video_item(v, viewCount=5)]) for v in ("v1", "v2")
    ]
    channel_response = response("channels", "c", [channel_item("c", views="1")])
    run(
        [channel_response, build_page("v1", next_token="t"), *video_responses, "{cut"],
        ["c"],
    )
    run()
    late_responses = [
        response("channels", "c", [channel_item("c", views="9")]),
        build_page("v2", page_token="t"),
    ]
    with stopped_at(VIDEOS, "append", rows_written=1):
        run(late_responses)
    inserted = [("c", 1, 1, 1), ("p-c", 1, 1, None), ("v1", 3, 1, 5), ("v2", 3, 1, 5)]
    inserted += [("p-c/v1", 3, 1, None), ("p-c/v2", 3, 1, None)]
    assert_rows_equal(run(), inserted)
    assert_rows_equal(run(), inserted)
    assert store.read(LOAD_LOG).count() == len(inserted)
    assert_rows_equal(
        store.read(QUARANTINE).select("reason"), [("incomplete_playlist",)]
    )
    assert_rows_equal(store.read(MALFORMED_LINES).select("line"), [("{cut",)])


def test_run_loads_only_channels_affected_by_new_responses(run, monkeypatch):
    requested_channels = ["idle", "grown", "robbed", "lacking"]
    first_batch = [
        row
        for name in [*requested_channels, "thief"]
        for row in build_channel_responses(name, [f"{name}1"])
    ]
    first_batch += [
        response("commentThreads", "thief1", [comment_item("m-robbed1", "thief1")]),
        response("videos", "lacking1", []),
        response("videos", "unlisted", [video_item("lacking1")]),
    ]
    run(first_batch, requested_channels)

    loaded_channels = []
    original_ingest = schedule.ingest

    def ingest_spy(harvest, store, pending_df, **options):
        loaded_channels.extend(row.channel_id for row in pending_df.collect())
        return original_ingest(harvest, store, pending_df, **options)

    monkeypatch.setattr(schedule, "ingest", ingest_spy)
    # "p-thief" drops the video that won a key conflict with "robbed" and adds one "lacking" needs.
    second_batch = [
        response("commentThreads", "grown1", [comment_item("new", "grown1")]),
        response(
            "playlistItems", "p-thief", [playlist_item("thief", "p-thief", "unlisted")]
        ),
    ]
    inserted_df = run(second_batch).filter("run_no = 2").select("row_key")
    assert_rows_equal(inserted_df, [("new",), ("m-robbed1",), ("lacking1",)])
    assert sorted(loaded_channels) == ["grown", "lacking", "robbed"]


def test_only_files_with_malformed_lines_are_read_twice(spark, tmp_path, store):
    valid_file = write_landing_file(
        tmp_path / "landing", [response("videos", "v", body="x" * 2_000_000)]
    )
    write_landing_file(tmp_path / "landing", ["{cut"])
    landing = Landing(store, {RESPONSES: str(tmp_path / "landing")})
    assert bytes_read(spark, landing.take_up) < 1.5 * valid_file.stat().st_size
    write_landing_file(tmp_path / "landing", ["{nothing sound"])
    landing.take_up()
    assert_rows_equal(
        store.read(MALFORMED_LINES).select("line"), [("{cut",), ("{nothing sound",)]
    )
    assert store.read(RESPONSES).count() == 1
