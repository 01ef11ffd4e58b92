"""Test reading landed responses. The malformed bodies and lines are synthetic."""

import json
from datetime import datetime

import pytest

from clipyard.model import RESPONSES
from clipyard.sources.endpoints import VIDEO_DETAILS
from clipyard.sources.harvest import Harvest
from clipyard.sources.landing import MALFORMED_LINES, read_landed_responses
from clipyard.sources.records import read_items, read_records
from clipyard.sources.responses import current_responses
from clipyard.storage.table import Table
from clipyard.storage.warehouse import read_table
from tests.builders import (
    START,
    channel_item,
    comment_item,
    playlist_item,
    response,
    video_item,
    build_channel_responses,
)
from tests.compare import assert_rows_equal

VALID_BODIES = [
    "{}",
    ' {"items": null, "unknown": [{"a": 1}]}\n',
    '{"items": [null]}',
    '{"items": [{"id": 7, "snippet": {"title": "[Live] {\\"a\\": 1}"}}]}',
]
MALFORMED_BODIES = [
    None,
    "",
    "<html></html>",
    "null",
    '{"items": [{"id": "v"}',
    '{"items": []} and more',
    '{"items": []}{"items": []}',
    '{"items": []},{"items": []}',
    '{"items": []}]}',
    '[{"items": []}]',
    "{'items': []}",
    '{"items": [], "n": NaN}',
    '{"items": [],}',
    '{"items": {}}',
    '{"items": ["v"]}',
    '{"items": [{"statistics": ""}]}',
    '{"items": [{"snippet": {"title": {"a": 1}}}]}',
    '{"items": [{"statistics": {"viewCount": [1]}}]}',
    '{"nextPageToken": [], "items": []}',
]


@pytest.fixture
def landed(spark):
    return lambda rows: spark.createDataFrame(rows, RESPONSES.ddl)


def test_body_must_be_single_json_object_matching_schema(landed):
    rows = [
        response("videos", str(body), body=body)
        for body in VALID_BODIES + MALFORMED_BODIES
    ]
    rows += [response("videos", str(status), status=status) for status in (None, 404)]
    failures_df = read_items(landed(rows), [VIDEO_DETAILS]).select(
        "request_id", "failure"
    )
    assert dict(failures_df.collect()) == {
        **dict.fromkeys(VALID_BODIES),
        **dict.fromkeys(map(str, MALFORMED_BODIES), "bad_json"),
        **dict.fromkeys(["None", "404"], "http_error"),
    }


def test_current_response_prefers_success_then_time_then_id(landed):
    later = datetime(2026, 1, 1)
    rows = [
        response("videos", "a", response_id=1, fetched_at=START),
        response("videos", "a", response_id=2, fetched_at=later, status=None),
        response("videos", "b", response_id=3, fetched_at=later, body="cut"),
        response("videos", "b", response_id=4, fetched_at=START),
        response("videos", "c", response_id=6, fetched_at=START, status=500),
        response("videos", "c", response_id=5, fetched_at=START, status=None),
        response("videos", "c", response_id=7, fetched_at=START, page_token=""),
    ]
    current_df = current_responses(landed(rows * 2))
    assert_rows_equal(current_df.select("response_id"), [(1,), (3,), (6,), (7,)])


def test_validation_errors_are_reported_per_field(landed):
    items = [
        video_item("sound", duration="live", viewCount=5, likeCount=None),
        video_item("junk", published="soon", likeCount="many"),
        video_item("bare") | {"statistics": None, "contentDetails": {"caption": ""}},
    ]
    responses_df = landed([response("videos", "v", items)])
    valid_row, invalid_row, incomplete_row = read_records(
        responses_df, [VIDEO_DETAILS]
    ).collect()
    assert (
        valid_row.valid,
        valid_row.view_count,
        valid_row.like_count,
        valid_row.duration_s,
    ) == (True, 5, 0, None)
    assert dict(invalid_row.faults) == {
        "published_at": "bad_time",
        "like_count": "bad_counter",
    }
    assert dict(incomplete_row.faults) == {
        "statistics": "missing",
        "duration_s": "missing",
    }
    assert "many" in invalid_row.payload and valid_row.payload is None


def test_page_audit_detects_gaps_cycles_and_orphaned_pages(landed):
    page_chains = {
        "empty": [(None, None)],
        "long": [(None, "z"), ("z", "a"), ("a", None)],
        "gap": [(None, "z"), ("a", None)],
        "loop": [(None, "z"), ("z", "z")],
        "headless": [("z", None)],
        "two ends": [(None, None), ("z", None)],
        "unfetched": [],
    }
    rows = [
        response("channels", name, [channel_item(name, playlist_id=name)])
        for name in page_chains
    ]
    for name, pages in page_chains.items():
        items = [] if name == "empty" else [playlist_item(name, name, "v"), {}]
        rows += [
            response("playlistItems", name, items, next_token, page_token=token)
            for token, next_token in pages
        ]
    expected = [
        (name, len(chain), 2 * len(chain), name == "long")
        for name, chain in page_chains.items()
    ]
    assert_rows_equal(
        Harvest(landed(rows)).page_audit(), [("empty", 1, 0, True), *expected[1:]]
    )


def test_comments_are_limited_to_first_fifty_threads_of_first_page(landed):
    threads = [comment_item(f"m{n}", "v") for n in range(60)]
    threads[1] = comment_item("m1", "v", author=None)
    rows = [
        *build_channel_responses("c", ["v"]),
        response("commentThreads", "v", threads, next_token="t"),
        response(
            "commentThreads", "v", [comment_item("second page", "v")], page_token="t"
        ),
        response("commentThreads", "unlisted", [comment_item("elsewhere", "unlisted")]),
    ]
    comments_df = Harvest(landed(rows)).comments().select("comment_id")
    assert_rows_equal(comments_df, [(f"m{n}",) for n in range(50) if n != 1])


def test_malformed_landing_lines_are_quarantined(spark, tmp_path):
    def build_json_line(**fields):
        return json.dumps(response("videos", **fields), default=datetime.isoformat)

    precise_timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    old_line = build_json_line(request_id="a")
    new_line = build_json_line(request_id="a", body="", fetched_at=precise_timestamp)
    failed_line = build_json_line(
        request_id="b", status=None, body=None, fetched_at=START
    )
    malformed_lines = [
        new_line[:20],
        new_line + new_line,
        '{"endpoint": "videos"}',
        old_line.replace("2025-03", "spring"),
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    (landing_dir / "1.jsonl").write_text(
        "\n".join([new_line, "", *malformed_lines[:2], failed_line])
    )
    (landing_dir / "2.jsonl").write_text(
        "\n".join([old_line, new_line, *malformed_lines[2:]])
    )

    current_df = read_landed_responses(spark, str(landing_dir), output_dir)
    assert_rows_equal(
        current_df.select("request_id", "fetched_at", "status", "body", "attempts"),
        [("a", precise_timestamp, 200, "", 2), ("b", START, None, None, 1)],
    )
    malformed_df = Table(
        spark, f"{output_dir}/{MALFORMED_LINES.name}", "line string"
    ).read()
    assert_rows_equal(malformed_df, [(line,) for line in malformed_lines])
    assert read_table(spark, output_dir, RESPONSES).count() == 4
