"""A refresh can be interrupted and retried; comment edits are distinguished from repeated polls."""

import random
from datetime import timedelta

from clipyard.model import COMMENT_POLLS, COMMENTS, PLAYLIST_ITEMS, QUARANTINE
from clipyard.plans.history import comment_edits
from clipyard.plans.refresh import CHANGE_LOG, refresh_warehouse
from clipyard.storage.warehouse import Warehouse
from tests.builders import (
    START,
    comment_item,
    append_stream_file,
    build_channel_tables,
    order,
    response,
    video_item,
    build_channel_responses,
    write_tables,
)
from tests.compare import assert_rows_equal
from tests.measure import bytes_written
from tests.stopping import snapshot_tables, stopped_at


def test_refresh_recovers_tables_and_change_log_after_repeated_failures(
    spark, tmp_path
):
    videos = {name: {"video_id": name} for name in ("old", "junk", "unlisted", "gone")}
    *open_videos, closed_video = videos.values()
    # The invalid view count is synthetic.
    responses = [
        *build_channel_responses("open", ["old", "junk", "new"]),
        response("videos", "junk", [video_item("junk", viewCount="many")]),
        response("channels", "closed", []),
    ]
    folder = write_tables(
        tmp_path,
        api_responses=responses,
        channel_requests=[order("open")],
        video_comments=[
            ("m-old", "old"),
            ("m-old", "old"),
            (None, "gone"),
            (None, "old"),
        ],
        **build_channel_tables({"open": open_videos, "closed": [closed_video]}),
    )
    store = Warehouse(spark, folder).branch()
    for table, write_method in [(PLAYLIST_ITEMS, "patch"), (CHANGE_LOG, "replace")]:
        with stopped_at(table, write_method):
            refresh_warehouse(spark, folder, store)
    assert_rows_equal(
        refresh_warehouse(spark, folder, store),
        [
            ("channels", "open", "updated", 1, 1),
            ("channels", "closed", "deleted", 1, 0),
            ("playlists", "p-closed", "deleted", 1, 0),
            ("playlist_items", "p-open/new", "inserted", 0, 1),
            ("playlist_items", "p-open/unlisted", "deleted", 1, 0),
            ("playlist_items", "p-closed/gone", "deleted", 1, 0),
            ("videos", "old", "updated", 1, 1),
            ("videos", "new", "inserted", 0, 1),
            ("videos", "gone", "deleted", 1, 0),
            ("video_comments", "m-old", "updated", 2, 1),
            ("video_comments", "m-junk", "inserted", 0, 1),
            ("video_comments", "m-new", "inserted", 0, 1),
        ],
    )
    snapshot = snapshot_tables(store)
    expected_titles = {"junk": None, "new": "Title", "old": "Title", "unlisted": None}
    assert [row[:2] for row in snapshot["videos"]] == list(expected_titles.items())
    assert [row[1] for row in snapshot["video_comments"]] == [
        "junk",
        "new",
        "old",
        "old",
    ]
    assert [row[2] for row in snapshot["playlist_items"]] == ["junk", "new", "old"]
    assert store.read(QUARANTINE).count() == 1


def test_refresh_does_not_materialize_stored_rows_for_comparison(spark, tmp_path):
    # The long text is synthetic and random, so it does not compress.
    text = random.Random(1).randbytes(4_000_000).hex()
    comments = [
        ("m-old", "old", text),
        ("split", "old", "stays"),
        ("split", "gone", "goes"),
    ]
    folder = write_tables(
        tmp_path,
        api_responses=[
            *build_channel_responses("open", ["old"]),
            response("channels", "closed", []),
        ],
        channel_requests=[order("open")],
        video_comments=comments,
        **build_channel_tables({"closed": [{"video_id": "gone"}]}),
    )
    store = Warehouse(spark, folder).branch()
    assert (
        bytes_written(spark, lambda: refresh_warehouse(spark, folder, store))
        < len(text) / 4
    )
    log_df = (
        store.read(CHANGE_LOG)
        .filter("table_name = 'video_comments'")
        .drop("table_name")
    )
    assert_rows_equal(log_df, [("m-old", "updated", 1, 1), ("split", "updated", 2, 1)])
    texts_df = store.read(COMMENTS).select("comment_id", "comment_text")
    assert_rows_equal(texts_df, [("m-old", "Text"), ("split", "stays")])


def test_comment_edits_tracks_versions_across_both_pollers(
    spark, tmp_path, many_partitions
):
    def at_hour(hour):
        return START + timedelta(hours=hour)

    def build_poll(hour, *texts, video="v", **overrides):
        items = [
            comment_item("steady", "v"),
            *(comment_item("m", video, text) for text in texts),
        ]
        return response(
            "commentThreads", "v", items, fetched_at=at_hour(hour), **overrides
        )

    first_poll = build_poll(0, "ignored", "a")
    responses = [
        build_poll(9, "a"),
        first_poll,
        first_poll,
        build_poll(1),
        build_poll(2, None),
        build_poll(3, "b", status=500),
    ]
    responses += [
        build_poll(5, "A", response_id=0, video="w"),
        *[build_poll(10 + n, "a") for n in range(200)],
    ]
    polls = [
        build_poll(4, "a", video="w", page_token="t"),
        build_poll(5, "", response_id=0),
        build_poll(6, ""),
    ]
    folder = write_tables(tmp_path, api_responses=responses)
    append_stream_file(tmp_path, COMMENT_POLLS, polls)
    expected = [
        ("m", 1, "v", "a", at_hour(0), at_hour(4), 2),
        ("m", 2, "w", "A", at_hour(5), at_hour(5), 1),
        ("m", 3, "v", "", at_hour(5), at_hour(6), 2),
        ("m", 4, "v", "a", at_hour(9), at_hour(209), 201),
    ]
    assert_rows_equal(comment_edits(spark, folder), expected)
