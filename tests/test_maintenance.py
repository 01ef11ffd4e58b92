"""Test that jobs that modify stored rows produce correct tables, even when interrupted or rerun."""

import json
from datetime import date, datetime

import pytest

from clipyard.model import (
    CHANNELS,
    COMMENTS,
    PLAYLIST_ITEMS,
    QUARANTINE,
    STORED_TABLES,
    VIDEOS,
)
from clipyard.plans import maintenance
from clipyard.plans.history import daily_view_growth
from clipyard.storage.warehouse import Warehouse
from tests.builders import (
    build_channel_tables,
    response,
    video_item,
    build_channel_responses,
    write_tables,
)
from tests.compare import assert_rows_equal, run_sql_definition, collect_rows
from tests.stopping import snapshot_tables, stopped_at


@pytest.fixture
def store(spark, awkward):
    return Warehouse(spark, awkward).branch()


@pytest.mark.parametrize(
    "job, spec",
    [(maintenance.upsert_channels, CHANNELS), (maintenance.upsert_videos, VIDEOS)],
)
def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, awkward, store, job, spec
):
    with stopped_at(spec, "patch"):
        job(spark, awkward, store)
    job(spark, awkward, store)
    assert_rows_equal(
        store.read(spec),
        [row[:-1] for row in run_sql_definition(awkward, job.__name__)],
    )
    assert_rows_equal(
        job(spark, awkward, store).select("outcome").distinct(), [("unchanged",)]
    )
    assert store.table(spec).version() == 1


def test_insert_only_upsert_does_not_rewrite_existing_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        api_responses=build_channel_responses("new", []),
        **build_channel_tables({"old": []})
    )
    merged_df = maintenance.upsert_channels(spark, data_dir, store=data_dir)
    assert_rows_equal(
        merged_df.select("channel_id", "outcome"),
        [("new", "inserted"), ("old", "unchanged")],
    )
    assert len(Warehouse(spark, data_dir).table(CHANNELS).paths()) == 2


def test_sync_applies_exactly_the_reported_changes(spark, awkward, store):
    before = collect_rows(store.read(PLAYLIST_ITEMS))
    changes = collect_rows(maintenance.sync_playlist_items(spark, awkward, store))
    source_rows = run_sql_definition(awkward, "src_playlist_items")
    retained = [row for row in before if (*row[1:], "removed") not in changes]
    added = [
        min(row for row in source_rows if row[1:] == c[:2])
        for c in changes
        if c[2] == "added"
    ]
    assert added and len(retained) < len(before)
    assert_rows_equal(store.read(PLAYLIST_ITEMS), retained + added)
    assert maintenance.sync_playlist_items(spark, awkward, store).isEmpty()


def test_compaction_accounts_for_every_row_once(spark, awkward, store):
    before = collect_rows(store.read(COMMENTS))
    with stopped_at(COMMENTS, "replace"):
        maintenance.compact_comments(spark, awkward, store)
    first_run = collect_rows(maintenance.compact_comments(spark, awkward, store))
    second_run = maintenance.compact_comments(spark, awkward, store)

    assert_rows_equal(second_run, [(*row[:5], 1, 1) for row in first_run])
    assert_rows_equal(store.read(COMMENTS), [row[:5] for row in first_run])
    assert {row[:5] for row in first_run} <= set(before)
    quarantined = [json.loads(row.payload) for row in store.read(QUARANTINE).collect()]
    texts_without_id = [row[2:3] for row in before if row[0] is None]
    assert_rows_equal(
        [(row.get("comment_text"),) for row in quarantined], texts_without_id
    )
    assert sum(row[5] for row in first_run) + len(quarantined) == len(before)


def test_purge_recovers_from_failure_at_each_table(spark, tmp_path):
    exclusive, shared, unlisted = (
        {"video_id": name} for name in ("own", "shared", "unlisted")
    )

    def build_tables(videos_by_channel):
        tables = build_channel_tables(videos_by_channel)
        tables["videos"].append(unlisted)
        return tables | {"video_comments": [*tables["videos"] * 2, {}]}

    remaining = {"failing": [shared], "garbled": [], "unfetched": []}
    responses = [
        response("channels", "closed", []),
        response("channels", "failing", [], status=500),
        response("channels", "garbled", body=""),
    ]
    input_tables = build_tables({"closed": [exclusive, exclusive, shared], **remaining})
    data_dir = write_tables(tmp_path / "given", api_responses=responses, **input_tables)
    expected = snapshot_tables(
        Warehouse(spark, write_tables(tmp_path / "expected", **build_tables(remaining)))
    )

    dry_run_df = maintenance.purge_closed_channels(spark, data_dir)
    assert [row[1:] for row in dry_run_df.collect()] == [
        (1, 3),
        (1, 3),
        (3, 1),
        (1, 2),
        (2, 5),
    ]
    for spec in reversed(STORED_TABLES):
        with stopped_at(spec, "patch"):
            maintenance.purge_closed_channels(spark, data_dir, data_dir)
    maintenance.purge_closed_channels(spark, data_dir, data_dir)
    assert snapshot_tables(Warehouse(spark, data_dir)) == expected
    rerun_df = maintenance.purge_closed_channels(spark, data_dir, data_dir)
    assert {row.removed for row in rerun_df.collect()} == {0}


def test_daily_snapshots_overwrite_by_day_and_retain_history(spark, tmp_path):
    def run_job(name, views_by_day):
        polls = [
            response(
                "videos",
                "v",
                [video_item("v", viewCount=n)],
                fetched_at=datetime(2025, 3, d),
            )
            for d, n in views_by_day.items()
        ]
        data_dir = write_tables(tmp_path / name, api_responses=polls)
        growth_df = daily_view_growth(spark, data_dir, str(tmp_path / "snapshots"))
        return growth_df.select("fetch_day", "view_count", "gap_days", "view_gain")

    run_job("first", {1: 10, 2: 15})
    expected = [(1, 10, None, None), (2, 20, 1, 10), (5, 18, 3, -2)]
    assert_rows_equal(
        run_job("second", {2: 20, 5: 18}),
        [(date(2025, 3, d), *rest) for d, *rest in expected],
    )
