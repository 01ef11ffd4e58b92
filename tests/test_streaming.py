"""Streaming results match batch results regardless of batching, duplicates and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clipyard.catalog import jobs
from clipyard.definitions import load_definition
from clipyard.model import CHANNEL_REQUESTS, COMMENTS, RESPONSES
from clipyard.storage.table import MissingTableError, Table
from clipyard.storage.warehouse import Warehouse
from clipyard.streaming.bursts import stream_comment_bursts
from clipyard.streaming.live_tables import LiveWarehouse, stream_ingest
from clipyard.streaming.runner import IncrementalTable
from clipyard.streaming.tracking import read_fetch_health, stream_fetch_health
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    START,
    arrow_table,
    append_stream_file,
    response,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_data_restart_and_batch_replay(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    rng = random.Random(2)
    source_specs = (RESPONSES, CHANNEL_REQUESTS, COMMENTS)
    arrivals = {
        spec: [(rng.randrange(3), row) for row in tables[spec.name]]
        for spec in source_specs
    }

    def land_batch(batch_index):
        for spec, rows in arrivals.items():
            append_stream_file(
                tmp_path / "landing",
                spec,
                [row for arrival_index, row in rows if arrival_index == batch_index],
            )

    def run_job():
        return jobs()[name](spark, str(tmp_path / "landing"), str(tmp_path / "out"), 1)

    def append_then_fail(*args, original_append=Table.append):
        original_append(*args)
        raise RuntimeError("stopped before the checkpoint")

    land_batch(0)
    run_job()
    land_batch(1)
    land_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "append", append_then_fail)
        run_job()
    assert_matches_sql(
        run_job(), write_tables(tmp_path / "whole", **tables), load_definition(name)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_skips_incomplete_and_superseded_commits(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=2)
    ignored_tables = generate_edge_case_tables(seed=3)
    store = Warehouse(spark, str(tmp_path / "store"))

    def commit_tables(write_fn, rows_by_table, row_slice=slice(None)):
        for spec in (RESPONSES, CHANNEL_REQUESTS, COMMENTS):
            df = spark.createDataFrame(
                arrow_table(spec, rows_by_table[spec.name][row_slice]), spec.ddl
            )
            write_fn(store.table(spec), df.coalesce(1))

    commit_tables(Table.append, ignored_tables)
    commit_tables(Table.replace, tables, slice(0, None, 2))
    commit_tables(Table.append, ignored_tables)
    for marker in tmp_path.glob("store/*/0000/00/00000003-append/_SUCCESS"):
        marker.unlink()
    jobs()[name](spark, store.location, str(tmp_path / "out"))
    commit_tables(Table.append, tables, slice(1, None, 2))
    result_df = jobs()[name](spark, store.location, str(tmp_path / "out"))
    assert_matches_sql(
        result_df, write_tables(tmp_path / "whole", **tables), load_definition(name)
    )


def test_running_stream_ingests_new_commits_alongside_plain_files(spark, tmp_path):
    first, second = (response("videos", "v", fetched_at=START) for _ in range(2))
    store = Warehouse(spark, write_tables(tmp_path, api_responses=[first])).branch(
        [RESPONSES]
    )
    output_dir = str(tmp_path / "out")

    def wait_for_responses(expected_count):
        deadline = time.monotonic() + 120
        while [
            row.responses for row in read_fetch_health(spark, output_dir).collect()
        ] != [expected_count]:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_fetch_health, spark, store, output_dir, interval="0.2 seconds"
        )
        try:
            wait_for_responses(1)
            df = spark.createDataFrame(
                arrow_table(RESPONSES, [first, second]), RESPONSES.ddl
            )
            store.table(RESPONSES).append(df)
            wait_for_responses(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_missing_or_unsupported_stream_source_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        stream_fetch_health(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot follow"):
        stream_comment_bursts(spark, LiveWarehouse(spark, str(tmp_path)))


def test_late_comment_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_burst_sizes(*times):
        comments = [
            (f"m{h}{m}", "v", "", "", START.replace(hour=h, minute=m)) for h, m in times
        ]
        append_stream_file(tmp_path, COMMENTS, comments)
        bursts_df = stream_comment_bursts(spark, str(tmp_path), str(tmp_path / "out"))
        return sorted(row.comment_total for row in bursts_df.collect())

    assert ingest_and_get_burst_sizes(
        (0, 0), (0, 30), (1, 0), (2, 0), (2, 1), (2, 2), (2, 33)
    ) == [3, 3]
    assert ingest_and_get_burst_sizes((1, 30), (0, 0)) == [7]
    assert ingest_and_get_burst_sizes((2, 3), (9, 0), (9, 30), (10, 30), (11, 0)) == [9]
    assert ingest_and_get_burst_sizes((10, 0), (0, 45)) == [5, 10]


def test_comment_batch_skips_stored_slots_outside_its_time_range(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    output_dir = tmp_path / "out"

    def ingest_comments(count, hours):
        timestamp_expr = f"timestamp_ntz'2015-01-01' + make_dt_interval(0, {hours})"
        df = spark.range(count).selectExpr(
            "'m' || id", "md5('v' || id % 5000)", "''", "''", timestamp_expr
        )
        store.table(COMMENTS).append(df.toDF(*COMMENTS.columns).coalesce(1))
        return stream_comment_bursts(spark, store, str(output_dir))

    ingest_comments(20_000, "int(id)")
    # Deliberately corrupt the stored Parquet data pages, leaving only the footers intact.
    for file in output_dir.glob("comment_slots/**/*.parquet"):
        data = file.read_bytes()
        footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
        file.write_bytes(data[:4] + b"?" * (footer_offset - 4) + data[footer_offset:])
        file.with_name(f".{file.name}.crc").unlink()
    assert ingest_comments(15_000, 30_000).filter("comment_total = 3").count() == 5000


def test_stream_with_trigger_interval_ingests_new_files_using_rocksdb_state(
    spark, tmp_path
):
    ok_response = response("videos", "v", fetched_at=START)
    append_stream_file(tmp_path, RESPONSES, [ok_response])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_fetch_health, spark, str(tmp_path), interval="0.2 seconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            failed_response = response("videos", "v", fetched_at=START, status=500)
            append_stream_file(tmp_path, RESPONSES, [ok_response, failed_response])
            query.processAllAvailable()
            metrics = query.lastProgress.stateOperators[0].customMetrics
        finally:
            query.stop()
    assert_rows_equal(future.result(), [("videos", START, 2, 1, 0, 0.5)])
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_incremental_table_applies_each_batch_once_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    incremental_table = IncrementalTable(
        table, lambda df: df.agg(F.sum("id").alias("id")), compact_after=3
    )
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5]:
        incremental_table.add(spark.range(3), batch_id)
    assert_rows_equal(incremental_table.read(), [(18,)])
    assert len(table.paths()) <= 3


def test_compacting_small_batches_does_not_rewrite_large_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    incremental_table = IncrementalTable(
        table, lambda df: df.coalesce(1), compact_after=4
    )
    incremental_table.add(spark.range(200_000), 0)
    (large_commit_path,) = table.paths()
    for batch_id in range(1, 20):
        incremental_table.add(spark.range(1), batch_id)
    assert table.paths()[0] == large_commit_path and len(table.paths()) <= 6
    assert incremental_table.read().count() == 200_019
