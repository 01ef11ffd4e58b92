"""Test that patches have low write amplification and column profiling avoids shuffling text values."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, concat, length, lit, sha2, xxhash64

from clipyard.model import PLAYLISTS
from clipyard.operators.profile import profile_columns
from clipyard.plans.maintenance import compact_tables, upsert
from clipyard.storage.paths import stored_bytes
from clipyard.storage.table import Table
from clipyard.storage.warehouse import Warehouse
from clipyard.streaming.runner import StreamSource
from tests.builders import write_tables
from tests.compare import assert_rows_equal, collect_rows
from tests.measure import bytes_shuffled


def frame(spark, rows, *columns):
    values = ", ".join(f"({', '.join(f'int({v})' for v in row)})" for row in rows)
    return (
        spark.sql(f"VALUES {values}".replace("None", "null")).toDF(*columns).coalesce(1)
    )


def test_patches_apply_in_order_with_bounded_commit_count(spark, tmp_path):
    table = Table(spark, str(tmp_path / "pairs"), "a int, b int")
    rng = random.Random(1)
    values = [None, 1, 2, 3, 4, 5]
    expected = [(a, b) for a in values for b in values] * 2
    frame(spark, expected, "a", "b").write.parquet(f"{table.folder}.parquet")
    for step in range(18):
        added = [tuple(rng.choices(values, k=2)) for _ in range(3)]
        if step % 4:
            delete_key = rng.choice(expected)[: rng.choice([1, 2, 2])]
            table.patch(
                frame(spark, added, "a", "b"),
                frame(spark, [delete_key], *"ab"[: len(delete_key)]),
            )
            expected = [row for row in expected if row[: len(delete_key)] != delete_key]
        else:
            table.append(frame(spark, added, "a", "b"))
        expected += added
        if step % 6 == 5:
            assert_rows_equal(table.read(), expected)
    assert len(table.paths()) < 10


def test_single_row_upsert_grows_table_by_under_one_percent(spark, tmp_path):
    store = Warehouse(spark, tmp_path)
    df = spark.range(1_000_000).selectExpr(
        "string(id) AS playlist_id", "hex(id) AS channel_id"
    )
    store.table(PLAYLISTS).append(df)
    bytes_before = stored_bytes(spark, store.location)
    merged_df = upsert(
        store, PLAYLISTS, spark.sql("VALUES ('7', 'new')").toDF(*PLAYLISTS.columns)
    )
    assert 0 < stored_bytes(spark, store.location) - bytes_before < bytes_before / 100
    assert_rows_equal(
        merged_df.groupBy("outcome").count(), [("updated", 1), ("unchanged", 999_999)]
    )
    assert_rows_equal(store.read(PLAYLISTS).filter("playlist_id = '7'"), [("7", "new")])


def test_failed_patch_does_not_commit_deletes(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.patch(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), spark.range(2)
        )
    table.patch(table.no_rows(), spark.range(1))
    assert_rows_equal(table.read(), [(1,)])


def test_patched_table_supports_branching_streaming_and_compaction_to_plain_parquet(
    spark, tmp_path
):
    store = Warehouse(
        spark, write_tables(tmp_path / "store", playlists=[("p", "c"), ("q", "c")])
    )
    table, batches = store.table(PLAYLISTS), []

    def run_stream():
        source = StreamSource(spark, store, [PLAYLISTS])
        output = Warehouse(spark, tmp_path / "stream")
        source.run(
            lambda df: df,
            lambda batch_df, _: batches.append(collect_rows(batch_df)),
            output,
        )

    run_stream()
    updates_df = spark.sql("VALUES ('p', 'd')").toDF(*PLAYLISTS.columns)
    table.patch(updates_df, updates_df.select("playlist_id"))
    run_stream()
    assert batches[1:] == [[("p", "d")]]
    assert_rows_equal(store.branch().read(PLAYLISTS), [("p", "d"), ("q", "c")])

    patched_paths = table.paths()
    assert_rows_equal(
        compact_tables(spark, store), [("playlists", path) for path in patched_paths]
    )
    assert_rows_equal(spark.read.parquet(*table.paths()), [("p", "d"), ("q", "c")])


@pytest.mark.parametrize("digest", [xxhash64, length], ids=["sound", "colliding"])
def test_distinct_counts_are_exact_despite_hash_collisions(spark, digest):
    prefix = "x" * 40
    texts = [
        None,
        None,
        "",
        "a",
        "A",
        "a",
        prefix + "a",
        prefix + "a",
        prefix + "b",
        prefix + "cc",
    ]
    df = spark.createDataFrame([(text, 1) for text in texts], "text string, one bigint")
    assert_rows_equal(
        profile_columns({"full": df, "none": df.select("text").limit(0)}, digest),
        [
            ("full", "text", 10, 2, 6),
            ("full", "one", 10, 0, 1),
            ("none", "text", 0, 0, 0),
        ],
    )


def test_unique_long_texts_are_not_shuffled(spark):
    long_text = concat(
        *[sha2(concat(col("id") % 19_900, lit(c)), 512) for c in "abcdefgh"]
    )
    profile_df = profile_columns(
        {"texts": spark.range(20_000).select(long_text.alias("text"))}
    )
    assert_rows_equal(profile_df, [("texts", "text", 20_000, 0, 19_900)])
    assert 100 * 1024 < bytes_shuffled(profile_df) < 0.02 * 20_000 * 1024
