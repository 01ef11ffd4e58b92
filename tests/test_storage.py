"""Table commits are atomic, and a branch never modifies its origin."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from clipyard.model import PLAYLISTS, VIDEOS
from clipyard.plans.quality import src_table_scan
from clipyard.storage.paths import find_paths, scratch_path
from clipyard.storage.table import MissingTableError, PartitionedTable, Table
from clipyard.storage.warehouse import SchemaMismatchError, Warehouse
from tests.builders import write_tables
from tests.compare import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), "id bigint")


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1), tag="batch-1")
    snapshot_df = table.read()
    table.replace(snapshot_df.distinct())

    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(snapshot_df, [(0,), (0,), (1,)])
    assert table.has_commit("batch-1") and not table.has_commit("batch-10")
    assert (table.version(), len(table.paths()), len(table.superseded_paths())) == (
        3,
        1,
        2,
    )


def test_write_without_success_marker_is_ignored(spark, table, tmp_path):
    table.append(spark.range(1))
    uncommitted_dir = tmp_path / "numbers" / "0000" / "00" / "00000002-replace"
    uncommitted_dir.mkdir()
    pq.write_table(pa.table({"id": [99]}), uncommitted_dir / "part-0.parquet")
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    table.append(spark.range(5, 6))
    assert_rows_equal(table.read(), [(0,), (5,)])


def test_flat_layout_table_supports_reads_and_new_commits(spark, table):
    for version, commit_type in enumerate(["append", "replace", "append-batch-1"], 1):
        spark.range(version, version + 1).write.parquet(
            f"{table.folder}/commit={version:08d}-{commit_type}"
        )
    table.append(spark.range(4, 5))
    assert_rows_equal(table.read(), [(2,), (3,), (4,)])
    assert table.version() == 4 and table.has_commit("batch-1")
    table.replace_from(table.paths()[1], spark.range(5, 6))
    assert_rows_equal(table.read(), [(2,), (5,)])


def test_reading_missing_table_raises_until_created(table):
    with pytest.raises(MissingTableError, match="numbers"):
        table.read()
    table.create_if_absent()
    assert table.read().isEmpty()


def test_partitioned_table_overwrites_only_incoming_partitions(spark, tmp_path):
    daily_table = PartitionedTable(spark, str(tmp_path), "day int, n int", "day")
    for rows in ([(1, 10), (2, 20), (2, 21)], [(2, 22), (3, 30)], []):
        daily_table.append(spark.createDataFrame(rows, daily_table.schema))
    assert_rows_equal(daily_table.read(), [(1, 10), (2, 22), (3, 30)])


def test_branch_and_origin_writes_are_isolated(spark, tmp_path):
    origin = Warehouse(spark, write_tables(tmp_path, playlists=[("p1", "c")]))
    branch = origin.branch()
    origin.table(PLAYLISTS).append(spark.createDataFrame([("p2", "c")], PLAYLISTS.ddl))
    branch.table(PLAYLISTS).append(spark.createDataFrame([("p3", "c")], PLAYLISTS.ddl))
    assert_rows_equal(origin.read(PLAYLISTS), [("p1", "c"), ("p2", "c")])
    assert_rows_equal(branch.read(PLAYLISTS), [("p1", "c"), ("p3", "c")])

    for warehouse, owned_path_count in [(branch, 1), (origin, 2)]:
        warehouse.table(PLAYLISTS).replace(warehouse.read(PLAYLISTS))
        assert len(warehouse.table(PLAYLISTS).superseded_paths()) == owned_path_count


def test_schema_mismatch_is_reported_per_column(spark, tmp_path):
    folder = write_tables(tmp_path)
    pq.write_table(pa.table({"video_id": [1]}), tmp_path / f"{VIDEOS.name}.parquet")
    message = (
        "videos: video_id should be string but is bigint; video_name .* is missing"
    )
    with pytest.raises(SchemaMismatchError, match=message):
        src_table_scan(spark, folder)


def test_schema_is_validated_for_every_commit(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, videos=[{"video_id": "v"}]))
    warehouse.table(VIDEOS).append(warehouse.read(VIDEOS).drop("view_count"))
    warehouse.table(VIDEOS).append(warehouse.read(VIDEOS))
    with pytest.raises(SchemaMismatchError, match="view_count .* is missing"):
        src_table_scan(spark, warehouse)


def test_direct_parquet_read_does_not_expose_superseded_commits(spark, table):
    for _ in range(2):
        table.replace(spark.range(1))
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.folder)
    assert_rows_equal(spark.read.parquet(*table.paths()), [(0,)])


def test_active_commits_are_found_without_listing_full_history(
    table, tmp_path, monkeypatch
):
    commit_types = {5: "replace", 10_001: "since6", 10_003: "append-last"}
    for version in range(1, 10_004):
        name = f"{version:08d}-{commit_types.get(version, 'append')}"
        commit_dir = tmp_path / "numbers" / name[:4] / name[4:6] / name
        commit_dir.mkdir(parents=True)
        (commit_dir / "_SUCCESS").touch()
    listed_paths = []

    def find_paths_spy(spark, pattern):
        matches = find_paths(spark, pattern)
        listed_paths.extend(matches)
        return matches

    monkeypatch.setattr("clipyard.storage.table.find_paths", find_paths_spy)
    assert [int(path.split("/")[-1][:8]) for path in table.paths()] == [
        5,
        10_001,
        10_002,
        10_003,
    ]
    assert table.latest_tag() == "last" and len(listed_paths) < 220


def test_scratch_path_does_not_modify_spark_context():
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert "/clipyard-app/rows-" in scratch_path(session, "rows")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/cp/"}
    )
    assert scratch_path(configured_session, "rows").startswith(
        "hdfs:/cp/clipyard-app/rows-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
