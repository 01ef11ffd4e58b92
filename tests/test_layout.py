"""Test that reorganizing a harvest and compacting its commits preserve all rows. Responses are synthetic."""

import random

import pytest

from clipyard.definitions import load_definition
from clipyard.model import CHANNEL_REQUESTS, RESPONSES
from clipyard.plans.layout import organize_harvest
from clipyard.sources.landing import LANDED_FILES, last_delivery
from clipyard.storage.warehouse import Warehouse
from tests.builders import append_stream_file, order, response
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.stopping import snapshot_tables

COPIED_TABLES = (RESPONSES, CHANNEL_REQUESTS)


@pytest.fixture
def given(tmp_path):
    return tmp_path / "given"


@pytest.fixture
def harvest(spark, tmp_path):
    return Warehouse(spark, tmp_path / "harvest")


@pytest.fixture
def organize(spark, given, harvest):
    def append_and_organize(*responses):
        if responses:
            append_stream_file(given, RESPONSES, responses)
        return organize_harvest(spark, str(given), harvest.location)

    return append_and_organize


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_organize_harvest_copies_all_rows_and_matches_sql(
    spark, request, harvest, tables
):
    data_dir = request.getfixturevalue(tables)
    result = organize_harvest(spark, data_dir, harvest.location)
    assert_matches_sql(result, data_dir, load_definition("responses_by_endpoint"))
    assert snapshot_tables(harvest, COPIED_TABLES) == snapshot_tables(
        Warehouse(spark, data_dir), COPIED_TABLES
    )


def test_failure_after_manifest_compaction_preserves_delivery_numbering(
    harvest, organize
):
    organize(response("videos", "a"))
    manifest = harvest.table(LANDED_FILES)
    manifest.replace_from(manifest.paths()[0], manifest.read())
    organize(response("videos", "b"))
    assert last_delivery(manifest) == 2
    assert_rows_equal(harvest.read(RESPONSES).select("request_id"), [("a",), ("b",)])
