"""Test field discovery and commenter erasure on raw response bodies. Rows built here are synthetic."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clipyard.definitions import load_definition
from clipyard.model import COMMENT_POLLS, COMMENTS, ENGLISH_COMMENTS, RESPONSES
from clipyard.plans.erasure import UnexpectedOutputVersionError, erase_commenters
from clipyard.plans.fields import discover_response_fields
from clipyard.storage.warehouse import Warehouse
from tests.builders import (
    START,
    comment_item,
    append_stream_file,
    response,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.stopping import snapshot_tables, stopped_at

ERASED_TABLES = (COMMENTS, ENGLISH_COMMENTS, RESPONSES, COMMENT_POLLS)


def test_field_discovery_matches_hand_computed_results(spark, tmp_path, empty):
    next_day = START + timedelta(days=1)
    nested_body = '{"a": 1, "\\u0061": [[1e999, "2"], [], null], "b.c": {}, "b": {"c": {}, "": true}}'
    duplicate = response("x", "r", body=nested_body, fetched_at=START)
    invalid_bodies = [
        None,
        "",
        "[]",
        "1",
        '{"a": NaN}',
        '{"a": 1} {}',
        '{"a": ',
        "{'a': 1}",
    ]
    rows = [
        duplicate,
        duplicate,
        response("x", "r", body=' {"a": []}\n', fetched_at=next_day),
    ]
    rows += [
        response("x", "r", status=500),
        *[response("y", "r", body=body) for body in invalid_bodies],
    ]
    first_day_fields = [
        ("$.a[]", "array", 2),
        ("$.a[]", "null", 1),
        ("$.a[][]", "number", 1),
    ]
    first_day_fields += [
        ("$.a[][]", "string", 1),
        ("$.b", "object", 1),
        ("$.b.c", "object", 2),
    ]
    assert_rows_equal(
        discover_response_fields(spark, write_tables(tmp_path, api_responses=rows)),
        [
            ("x", "$", "object", 2, 2, 1.0, START, next_day),
            ("x", "$.a", "array", 2, 2, 1.0, START, next_day),
            *[
                ("x", *field, 1, 0.5, START, START)
                for field in [*first_day_fields, ("$.b.", "boolean", 1)]
            ],
        ],
    )
    assert discover_response_fields(spark, empty).isEmpty()


def test_field_discovery_matches_sql_on_sample(spark, sample):
    result = discover_response_fields(spark, sample)
    assert_matches_sql(result, sample, load_definition("plainly_named_fields"))


@pytest.fixture
def commented(spark, tmp_path):
    to_erase = comment_item("m", "v", "SECRET", "gone")
    retained = comment_item("n", "v", "Hi", "Gone")
    invalid = comment_item(None, "w", "SECRET", "gone", published="never")
    escaped = json.dumps(to_erase).replace("gone", "\\u0067one")
    edge_case_body = f'{{"items": [{escaped}], "x": 1.10e400, "items" : [ null,{escaped} , {{"y": 0.10}}] }}'
    duplicate = response("commentThreads", "v", [to_erase, retained, invalid], "next")
    rows = [
        duplicate,
        duplicate,
        response(
            "commentThreads", "v", body=edge_case_body, status=500, page_token="t"
        ),
        response("commentThreads", "v", body=json.dumps({"items": [to_erase]})[:-1]),
        response("commentThreads", "clean", [retained]),
        response("videos", "v", body="not JSON"),
    ]
    comments = [("m", video, "SECRET", "gone") for video in ("v", "v", None)]
    comments += [
        ("n", "v", "Hi", "Gone"),
        ("o", None, "Hi", None),
        ("p", "w", "Hi", ""),
    ]
    data_dir = write_tables(
        tmp_path / "given", api_responses=rows, video_comments=comments
    )
    append_stream_file(
        Path(data_dir), COMMENT_POLLS, [response("commentThreads", "p", [to_erase])]
    )
    append_stream_file(Path(data_dir), ENGLISH_COMMENTS, comments[:1])
    return data_dir, retained


def test_erasure_removes_all_author_data_and_preserves_other_data(
    spark, commented, tmp_path
):
    (data_dir, retained), output_dir = commented, str(tmp_path / "erased")
    with stopped_at(RESPONSES, "replace", rows_written=2):
        erase_commenters(spark, data_dir, output_dir, ["gone"])
    assert_rows_equal(
        erase_commenters(spark, data_dir, output_dir, ["gone"]),
        [
            ("video_comments", "v", 2, 1),
            ("video_comments", None, 1, 1),
            ("english_comments", "v", 1, 0),
            ("api_responses", "v", 5, 4),
            ("comment_polls", "p", 1, 0),
        ],
    )
    files = list(Path(output_dir).rglob("*.parquet"))
    assert files and not any(
        "SECRET" in str(pq.read_table(file).to_pylist()) for file in files
    )
    bodies = [
        row.body
        for row in sorted(Warehouse(spark, output_dir).read(RESPONSES).collect())
    ]
    assert json.loads(bodies[0]) == {"items": [retained], "nextPageToken": "next"}
    edge_case_body = '{"items":[null,{"y": 0.10}],"x":1.10e400}'
    clean_body = json.dumps({"items": [retained]})
    assert bodies[1:] == [bodies[0], edge_case_body, None, clean_body, "not JSON"]

    rerun_dir = str(tmp_path / "again")
    assert erase_commenters(spark, output_dir, rerun_dir, "gone").isEmpty()
    first, second = (
        snapshot_tables(Warehouse(spark, path), ERASED_TABLES)
        for path in (output_dir, rerun_dir)
    )
    assert first == second
    for existing_dir in (data_dir, output_dir):
        with pytest.raises(UnexpectedOutputVersionError):
            erase_commenters(spark, data_dir, existing_dir, ["Gone"])


def test_campaign_authors_are_erased_from_the_sample(spark, sample):
    authors = {
        author for (author,) in run_sql(sample, load_definition("campaign_authors"))[1]
    }

    def extract_authors(row):
        if "body" not in row:
            return [row["author"]]
        try:
            items = json.loads(row["body"]).get("items") or []
        except (AttributeError, TypeError, ValueError):
            return []
        for name in ("snippet", "topLevelComment", "snippet", "authorDisplayName"):
            if not all(isinstance(item, dict | None) for item in items):
                return []
            items = [(item or {}).get(name) for item in items]
        return items if row["endpoint"] == "commentThreads" else []

    counts = Counter(
        (spec.name, row.get("request_id", row.get("video_id")), author in authors)
        for spec in ERASED_TABLES
        for row in pq.read_table(f"{sample}/{spec.name}.parquet").to_pylist()
        for author in extract_authors(row)
    )
    expected = [
        (t, v, n, counts[t, v, False])
        for (t, v, is_erased), n in counts.items()
        if is_erased
    ]
    assert expected
    assert_rows_equal(erase_commenters(spark, sample), expected)
