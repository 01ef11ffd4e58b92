"""Test approximate aggregations against their error bounds, and verify sentiment summaries."""

import bisect
import math
from collections import defaultdict

import pytest

from clipyard.model import COMMENTS
from clipyard.plans.audience import approx_audience_size
from clipyard.plans.comment_text import approx_frequent_comment_words, comment_sentiment
from clipyard.plans.performance import BENCHMARKED_COLUMNS, approx_video_quantiles
from clipyard.storage.warehouse import Warehouse
from tests.builders import START, build_channel_tables, write_tables
from tests.compare import assert_rows_equal, run_sql_definition, run_sql


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write tables with groups too large for exact sketches and counts beyond double precision."""
    tables = build_channel_tables({"c": [{"video_id": "v0"}, {"video_id": "v1"}]})
    tables["videos"] += [
        {"video_id": f"u{n}", "published_at": START, "view_count": n * n % 99_991}
        for n in range(60_000)
    ]
    tables["videos"] += [
        {"video_id": f"w{n}", "published_at": START, "like_count": 2**60 + 1001 * n + 1}
        for n in range(9)
    ]
    comments = [
        (
            f"m{n}",
            f"v{n % 2}",
            f"w{int(1000 / (n % 997 + 1))}",
            f"a{n % 40_000}",
            timestamp,
        )
        for n in range(60_000)
        for timestamp in [START.replace(year=2020 + n % 3)]
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), video_comments=comments, **tables
    )


@pytest.fixture(params=["sample", "awkward", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_audience_size_is_within_tolerance(spark, folder):
    exact = {
        row[:2]: row[2] for row in run_sql_definition(folder, "exact_audience_size")
    }
    estimated = {
        row[:2]: row[2] for row in approx_audience_size(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_audience_size_ignores_row_order_and_duplicates(spark, crowded):
    shuffled_warehouse = Warehouse(spark, crowded).branch()
    comments_df = shuffled_warehouse.read(COMMENTS)
    shuffled_warehouse.table(COMMENTS).replace(
        comments_df.union(comments_df).repartition(7)
    )
    assert_rows_equal(
        approx_audience_size(spark, shuffled_warehouse, 10),
        approx_audience_size(spark, crowded, 10),
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    query = f"SELECT year(published_at), {', '.join(BENCHMARKED_COLUMNS)} FROM videos"
    for year, *values in run_sql(folder, query)[1]:
        for metric, value in zip(BENCHMARKED_COLUMNS, values):
            if year is not None and value is not None:
                groups[year, metric].append(value)

    result = approx_video_quantiles(spark, folder).collect()
    assert {row[:2]: row.video_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        values = sorted(groups[row[:2]])
        tolerance = 0.001 * row.video_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_finds_all_frequent_words(spark, folder):
    exact = run_sql_definition(folder, "comment_word_counts")
    threshold = sum(count for _, count in exact) / 1000
    frequent = [(word, count) for word, count in exact if count >= threshold]
    assert_rows_equal(approx_frequent_comment_words(spark, folder), frequent)


def test_sentiment_per_video_and_channel(spark, tmp_path):
    # These comments are synthetic test data.
    comments = [
        ("m1", "v1", "Love it"),
        ("m1", "v1", "Love it"),
        ("m2", "v1", "first"),
        ("m3", "v2", "Great"),
        ("m3", "v2", "Edit: the worst"),
        ("m4", "unknown", "Great"),
        ("m5", "v2", None),
        (None, "v2", "Great"),
    ]
    video1 = {"video_id": "v1"}
    video2 = {"video_id": "v2"}
    tables = build_channel_tables(
        {"both": [video1, video1, video2], "one": [video2], "silent": []}
    )
    result_df = comment_sentiment(
        spark, write_tables(tmp_path, video_comments=comments, **tables)
    )
    strong_score = math.floor(1e6 * 3 / math.sqrt(9 + 15)) / 1e6
    expected = [
        ("both", "v1", 2, 1, 1, 0, strong_score / 2),
        ("both", "v2", 1, 0, 0, 1, -strong_score),
        ("both", None, 3, 1, 1, 1, 0.0),
        ("one", "v2", 1, 0, 0, 1, -strong_score),
        ("one", None, 1, 0, 0, 1, -strong_score),
    ]
    assert_rows_equal(result_df, expected)
