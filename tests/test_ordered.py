"""Test that ordered scans match plain window functions when a hot key spans many partitions."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from clipyard.operators.distribution import median_of_ranked, ranked_values
from clipyard.operators.ordered import (
    collapse_runs,
    with_lookback_columns,
    running_minimum,
    running_totals,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


def reference_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(params=[11, 300], ids=["slices of one or two rows", "large slices"])
def events(request):
    """Return events skewed to one key, with a middle run of equal values spanning several partitions."""
    rng = random.Random(request.param)
    size = request.param
    keys = ["hot"] * 8 + ["a", "z", None]
    return [
        (
            rng.choice(keys),
            position,
            1 if size < 4 * position < 3 * size else rng.choice([1, 2, None]),
        )
        for position in range(size)
    ]


@pytest.fixture
def rows(spark, events):
    return spark.createDataFrame(events, "key string, at int, value int")


@pytest.mark.parametrize("depth", [1, 4])
def test_lookback_crosses_partition_boundaries(rows, depth):
    def build_columns(window):
        return {"earlier": collect_list("at").over(window.rowsBetween(-depth, -1))}

    expected = rows.withColumns(build_columns(reference_window()))
    assert_rows_equal(
        with_lookback_columns(rows, ["key"], ["at"], depth, build_columns), expected
    )


def test_running_totals_accumulate_across_partitions(rows):
    expected = rows.select(
        "*",
        F.sum("at").over(reference_window()),
        F.sum("at").over(Window.partitionBy("key")),
    )
    assert_rows_equal(running_totals(rows, ["key"], ["at"], ["at"]), expected)


def test_running_minimum_skips_all_null_partitions(rows):
    sparse_df = rows.withColumn("value", when(col("value") == 2, -col("at")))
    expected = sparse_df.withColumn("value", F.min("value").over(reference_window()))
    assert_rows_equal(running_minimum(sparse_df, ["key"], ["at"], "value"), expected)


def test_runs_are_merged_across_partitions(rows, events):
    expected = []
    for key in {event[0] for event in events}:
        group = [event for event in events if event[0] == key]
        runs = [
            list(run) for _, run in itertools.groupby(group, key=lambda event: event[2])
        ]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], n + 1, len(run), next_starts[n]) for n, run in enumerate(runs)
        ]
    assert_rows_equal(collapse_runs(rows, ["key"], ["at"], "value"), expected)


@pytest.mark.parametrize("column", ["at", "value"])
def test_median_is_exact(rows, column):
    values_by_key = defaultdict(list)
    for key, value in rows.select("key", column).dropna(subset=column).collect():
        values_by_key[key].append(value)
    medians_df = (
        ranked_values(rows, ["key"], column)
        .groupBy("key")
        .agg(median_of_ranked(column))
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }
