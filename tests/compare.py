"""Compare results with expected rows, or with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import math
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clipyard.definitions import load_definition
from clipyard.model import ENGLISH_COMMENTS, TONE_LEXICON
from tests.builders import ALL_TABLES

_OPTIONAL_TABLES = (ENGLISH_COMMENTS, TONE_LEXICON)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(folder: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the statement in DuckDB and return its schema, as Spark dtypes, and its rows."""
    connection = duckdb.connect()
    optional_specs = [
        spec
        for spec in _OPTIONAL_TABLES
        if Path(folder, f"{spec.name}.parquet").exists()
    ]
    for spec in (*ALL_TABLES, *optional_specs):
        connection.sql(
            f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
        )
    result = connection.sql(statement)
    types = [_SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    return list(zip(result.columns, types)), result.fetchall()


def run_sql_definition(folder: str, name: str) -> list[tuple]:
    return run_sql(folder, load_definition(name))[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates; floats are compared with a tolerance."""
    row_lists = [
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    if not ordered:
        row_lists = [sorted(rows, key=_sort_key) for rows in row_lists]
    for got, wanted in zip_longest(*row_lists, fillvalue=()):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert (
            rows_match
        ), f"got {got}, expected {wanted}; {len(row_lists[0])} rows for {len(row_lists[1])}"


def assert_matches_sql(
    result: DataFrame, folder: str, statement: str, ordered=False
) -> None:
    dtypes, rows = run_sql(folder, statement)
    assert result.dtypes == dtypes, f"got {result.dtypes}, expected {dtypes}"
    assert_rows_equal(result, rows, ordered)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
