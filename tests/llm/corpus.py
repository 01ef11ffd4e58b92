"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random

import duckdb
import pyarrow as pa

from clipyard.definitions import load_definition
from tests.compare import assert_rows_equal

# The operators' output and intermediate column names, added to inputs to test for collisions.
CONFLICTING_COLUMNS = (
    "fingerprint node row key total score spans words matches shard slot ids count whole Kept "
    "n_words size _work"
).split()

_SYLLABLES = "ta re mi lo sun ver an el dor pi ka nu".split()


def generate_text(seed, num_words: int) -> str:
    """Generate text from a small vocabulary with a few common words and many rare ones."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3], [2, 3, 2], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def edge_case_rows(long_text_words: int = 150_000) -> list[tuple]:
    """Return (id, text) rows that are null, empty, duplicated, unusual or exceed a task's chunk."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "One"),
        (-5, "ÉCOLE École İstanbul K 日本語 😀 x\x00y"),
        (-6, generate_text("twice", 30)),
        (-6, generate_text("twice", 30)),
        (-7, generate_text("same id", 20)),
        (-7, generate_text("other text", 25)),
        (None, generate_text("no id", 15)),
        (2**63 - 1, generate_text("long", long_text_words)),
    ]


def frame(spark, rows, **types):
    """Create a three-partition DataFrame with the given Arrow types and ``CONFLICTING_COLUMNS``."""
    columns = zip(*rows) if rows else [()] * len(types)
    arrays = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(types.items(), columns)
    }
    extra_arrays = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).repartition(3)


def documents(spark, rows):
    """Create a documents DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang``."""
    padded = [(*row, "xx")[:3] for row in rows]
    return frame(spark, padded, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(nodes, are_linked) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            c for c in components if any(are_linked(node, other) for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: c for c in components for node in c}


def assert_matches_definition(result, folder: str, name: str) -> None:
    """Assert that ``result`` matches the SQL definition ``name`` on the columns the SQL returns."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = connection.sql(load_definition(name))
    assert_rows_equal(result.select(*expected.columns), expected.fetchall())
