"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re

import pyarrow as pa
import pytest

from clipyard.llm import queries
from clipyard.llm.decontamination import find_contamination
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    frame,
    edge_case_rows,
    generate_text,
)


def benchmark(spark, rows):
    return frame(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(doc_id, text, items, containment):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        window_size, shingle_size = min(len(item), 10), min(len(item), 3)
        offsets = range(window_size - shingle_size + 1)
        for item_window in (
            item[i : i + window_size]
            for i in range(len(item) - window_size + 1)
            if item
        ):
            for start in range(len(words) - window_size + 1):
                doc_window = words[start : start + window_size]
                num_matches = sum(
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if num_matches >= containment * len(offsets):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_ids - {None}),
    )


def collect_overlaps(spark, rows, items, containment=1.0):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), 10, containment
    )
    return [
        (
            *row[:3],
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in result.collect()
    ]


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_exact_and_edited_passages_match_reference(spark, many_partitions, containment):
    rng = random.Random(5)
    passages = [
        generate_text(f"item {n}", length)
        for n, length in enumerate([16, 12, 10, 9, 4])
    ]
    items = [
        *enumerate(passages),
        *[(10, passages[0]), (10, passages[0]), (11, None), (12, "?!"), (13, "École")],
        *[(14, "ho ho"), (15, "la " * 11), (None, "no id at all")],
    ]
    texts = ["ho ho ho, HO! x ho", "la " * 9, "la " * 13, "No id at all.", *passages]
    for i in range(40):
        words = rng.choice(passages).split()[rng.randrange(3) :]
        if i % 2:
            words[rng.randrange(len(words))] = "edit"
        texts.append(
            f"{generate_text(i, i % 3)} {', '.join(words).upper()} {generate_text(-i, 2)}"
        )
    rows = [*edge_case_rows(300), *enumerate(texts), (4, passages[0]), (4, passages[1])]
    expected = [reference_overlap(*row, items, containment) for row in rows]
    assert_rows_equal(collect_overlaps(spark, rows, items, containment), expected)


def test_matches_at_end_of_long_text_but_not_across_documents(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [
        (1, f"{generate_text(1, 300_000)} {item}"),
        *[(2, item[:22]), (3, item[23:])] * 6,
    ]
    expected = [(1, 300_010, 10, list(range(300_000, 300_010)), [7])]
    expected += [(2, 4, 0, [], []), (3, 6, 0, [], [])] * 6
    assert_rows_equal(collect_overlaps(spark, rows, [(7, item)]), expected)


def test_fully_contaminated_long_text_yields_single_span(spark):
    item = generate_text("item", 40)
    docs = documents(spark, [(1, f"{item} " * 2500)])
    result = find_contamination(docs, benchmark(spark, [(7, item)]))
    assert_rows_equal(result, [(1, 100_000, 100_000, [(0, 100_000)], [7])])


def test_empty_documents_or_benchmark(spark):
    assert collect_overlaps(spark, [], [(1, "a b")]) == []
    assert collect_overlaps(spark, [(1, "a b")], []) == [(1, 2, 0, [], [])]


def test_query_matches_sql_on_sample_data(spark, sample):
    assert_matches_definition(
        queries.benchmark_overlap(spark, sample), sample, "benchmark_overlap"
    )
