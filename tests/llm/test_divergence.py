"""Test source divergences against a pure-Python term-count reference. All text is synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clipyard.llm import divergence
from clipyard.llm.divergence import compute_source_divergences, build_partial_stripes
from clipyard.llm.queries import source_audit
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_matches_definition,
    frame,
    edge_case_rows,
    generate_text,
)


def create_source_df(spark, rows):
    return frame(spark, rows, text=pa.string(), lang=pa.string(), source=pa.string())


def reference_audit(rows, min_documents=10, top_terms=10):
    by_language = defaultdict(list)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        by_language[lang or ""].append(
            (source or "", [t.encode().lower().decode() for t in terms])
        )
    for lang, docs in by_language.items():
        for source, part, values in reference_language_audit(docs, min_documents):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )
            for rank, entry in enumerate(
                ranked[: top_terms if part == "term" else None], 1
            ):
                yield lang, source, part, *entry, rank


def reference_language_audit(docs, min_documents):
    doc_freq = Counter(term for _, terms in docs for term in set(terms))
    vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
    counts = defaultdict(Counter)
    for source, terms in docs:
        counts[source].update(terms)

    def compute_smoothed_shares(term_counts):
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    lang_shares = compute_smoothed_shares(sum(counts.values(), Counter()))
    shares_by_source = {
        source: compute_smoothed_shares(term_counts)
        for source, term_counts in counts.items()
    }
    for source, shares in shares_by_source.items():
        other_sources = {
            name: other for name, other in shares_by_source.items() if name != source
        }
        yield source, "pair", {
            n: sum(term_divergence(shares[t], o[t]) for t in vocab)
            for n, o in other_sources.items()
        }
        overrepresented = [
            term
            for term in vocab
            if counts[source][term] and shares[term] > lang_shares[term]
        ]
        yield source, "term", {
            term: term_divergence(shares[term], lang_shares[term])
            for term in overrepresented
        }


@pytest.mark.parametrize(
    "min_documents, max_cells", [(10, 1_000_000), (1, 1), (2, 3000)]
)
def test_audit_matches_reference_across_spill_thresholds(
    spark, settings, min_documents, max_cells
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(1)
    texts = [text for _, text in edge_case_rows()] + [
        generate_text(n, 80).title() + " A1b_É" for n in range(300)
    ]
    sources = ["hot"] * 4 + ["Web", "web", "é", "😀", "～", "", None]
    rows = [
        (text, rng.choice(["xx", "yy", "", None]), rng.choice(sources))
        for text in texts
    ]
    rows += [
        *rows[-5:],
        ("12 !", "xx", "wordless"),
        ("rare", "zz", "a"),
        (None, "zz", "b"),
    ]
    result = compute_source_divergences(
        create_source_df(spark, rows), min_documents, max_cells=max_cells
    )
    assert_rows_equal(result, list(reference_audit(rows, min_documents)))


def test_two_sources_match_hand_computed_values(spark, many_partitions):
    rows = [
        ("a a a a b", "xx", "first"),
        ("A b b b b", "xx", "second"),
        ("c", "xx", "second"),
    ]
    # Smoothed shares are 666,666,667 and 333,333,334 per source, and 500,000,001 language-wide.
    assert_rows_equal(
        compute_source_divergences(create_source_df(spark, rows), min_documents=2),
        [
            ("xx", "first", "pair", "second", 222_222_220, 1),
            ("xx", "second", "pair", "first", 222_222_220, 1),
            ("xx", "first", "term", "a", 23_809_523, 1),
            ("xx", "second", "term", "b", 23_809_523, 1),
        ],
    )


def test_frequent_term_is_emitted_once_per_partition(spark):
    docs = create_source_df(spark, [("the the end", "xx", "hot")] * 3000)
    stripes = (
        build_partial_stripes(docs, max_cells=100).filter("term = 'the'").collect()
    )
    assert len(stripes) == 3 and sum(stripe.counts["hot"] for stripe in stripes) == 6000


def test_shares_are_exact_beyond_64_bits(spark):
    count, total_count = 7 * 10**13 + 1, 3 * 10**14
    share = divergence._smoothed_share(lit(count), lit(total_count))
    (actual,) = spark.range(5, 6).toDF("terms").select(share).first()
    assert actual == 1 + 10**9 * (count + 2) // (total_count + 10)


def test_query_matches_sql_on_sample_data(spark, sample):
    result = source_audit(spark, sample)
    assert result.dtypes[4:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_definition(result, sample, "source_audit")


def test_empty_input(spark):
    assert compute_source_divergences(create_source_df(spark, [])).isEmpty()
