"""Test the language model against a reference implementation and the classifier against labels."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from clipyard.llm import queries
from clipyard.llm.kneser_ney import train, with_perplexity
from clipyard.llm.quality import QualityModel, classify_quality, train_on_trusted
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, generate_text

ALPHABET_SIZE = 1022


def encode_symbols(text):
    symbols, previous, repeats = [], None, 0
    for separator, word in re.findall(
        rb"([\x00-\x20]*)([^\x00-\x20]*)", (text or "").encode()
    ):
        previous, repeats = word, (repeats + 1) * (word == previous)
        symbols += [(byte, 0) for byte in separator] + [
            (byte, min(repeats, 3)) for byte in word
        ]
    return symbols


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            t = Counter(counts.values())
            self.discounts[n] = [0, 0.5, 1, 1.5]
            if all(t[c] for c in (1, 2, 3, 4)):
                y = t[1] / (t[1] + 2 * t[2])
                estimates = [c - (c + 1) * y * t[c + 1] / t[c] for c in (1, 2, 3)]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = ["begin"] * (self.order - 1) + encode_symbols(text) + ["end"]
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / ALPHABET_SIZE
        )
        if not (counts := self.followers[ngram[:-1]]):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = Counter(self.grams(text))
        log_prob = sum(
            count * math.log(self.probability(ngram)) for ngram, count in ngrams.items()
        )
        return math.exp(-log_prob / ngrams.total())


@pytest.mark.parametrize("order, common_keys", [(5, 1500), (2, 0)])
def test_perplexity_matches_reference_model(spark, many_partitions, order, common_keys):
    trusted = [
        *(generate_text(n, 40) for n in range(30)),
        "ta ta ta ta ta",
        "é",
        "",
        None,
        generate_text(0, 40),
    ]
    rows = [
        *edge_case_rows(),
        (1, generate_text(0, 40)),
        (2, "sun sun sun sun sun ta ta"),
        (3, "$$$ ###"),
    ]
    model = train(documents(spark, list(enumerate(trusted))), order)
    actual = with_perplexity(documents(spark, rows), model, common_keys).collect()

    reference = ReferenceModel(trusted, order)
    expected = sorted(
        (str(doc_id), reference.perplexity(text)) for doc_id, text in rows
    )
    assert reference.discounts[order] != [0, 0.5, 1, 1.5] or order == 2
    assert sorted((str(row.doc_id), row.perplexity) for row in actual) == [
        (doc_id, pytest.approx(value, rel=1e-6)) for doc_id, value in expected
    ]


def test_computes_per_language_thresholds_from_held_out_texts(spark):
    model = train(
        documents(spark, [(n, generate_text(n, 200)) for n in range(20)]), order=2
    )
    rows = [(n, generate_text(-n, 60), "known") for n in range(1, 10)]
    rows += [(n, generate_text(-n, 60).upper(), None) for n in range(11, 20)]
    rows += [(20, generate_text(-20, 60).upper(), "scarce")]
    unseen_rows = [
        (21, generate_text(-21, 60), "unknown"),
        (22, None, "unknown"),
        (None, "", "unknown"),
    ]
    model = QualityModel(model, documents(spark, rows))
    actual = classify_quality(
        documents(spark, rows + unseen_rows), model, 0.3, tolerance=1
    ).collect()
    assert_rows_equal(
        [row[:2] for row in actual], [row[::2] for row in rows + unseen_rows]
    )
    held_out = [row for row in actual if row.lang != "unknown"]
    for row in actual:
        log_perplexities = np.log(
            [doc.perplexity for doc in held_out if row.lang in (doc.lang, "unknown")]
        )
        assert (
            0 <= math.log(row.threshold) - np.quantile(log_perplexities, 0.3) <= 0.001
        )
        assert row.kept == (row.perplexity <= row.threshold)


def test_threshold_is_robust_to_noise_and_near_duplicates(spark):
    def generate_noise(seed):
        return "".join(random.Random(seed).choices("qwzx#$%0123 ", k=400))

    memorized = [
        (n, f"{generate_text('by heart', 150).upper()} {n}", "a")
        for n in range(100, 300)
    ]
    low_quality = [
        (n, f"{generate_text('junk', 150).replace(' ', ' $|# ')} {n}", "b")
        for n in range(300, 500)
    ]
    low_quality += [
        (n, generate_noise(n), ["a", "mixed", "only noise"][n % 3])
        for n in range(500, 680)
    ]
    clean = [
        (n, generate_text(n, 100), lang)
        for n in range(40)
        for lang in ("a", "b", "mixed")
    ]
    held_out = [(n, generate_text(f"held {n}", 100), "ab"[n % 2]) for n in range(40)]
    model = train(documents(spark, memorized + clean[:30]))
    model = QualityModel(model, documents(spark, memorized + held_out))
    classified_df = classify_quality(
        documents(spark, memorized + low_quality + clean), model, tolerance=1.3
    )
    assert_rows_equal(
        classified_df.filter("NOT kept").select("doc_id"),
        [row[:1] for row in low_quality],
    )


def test_model_without_trusted_text_is_uniform_and_rejects_nothing(spark, tmp_path):
    documents(spark, [(1, "a"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.sql("SELECT 1L AS doc_id, 0 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = queries.quality_scores(spark, str(tmp_path))
    rounded_df = scores_df.select(
        "doc_id", F.round("perplexity").cast("int"), "threshold", "kept"
    )
    assert_rows_equal(
        rounded_df, [(1, ALPHABET_SIZE, None, True), (2, ALPHABET_SIZE, None, True)]
    )


def test_classifier_matches_held_out_sample_labels(spark, sample):
    docs_df, labels_df = (
        queries.read(spark, sample, name) for name in ("documents", "labels")
    )
    model = train_on_trusted(docs_df, labels_df.filter("doc_id % 2 = 0"))
    classified_df = classify_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
