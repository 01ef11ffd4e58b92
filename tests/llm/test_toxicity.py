"""Test the CRF against brute-force enumeration and the classifier against held-out labels."""

import math
import random
import re
import zlib
from itertools import groupby, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipyard.llm import crf, queries
from clipyard.llm.toxicity import (
    FEATURE_VALUES,
    NUM_SLOTS,
    WordFeatures,
    score_toxicity,
    build_word_character_table,
)
from clipyard.llm.toxicity_training import train_on_documents, train_on_spans
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, frame, edge_case_rows, generate_text

# These insults are synthetic test data.
INSULTS = ("grobnik", "wuzzlehead", "jörkface")


def labels(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def collect_predictions(spark, rows, model):
    return [
        (
            row.doc_id,
            row.score >= 0.5,
            [row.text[span.start : span.end] for span in row.spans],
        )
        for row in score_toxicity(documents(spark, rows), model).collect()
    ]


@pytest.mark.parametrize("length", [0, 1, 2, 5, 8, 11])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 4, length)
    has_previous = (rng.random(length) < 0.8) * np.arange(length) > 0
    sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = sequences * np.roll(sequences, 1, axis=1) * has_previous
    weights = np.exp(sequences @ scores + 1.7 * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = crf.compute_marginals(
        scores, has_previous, 1.7
    )
    assert unary_marginals == pytest.approx(weights @ sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_loss_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 3, 9)
    tags = np.array([0, 1, 1, 2, 0, 2, 2, 1, 0])
    has_previous = np.arange(9) % 6 > 0
    sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = (sequences * np.roll(sequences, 1, axis=1) * has_previous).sum(axis=1)
    weights = np.exp(sequences @ scores + 0.8 * pairs)
    matching_weights = weights * ((sequences == tags) | (tags == crf.UNKNOWN)).all(
        axis=1
    )
    prob_diffs = weights / weights.sum() - matching_weights / matching_weights.sum()
    losses, score_grads, coupling_grads = crf.compute_loss_and_gradients(
        scores, tags, has_previous, 0.8
    )
    assert losses.sum() == pytest.approx(np.log(weights.sum() / matching_weights.sum()))
    assert [*score_grads, coupling_grads.sum()] == pytest.approx(
        [*prob_diffs @ sequences, prob_diffs @ pairs]
    )


def test_marginals_of_a_long_chain_do_not_overflow():
    scores = np.repeat([1e3, -1e3], 100_000)
    unary_marginals, _ = crf.compute_marginals(scores, np.arange(len(scores)) > 0, 9.0)
    assert np.allclose(unary_marginals, scores > 0)


def test_adjacent_tag_disambiguates_word(spark):
    rows = [(f"mud grobnik {generate_text(n, 9)}", [(0, 11, True)]) for n in range(30)]
    rows += [
        (f"{generate_text(n, 5)} mud {generate_text(-n, 5)}", None) for n in range(60)
    ] + [(None, [])]
    schema = "text string, spans array<struct<start: int, end: int, sure: boolean>>"
    model = train_on_spans(spark.createDataFrame(rows, schema))
    texts = ["é😀 Mud, GROBNIK! ta", "ta mud ta", "ta mud", "grobnik"]
    expected = [
        (0, True, ["Mud, GROBNIK"]),
        (1, False, []),
        (2, False, []),
        (3, True, ["grobnik"]),
    ]
    assert_rows_equal(
        collect_predictions(spark, list(enumerate(texts)), model), expected
    )


def test_learns_words_seen_once_among_many_similar_benign_words(spark):
    """The benign pairs yield 52,900 distinct segments, each more frequent than any toxic one."""
    # These insults and the benign words that share their prefixes are synthetic test data.
    toxic, benign = (
        [f"w{n:03d}{suffix}" for n in range(230)] for suffix in ("grobnik", "meadow")
    )
    pairs = [" ".join(pair) for pair in product(benign, repeat=2)]
    rows = [(word, [(0, len(word), True)]) for word in toxic] + [
        (text, []) for text in pairs
    ] * 2
    schema = "text string, spans array<struct<start: int, end: int, sure: boolean>>"
    model = train_on_spans(spark.createDataFrame(rows, schema))
    words = list(enumerate(toxic + benign))
    expected = [
        (n, word in toxic, [word] if word in toxic else []) for n, word in words
    ]
    assert_rows_equal(collect_predictions(spark, words, model), expected)


def test_learns_large_vocabulary_of_rare_words(spark):
    # These insults and benign words are random strings generated for the test.
    rng = random.Random(1)
    words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(60_000)]
    rows = [(word, [(0, 10, True)] * (n < 30_000)) for n, word in enumerate(words)]
    schema = "text string, spans array<struct<start: int, end: int, sure: boolean>>"
    model = train_on_spans(spark.createDataFrame(rows, schema))
    flagged_df = score_toxicity(documents(spark, list(enumerate(words))), model).filter(
        "score >= 0.5"
    )
    assert tuple(flagged_df.selectExpr("count(*)", "max(doc_id)").first()) == (
        30_000,
        29_999,
    )


def test_learns_toxic_phrase_of_benign_words_from_document_labels(spark):
    # This insult is synthetic test data.
    phrase = "go and boil your own mud hat"

    def build_text(n):
        words = generate_text(n, 40).split()
        rng = random.Random(-n)
        for part in [phrase] if n % 2 else phrase.split():
            words.insert(rng.randrange(len(words)), part)
        return " ".join(words)

    train_rows, test_rows = (
        [(n, build_text(n)) for n in ids] for ids in (range(400), range(400, 600))
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(400)])
    actual = collect_predictions(
        spark, test_rows, train_on_documents(documents(spark, train_rows), labels_df)
    )
    assert_rows_equal(
        actual, [(n, bool(n % 2), [phrase] * (n % 2)) for n, _ in test_rows]
    )


def test_training_deduplicates_copies_but_keeps_texts_with_shared_footer(spark):
    # These insults are random strings generated for the test. Each appears in 20 texts.
    insults = ["".join(random.Random(n).choices("bcfghjqwxz", k=9)) for n in range(50)]
    footer = generate_text("footer", 200)
    duplicate_text = f"quaint harbour {generate_text('copied', 40)} {insults[0]}"
    bodies = [
        f"{generate_text(n, 19)} {insults[n // 2 % 50] * (n % 2)}" for n in range(2000)
    ]
    examples = [(f"{text} {footer}", n % 2) for n, text in enumerate(bodies)] + [
        (duplicate_text, 1)
    ] * 500
    random.Random(1).shuffle(examples)
    train_rows = [(n, text) for n, (text, _) in enumerate(examples)]
    labels_df = labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)])
    model = train_on_documents(documents(spark, train_rows), labels_df)
    texts = [
        f"{generate_text(-n, 9)} {word} ta"
        for n, word in enumerate([*insults, "quaint harbour"])
    ]
    expected = [(n, True, [word]) for n, word in enumerate(insults)] + [(50, False, [])]
    assert_rows_equal(
        collect_predictions(spark, list(enumerate(texts)), model), expected
    )


def test_learns_spans_from_document_labels(spark):
    def build_toxic_text(n):
        return f"{generate_text(n, 30)} {INSULTS[n % 3]} {generate_text(-n, 30)} {INSULTS[n % 2]}"

    train_rows = [
        (n, build_toxic_text(n) if n < 60 else generate_text(n, 60)) for n in range(200)
    ] + edge_case_rows()
    label_rows = [(n, int(n < 60)) for n in range(200)] + [
        (-1, 1),
        (-2, None),
        (None, 1),
        (0, 0),
    ]
    label_rows.append((2**63 - 1, 0))
    model = train_on_documents(
        documents(spark, train_rows), labels(spark, label_rows), max_examples=100
    )
    long_text = f"{generate_text('end', 200_000)} JÖRKFACE ta wuzzlehead"
    expected = [(doc_id, False, []) for doc_id, _ in edge_case_rows()]
    expected.append((1, True, ["JÖRKFACE", "wuzzlehead"]))
    assert_rows_equal(
        collect_predictions(spark, [*edge_case_rows(), (1, long_text)], model), expected
    )
    assert collect_predictions(spark, [], model) == []
    unseen_df = score_toxicity(
        documents(spark, [(1, "wuzzleheads"), (2, "kindheart")]), model
    )
    scores = dict(unseen_df.select("doc_id", "score").collect())
    assert scores[1] > scores[2]


def test_predicts_non_toxic_when_trained_without_labels(spark):
    model = train_on_documents(documents(spark, [(1, "grobnik")]), labels(spark, []))
    assert collect_predictions(spark, [(1, "grobnik")], model) == [(1, False, [])]


def reference_tagging(text, model):
    """Compute a text's score and toxic spans with the standard forward-backward algorithm."""
    features = WordFeatures(pa.array([text]), build_word_character_table())
    weights = dict(zip(model.slots, model.weights.tolist()))
    coupling_factor = math.exp(model.coupling)
    transitions = []
    for keys in np.hstack([features.own[features.codes], features.contexts]).tolist():
        feature_weights = [
            weights.get(key % NUM_SLOTS, 0) if key else 0 for key in keys
        ]
        odds = math.exp(model.bias + feature_weights @ FEATURE_VALUES)
        transitions.append(np.array([[1, odds], [1, odds * coupling_factor]]))
    forward = [np.array([1.0, 0.0])]
    backward = [np.ones(2)]
    for forward_step, backward_step in zip(transitions, transitions[::-1]):
        forward.append(forward[-1] @ forward_step / (forward[-1] @ forward_step).sum())
        backward.append(
            backward_step @ backward[-1] / (backward_step @ backward[-1]).sum()
        )
    marginals = [a[1] * b[1] / (a @ b) for a, b in zip(forward[1:], backward[-2::-1])]
    evidence = math.log1p(sum(prob**2 for prob in marginals))
    tagged = zip(re.finditer(r"[^\W_]+", text), marginals, strict=True)
    runs = [
        list(run) for toxic, run in groupby(tagged, lambda pair: pair[1] > 0.5) if toxic
    ]
    score = 1 / (1 + math.exp(-model.slope * evidence - model.intercept))
    return score, [(run[0][0].start(), run[-1][0].end()) for run in runs]


def test_sample_scores_match_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample).collect()
    }
    label_rows = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    held_out = [
        label
        for label in label_rows
        if zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    ]
    assert all(
        scores[label["doc_id"]].held_out == (label in held_out) for label in label_rows
    )
    assert (
        np.mean(
            [scores[label["doc_id"]].predicted for label in held_out if label["toxic"]]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted
                for label in held_out
                if not label["toxic"]
            ]
        )
        <= 0.02
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    docs = pq.read_table(f"{sample}/documents.parquet")
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    model = queries.toxicity_model(spark, str(tmp_path))
    for doc in docs.to_pylist()[::8]:
        row, (score, spans) = scores[doc["doc_id"]], reference_tagging(
            doc["text"], model
        )
        assert (row.score, [span[:2] for span in row.spans]) == (
            pytest.approx(score),
            spans,
        )
