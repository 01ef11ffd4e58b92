"""An n-gram language model with interpolated modified Kneser-Ney smoothing, stored as a table.

It follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling".
Symbols are UTF-8 bytes, so the model needs no vocabulary and supports any script. The bytes of a
consecutively repeated word get separate symbols for the first, second and any later repeat, since
a few bytes of context could not otherwise distinguish word repetition from normal text.

An n-gram is packed into one integer, with its last symbol in the lowest bits. Its *weight* is the
contribution of each occurrence to a text's log probability: its gain over backing off, plus the log
of its own back-off factor as the next symbol's context. A text's log probability is then the sum
of the weights of its n-grams of all orders, which takes a single join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    octet_length,
    rint,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from clipyard.llm.arrays import Texts, Words, as_bytes, distinct, positions_in_runs
from clipyard.llm.columns import typed_literal, sanitize_text
from clipyard.llm.lookup import MAX_BROADCAST_KEYS, Occurrences, sum_weights
from clipyard.llm.tasks import map_slices
from clipyard.operators.joins import union_all
from clipyard.operators.lineage import materialize, materialize_with_counts

_SYMBOL_BITS = 10
_MAX_REPEATS = 3
# A byte's symbol is its value plus 1. These sentinels correspond to bytes that UTF-8 never uses.
_END, _BEGIN = 0xFE, 0xFF
_ALPHABET_SIZE = 2**_SYMBOL_BITS - 2
# Fallback discounts for counts of 1, 2 and 3+, when too few rare n-grams exist to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point integers at this scale, so that sums do not depend on summation order.
_UNITS_PER_NAT = 2**24
# N-gram lookup needs about 50 times the text's size in memory, on top of the model's tables.
_SCORING_SLICE_BYTES = 1 << 18


class LanguageModel(NamedTuple):
    """``table`` has a row per n-gram (``key``) with its ``weight`` and frequency (``uses``)."""

    order: int
    table: DataFrame


def train(corpus: DataFrame, order: int = 5) -> LanguageModel:
    """Train the model on every n-gram in the ``text`` column, without sampling or pruning.

    Null texts are treated as empty, and duplicates are counted. Empty input gives a uniform model.
    """
    if not 2 <= order <= 63 // _SYMBOL_BITS:
        raise ValueError(f"The order must be from 2 to {63 // _SYMBOL_BITS}.")
    rare_filters = [
        expr(f"n = {n} AND count = {c}")
        for n in range(1, order + 1)
        for c in (1, 2, 3, 4)
    ]
    counts, count_of_counts = materialize_with_counts(
        _compute_adjusted_counts(corpus, order), rare_filters, "counts"
    )
    discounts = [
        _estimate_discounts(row)
        for row in np.reshape(count_of_counts, (order, -1)).tolist()
    ]
    terms = materialize(_compute_interpolation_terms(counts, discounts), "terms")

    probs = _compute_unigram_probabilities(terms.filter("n = 1"))
    parts = [probs.select("key", "uses", log("probability").alias("nats"))]
    for n in range(2, order + 1):
        lower_order = probs.select(
            col("key").alias("suffix"), col("probability").alias("lower")
        )
        ngrams = terms.filter(col("n") == n).withColumn(
            "suffix", _suffix_key(lit(n - 1))
        )
        backoff_prob = col("back_off") * col("lower")
        probs = ngrams.join(lower_order, "suffix").withColumn(
            "probability", col("own") + backoff_prob
        )
        parts.append(
            probs.select("key", "uses", log1p(col("own") / backoff_prob).alias("nats"))
        )
    contexts = terms.filter("n > 1 AND leads").withColumn("key", _context_key())
    parts.append(contexts.select("key", "uses", log("back_off").alias("nats")))

    weight = F.sum(rint(col("nats") * _UNITS_PER_NAT).cast("bigint"))
    table = (
        union_all(parts)
        .groupBy("key")
        .agg(weight.alias("weight"), F.max("uses").alias("uses"))
    )
    return LanguageModel(order, materialize(table, "model"))


def with_perplexity(
    docs: DataFrame, model: LanguageModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang``, the per-byte ``perplexity``, and a
    ``signature`` that near-duplicate texts are likely to share.

    The end-of-text symbol counts as one byte, so null and empty texts also have a perplexity. Up to
    ``max_broadcast_keys`` n-grams use a broadcast join and the rest use a shuffle join; the limit
    does not affect the result.
    """
    sized = docs.select(
        "doc_id", "lang", "text", (octet_length(sanitize_text()) + 1).alias("size")
    )
    extract_occurrences = partial(_extract_occurrences, order=model.order)
    scored = sum_weights(
        sized,
        extract_occurrences,
        model.table,
        max_broadcast_keys,
        filter_absent=True,
        extras=["signature bigint"],
        slice_size=_SCORING_SLICE_BYTES,
    )
    perplexity = exp(-col("total") / _UNITS_PER_NAT / col("size"))
    return scored.select("doc_id", "lang", perplexity.alias("perplexity"), "signature")


def _suffix_key(length: Column) -> Column:
    all_ones = lit(-1).cast("bigint")
    prefix_mask = call_function("shiftleft", all_ones, length * _SYMBOL_BITS)
    return col("key").bitwiseAND(bitwise_not(prefix_mask))


def _context_key() -> Column:
    return shiftright("key", _SYMBOL_BITS)


def _compute_adjusted_counts(corpus: DataFrame, order: int) -> DataFrame:
    """Compute the frequency (``uses``) and adjusted ``count`` of the n-grams of each length ``n``.

    Below the highest order, ``count`` is the continuation count: the number of distinct symbols
    that precede the n-gram.
    """
    count_ngrams = partial(_count_ngrams, order=order)
    partial_counts = map_slices(
        corpus, sanitize_text(), count_ngrams, "key bigint, uses bigint"
    )
    top_order_counts = partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    n = col("n")
    ngrams = (
        top_order_counts.withColumn("n", explode(sequence(lit(2), lit(order))))
        .groupBy(_suffix_key(n).alias("key"), n)
        .agg(F.sum("uses").alias("uses"))
    )
    raw = struct("key", "n", col("uses").alias("count"))
    continuation = struct(
        _suffix_key(n - 1).alias("key"), (n - 1).alias("n"), lit(1).alias("count")
    )
    entries = when(n == order, array(raw, continuation)).otherwise(array(continuation))
    sums = [F.sum(name).alias(name) for name in ("count", "uses")]
    return ngrams.select("uses", inline(entries)).groupBy("key", "n").agg(*sums)


def _compute_interpolation_terms(
    counts: DataFrame, discounts_by_order: list[Sequence[float]]
) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``back_off`` factor.

    ``leads`` flags one representative n-gram per context. A context has at most one row per symbol,
    so the window has no hot keys.
    """
    count = col("count")
    discounts = typed_literal(discounts_by_order, "array<array<double>>")[col("n") - 1]
    discount = discounts[least(count, lit(3)) - 1]
    window = Window.partitionBy(_context_key())
    total = F.sum(count).over(window)
    buckets = count == 1, count == 2, count >= 3
    discount_mass = sum(
        discounts[i] * count_if(bucket).over(window) for i, bucket in enumerate(buckets)
    )
    return counts.select(
        "key",
        "n",
        "uses",
        ((count - discount) / total).alias("own"),
        (discount_mass / total).alias("back_off"),
        (row_number().over(window.orderBy(desc("uses"), "key")) == 1).alias("leads"),
    )


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return _DEFAULT_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        c - (c + 1) * scale * count_of_counts[c] / count_of_counts[c - 1]
        for c in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _compute_unigram_probabilities(unigrams: DataFrame) -> DataFrame:
    """Interpolate unigrams with a uniform distribution over all symbols, including unseen ones."""
    backoff_mass = coalesce(unigrams.agg(F.max("back_off")).scalar(), lit(1.0))
    symbols = unigrams.sparkSession.range(1, 2**_SYMBOL_BITS, numPartitions=1).toDF(
        "key"
    )
    joined = symbols.filter(col("key") != _BEGIN).join(unigrams, "key", "left")
    probability = zeroifnull("own") + backoff_mass / _ALPHABET_SIZE
    # Symbols unseen in training may be frequent in other texts, so rank all unigrams as frequent.
    return joined.select(
        "key", lit(2**62).alias("uses"), probability.alias("probability")
    )


def _symbols(texts: pa.Array) -> tuple[Texts, Words]:
    data, offsets = as_bytes(texts)
    words = Words(Texts(data * (data > ord(" ")), offsets))
    hashes = words.hashes
    repeat_counts = positions_in_runs(words.follows() & (hashes == np.roll(hashes, 1)))
    repeat_indices = np.flatnonzero(repeat_counts)
    shift = 256 * np.minimum(repeat_counts[repeat_indices], _MAX_REPEATS)
    deltas = np.zeros(len(data) + 1, np.int16)
    deltas[words.starts[repeat_indices]], deltas[words.ends[repeat_indices]] = (
        shift,
        -shift,
    )
    return Texts(np.cumsum(deltas[:-1], dtype=np.int16) + data + 1, offsets), words


def _extract_ngrams(texts: Texts, order: int) -> Texts:
    """Return each text's n-grams: one of only ``_BEGIN``, one per byte, and one for ``_END``."""
    symbols, offsets = texts
    padding = [_END] + [_BEGIN] * order
    padded = np.insert(
        symbols, offsets.repeat(len(padding)), np.tile(padding, len(offsets))
    )[1:-order]
    ngrams = np.zeros(len(padded) - order + 1, np.int64)
    for i in range(order):
        ngrams <<= _SYMBOL_BITS
        ngrams |= padded[i : i + len(ngrams)]
    crosses_boundary = (padded[order - 1 :] == _BEGIN) & (ngrams != ngrams[0])
    return Texts(ngrams[~crosses_boundary], offsets + 2 * np.arange(len(offsets)))


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    symbols, _ = _symbols(texts)
    ngrams, offsets = _extract_ngrams(symbols, order)
    return np.unique(np.delete(ngrams, offsets[:-1]), return_counts=True)


def _extract_occurrences(texts: pa.Array, order: int) -> Occurrences:
    symbols, words = _symbols(texts)
    ngrams, offsets = _extract_ngrams(symbols, order)
    unique_ngrams, codes = distinct(ngrams)
    masks = [2 ** (n * _SYMBOL_BITS) - 1 for n in range(1, order + 1)]
    keys = [pa.array(unique_ngrams.to_numpy() & mask) for mask in masks]
    return Occurrences(keys, codes, offsets, [words.signatures()])
