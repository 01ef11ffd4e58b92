"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Each word's features are the word itself, its prefixes and suffix, and its *context features*: the
left bigram, the right bigram and the centered trigram. This lets inflected forms share weights, and
lets words that are non-toxic alone be toxic as a phrase. Features are hashed into a fixed number of
slots, so no vocabulary pruning is needed. Scores depend only on the lowercased text.
"""

from __future__ import annotations

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, struct

from clipyard.llm import crf
from clipyard.llm.arrays import CharacterTable, Words, to_list_array, distinct, mix_hash
from clipyard.llm.columns import sanitize_text
from clipyard.llm.tasks import with_computed

NUM_SLOTS = 1 << 22
# Features take about 50 times the memory of their text, so texts are processed in small slices.
SLICE_BYTES = 1 << 18

_PREFIX_LENGTHS = (4, 5, 7)
_SUFFIX_LENGTH = 4
NUM_WORD_FEATURES = len(_PREFIX_LENGTHS) + 2
# Down-weight context features so that a word seen in only one context still learns its own weight.
_CONTEXT_VALUE = 0.25
FEATURE_VALUES = np.array([1.0] * NUM_WORD_FEATURES + [_CONTEXT_VALUE] * 3)

_TAGS_SCHEMA = (
    "evidence double, spans array<struct<start: int, end: int, probability: double>>"
)


class ToxicityModel(NamedTuple):
    """Sparse CRF ``weights`` for ``slots``, the other CRF parameters, and the score calibration.

    A word's score is ``bias`` plus the weighted sum of its feature values. With the default
    calibration, a single confidently toxic word gives a document score above 0.5.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    slope: float = 12.0
    intercept: float = -5.0


class SlotTable:
    """Map feature keys to ``values`` by hash slot. Unassigned slots and the key 0 map to 0.

    Only the sparse entries are serialized; the dense table is built lazily, once per task.
    """

    def __init__(self, slots: np.ndarray, values: np.ndarray):
        self._entries = slots, values
        self._table = None

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if self._table is None:
            slots, values = self._entries
            self._table = np.zeros(NUM_SLOTS, values.dtype)
            self._table[slots] = values
        return self._table.take(keys & (NUM_SLOTS - 1)) * (keys != 0)


class WordFeatures:
    """The tokenized ``words`` of a slice and their hashed feature keys.

    ``own`` holds the word-level features of each distinct word, and ``codes`` maps each token to
    its row there. ``contexts`` has one row per token, with 0 where a neighbour is missing.
    """

    def __init__(self, texts: pa.Array, fold: CharacterTable):
        self.words = words = Words.folded(texts, fold)
        unique_hashes, self.codes = distinct(words.hashes)
        token_indices = np.empty(len(unique_hashes), np.int64)
        token_indices[self.codes] = np.arange(len(self.codes))
        starts = words.starts[token_indices]
        ends = words.ends[token_indices]
        affixes = [
            (starts, np.minimum(starts + length, ends)) for length in _PREFIX_LENGTHS
        ]
        affixes.append((np.maximum(ends - _SUFFIX_LENGTH, starts), ends))
        hashes = [
            unique_hashes.to_numpy(),
            *(words.hash_between(*affix) for affix in affixes),
        ]
        self.own = mix_hash(np.stack(hashes, axis=1) + np.arange(NUM_WORD_FEATURES))

        has_prev = words.follows()
        prev_hashes = mix_hash(np.roll(words.hashes, 1))
        left_bigrams = mix_hash(prev_hashes + words.hashes) * has_prev
        right_bigrams = np.roll(left_bigrams, -1)
        trigrams = mix_hash(prev_hashes + right_bigrams) * (
            has_prev & np.roll(has_prev, -1)
        )
        self.contexts = np.stack([left_bigrams, right_bigrams, trigrams], axis=1)

    def looked_up(self, table: SlotTable) -> np.ndarray:
        """Look up all features in ``table``, returning a row per token and a column per feature."""
        return np.hstack([table(self.own)[self.codes], table(self.contexts)])

    def spans(
        self, first_idx: np.ndarray, last_idx: np.ndarray, **fields: np.ndarray
    ) -> pa.Array:
        """Convert inclusive token index ranges to a list of character spans for each text."""
        words = self.words
        text_indices = words.owners[first_idx]
        text_offsets = words.texts.bounds[text_indices]
        start = words.starts[first_idx] - text_offsets
        end = words.ends[last_idx] - text_offsets
        return to_list_array(
            text_indices, len(words.bounds) - 1, start=start, end=end, **fields
        )


def build_word_character_table() -> CharacterTable:
    """Build a lowercasing table for letters, marks and digits; other characters are separators."""
    return CharacterTable(
        lambda c: ord(c.lower()[0]) * (unicodedata.category(c)[0] in "LMN")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxic ``spans``, its ``evidence`` and a ``score`` between 0 and 1.

    A span is a run of words with a toxicity probability above 0.5. It has zero-based character
    offsets ``start`` and ``end`` (exclusive), and the maximum ``probability`` of its words. The
    evidence is ``log(1 + s)``, where ``s`` is the sum of the squared word marginals. Squaring stops
    small probabilities from accumulating in long texts. The score is a logistic function of the
    evidence.

    Null and empty texts get the minimum score, long texts are not truncated, and identical texts
    get identical scores. All rows, including duplicates, and all columns are preserved, except that
    existing columns with those three names are replaced. Empty input returns no rows. No shuffle is
    required.
    """
    tagger = partial(
        _tag_spans,
        model,
        SlotTable(model.slots, model.weights),
        build_word_character_table(),
    )
    tagged = with_computed(docs, sanitize_text(), tagger, _TAGS_SCHEMA, SLICE_BYTES)
    log_odds = model.slope * col("evidence") + model.intercept
    return tagged.withColumn("score", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their original columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("whole")), model)
    return scored.filter(col("score") < threshold).select("whole.*")


def _tag_spans(
    model: ToxicityModel, weights: SlotTable, fold: CharacterTable, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    features = WordFeatures(texts, fold)
    has_prev = features.words.follows()
    scores = model.bias + (features.looked_up(weights) * FEATURE_VALUES).sum(axis=1)
    marginals, _ = crf.compute_marginals(scores, has_prev, model.coupling)
    evidence = np.log1p(np.bincount(features.words.owners, marginals**2, len(texts)))

    is_toxic = marginals > 0.5
    continues_span = is_toxic & has_prev & np.roll(is_toxic, 1)
    first_idx = np.flatnonzero(is_toxic & ~continues_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    max_probs = np.maximum.reduceat(marginals, first_idx)
    # Round off floating-point noise, which depends on a text's position within its slice.
    return evidence.round(9), features.spans(
        first_idx, last_idx, probability=max_probs.round(9)
    )
