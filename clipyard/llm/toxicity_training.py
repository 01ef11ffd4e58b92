"""Train the toxicity model from span-level or document-level labels."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from clipyard.llm import crf
from clipyard.llm.arrays import CharacterTable, lengths_to_bounds, parent_indices
from clipyard.llm.blame import SPANS, collect_slots, with_attributed_spans
from clipyard.llm.columns import sanitize_text
from clipyard.llm.descent import Evaluation, minimize
from clipyard.llm.rows import partition_per_core
from clipyard.llm.tasks import SLICE_SIZE, map_slices, make_portable, slices
from clipyard.llm.toxicity import (
    FEATURE_VALUES,
    SLICE_BYTES,
    NUM_WORD_FEATURES,
    SlotTable,
    ToxicityModel,
    WordFeatures,
    score_toxicity,
    build_word_character_table,
)
from clipyard.llm.word_lists import range_mask
from clipyard.operators.joins import union_all
from clipyard.operators.lineage import materialize
from clipyard.operators.ranking import top_per_group

# Each token in a segment is encoded as one weight index per feature, followed by its tag.
_TOKEN_SIZE = len(FEATURE_VALUES) + 1
_IS_CONTEXT = np.arange(len(FEATURE_VALUES)) >= NUM_WORD_FEATURES
_TOKENS_PER_TASK = 200_000
# Toxic words are rare; starting from that prior halves the number of iterations.
_INITIAL_BIAS = -6.0


def train_on_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Uses a deterministic sample of at most ``max_examples`` labelled ids per class. This is the only
    limit on training size: sampled texts are not truncated and their features are not pruned.

    An id with conflicting labels is treated as toxic. If an id has several texts, the first in sort
    order is used. Null ids and labels are ignored, and null texts are treated as empty. If no word
    or phrase separates the classes, for example when there are no labels, the model flags nothing.
    """
    examples = materialize(_sample_per_class(docs, labels, max_examples), "examples")
    model = train_on_spans(materialize(with_attributed_spans(examples), "spans"))
    if not len(model.slots):
        return model
    scored = score_toxicity(examples, model).select("evidence", "toxic").toArrow()
    scored = scored.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    slope, intercept = _calibrate(
        scored["evidence"].to_numpy(), scored["toxic"].to_numpy()
    )
    return model._replace(slope=slope, intercept=intercept)


def train_on_spans(examples: DataFrame, penalty: float = 0.1) -> ToxicityModel:
    """Fit the CRF to each ``text`` and its ``spans``, with L2 regularization strength ``penalty``.

    A span has character offsets ``start`` and ``end`` (exclusive). Words that start in a ``sure``
    span are labelled toxic, those in other spans unknown, and the rest non-toxic. Null ``spans``
    are treated as empty.

    Only features of toxic words get weights. A word with no weighted features is almost certainly
    non-toxic, so sequences are split between two such words into segments (``stretches``), which
    are deduplicated and counted. The segments stay on the executors, which aggregate the gradient
    in each iteration; only the weights are sent to them.

    A toxic word that is never labelled non-toxic is fitted without its context features. They would
    otherwise absorb part of its weight, causing it to be missed in unseen contexts.
    """
    fold = build_word_character_table()
    spans = coalesce("spans", array()).cast(SPANS)
    input_col = struct(sanitize_text().alias("text"), spans.alias("spans"))
    extract = partial(_extract_toxic_features, fold)
    slots = collect_slots(
        map_slices(examples, input_col, extract, "key bigint", SLICE_BYTES)
    )
    if not len(slots):
        return ToxicityModel(slots, np.zeros(0, np.float32), -np.inf, 0.0)

    split = partial(
        _stretches, SlotTable(slots, np.arange(1, len(slots) + 1, dtype=np.int32)), fold
    )
    segments = map_slices(
        examples, input_col, split, "tokens array<int>, uses bigint", SLICE_BYTES
    )
    objective = _Objective(
        segments.groupBy("tokens").agg(F.sum("uses").alias("uses")), penalty
    )
    params = minimize(objective, np.r_[np.zeros(1 + len(slots)), _INITIAL_BIAS, 0.0])
    return ToxicityModel(slots, params[1:-2].astype(np.float32), *params[-2:].tolist())


class _Objective:
    """The segments' L2-regularized negative log-likelihood at ``[0, *weights, bias, coupling]``."""

    def __init__(self, segments: DataFrame, penalty: float):
        segments = materialize(partition_per_core(segments), "stretches")
        (total_size,) = segments.selectExpr("sum(size(tokens))").first()
        self._tasks = math.ceil(total_size / _TOKEN_SIZE / _TOKENS_PER_TASK)
        # A fixed order makes the floating-point sums, and therefore the model, reproducible.
        sorted_segments = segments.repartition(self._tasks).sortWithinPartitions(
            "tokens"
        )
        self._stretches = materialize(sorted_segments, "stretches")
        self._harmless = _find_non_toxic_word_indices(self._stretches)
        self._penalty = penalty

    def __call__(self, point: np.ndarray) -> Evaluation:
        aggregate = make_portable(partial(_sum_gradients, point, self._harmless))
        sums = self._stretches.mapInArrow(
            aggregate, "place bigint, slope double, curvature double"
        )
        if self._tasks > 1:
            sums = sums.groupBy("place").sum("slope", "curvature").coalesce(self._tasks)
        indices, *totals = (column.to_numpy() for column in sums.toArrow().columns)
        gradient, curvature = (
            np.bincount(indices, total, len(point)) for total in totals
        )
        loss, gradient[0] = gradient[0] + self._penalty * point @ point / 2, 0
        return Evaluation(
            loss, gradient + self._penalty * point, curvature + self._penalty
        )


def _find_non_toxic_word_indices(segments: DataFrame) -> np.ndarray:
    """Return the whole-word weight indices of words labelled non-toxic at least once."""
    tokens, offset = col("tokens"), col("first")
    offsets = sequence(lit(0), size(tokens) - 1, lit(_TOKEN_SIZE))
    exploded = segments.withColumn("first", explode(offsets))
    non_toxic = exploded.filter(tokens[offset + _TOKEN_SIZE - 1] == crf.OUTSIDE)
    return collect_slots(non_toxic.select(tokens[offset].alias("key")))


def _sum_gradients(
    point: np.ndarray, harmless: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the gradient and curvature of each parameter a partition uses. Index 0 holds the loss.

    A token's curvature is approximated by its absolute gradient, which is an upper bound.
    """
    sums = np.zeros((2, len(point)))
    for batch in batches:
        for segments in slices(batch.to_struct_array(), SLICE_SIZE):
            token_lists, counts = segments.flatten()
            tokens = token_lists.flatten().to_numpy().reshape(-1, _TOKEN_SIZE)
            segment_ids = parent_indices(
                lengths_to_bounds(token_lists.value_lengths().to_numpy() // _TOKEN_SIZE)
            )
            indices = tokens[:, :-1]
            tags = tokens[:, -1]
            has_prev = np.diff(segment_ids, prepend=-1) == 0
            always_toxic = (tags == crf.INSIDE) & ~np.isin(indices[:, 0], harmless)
            indices = np.where(np.outer(always_toxic, _IS_CONTEXT), 0, indices)
            scores = point[-2] + (point[indices] * FEATURE_VALUES).sum(axis=1)
            terms = (
                crf.compute_loss_and_gradients(scores, tags, has_prev, point[-1])
                * counts.to_numpy()[segment_ids]
            )
            sums[0] += _sum_by_parameter(indices, FEATURE_VALUES, terms, len(point))
            sums[1] += _sum_by_parameter(
                indices, FEATURE_VALUES**2, np.abs(terms), len(point)
            )
    param_indices = np.flatnonzero(sums[1])
    yield pa.record_batch(
        [param_indices, *sums[:, param_indices]], ["place", "slope", "curvature"]
    )


def _sum_by_parameter(
    indices: np.ndarray, feature_values: np.ndarray, terms: np.ndarray, num_params: int
) -> np.ndarray:
    sums = np.bincount(
        indices.ravel(), np.outer(terms[1], feature_values).ravel(), num_params
    )
    sums[[0, -2, -1]] = terms.sum(axis=1)
    return sums


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents per class as ``doc_id``, ``text`` and ``toxic``."""
    valid = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    valid = partition_per_core(
        valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled = union_all(
        valid.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return partition_per_core(
        top_per_group(texts, ["doc_id"], ["text"], 1).drop("place")
    )


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a weakly regularized logistic model by Newton's method."""
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    coefs, penalty = np.zeros(2), 0.1
    for _ in range(30):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (labels - probs) - penalty * coefs)
    return float(coefs[0]), float(coefs[1])


def _build_labeled_features(
    fold: CharacterTable, examples: pa.Array
) -> tuple[WordFeatures, np.ndarray]:
    texts, spans = examples.flatten()
    features = WordFeatures(texts, fold)
    text_offsets = features.words.texts.bounds[:-1].repeat(spans.value_lengths())
    starts, ends, is_sure = (np.asarray(field) for field in spans.flatten().flatten())
    bounds = np.searchsorted(
        features.words.starts, [text_offsets + starts, text_offsets + ends]
    )
    masks = [
        range_mask(len(features.codes), *ranges)
        for ranges in (bounds[:, is_sure], bounds)
    ]
    return features, np.select(masks, [crf.INSIDE, crf.UNKNOWN], crf.OUTSIDE)


def _extract_toxic_features(
    fold: CharacterTable, examples: pa.Array
) -> list[np.ndarray]:
    features, tags = _build_labeled_features(fold, examples)
    is_toxic = tags == crf.INSIDE
    return [
        np.union1d(features.own[features.codes[is_toxic]], features.contexts[is_toxic])
    ]


def _stretches(
    numbering: SlotTable, fold: CharacterTable, examples: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments made of words with weighted features and their neighbours.

    Each word is encoded as its weight indices and tag. One extra segment represents all remaining
    non-toxic words.
    """
    features, tags = _build_labeled_features(fold, examples)
    indices = features.looked_up(numbering)
    has_features = indices.any(axis=1)
    linked_to_prev = features.words.follows() & (
        has_features | np.roll(has_features, 1)
    )
    in_segment = has_features | linked_to_prev | np.roll(linked_to_prev, -1)
    background_token = [0] * len(FEATURE_VALUES) + [crf.OUTSIDE]
    tokens = np.vstack(
        [np.column_stack([indices[in_segment], tags[in_segment]]), background_token]
    )
    starts = np.flatnonzero(~linked_to_prev[in_segment])
    bounds = np.append(starts, [len(tokens) - 1, len(tokens)]) * _TOKEN_SIZE
    counts = np.append(
        np.ones(len(starts), np.int64), np.sum(~in_segment & (tags == crf.OUTSIDE))
    )
    return pa.ListArray.from_arrays(bounds, tokens.ravel()), counts
