"""Derive word-level toxicity labels from document-level labels.

Every word in a clean document is non-toxic. In a toxic document, words with the most discriminative
features are labeled toxic, and words with weaker evidence are left unlabeled. A feature's *lift* is
the ratio of its frequency in toxic documents to its frequency in clean ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    rint,
    struct,
    transform,
    zeroifnull,
)

from clipyard.llm.arrays import CharacterTable, Words, distinct, mix_hash
from clipyard.llm.columns import sanitize_text
from clipyard.llm.rows import partition_per_core
from clipyard.llm.tasks import map_slices, with_computed
from clipyard.llm.toxicity import (
    FEATURE_VALUES,
    SLICE_BYTES,
    NUM_SLOTS,
    NUM_WORD_FEATURES,
    SlotTable,
    WordFeatures,
    build_word_character_table,
)
from clipyard.operators.joins import skew_join, union_all
from clipyard.operators.lineage import materialize

SPANS = "array<struct<start: int, end: int, sure: boolean>>"

_SUSPECT_LIFT = 4.0
_DOMINANCE_RATIO = 10.0
# A word is not labeled toxic if another in its document exceeds its lift by more than this factor.
_OUTWEIGHED = 4.0
_COUNTS_SCHEMA = "key bigint, family bigint, uses bigint"
_OCCURRENCES_SCHEMA = (
    "sightings array<struct<start: int, end: int, key: bigint, is_context: boolean>>"
)


def with_attributed_spans(examples: DataFrame) -> DataFrame:
    """Return ``text`` and ``spans`` for a bounded sample with a unique ``doc_id`` and a ``toxic`` label.

    A context feature is labeled toxic only if its lift exceeds that of every single word in its
    document. Otherwise the neighbors of a toxic word would be labeled toxic too.
    """
    fold = build_word_character_table()
    toxic_docs = examples.filter("toxic = 1")
    candidates = materialize(
        partition_per_core(_find_candidate_features(examples, fold)), "suspects"
    )
    match_fn = partial(_find_occurrences, _build_feature_filter(candidates), fold)
    matched = with_computed(
        toxic_docs, sanitize_text(), match_fn, _OCCURRENCES_SCHEMA, SLICE_BYTES
    )
    lifts = skew_join(matched.select("doc_id", inline("sightings")), candidates, "key")
    doc_matches = lifts.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "lift", "is_context")).alias("marks"),
        F.max("lift").alias("highest"),
        expr("max(if(is_context, 0, lift)) AS highest_alone"),
    )

    def to_span(match: Column) -> Column:
        is_dominant = match["lift"] >= greatest(
            lit(_DOMINANCE_RATIO), col("highest") / _OUTWEIGHED
        )
        is_eligible = ~match["is_context"] | (match["lift"] > col("highest_alone"))
        return struct(match["start"], match["end"], is_dominant & is_eligible)

    spans = transform("marks", to_span).cast(SPANS).alias("spans")
    return partition_per_core(
        examples.join(partition_per_core(doc_matches), "doc_id", "left").select(
            "text", spans
        )
    )


def collect_slots(features: DataFrame) -> np.ndarray:
    """Collect the distinct hash slots of ``key``, ascending. There are at most ``NUM_SLOTS``."""
    slots = features.select(col("key").bitwiseAND(NUM_SLOTS - 1).cast("int")).distinct()
    return np.sort(partition_per_core(slots).toArrow().column(0).to_numpy())


def _find_candidate_features(examples: DataFrame, fold: CharacterTable) -> DataFrame:
    """Return the ``key`` and ``lift`` of every feature with a lift of at least ``_SUSPECT_LIFT``."""
    size_estimate = expr("count(*) * exp(avg(log1p(zeroifnull(octet_length(text)))))")
    size_by_label = dict(
        partition_per_core(examples.groupBy("toxic").agg(rint(size_estimate))).collect()
    )
    toxic_counts = materialize(
        _find_repeated_features(examples.filter("toxic = 1"), fold), "features"
    )
    clean_docs = examples.filter("toxic = 0").withColumn(
        "family", lit(0).cast("bigint")
    )
    clean_counts = _count_features(
        clean_docs, fold, _build_feature_filter(toxic_counts)
    ).withColumnRenamed("uses", "in_clean")
    # Smooth by moving one occurrence to the clean count, so rare features don't qualify by chance.
    odds = (F.sum("in_toxic") - 1) / (zeroifnull(F.sum("in_clean")) + 1)
    lift = odds * (size_by_label.get(0, 0) / size_by_label.get(1, 1))
    lifts = (
        union_all([toxic_counts, clean_counts]).groupBy("key").agg(lift.alias("lift"))
    )
    return lifts.filter(col("lift") >= _SUSPECT_LIFT)


def _find_repeated_features(toxic_docs: DataFrame, fold: CharacterTable) -> DataFrame:
    """Return the features seen more than once in toxic texts, with their count as ``in_toxic``.

    Texts that share a signature form a ``family`` of likely duplicates. A feature found in most of a
    family counts once; otherwise every word of a heavily duplicated text would appear toxic. Less
    common features keep their full count.
    """
    fingerprinted = with_computed(
        toxic_docs,
        sanitize_text(),
        partial(_compute_signatures, fold),
        "signature bigint",
    )
    # Computing signatures and counts in one task would start a second Python worker per core.
    fingerprinted = materialize(fingerprinted, "signed")
    families = (
        fingerprinted.groupBy(col("signature").alias("family"))
        .count()
        .filter("count > 1")
    )
    # Safe to broadcast: there are fewer families than sampled texts.
    families = broadcast(materialize(partition_per_core(families), "families"))
    members = fingerprinted.join(families, expr("signature = family"), "left").fillna(
        {"family": 0}
    )
    by_family = (
        _count_features(members, fold).repartition("key").groupBy("key", "family")
    )
    counts = by_family.agg(F.sum("uses").alias("uses")).join(families, "family", "left")
    deduped_counts = counts.groupBy("key").agg(
        expr("sum(if(2 * uses > count, 1, uses)) AS in_toxic")
    )
    return partition_per_core(deduped_counts.filter("in_toxic > 1"))


def _build_feature_filter(features: DataFrame) -> SlotTable:
    """Build a membership filter for the keys of ``features``. A later join drops false positives."""
    slots = collect_slots(features)
    return SlotTable(slots, np.ones(len(slots), bool))


def _count_features(
    texts: DataFrame, fold: CharacterTable, sieve: SlotTable | None = None
) -> DataFrame:
    count_fn = partial(_count_slice_features, fold, sieve)
    return map_slices(
        texts, struct(sanitize_text(), "family"), count_fn, _COUNTS_SCHEMA, SLICE_BYTES
    )


def _compute_signatures(fold: CharacterTable, texts: pa.Array) -> list[np.ndarray]:
    return [Words.folded(texts, fold).signatures()]


def _count_slice_features(
    fold: CharacterTable, sieve: SlotTable | None, members: pa.Array
) -> list[np.ndarray]:
    """Count ``uses`` per feature and family, deduplicating words and contexts within each text."""
    texts, families = members.flatten()
    features = WordFeatures(texts, fold)
    text_indices = features.words.owners
    word_indices, _ = _unique_per_group(features.words.hashes, text_indices)
    contexts = features.contexts.ravel()
    context_text_indices = text_indices.repeat(features.contexts.shape[1])
    context_indices, _ = _unique_per_group(contexts, context_text_indices)
    keys = np.append(
        features.own[features.codes[word_indices]], contexts[context_indices]
    )
    text_indices = np.append(
        text_indices[word_indices].repeat(NUM_WORD_FEATURES),
        context_text_indices[context_indices],
    )
    selected = np.flatnonzero(sieve(keys) if sieve else keys)
    keys = keys[selected]
    families = families.to_numpy()[text_indices[selected]]
    unique_indices, counts = _unique_per_group(keys, families)
    return [keys[unique_indices], families[unique_indices], counts]


def _unique_per_group(
    keys: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count for each distinct (key, group) pair."""
    pairs, codes = distinct(keys + mix_hash(groups))
    indices = np.empty(len(pairs), np.int64)
    indices[codes] = np.arange(len(codes))
    return indices, np.bincount(codes)


def _find_occurrences(
    sieve: SlotTable, fold: CharacterTable, texts: pa.Array
) -> list[pa.Array]:
    features = WordFeatures(texts, fold)
    word_indices, feature_types = np.nonzero(features.looked_up(sieve))
    keys = np.hstack([features.own[features.codes], features.contexts])[
        word_indices, feature_types
    ]
    # Bigram features attach to both words, but trigrams only to the middle one, so widen their spans.
    radius = feature_types == len(FEATURE_VALUES) - 1
    return [
        features.spans(
            word_indices - radius,
            word_indices + radius,
            key=keys,
            is_context=feature_types >= NUM_WORD_FEATURES,
        )
    ]
