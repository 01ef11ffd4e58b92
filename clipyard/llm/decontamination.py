"""Find benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span that contains all but ``k`` of them must contain one of any ``k + 1``. Shingles are therefore
ranked by corpus frequency, and only the ``k + 1`` rarest, the *prefix*, are joined (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection"). A candidate is kept if the aligned window
fits within the document, and is then verified against the actual words.

Documents are never shuffled, only a few words of context around each prefix shingle. The benchmark
can be any size, because only fixed-size bitmaps of it are shipped to tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from clipyard.llm.arrays import CharacterTable, Words, to_list_array
from clipyard.llm.columns import tokenize_words, sanitize_text
from clipyard.llm.lookup import KeyFilter
from clipyard.llm.rows import (
    with_document_key,
    document_key,
    materialize_with_row_ids,
    exclude_documents,
)
from clipyard.llm.tasks import map_slices, with_computed
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize, materialize_with_counts

_SHINGLE_WORDS = 3
_SHINGLES_SCHEMA = "shingles array<struct<offset: int, key: bigint>>"
_PROBES_SCHEMA = """n_words bigint,
    probes array<struct<key: bigint, position: int, context_start: int, context: string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if shorter. It matches a document span of the same length if the fraction
    of its three-word shingles found at the same offsets is at least ``containment``; 1 requires an
    exact match. ``spans`` holds the merged matches as zero-based word offsets ``start`` and exclusive
    ``end``, and ``n_hit`` counts their words. ``item_ids`` is sorted. Matching ignores ASCII case and
    ASCII punctuation.

    Null and empty texts have no words, and long texts are not truncated. Documents with null or
    duplicate ids are searched independently. Duplicate items count once, and an item with a null id
    can match but is not listed. Shingle frequency ties are broken by offset. Other columns are
    ignored. Empty ``docs`` returns no rows, and an empty ``benchmark`` produces no matches.
    """
    windows, probed, occurrences = _find_benchmark_matches(
        docs, benchmark, window_words, containment
    )
    items = (
        skew_join(occurrences.select("row", "window").distinct(), windows, "window")
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return probed.join(
        _merge_spans(occurrences).join(items, "row"), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` match, preserving all columns."""
    _, probed, occurrences = _find_benchmark_matches(
        with_document_key(docs), benchmark, window_words, containment
    )
    return exclude_documents(
        docs, document_key(), probed.join(occurrences, "row", "left_semi")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the benchmark windows, the documents keyed by ``row``, and the verified occurrences."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Need window_words >= 1 and a containment above 0 and up to 1."
        )
    windows = materialize(_build_windows(benchmark, window_words), "windows")
    width_filters = [col("width") == width for width in range(1, _SHINGLE_WORDS + 1)]
    shingles, counts = materialize_with_counts(
        _build_shingles(windows, containment), width_filters, "shingles"
    )
    widths = [width for width, count in enumerate(counts, 1) if count] or [1]
    prefixes = materialize(_select_prefix_shingles(docs, shingles, widths), "prefixes")

    probe_fn = partial(
        _probe_texts, _Shingler(widths, KeyFilter(prefixes)), window_words
    )
    probed = with_computed(
        docs.select("doc_id", "text"), sanitize_text(), probe_fn, _PROBES_SCHEMA
    )
    probed = materialize_with_row_ids(probed.drop("text"), "probes")
    return (
        windows,
        probed,
        materialize(_verify_candidates(probed, prefixes), "occurrences"),
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize_words(sanitize_text()).alias("words"))
    starts = sequence(lit(0), greatest(size("words") - window_words, lit(0)))

    def extract_window(start: Column) -> Column:
        return concat_ws(
            " ", *[get("words", start + offset) for offset in range(window_words)]
        )

    windows = items.select(
        "item_id", explode(transform(starts, extract_window)).alias("window")
    )
    return windows.filter("window <> ''").distinct()


def _build_shingles(windows: DataFrame, containment: float) -> DataFrame:
    """Return one row per shingle of each distinct window. A match may miss up to ``spare`` shingles."""
    unique_windows = windows.select("window").distinct()
    n_words = size(split("window", " "))
    n_shingles = size("shingles")
    return with_computed(
        unique_windows, col("window"), _extract_window_shingles, _SHINGLES_SCHEMA
    ).select(
        "window",
        n_words.alias("size"),
        least(n_words, lit(_SHINGLE_WORDS)).alias("width"),
        (n_shingles - ceil(F.round(n_shingles * containment, 9))).alias("spare"),
        inline("shingles"),
    )


def _select_prefix_shingles(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, then drop those that never occur."""
    count_fn = partial(_count_shingles, _Shingler(widths, KeyFilter(shingles)))
    partial_counts = map_slices(
        docs, sanitize_text(), count_fn, "key bigint, uses bigint"
    )
    frequencies = partial_counts.groupBy("key").agg(F.sum("uses").alias("uses"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("uses"), "offset"
    )
    counted = skew_join(shingles, frequencies, "key", "left")
    ranked = counted.withColumn("rank", row_number().over(by_frequency))
    return ranked.filter("rank <= spare + 1 AND uses > 0").drop("rank", "uses")


def _verify_candidates(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` of every verified occurrence of a ``window`` in a ``row``."""
    probes = probed.select("row", "n_words", inline("probes"))
    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + col("size") <= col("n_words"))
    candidates = skew_join(probes, prefixes, "key").filter(in_bounds)
    doc_words = F.slice(
        tokenize_words(col("context")), start - col("context_start") + 1, "size"
    )
    word_matches = zip_with(
        doc_words, split("window", " "), lambda word, expected: word == expected
    )

    def is_contained(match_mask: Column) -> Column:
        offsets = sequence(lit(1), col("size") - col("width") + 1)
        mismatches = F.filter(
            offsets,
            lambda offset: array_contains(F.slice(match_mask, offset, "width"), False),
        )
        return size(mismatches) <= col("spare")

    verified = candidates.filter(
        when(in_bounds, exists(array(word_matches), is_contained))
    )
    end = start + col("size")
    return verified.select("row", "window", start.alias("start"), end.alias("end"))


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    by_position = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(by_position))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def _fold(character: str) -> int:
    """Normalize one character as ``tokenize_words`` does, mapping separators to 0."""
    if not character.isascii():
        return ord(character)
    return ord(character.lower()) if character.isalnum() else 0


class _Shingler:
    """Extracts the shingles of the given widths that pass a key filter, ordered by position."""

    def __init__(self, widths: Sequence[int], key_filter: KeyFilter):
        self._widths = widths
        self._wanted = key_filter
        self._fold = CharacterTable(_fold)

    def __call__(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Words.folded(texts, self._fold)
        starts, keys = np.hstack([words.shingles(width) for width in self._widths])
        selected = np.flatnonzero(self._wanted.passes(keys))
        selected = selected[np.argsort(starts[selected])]
        return words, starts[selected], keys[selected]


def _extract_window_shingles(windows: pa.Array) -> list[pa.Array]:
    words = Words.folded(windows, CharacterTable(_fold))
    shingle_widths = np.minimum(np.diff(words.bounds), _SHINGLE_WORDS)[words.owners]
    keys = np.zeros(len(shingle_widths), np.int64)
    has_key = np.zeros(len(shingle_widths), bool)
    for width in np.unique(shingle_widths):
        starts, hashes = words.shingles(width)
        matches_width = shingle_widths[starts] == width
        keys[starts[matches_width]], has_key[starts[matches_width]] = (
            hashes[matches_width],
            True,
        )
    starts = np.flatnonzero(has_key)
    window_indices = words.owners[starts]
    return [
        to_list_array(
            window_indices,
            len(windows),
            offset=starts - words.bounds[window_indices],
            key=keys[starts],
        )
    ]


def _count_shingles(
    shingler: _Shingler, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    _, _, keys = shingler(texts)
    return np.unique(keys, return_counts=True)


def _probe_texts(
    shingler: _Shingler, window_words: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's word count and prefix shingles, with enough context to verify a window."""
    words, starts, keys = shingler(texts)
    text_indices = words.owners[starts]
    text_starts = words.bounds[text_indices]
    context_first = np.maximum(starts - window_words + 1, text_starts)
    context_last = np.minimum(starts + window_words, words.bounds[text_indices + 1]) - 1
    joined = "".join(texts.to_pylist())
    contexts = [
        joined[start:end]
        for start, end in zip(words.starts[context_first], words.ends[context_last])
    ]
    return np.diff(words.bounds), to_list_array(
        text_indices,
        len(texts),
        key=keys,
        position=starts - text_starts,
        context_start=context_first - text_starts,
        context=pa.array(contexts, pa.string()),
    )
