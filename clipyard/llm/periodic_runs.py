"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

Each text is exploded into overlapping tiles for every octave of periods, and each tile is scanned
independently (see ``tiles``). The resulting fragments are shuffled by document and period, then
merged into runs. The cost is ``n log n`` in a text's word count, regardless of the periods.

Short texts are scanned in the task that reads them. Long texts are split into *strips* of
consecutive tiles, which are repartitioned across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from clipyard.llm.arrays import Texts, to_list_array, lengths_to_bounds, distinct
from clipyard.llm.columns import sanitize_text
from clipyard.llm.rows import materialize_with_row_ids
from clipyard.llm.tasks import make_portable, with_computed
from clipyard.llm.tiles import Octave, RunRule, find_fragments
from clipyard.llm.word_lists import range_mask, join_words, split_words

_TILED_SCHEMA = """text string, n_words bigint,
    fragments array<struct<period: bigint, start: bigint, end: bigint>>"""
_STRIPS_SCHEMA = "row bigint, lowest bigint, stride bigint, origin bigint, codes binary"
_FRAGMENTS_SCHEMA = "row bigint, period bigint, start bigint, end bigint"
_RUNS_SCHEMA = "array<struct<start: bigint, period: bigint, length: bigint>>"


def collapse_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    strip_words: int = 1 << 15,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span for its smallest ``period``, with a ``length`` of at least ``min_words`` words and at least
    ``min_repeats`` periods. Runs may overlap or nest, and are sorted by ``start``, then period. The
    collapsed text omits every word that falls in a run after that run's first period, and joins the
    remaining words with single spaces.

    Null texts are treated as empty. Texts longer than ``strip_words`` words are split across tasks,
    with the same result. Every row is returned, including those with null or duplicate ids. Other
    columns are ignored, and empty input returns no rows. Only long texts and texts with a fragment
    are shuffled.
    """
    if min_words < 2 or min_repeats < 2 or strip_words < 1:
        raise ValueError("Need min_words >= 2, min_repeats >= 2 and strip_words >= 1.")
    rule = RunRule(min_words, min_repeats)
    scan_short_texts = partial(
        _find_short_text_fragments, rule=rule, strip_words=strip_words
    )
    tiled = with_computed(
        docs.select("doc_id", "text"), sanitize_text(), scan_short_texts, _TILED_SCHEMA
    )
    texts = materialize_with_row_ids(tiled, "tiled")
    is_long = col("n_words") > strip_words
    fragments = texts.select("row", inline("fragments")).unionByName(
        _find_long_text_fragments(texts.filter(is_long), rule, strip_words)
    )

    may_have_runs = is_long | (size("fragments") > 0)
    empty_runs = array().cast(_RUNS_SCHEMA)
    without_runs = texts.filter(~may_have_runs).withColumns(
        {"runs": empty_runs, "collapsed": col("text")}
    )
    candidates = texts.filter(may_have_runs).join(
        _merge_fragments(fragments, rule), "row", "left"
    )
    candidates = candidates.withColumn("runs", coalesce("runs", empty_runs))
    candidates = with_computed(
        candidates, struct("text", "runs"), _collapse_slice, "collapsed string"
    )
    return without_runs.unionByName(candidates).select(
        "doc_id", "n_words", "runs", "collapsed"
    )


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each ``collapse_runs`` row with its run count, most repetitive run and digests.

    The most repetitive run has the highest *exponent* (length / period), with ties going to the
    first listed. Its columns are null for texts without runs.
    """
    max_exponent_run = expr("""aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))""")
    lines = expr(
        "transform(runs, run -> concat_ws(',', run.start, run.length, run.period))"
    )
    serialized_runs = concat_ws("\n", lines, lit(""))
    return collapsed.withColumn("run", max_exponent_run).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "run.start",
        "run.length",
        "run.period",
        expr("1000 * run.length DIV run.period").alias("exponent_milli"),
        sha2(serialized_runs, 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_long_text_fragments(
    texts: DataFrame, rule: RunRule, strip_words: int
) -> DataFrame:
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split_texts = partial(_split_into_strips, rule=rule, strip_words=strip_words)
    strips = texts.select("row", "text").mapInArrow(
        make_portable(split_texts), _STRIPS_SCHEMA
    )
    repartitioned = strips.repartition(n_partitions, "row", "lowest", "origin")
    return repartitioned.mapInArrow(
        make_portable(_find_strip_fragments), _FRAGMENTS_SCHEMA
    )


def _merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Build each row's ``runs`` by merging fragments that overlap by at least one full period."""
    window = Window.partitionBy("row", "period").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    period = col("period")
    return (
        fragments.withColumn("is_apart", col("start") + period > max_previous_end)
        .withColumn("stretch", count_if("is_apart").over(window))
        .groupBy("row", "period", "stretch")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
        )
        .filter(
            col("length") >= greatest(lit(rule.min_words), rule.min_repeats * period)
        )
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("start", "period", "length"))).alias("runs")
        )
    )


def _find_short_text_fragments(
    texts: pa.Array, rule: RunRule, strip_words: int
) -> list[pa.Array]:
    """Return whitespace-normalized texts, word counts and fragments (empty for long texts)."""
    words = split_words(texts)
    lengths = words.value_lengths().to_numpy()
    _, codes = distinct(words.values)
    parts = [np.empty((0, 4), np.int64)]
    for octave in rule.octaves(min(lengths.max(), strip_words)):
        is_eligible = (lengths >= rule.shortest(octave.lowest)) & (
            lengths <= strip_words
        )
        eligible_texts = Texts(
            codes[is_eligible.repeat(lengths)], lengths_to_bounds(lengths * is_eligible)
        )
        parts.append(find_fragments(eligible_texts, octave))
    fragment_rows = np.vstack(parts)
    text_indices, period, start, end = fragment_rows[
        np.argsort(fragment_rows[:, 0], kind="stable")
    ].T
    fragments = to_list_array(
        text_indices, len(texts), period=period, start=start, end=end
    )
    return [join_words(words), lengths, fragments]


def _split_into_strips(
    batches: Iterator[pa.RecordBatch], rule: RunRule, strip_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield strips that start on a tile boundary and extend to the end of their last tile."""
    for batch in batches:
        for i, row_id in enumerate(batch["row"].to_pylist()):
            _, codes = distinct(split_words(batch["text"][i : i + 1]).values)
            for octave in rule.octaves(len(codes)):
                step = (
                    math.ceil(max(strip_words, octave.width) / octave.stride)
                    * octave.stride
                )
                for offset in range(0, len(codes), step):
                    strip = {"row": row_id, **octave._asdict(), "origin": offset}
                    strip["codes"] = codes[
                        offset : offset + step + octave.width
                    ].tobytes()
                    yield pa.RecordBatch.from_pylist([strip])


def _find_strip_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for strip in batch.to_pylist():
            codes = np.frombuffer(strip["codes"], np.int32)
            octave = Octave(strip["lowest"], strip["stride"])
            fragments = find_fragments(Texts(codes, np.array([0, len(codes)])), octave)
            fragments += [strip["row"], 0, strip["origin"], strip["origin"]]
            yield pa.record_batch(list(fragments.T), ["row", "period", "start", "end"])


def _collapse_slice(looping: pa.Array) -> list[pa.Array]:
    texts, runs = looping.flatten()
    words = split_words(texts)
    start, period, length = (field.to_numpy() for field in runs.flatten().flatten())
    start = start + words.offsets.to_numpy()[:-1].repeat(runs.value_lengths())
    return [
        join_words(words, range_mask(len(words.values), start + period, start + length))
    ]
