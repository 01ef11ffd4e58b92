"""Match texts against an arbitrarily large dictionary of words and phrases with one equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    zeroifnull,
)

from clipyard.operators.joins import skew_join


def find_phrases(texts: DataFrame, key: str, dictionary: DataFrame) -> DataFrame:
    """Return one row per match: ``key``, ``start``, exclusive ``end`` and the dictionary columns.

    ``texts`` has one row per ``key``, with a ``words`` array. ``dictionary`` has one row per
    ``term``, whose words are separated by single spaces. Matches contained in a longer match are
    dropped, while partially overlapping matches are kept.

    N-grams are generated for each distinct term length. Only those lengths are collected to the
    driver, and Spark broadcasts the dictionary only if it is small enough at runtime.
    """
    term_lengths = (
        dictionary.select(size(split("term", " "))).dropna().distinct().collect()
    )
    ngram_sizes = lit(sorted(length for (length,) in term_lengths)).cast("array<int>")
    ngram_size = col("width")

    def build_ngram(start: Column) -> Column:
        # Index into the array, since F.slice would copy all the words for every n-gram.
        indices = sequence(start, start + ngram_size - 1)
        return array_join(transform(indices, lambda index: get("words", index)), " ")

    ngrams = transform(sequence(lit(0), size("words") - ngram_size), build_ngram)
    candidates = (
        texts.select(key, "words", explode(ngram_sizes).alias("width"))
        .filter(ngram_size <= size("words"))
        .select(key, "width", posexplode(ngrams).alias("start", "term"))
        .select(key, "start", (col("start") + ngram_size).alias("end"), "term")
    )
    match_window = Window.partitionBy(key).orderBy("start", desc("end"))
    max_preceding_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = skew_join(candidates, dictionary, "term").withColumn(
        "reached", zeroifnull(max_preceding_end)
    )
    return matches.filter("end > reached").select(
        key, "start", "end", *dictionary.columns
    )
