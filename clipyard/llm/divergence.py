"""Audit how vocabulary differs between sources in the same language.

Counting uses *stripes* (Lin and Dyer, "Data-Intensive Text Processing with MapReduce"). Each task
pre-aggregates documents into one stripe per language and term, holding the document frequency and
the count per source. Stripes are flushed to the shuffle when the buffer fills, then merged by key.
A merged stripe holds all the counts needed for its term's contribution to any divergence, which
avoids a self-join. A large source or a frequent term adds only one cell per key to each flush.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from clipyard.llm.arrays import to_binary_array, as_bytes, distinct, parent_indices
from clipyard.llm.columns import sanitize_text
from clipyard.llm.tasks import SLICE_SIZE, make_portable, slices
from clipyard.llm.word_lists import split_words
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.operators.ranking import top_per_group

# Shares are fixed-point integers in billionths, so that every sum is exact.
_SCALE = 1_000_000_000
# Additive smoothing for every vocabulary term, so that no share is zero.
_SMOOTHING = 2
# Byte translation table: lower-cases ASCII letters and maps all other ASCII bytes to a space.
_TERM_BYTES = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalpha() else " ")
        for b in range(256)
    ],
    np.uint8,
)
# Sentinel term emitted for every document, so that sources without terms are still included.
_PRESENCE_TERM = ""
_CELL_KEYS = ["lang", "term", "source"]
_STRIPES_SCHEMA = (
    "lang string, term string, documents bigint, counts map<string, bigint>"
)


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    max_cells: int = 1_000_000,
) -> DataFrame:
    """Compute pairwise source divergences and each source's most overrepresented terms.

    Returns the columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of lower-cased ASCII letters and non-ASCII characters. A language's vocabulary
    is the terms that occur in at least ``min_documents`` of its documents. Each vocabulary term
    gets a smoothed share in billionths, per source and for the whole language. The divergence of
    shares ``p`` and ``q`` is the triangular discrimination ``(p - q)^2 / (p + q)``, rounded down.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the
    divergence summed over the vocabulary. Where it is ``term``, the items are the source's
    ``top_terms`` most overrepresented terms relative to its language, among those it uses. Ranks
    start at 1 and are ordered by descending value, with ties broken by ascending item.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Sources without terms
    are compared too. Texts are not truncated, rows are not deduplicated, and other columns are
    ignored. Empty input returns no rows. Each task flushes at about ``max_cells`` buffered counts,
    which does not affect the result.
    """
    merged = _merge(build_partial_stripes(docs, max_cells))
    is_term = col("term") != _PRESENCE_TERM
    stripes = materialize(
        merged.filter(~is_term | (col("documents") >= min_documents)), "stripes"
    )
    languages = materialize(_aggregate_language_stats(stripes), "languages")
    terms = _with_shares(skew_join(stripes.filter(is_term), languages, "lang"))

    sort_order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy("lang", "source").orderBy(*sort_order))
    parts = {
        "pair": _compute_pairwise_divergences(terms, languages).withColumn(
            "place", rank
        ),
        "term": top_per_group(
            _find_overrepresented_terms(terms),
            ["lang", "source"],
            sort_order,
            top_terms,
        ),
    }
    pairs, overrepresented = (
        df.withColumn("part", lit(part)) for part, df in parts.items()
    )
    columns = "lang", "source", "part", "item", "value", col("place").alias("rank")
    return pairs.unionByName(overrepresented).select(*columns)


def build_partial_stripes(docs: DataFrame, max_cells: int) -> DataFrame:
    """Return map-side partial stripes: ``lang``, ``term``, ``documents`` and ``counts``."""
    columns = [sanitize_text(name).alias(name) for name in ("text", "lang", "source")]
    return docs.select(*columns).mapInArrow(
        make_portable(partial(_fold, max_cells=max_cells)), _STRIPES_SCHEMA
    )


def _merge(stripes: DataFrame) -> DataFrame:
    """Merge stripes by key, summing per cell to avoid collecting all of a term's partials."""
    cells = stripes.repartition("lang", "term").select("*", posexplode("counts"))
    return (
        cells.groupBy("lang", "term", "key")
        .agg(
            expr("sum(if(pos = 0, documents, 0)) AS documents"),
            F.sum("value").alias("value"),
        )
        .groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            map_from_entries(collect_list(struct("key", "value"))).alias("counts"),
        )
    )


def _aggregate_language_stats(stripes: DataFrame) -> DataFrame:
    """Return each language's vocabulary size and its total and per-source token counts."""
    by_source = (
        stripes.select("lang", "term", posexplode("counts"))
        .groupBy("lang", col("key").alias("source"))
        .agg(
            count_if((col("pos") == 0) & (col("term") != _PRESENCE_TERM)).alias(
                "terms"
            ),
            F.sum("value").alias("uses"),
        )
    )
    return by_source.groupBy("lang").agg(
        F.sum("terms").alias("terms"),
        F.sum("uses").alias("uses"),
        sort_array(collect_list(struct("source", "uses"))).alias("sources"),
    )


def _with_shares(terms: DataFrame) -> DataFrame:
    """Add each term's per-source ``shares`` and its ``overall`` share in the language."""

    def build_source_share(source: Column) -> Column:
        count = zeroifnull(col("counts")[source["source"]])
        return struct(
            source["source"].alias("source"),
            (count > 0).alias("is_used"),
            _smoothed_share(count, source["uses"]).alias("share"),
            _zero_count_share(source["uses"]).alias("if_unused"),
        )

    count = expr("aggregate(map_values(counts), 0L, (sum, each) -> sum + each)")
    shares = {
        "shares": transform("sources", build_source_share),
        "overall": _smoothed_share(count, col("uses")),
    }
    return with_columns_computed_once(terms, shares)


def _compute_pairwise_divergences(terms: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the total divergence of each pair of sources in a language, in both directions.

    The baseline assumes that neither source uses any term. Each stripe then corrects only the pairs
    where at least one source uses its term, so a rare term's cost is linear in the number of
    sources rather than quadratic.
    """
    first, second = col("first"), col("second")

    def explode_pairs(df: DataFrame, array_col: str, first_filter: Column) -> DataFrame:
        exploded = df.select("*", posexplode(array_col).alias("i", "first")).filter(
            first_filter
        )
        return exploded.select("*", posexplode(array_col).alias("j", "second"))

    actual, assumed = (
        _divergence_term(first[name], second[name]) for name in ("share", "if_unused")
    )
    corrections = (
        explode_pairs(terms, "shares", first["is_used"])
        .filter(expr("i < j") | ~second["is_used"])
        .groupBy("lang", least("i", "j").alias("i"), greatest("i", "j").alias("j"))
        .agg(F.sum(actual - assumed).alias("correction"))
    )
    baseline = _divergence_term(
        _zero_count_share(first["uses"]), _zero_count_share(second["uses"])
    )
    value = when(col("terms") > 0, col("terms") * baseline + zeroifnull("correction"))
    directed_pairs = [
        struct(a["source"].alias("source"), b["source"].alias("item"))
        for a, b in [(first, second), (second, first)]
    ]
    return (
        explode_pairs(languages, "sources", lit(True))
        .filter("i < j")
        .join(corrections, ["lang", "i", "j"], "left")
        .select(
            "lang", zeroifnull(value).alias("value"), inline(array(*directed_pairs))
        )
    )


def _find_overrepresented_terms(terms: DataFrame) -> DataFrame:
    value = _divergence_term(col("share"), col("overall"))
    return (
        terms.select("lang", "term", "overall", inline("shares"))
        .filter("is_used AND share > overall")
        .select("lang", "source", col("term").alias("item"), value.alias("value"))
    )


def _smoothed_share(count: Column, total_count: Column) -> Column:
    """Return the smoothed share in billionths, using decimals to avoid 64-bit overflow."""
    scaled = (count + _SMOOTHING).cast("decimal(20, 0)") * _SCALE
    return 1 + call_function("div", scaled, total_count + _SMOOTHING * col("terms"))


def _zero_count_share(total_count: Column) -> Column:
    return _smoothed_share(lit(0), total_count)


def _divergence_term(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def _fold(
    batches: Iterator[pa.RecordBatch], max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Buffer cell counts and merge them by key when full; flush if still over half full."""
    buffer = []
    for batch in batches:
        for docs in slices(batch.to_struct_array(), 4 * SLICE_SIZE):
            buffer.append(_count_cells(*docs.flatten()))
            if sum(map(len, buffer)) > max_cells:
                buffer = [_merge_cell_counts(buffer)]
                if len(buffer[0]) > max_cells // 2:
                    yield from _to_stripes(buffer.pop())
    if buffer:
        yield from _to_stripes(_merge_cell_counts(buffer))


def _count_cells(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Table:
    """Count documents and occurrences per language, term and source in a slice."""
    data, offsets = as_bytes(texts)
    words = split_words(
        to_binary_array(_TERM_BYTES[data], offsets).view(pa.large_string())
    )
    terms, codes = distinct(words.values)
    doc_indices = parent_indices(words.offsets.to_numpy())
    presence = np.arange(len(texts)) << 32 | len(terms)
    pairs, counts = np.unique(doc_indices << 32 | codes, return_counts=True)
    pairs = np.append(pairs, presence)
    counts = np.append(counts, np.zeros_like(presence))

    # Identify each (language, source) group by the index of its first document.
    group_keys = distinct(langs)[1].astype(np.int64) << 32 | distinct(sources)[1]
    _, first_docs, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    cells, cell_ids = distinct(
        first_docs[group_ids][pairs >> 32] << 32 | pairs & 0xFFFFFFFF
    )
    representative_docs, term_ids = np.divmod(cells.to_numpy(), 1 << 32)
    return pa.table(
        {
            "lang": langs.take(representative_docs),
            "term": pa.concat_arrays(
                [terms.cast(pa.string()), pa.array([_PRESENCE_TERM])]
            ).take(term_ids),
            "source": sources.take(representative_docs),
            "documents": np.bincount(cell_ids),
            "count": np.bincount(cell_ids, counts).astype(np.int64),
        }
    )


def _merge_cell_counts(partial_counts: list[pa.Table]) -> pa.Table:
    by_cell = pa.concat_tables(partial_counts).group_by(_CELL_KEYS, use_threads=False)
    sums = by_cell.aggregate([("documents", "sum"), ("count", "sum")])
    return sums.rename_columns({"documents_sum": "documents", "count_sum": "count"})


def _to_stripes(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    by_term = cells.group_by(["lang", "term"], use_threads=False)
    stripes = by_term.aggregate(
        [("documents", "sum"), ("source", "list"), ("count", "list")]
    )
    for batch in stripes.to_batches():
        sources = batch["source_list"]
        counts = batch["count_list"]
        offsets = sources.offsets.to_numpy()
        by_source = pa.MapArray.from_arrays(
            offsets - offsets[0], sources.flatten(), counts.flatten()
        )
        columns = [batch["lang"], batch["term"], batch["documents_sum"], by_source]
        yield pa.record_batch(columns, ["lang", "term", "documents", "counts"])
