"""Join document keys to a lookup table of any size while minimizing the shuffle.

Keys in natural text are heavily skewed. A bounded number of the most frequent keys is broadcast,
so most occurrences are resolved map-side. The remaining keys go through a shuffle join with the
rest of the table, which no longer contains the hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    pmod,
    when,
    zeroifnull,
)

from clipyard.llm.arrays import to_list_array, lengths_to_bounds
from clipyard.llm.columns import sanitize_text
from clipyard.llm.rows import materialize_with_row_ids
from clipyard.llm.tasks import SLICE_SIZE, with_computed
from clipyard.operators.joins import skew_join

MAX_BROADCAST_KEYS = 400_000

# Keys below this frequency are not worth broadcasting.
_MIN_BROADCAST_FREQUENCY = 4
_BINS_PER_DOUBLING = 8
# A prime number of bits, giving a 12.5 MB bitmap.
_FILTER_BITS = 100_000_007


class Occurrences(NamedTuple):
    """Dictionary-encoded item occurrences for a slice of texts.

    ``codes`` maps each occurrence to its distinct item, and ``bounds`` holds the per-text offsets.
    Each array in ``keys`` has one key per distinct item, and an item's weight is the sum of its
    keys' weights. Each array in ``extras`` has one value per text, computed while splitting.
    """

    keys: Sequence[pa.Array]
    codes: np.ndarray
    bounds: np.ndarray
    extras: Sequence[np.ndarray] = ()


class KeyFilter:
    """A fixed-size, single-hash Bloom filter over a table's 64-bit ``key`` column.

    False positives increase with the number of keys. They cost time but do not affect join results.
    """

    def __init__(self, table: DataFrame):
        bits = table.select(pmod("key", lit(_FILTER_BITS)).cast("int").alias("bit"))
        words = bits.groupBy(expr("bit DIV 64")).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        indices, values = words.toArrow().columns
        self._words = np.zeros(_FILTER_BITS // 64 + 1, np.int64)
        self._words[indices.to_numpy()] = values.to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bits = keys % _FILTER_BITS
        return (self._words[bits >> 6] >> (bits & 63)) & 1 == 1


class _BroadcastWeights:
    """Weight lookup for the most frequent keys. The hash index is built once per task."""

    def __init__(self, table: DataFrame):
        self._keys, weights = table.toArrow().columns
        # Missing keys get index -1, which selects this trailing zero weight.
        self._weights = np.append(weights.to_numpy(), 0)
        self._index = None

    def __call__(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's weight (0 if missing) and a mask of the missing keys."""
        if self._index is None:
            self._index = pd.Index(self._keys.to_numpy())
        indices = self._index.get_indexer(keys.to_numpy(zero_copy_only=False))
        return self._weights[indices], indices < 0


def sum_weights(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Occurrences],
    table: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    filter_absent: bool = False,
    extras: Sequence[str] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace each row's ``text`` with ``total``, the sum of the weights of its key occurrences.

    ``table`` has one row per ``key`` with an integer ``weight``; missing keys contribute 0. Keys
    are ranked by ``uses`` and at most ``max_broadcast_keys`` are broadcast, never those with null
    ``uses``. ``filter_absent`` drops most missing keys before the shuffle and requires 64-bit keys.
    ``extras`` gives a column name and type for each extra array that ``tokenize`` returns.
    """
    broadcast_weights, rare_weights = _split_by_frequency(table, max_broadcast_keys)
    rare_filter = KeyFilter(rare_weights) if filter_absent else None
    unresolved_schema = (
        f"open array<struct<key: {dict(table.dtypes)['key']}, frequency: int>>"
    )
    map_side_totals = with_computed(
        docs,
        sanitize_text(),
        lambda texts: _sum_broadcast_weights(
            tokenize(texts), broadcast_weights, rare_filter
        ),
        ", ".join(["total bigint", unresolved_schema, *extras]),
        slice_size,
    )
    partial_totals = materialize_with_row_ids(
        map_side_totals.drop("text"), "frequencies"
    )
    rare_totals = (
        skew_join(partial_totals.select("row", inline("open")), rare_weights, "key")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("weight")).alias("rest"))
    )
    joined = partial_totals.drop("open").join(rare_totals, "row", "left")
    return joined.withColumn("total", col("total") + zeroifnull("rest")).drop(
        "row", "rest"
    )


def _split_by_frequency(
    table: DataFrame, limit: int
) -> tuple[_BroadcastWeights, DataFrame]:
    """Split up to ``limit`` hot keys from the rest, using a histogram to avoid a sort."""
    is_eligible = col("uses") >= _MIN_BROADCAST_FREQUENCY
    frequency_bin = when(
        is_eligible, floor(log2("uses") * _BINS_PER_DOUBLING)
    ).otherwise(0)
    histogram = sorted(
        table.where(is_eligible).groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    broadcast_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    is_frequent = frequency_bin >= broadcast_bins[-1] if broadcast_bins else lit(False)
    columns = "key", col("weight").cast("bigint")
    frequent, rare = (
        table.where(condition).select(*columns)
        for condition in (is_frequent, ~is_frequent)
    )
    return _BroadcastWeights(frequent), rare


def _sum_broadcast_weights(
    occurrences: Occurrences,
    broadcast_weights: _BroadcastWeights,
    rare_filter: KeyFilter | None,
) -> list[np.ndarray | pa.Array]:
    """Return each text's total broadcast weight, unresolved key frequencies and extras."""
    n_texts = len(occurrences.bounds) - 1
    shape = (len(occurrences.keys), len(occurrences.keys[0]))
    keys = pa.concat_arrays(occurrences.keys)
    weights, is_unresolved = broadcast_weights(keys)
    if rare_filter:
        is_unresolved[is_unresolved] = rare_filter.passes(
            keys.to_numpy()[is_unresolved]
        )
    is_unresolved = is_unresolved.reshape(shape)
    prefix_sums = lengths_to_bounds(
        weights.reshape(shape).sum(axis=0)[occurrences.codes]
    )

    unresolved_positions = np.flatnonzero(is_unresolved.any(axis=0)[occurrences.codes])
    text_indices = (
        np.searchsorted(occurrences.bounds, unresolved_positions, "right") - 1
    )
    pairs, frequencies = np.unique(
        text_indices << 32 | occurrences.codes[unresolved_positions], return_counts=True
    )
    text_indices = pairs >> 32
    item_codes = pairs & 0xFFFFFFFF
    pair_indices, key_array_indices = np.nonzero(is_unresolved.T[item_codes])
    key = keys.take(key_array_indices * shape[1] + item_codes[pair_indices])
    unresolved_keys = to_list_array(
        text_indices[pair_indices],
        n_texts,
        key=key,
        frequency=frequencies[pair_indices],
    )
    return [
        np.diff(prefix_sums[occurrences.bounds]),
        unresolved_keys,
        *occurrences.extras,
    ]
