"""Tokenize a slice of texts into Arrow word lists, and join filtered lists back into text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipyard.llm.arrays import lengths_to_bounds


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens. List offsets start at 0."""
    tokens = pc.ascii_split_whitespace(texts)
    return _filter_list_values(tokens, pc.binary_length(tokens.values).to_numpy() > 0)


def join_words(words: pa.ListArray, drop_mask: np.ndarray | None = None) -> pa.Array:
    """Join each text's words with single spaces, excluding those flagged in ``drop_mask``."""
    filtered = words if drop_mask is None else _filter_list_values(words, ~drop_mask)
    return pc.binary_join(filtered, pa.scalar(" ", filtered.type.value_type))


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any ``[start, end)`` range."""
    start_counts, end_counts = (
        np.bincount(idx, minlength=size + 1) for idx in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _filter_list_values(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    offsets = lengths_to_bounds(keep_mask)[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, lists.values.filter(keep_mask))
