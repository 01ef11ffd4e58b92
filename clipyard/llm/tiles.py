"""Find periodic prefixes and suffixes of overlapping tiles, one octave of periods at a time.

A run with period ``q`` contains a span in which each word equals the word ``q`` positions later.
Tiles start one *stride* apart, half the shortest such span possible in the octave, and are wide
enough for two strides plus a period. Every run therefore contains a tile prefix and a tile suffix,
each with at least one stride of matches, and these overlapping *fragments* cover the entire run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clipyard.llm.arrays import Texts, lengths_to_bounds, parent_indices

# Number of leading words of a tile that must repeat before its Z-function is worth computing.
_PROBE_WORDS = 8


class Octave(NamedTuple):
    """The period range ``[lowest, 2 * lowest)`` and the ``stride`` between its tiles."""

    lowest: int
    stride: int

    @property
    def width(self) -> int:
        return 2 * (self.stride + self.lowest)


class RunRule(NamedTuple):
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int
    min_repeats: int

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def octaves(self, n_words: int) -> Iterator[Octave]:
        """Yield the octaves in which a text of ``n_words`` words can contain a run."""
        min_period = 1
        while self.shortest(min_period) <= n_words:
            min_matches = max(
                self.min_words - (2 * min_period - 1),
                (self.min_repeats - 1) * min_period,
            )
            yield Octave(min_period, max(1, min_matches // 2))
            min_period *= 2


def find_fragments(texts: Texts, octave: Octave) -> np.ndarray:
    """Return distinct fragments of word id sequences as rows of (text, period, start, end)."""
    word_ids, bounds = texts
    text_indices, starts, ends = _compute_tile_bounds(bounds, octave)
    tiles, periods, lengths = _find_periodic_prefixes(word_ids, starts, ends, octave)
    prefixes = [text_indices[tiles], periods, starts[tiles], starts[tiles] + lengths]
    reversed_inputs = word_ids[::-1], len(word_ids) - ends, len(word_ids) - starts
    tiles, periods, lengths = _find_periodic_prefixes(*reversed_inputs, octave)
    suffixes = [text_indices[tiles], periods, ends[tiles] - lengths, ends[tiles]]
    fragments = np.hstack([prefixes, suffixes])
    fragments[2:] -= bounds[fragments[0]]
    return np.unique(fragments.T, axis=0)


def z_function(words: list[int], n_shifts: int) -> list[int]:
    """Return the common prefix length of ``words`` and each of its first ``n_shifts`` suffixes."""
    n_words = len(words)
    z_values, left, right = [n_words], 0, 0
    for shift in range(1, min(n_shifts, n_words)):
        length = min(right - shift, z_values[shift - left]) if shift < right else 0
        while shift + length < n_words and words[length] == words[shift + length]:
            length += 1
        if shift + length > right:
            left, right = shift, shift + length
        z_values.append(length)
    return z_values


def _compute_tile_bounds(
    bounds: np.ndarray, octave: Octave
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each tile's text index, start and end, clipping tiles that cross a text boundary."""
    lengths = np.diff(bounds)
    n_leading_tiles = octave.width // octave.stride
    tile_offsets = lengths_to_bounds(n_leading_tiles + 1 + lengths // octave.stride)
    text_indices = parent_indices(tile_offsets)
    relative_starts = (
        np.arange(len(text_indices)) - tile_offsets[text_indices] - n_leading_tiles
    ) * octave.stride
    starts = bounds[text_indices] + np.maximum(relative_starts, 0)
    ends = bounds[text_indices] + np.minimum(
        relative_starts + octave.width, lengths[text_indices]
    )
    has_min_length = ends - starts >= octave.lowest + octave.stride
    return text_indices[has_min_length], starts[has_min_length], ends[has_min_length]


def _find_periodic_prefixes(
    word_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, octave: Octave
) -> np.ndarray:
    """Return the tile index, period and length of each periodic prefix as a (3, n) array."""
    prefixes = [
        (tile, period, length)
        for tile in _find_candidate_tiles(word_ids, starts, octave)
        for period, length in _iter_prefix_periods(
            word_ids[starts[tile] : ends[tile]].tolist(), octave
        )
    ]
    return np.array(prefixes, np.int64).reshape(-1, 3).T


def _find_candidate_tiles(
    word_ids: np.ndarray, starts: np.ndarray, octave: Octave
) -> np.ndarray:
    """Return the indices of tiles whose leading words repeat at some period in the octave."""
    padded = np.pad(word_ids, (0, octave.width), constant_values=-1)
    lookahead = sliding_window_view(padded, octave.lowest)[starts + octave.lowest]
    tiles, periods = np.nonzero(lookahead == padded[starts, None])
    periods += octave.lowest
    for offset in range(1, min(octave.stride, _PROBE_WORDS)):
        positions = starts[tiles] + offset
        is_match = padded[positions] == padded[positions + periods]
        tiles = tiles[is_match]
        periods = periods[is_match]
    return np.unique(tiles)


def _iter_prefix_periods(tile: list[int], octave: Octave) -> Iterator[tuple[int, int]]:
    """Yield (period, length) for each periodic prefix, skipping repetitions of a shorter period."""
    z_values = z_function(tile, 2 * octave.lowest)
    base_period = 1
    for period in range(octave.lowest, len(z_values)):
        if z_values[period] >= octave.stride:
            while base_period + z_values[base_period] < period:
                base_period += 1
            if base_period == period or period % base_period:
                yield period, period + z_values[period]
