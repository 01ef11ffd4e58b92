"""Flat NumPy representations of the texts and words in a slice.

The elements of all texts are concatenated. ``bounds`` holds each text's start offset, followed by
the total number of elements.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SIGNATURE_WORDS = 5


class Texts(NamedTuple):
    symbols: np.ndarray
    bounds: np.ndarray


def as_bytes(texts: pa.Array) -> Texts:
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Texts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_code_points(texts: pa.Array) -> Texts:
    joined = str(as_bytes(texts).symbols, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return Texts(code_points, lengths_to_bounds(pc.utf8_length(texts).to_numpy()))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array with offsets ``bounds``, without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(
    text_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a list of structs for each of ``count`` texts. ``text_indices`` must be ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(count + 1)), structs
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_runs(continues_run: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run. A false value starts a new run."""
    indices = np.arange(len(continues_run))
    return indices - np.maximum.accumulate(np.where(continues_run, 0, indices))


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit keys to distribute them uniformly, without introducing collisions."""
    mixed = keys.view(np.uint64)
    for shift in (32, 29):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(_HASH_MULTIPLIER)
    return mixed.view(np.int64)


class CharacterTable:
    """Maps characters to non-negative integers, calling ``rule`` once per distinct character."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._answers = None

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._answers is None:
            self._answers = np.full(sys.maxunicode + 1, -1, np.int32)
        cached = self._answers.take(code_points)
        missing = np.unique(code_points[cached < 0])
        self._answers[missing] = [self._rule(chr(code_point)) for code_point in missing]
        return self._answers.take(code_points) if len(missing) else cached


class Words:
    """Words (runs of non-zero symbols) with their ``starts``, ``ends``, ``owners`` and ``hashes``."""

    def __init__(self, texts: Texts):
        self.texts = texts
        in_word = texts.symbols != 0
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.owners = parent_indices(self.bounds)
        self._powers = np.cumprod(np.full(len(in_word), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.zeros(len(in_word) + 1, np.uint64)
        np.cumsum(texts.symbols.astype(np.uint64) * self._powers, out=self._sums[1:])
        self.hashes = self.hash_between(self.starts, self.ends)

    @classmethod
    def folded(cls, texts: pa.Array, fold: CharacterTable) -> Words:
        """Tokenize ``texts`` after normalizing characters with ``fold``, which maps separators to 0."""
        code_points, bounds = to_code_points(texts)
        return cls(Texts(fold(code_points), bounds))

    def follows(self) -> np.ndarray:
        """Return a mask of the words that are preceded by another word in the same text."""
        return np.diff(self.owners, prepend=-1) == 0

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute position-independent polynomial hashes of non-empty symbol ranges."""
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix_hash(
            aligned * np.uint64(pow(_HASH_MULTIPLIER, -len(self._powers), 2**64))
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the hash of every ``width``-word shingle in each text."""
        keys = hashes = self.hashes
        for offset in range(1, width):
            keys = mix_hash(keys[:-1]) + hashes[offset:]
        starts = np.flatnonzero(self.owners[: len(keys)] == self.owners[width - 1 :])
        return starts, keys[starts]

    def signatures(self) -> np.ndarray:
        """Return a hash per text that near-duplicates likely share, usually its minimum shingle hash."""
        starts, keys = self.shingles(_SIGNATURE_WORDS)
        signatures = np.zeros(len(self.bounds) - 1, np.int64)
        np.add.at(signatures, self.owners, self.hashes)
        np.minimum.at(signatures, self.owners[starts], keys)
        return signatures
