"""A count-min sketch, sharded to scale to a corpus of any size.

A key's high bits select the shard that holds all its counters (Cormode and Muthukrishnan, "An
Improved Data Stream Summary: The Count-Min Sketch and its Applications"). A partition updates few
of a shard's counters, so its sketch is shuffled in sparse form, at four bytes per distinct key.
The sketch is only used to detect duplicate keys, so per-partition counts saturate at two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clipyard.llm.arrays import mix_hash

# With these settings, about one in 400 unique keys is falsely reported as a duplicate.
_DEPTH = 4
_COUNTERS_PER_KEY = 4
_KEY_BITS = 31


class PartitionSketch(NamedTuple):
    """Sparse ``entries`` sorted by ``shards``. ``entry`` maps each input hash to its entry's index."""

    shards: np.ndarray
    entries: np.ndarray
    entry: np.ndarray


def build_sketch(hashes: np.ndarray, n_shards: int) -> PartitionSketch:
    """Count 64-bit hashes. Each entry packs a key followed by a one-bit duplicate flag."""
    hashes = hashes.view(np.uint64)
    shards = ((hashes >> 32) * np.uint64(n_shards)) >> 32
    keys = shards << _KEY_BITS | hashes & (2**_KEY_BITS - 1)
    keys, entry_indices, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    entries = (keys << 1 | (counts > 1)).astype(np.uint32)
    return PartitionSketch((keys >> _KEY_BITS).astype(np.int64), entries, entry_indices)


def estimates(entries: np.ndarray) -> np.ndarray:
    """Merge all partitions' entries for one shard, and estimate the count of each entry's key.

    An estimate is never below the sum of the per-partition counts.
    """
    keys = (entries >> 1).astype(np.uint64)
    counts = 1 + (entries & 1)
    width = np.uint64(_COUNTERS_PER_KEY * len(entries))
    min_counts = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
    for level in range(_DEPTH):
        hashes = mix_hash(keys + np.uint64(level << _KEY_BITS)).view(np.uint64) >> 32
        buckets = ((hashes * width) >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(min_counts, counters[buckets], out=min_counts)
    return min_counts
