"""Remove passages that also occur in an earlier document, regardless of their position.

Documents are hash-partitioned into *blocks* of bounded size. They are shuffled only once, and all
three passes reuse that shuffle:

1. Each block counts its word windows in a count-min sketch. The sketches are merged per shard, and
   each block receives flags for its candidate windows, those estimated to occur at least twice.
2. Only candidates are grouped exactly, by the SHA-256 of their words: first within each block, then
   across blocks. Each block receives flags for windows that occur elsewhere under a smaller id.
3. Each block removes the words covered by duplicate windows.

A count-min sketch never underestimates, so there are no false negatives. Each block emits a window
only once, so frequent passages do not become hot keys. Nothing is broadcast or collected.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, octet_length, pmod, sequence, struct
from xxhash import xxh3_64_intdigest

from clipyard.llm import count_min
from clipyard.llm.arrays import (
    to_binary_array,
    as_bytes,
    to_list_array,
    lengths_to_bounds,
    distinct,
    parent_indices,
    mix_hash,
)
from clipyard.llm.columns import sanitize_text
from clipyard.llm.rows import only, exclude_documents
from clipyard.llm.tasks import make_portable
from clipyard.llm.word_lists import range_mask, join_words, split_words
from clipyard.operators.lineage import materialize_with_counts

_DIGEST_BYTES = 32
_BLOCKS_PER_SHARD = 2
_DIGEST_BATCH_SIZE = 1 << 16
_RESPONSE_SCHEMA = "block int, shard bigint, marks binary"
_RESULT_SCHEMA = """n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>,
    kept string, copies bigint"""


class _DedupPlan(NamedTuple):
    window: int
    n_shards: int


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept`` for each document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also occur in an input document with a smaller id.
    ``removed`` lists the removed spans as zero-based word offsets (``start``, exclusive ``end``),
    and ``kept`` holds the remaining words joined by single spaces.

    Ids can be numeric or strings, and null ids sort last. Passages repeated only within one text or
    among rows with the same id are not removed. Null texts are treated as empty, texts shorter than
    a window keep all their words, and long texts are never truncated. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.

    Task memory scales with ``block_bytes`` of text or the longest text, whichever is larger. Larger
    blocks batch the messages between blocks and shards more efficiently and give the same result.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("Need window >= 1 and block_bytes >= 1.")
    texts_df = _deduplicate_rows(docs.select("doc_id", sanitize_text().alias("text")))
    n_blocks = (
        1
        + (texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // block_bytes
    )
    block_id = pmod(F.hash("doc_id", "text"), lit(n_blocks))
    blocks = texts_df.withColumn("block", block_id).groupBy("block")
    plan = _DedupPlan(window, 1 + n_blocks // _BLOCKS_PER_SHARD)
    id_type = dict(texts_df.dtypes)["doc_id"]

    sketches_df = blocks.applyInArrow(
        make_portable(lambda docs: _sketch_block(plan, docs)),
        "block int, shard bigint, entries binary",
    )
    # Passes 2 and 3 both read these responses from the same shuffle.
    candidates_df = sketches_df.groupBy("shard").applyInArrow(
        _merge_sketches, _RESPONSE_SCHEMA
    )
    candidates_df = candidates_df.repartition("block")
    digests_df = blocks.cogroup(candidates_df.groupBy("block")).applyInArrow(
        partial(_emit_candidate_windows, plan),
        f"block int, shard bigint, entries binary, ids array<{id_type}>",
    )
    duplicates_df = digests_df.groupBy("shard").applyInArrow(
        _resolve_duplicate_windows, _RESPONSE_SCHEMA
    )
    responses_df = candidates_df.withColumn("is_exact", lit(False)).union(
        duplicates_df.select("*", lit(True))
    )
    deduplicated_df = blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        partial(_remove_block_duplicates, plan), f"doc_id {id_type}, {_RESULT_SCHEMA}"
    )
    copy_number = explode(sequence(lit(1).cast("bigint"), "copies"))
    return deduplicated_df.withColumn("copies", copy_number).drop("copies")


def _deduplicate_rows(texts_df: DataFrame) -> DataFrame:
    """Collapse identical rows, which would share a block, into one row with a ``copies`` count.

    Rows with unique ids are not shuffled.
    """
    key = struct("doc_id")
    single_copy = lit(1).cast("bigint")
    repeated_ids_df = texts_df.groupBy(key.alias("doc_id")).count().filter("count > 1")
    repeated_ids_df, (n_repeated_ids,) = materialize_with_counts(
        repeated_ids_df, [lit(True)], "repeated-ids"
    )
    if not n_repeated_ids:
        return texts_df.withColumn("copies", single_copy)
    collapsed_df = (
        only(texts_df, key, repeated_ids_df).groupBy("doc_id", "text").count()
    )
    return (
        exclude_documents(texts_df, key, repeated_ids_df)
        .withColumn("copies", single_copy)
        .union(collapsed_df)
    )


class _Block:
    """A block's documents and windows, ordered consistently across passes."""

    def __init__(self, plan: _DedupPlan, docs: pa.Table):
        self._plan = plan
        self.docs = docs.sort_by("text")
        self.words = split_words(self.docs["text"].combine_chunks())
        self.bounds = self.words.offsets.to_numpy().astype(np.int64)
        self.owners = parent_indices(self.bounds)
        window_ends = np.arange(len(self.owners)) + plan.window
        self._firsts = np.flatnonzero(window_ends <= self.bounds[self.owners + 1])
        self.sketch = count_min.build_sketch(self._window_hashes(), plan.n_shards)

    def suspects(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and shard of each window with a merged sketch count above 1."""
        is_candidate = _read_response_flags(answers, self.sketch.shards)[
            self.sketch.entry
        ]
        window_starts = self._firsts[is_candidate]
        shards = self.sketch.shards[self.sketch.entry[is_candidate]]
        shard_order = np.argsort(shards, kind="stable")
        return window_starts[shard_order], shards[shard_order]

    def digests(self, window_starts: np.ndarray) -> pa.Array:
        text_bytes = memoryview(as_bytes(join_words(self.words)).symbols)
        byte_offsets = lengths_to_bounds(
            pc.binary_length(self.words.values).to_numpy() + 1
        )
        # Correct the offsets, since the last word of each text has no trailing space.
        corrections = lengths_to_bounds(np.diff(self.bounds) > 0)[
            self.owners[window_starts]
        ]
        spans = (
            np.stack(
                [
                    byte_offsets[window_starts],
                    byte_offsets[window_starts + self._plan.window] - 1,
                ]
            )
            - corrections
        )
        digest_buffer = bytearray()
        for batch in np.array_split(
            spans, 1 + len(window_starts) // _DIGEST_BATCH_SIZE, axis=1
        ):
            digest_buffer += b"".join(
                [
                    sha256(text_bytes[start:end]).digest()
                    for start, end in zip(*batch.tolist())
                ]
            )
        return _to_digest_array(np.frombuffer(digest_buffer, np.uint8))

    def _window_hashes(self) -> np.ndarray:
        """Hash each window by pairwise combining the hashes of spans of 1, 2, 4, ... words."""
        vocabulary, word_ids = distinct(self.words.values)
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64).view(
            np.int64
        )[word_ids]
        span_length = 1
        while step := min(span_length, self._plan.window - span_length):
            hashes = mix_hash(hashes[:-step]) + hashes[step:]
            span_length = span_length + step
        return hashes[self._firsts]


class _DigestGroups:
    """Groups of identical digests, numbered in order of first occurrence."""

    def __init__(self, digests: pa.Array, ids: pa.Array):
        self.digests, self.group = distinct(digests)
        ranks = pc.rank(ids, null_placement="at_end", tiebreaker="dense").to_numpy()
        min_ranks = np.full(len(self.digests), len(ranks), ranks.dtype)
        np.minimum.at(min_ranks, self.group, ranks)
        self.is_beaten = ranks > min_ranks[self.group]
        # For each group, the index of one member with the smallest id.
        self.leaders = np.empty(len(self.digests), np.int64)
        self.leaders[self.group[~self.is_beaten]] = np.flatnonzero(~self.is_beaten)


def _sketch_block(plan: _DedupPlan, docs: pa.Table) -> pa.Table:
    sketch = _Block(plan, docs).sketch
    return _build_shard_messages(docs, sketch.shards, sketch.entries)


def _merge_sketches(messages: pa.Table) -> pa.Table:
    data, bounds = as_bytes(messages["entries"].combine_chunks())
    entries = data.view(np.uint32)
    return _answers(
        messages, bounds // entries.itemsize, count_min.estimates(entries) > 1
    )


def _emit_candidate_windows(
    plan: _DedupPlan, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    """Emit each distinct candidate window's digest with its smallest document id in the block."""
    block = _Block(plan, docs)
    window_starts, shards = block.suspects(answers)
    ids = block.docs["doc_id"].combine_chunks().take(block.owners[window_starts])
    groups = _DigestGroups(block.digests(window_starts), ids)
    digests = as_bytes(groups.digests).symbols.view(f"V{_DIGEST_BYTES}")
    return _build_shard_messages(
        docs, shards[groups.leaders], digests, ids=ids.take(groups.leaders)
    )


def _resolve_duplicate_windows(messages: pa.Table) -> pa.Table:
    data, bounds = as_bytes(messages["entries"].combine_chunks())
    groups = _DigestGroups(
        _to_digest_array(data), messages["ids"].combine_chunks().flatten()
    )
    return _answers(messages, bounds // _DIGEST_BYTES, groups.is_beaten)


def _remove_block_duplicates(
    plan: _DedupPlan, docs: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _Block(plan, docs)
    window_starts, shards = block.suspects(
        answers.filter(pc.invert(answers["is_exact"]))
    )
    ids = block.docs["doc_id"].combine_chunks()
    groups = _DigestGroups(
        block.digests(window_starts), ids.take(block.owners[window_starts])
    )
    is_cross_block_duplicate = _read_response_flags(
        answers.filter(answers["is_exact"]), shards[groups.leaders]
    )
    duplicate_starts = window_starts[
        groups.is_beaten | is_cross_block_duplicate[groups.group]
    ]

    is_removed = range_mask(
        len(block.owners), duplicate_starts, duplicate_starts + plan.window
    )
    doc_indices = block.owners
    continues_span = (
        is_removed & np.roll(is_removed, 1) & (np.diff(doc_indices, prepend=-1) == 0)
    )
    starts = np.flatnonzero(is_removed & ~continues_span)
    ends = np.flatnonzero(is_removed & ~np.roll(continues_span, -1)) + 1
    doc_offsets = block.bounds[doc_indices[starts]]
    removed_spans = to_list_array(
        doc_indices[starts],
        len(ids),
        start=starts - doc_offsets,
        end=ends - doc_offsets,
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_words": np.diff(block.bounds),
            "n_removed": np.bincount(doc_indices[is_removed], minlength=len(ids)),
            "removed": removed_spans,
            "kept": join_words(block.words, is_removed),
            "copies": block.docs["copies"],
        }
    )


def _to_digest_array(data: np.ndarray) -> pa.Array:
    return to_binary_array(data, np.arange(0, len(data) + 1, _DIGEST_BYTES))


def _build_shard_messages(
    docs: pa.Table, shards: np.ndarray, entries: np.ndarray, **extra_columns: pa.Array
) -> pa.Table:
    """Pack a block's entries into one row per target shard. ``shards`` must be sorted ascending."""
    target_shards, counts = np.unique(shards, return_counts=True)
    bounds = lengths_to_bounds(counts)
    packed = to_binary_array(entries.view(np.uint8), bounds * entries.itemsize).cast(
        pa.binary()
    )
    block_ids = pa.repeat(docs["block"][0], len(target_shards))
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in extra_columns.items()
    }
    return pa.table(
        {"block": block_ids, "shard": target_shards, "entries": packed, **list_columns}
    )


def _answers(messages: pa.Table, bounds: np.ndarray, flags: np.ndarray) -> pa.Table:
    """Build a response for each message, containing a bitmap with one flag per entry."""
    bitmaps = [np.packbits(chunk).tobytes() for chunk in np.split(flags, bounds[1:-1])]
    return messages.select(["block", "shard"]).append_column(
        "marks", pa.array(bitmaps, pa.binary())
    )


def _read_response_flags(answers: pa.Table, shards: np.ndarray) -> np.ndarray:
    """Unpack one flag per entry sent to ``shards``, which must be sorted ascending."""
    bitmaps = answers.sort_by("shard")["marks"].to_pylist()
    _, counts = np.unique(shards, return_counts=True)
    shard_flags = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count)
        for bitmap, count in zip(bitmaps, counts, strict=True)
    ]
    return np.concatenate([np.empty(0, np.uint8), *shard_flags]).view(bool)
