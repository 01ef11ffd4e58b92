"""Byte-level BPE encoding and decoding, with merges driven by an index of pair occurrences.

Each task concatenates the distinct pre-tokens of its partition, a few megabytes of text at a time.
The index lists every position of each mergeable pair. Merges are applied in ascending rank order,
each at all its positions at once, and only the pairs adjacent to a merge are reindexed.
Pre-tokenization and output assembly run on much smaller slices.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from clipyard.llm.arrays import (
    to_binary_array,
    as_bytes,
    lengths_to_bounds,
    distinct,
    positions_in_runs,
)
from clipyard.llm.columns import sanitize_text
from clipyard.llm.lookup import Occurrences
from clipyard.llm.pre_tokens import (
    PreTokenizer,
    added_tokens,
    byte_alphabet,
    read_tokenizer,
)
from clipyard.llm.tasks import with_computed, with_streamed

_INDEXED_TEXT_BYTES = 8 << 20
_PAIR_BATCH_SIZE = 1 << 17
_NULL_ID = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` by encoding ``text`` with the byte-level BPE tokenizer at ``tokenizer_path``.

    No BOS or EOS tokens are added, and a special token's string within a text is encoded as that
    token. When identical pairs overlap, the leftmost is merged. Null and empty texts produce no ids,
    and long texts are not truncated. All rows, including duplicates, and all columns are preserved,
    except that an existing ``ids`` column is replaced. Empty input returns no rows.
    """
    encoder = _Encoder(read_tokenizer(tokenizer_path))
    return with_streamed(docs, sanitize_text(), encoder, "ids array<int>")


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` by converting ``ids`` back to text, including special tokens.

    Null or empty arrays decode to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. All rows and columns are preserved, but an existing ``decoded`` is replaced.
    """
    ids = coalesce(col("ids"), array().cast("array<int>"))
    return with_computed(
        df, ids, _Decoder(read_tokenizer(tokenizer_path)), "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and then ``decode``, using one Python process per task instead of two."""
    spec = read_tokenizer(tokenizer_path)
    encoder, decoder = _Encoder(spec), _Decoder(spec)

    def encode_and_decode(slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return ([ids, *decoder(ids)] for (ids,) in encoder(slices))

    return with_streamed(
        docs, sanitize_text(), encode_and_decode, "ids array<int>, decoded string"
    )


class _MergeRules:
    """A tokenizer's merge ``rules`` as (left id, right id, merged id) rows, indexed by rank."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_id.get(part, 0) > rank
            for rank, rule in enumerate(rules)
            for part in rule[:2]
        ):
            raise ValueError("A merge ranks before one that makes its parts.")
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        keys = np.append(
            self._key(self.rules[:, 0], self.rules[:, 1]), np.iinfo(np.int64).max
        )
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NULL_ID)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Stores pre-tokens as linked lists of symbols, with pair positions indexed by merge rank.

    A merge leaves stale positions under other ranks; they are dropped when that rank is processed.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, merges: _MergeRules):
        # Links past a pre-token boundary point to this trailing sentinel, which never merges.
        self._symbols = np.append(symbols, np.int32(_NULL_ID))
        positions = np.arange(len(symbols) + 1, dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[bounds] = self._after[bounds - 1] = _NULL_ID
        self._merges = merges
        self._lists: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _PAIR_BATCH_SIZE):
            self._add_pairs(positions[:-1][start : start + _PAIR_BATCH_SIZE])

    def merged(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 for those merged into their left neighbor."""
        for rank, positions in self._lowest_first():
            self._apply(positions, *self._merges.rules[rank].tolist())
        return self._symbols[:-1]

    def _lowest_first(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._lists.pop(rank))

    def _apply(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = np.unique(positions)
            overlaps = prev_pos[positions] == np.roll(positions, 1)
            positions = positions[positions_in_runs(overlaps) % 2 == 0]
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _NULL_ID
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        predecessors = prev_pos[positions]
        self._add_pairs(
            np.concatenate([predecessors[predecessors != _NULL_ID], positions])
        )

    def _add_pairs(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks != np.append(_NULL_ID, ranks[:-1])).tolist()
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._lists:
                self._lists[rank] = []
                heapq.heappush(self._active, rank)
            self._lists[rank].append(positions[start:end])


class _Encoder:
    def __init__(self, spec: dict):
        self._split = PreTokenizer(spec)
        self._merges = _MergeRules(spec["model"])
        self._byte_ids = np.array(
            [spec["model"]["vocab"][c] for c in byte_alphabet()], np.int32
        )
        self._added = added_tokens(spec)

    def __call__(self, slices: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        buffered, buffered_bytes = [], 0
        for texts in slices:
            buffered.append(self._split(texts))
            buffered_bytes += texts.nbytes
            if buffered_bytes >= _INDEXED_TEXT_BYTES:
                yield from self._ids(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield from self._ids(buffered)

    def _ids(self, buffered: list[Occurrences]) -> Iterator[list[pa.Array]]:
        """Yield the token ids of each buffered slice, using one index over all their pre-tokens."""
        keys = [occurrences.keys[0] for occurrences in buffered]
        pre_tokens, codes = distinct(pa.concat_arrays(keys))
        merged = self._pieces(pre_tokens)
        for occurrences, offset in zip(
            buffered, lengths_to_bounds([len(slice_keys) for slice_keys in keys])
        ):
            pieces = merged.take(codes[offset:][occurrences.codes])
            yield [
                pa.ListArray.from_arrays(
                    pieces.offsets.take(occurrences.bounds), pieces.values
                )
            ]

    def _pieces(self, pre_tokens: pa.Array) -> pa.Array:
        data, bounds = as_bytes(pre_tokens)
        symbols = self._byte_ids[data]
        is_added = pc.is_in(pre_tokens, pa.array(list(self._added), pre_tokens.type))
        for index in np.flatnonzero(is_added):
            symbols[bounds[index] : bounds[index + 1]] = _NULL_ID
            symbols[bounds[index]] = self._added[pre_tokens[index].as_py()]
        symbols = _PairIndex(symbols, bounds, self._merges).merged()
        token_positions = np.flatnonzero(symbols != _NULL_ID)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, bounds), symbols[token_positions]
        )


class _Decoder:
    def __init__(self, spec: dict):
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
        tokens |= {
            token_id: token.decode() for token, token_id in added_tokens(spec).items()
        }

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        # Unknown ids map to the last entry, which is empty.
        self._spellings = pa.array(
            [token_to_bytes(tokens.get(n, "")) for n in range(max(tokens) + 2)]
        )

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(_NULL_ID).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, bounds = as_bytes(self._spellings.take(lookup_ids))
        texts = to_binary_array(
            data, bounds[lengths_to_bounds(id_lists.value_lengths().to_numpy())]
        )
        return [pa.array([text.decode(errors="replace") for text in texts.to_pylist()])]
