"""Detect near-duplicate documents with SimHash, bucketing by the anchor points of a covering code.

Anchors are the codewords of a Hamming code with covering radius 1, so every bit string has a *home*
anchor at most one bit away. Replicating a string to every anchor within that radius plus the
threshold sends it to the home anchor of every string within the threshold. Only strings that share
an anchor then need to be compared (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit
Distances Using MapReduce").

A single code over all 64 bits would need 130,000 replicas per fingerprint at distance 4. Instead,
each half of the fingerprint is covered separately with part of the threshold: fingerprints within 4
bits differ in at most 2 bits of the first half or at most 1 bit of the second. This needs 94
replicas on average, distributes them over 2^28 anchors and misses no matches.

Fingerprints that share a half can create hot buckets, which are subdivided in the same way using
the two quarters of the other half. Each bucket is then split into tiles that are distributed across
all tasks. A tile pairs a block of the probe side (``visitors``, all fingerprints sent to the
anchor) with a block of the build side (``residents``, those for which it is the home anchor).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations, islice, repeat
from operator import or_, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from clipyard.llm.arrays import lengths_to_bounds, parent_indices
from clipyard.llm.columns import typed_literal, sanitize_text
from clipyard.llm.groups import to_star_edges, assign_component_ids
from clipyard.llm.rows import with_document_key, document_key, only, exclude_documents
from clipyard.llm.tasks import make_portable, with_computed
from clipyard.operators.joins import shuffle_join, union_all
from clipyard.operators.lineage import materialize, materialize_with_counts

_HASH_SEED = 42
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COVERING_CODE_RADIUS = 1
_SHINGLE_BATCH_SIZE = 1 << 16
# Above this many build-side rows, comparing a probe costs more than replicating it again.
_HOT_BUCKET_THRESHOLD = 2048
_BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 18
_SEGMENT_NUMBER_BITS = 5
_MAX_PENDING_LINKS = 1 << 20


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Words are split on ASCII whitespace, with
    only A to Z lowercased. More ``segments`` mean less replication but more comparisons.

    A text with fewer than ``shingle_words`` words forms one shingle. Null texts and texts without
    words get fingerprint 0, which is matched like any other. Tied bit votes resolve to 0, and texts
    are never truncated. Duplicate rows are preserved, ``component_id`` is null only if every id in
    the component is null, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or max_distance < 0 or not 2 <= segments <= 32:
        raise ValueError(
            "Need shingle_words >= 1, max_distance >= 0 and 2 to 32 segments."
        )
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints_df = with_computed(
        docs.select("doc_id", "text"), sanitize_text(), compute, "node bigint"
    )
    fingerprints_df = materialize(fingerprints_df.drop("text"), "fingerprints")
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("id")), "distinct"
    )
    components_df = assign_component_ids(
        nodes_df, find_spanning_links(nodes_df, max_distance, segments)
    )
    labeled_df = shuffle_join(nodes_df, components_df, "node", "left")
    return shuffle_join(fingerprints_df, labeled_df, "node").select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls first. Exact duplicate rows are also removed.
    """
    groups_df = group_near_duplicates(
        with_document_key(docs), shingle_words, max_distance
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates_df = (
        groups_df.groupBy("doc_id", "component_id")
        .count()
        .filter(~is_canonical | (col("count") > 1))
    )
    duplicates_df, (n_repeated_ids,) = materialize_with_counts(
        duplicates_df, [is_canonical], "surplus"
    )
    unique_df = exclude_documents(docs, document_key(), duplicates_df)
    if not n_repeated_ids:
        return unique_df
    repeated_ids_df = duplicates_df.filter(is_canonical)
    row_struct = struct("*")
    canonical_row = min_by(row_struct, to_json(row_struct)).alias("one")
    return unique_df.union(
        only(docs, document_key(), repeated_ids_df)
        .groupBy(document_key())
        .agg(canonical_row)
        .select("one.*")
    )


def find_spanning_links(
    nodes_df: DataFrame, max_distance: int, segments: int = 2
) -> DataFrame:
    """Return edges (``src``, ``dst``) between the distinct fingerprints in ``node`` that produce
    the same connected components as linking all pairs within ``max_distance``.
    """
    compare = make_portable(partial(_compare_tiles, max_distance=max_distance))
    tiles = build_comparison_tiles(nodes_df, max_distance, segments)
    return tiles.mapInArrow(compare, "src bigint, dst bigint")


def build_comparison_tiles(
    nodes_df: DataFrame, max_distance: int, segments: int = 2
) -> DataFrame:
    """Build small ``visitors`` by ``residents`` tiles covering all pairs within the distance."""
    length = 64 // segments
    members_df = nodes_df.selectExpr(
        "node", "node AS bits", "0L AS anchor", "true AS is_resident"
    )
    is_hot = col("residents") > _HOT_BUCKET_THRESHOLD
    routed_df = _route_to_anchors(members_df, length, segments, max_distance)
    routed_df, (n_hot_rows,) = materialize_with_counts(routed_df, [is_hot], "meetings")
    if n_hot_rows:
        rotation_sql = f"int(shiftright(anchor, {length}) + 1) * {length}"
        next_bits = expr(
            f"shiftrightunsigned(node, {rotation_sql}) | shiftleft(node, 64 - {rotation_sql})"
        )
        hot_df = routed_df.filter(is_hot).withColumn("bits", next_bits)
        rerouted_df = _route_to_anchors(
            hot_df, length=16, segments=2, max_distance=max_distance
        )
        routed_df = routed_df.filter(~is_hot).unionByName(
            materialize(rerouted_df, "meetings")
        )
    return _build_tiles(routed_df)


def _route_to_anchors(
    members_df: DataFrame, length: int, segments: int, max_distance: int
) -> DataFrame:
    """Replicate each ``node`` to the non-empty sub-buckets of its ``anchor`` near its ``bits``.

    The result includes the build-side flag ``is_resident`` and build-side row count ``residents``.
    """
    codes = [
        _CoveringCode(segment, length, threshold=(max_distance - segment) // segments)
        for segment in range(min(segments, max_distance + 1))
    ]
    home_anchors_df = union_all(code.homes(members_df) for code in codes)
    build_counts_df = home_anchors_df.groupBy("anchor").agg(
        count("*").alias("residents")
    )
    # Repartition before the fan-out: fingerprints fit in a few files but produce many replicas.
    repartitioned_df = _repartition_fixed(members_df, "node")
    return shuffle_join(
        union_all(code.visits(repartitioned_df) for code in codes),
        build_counts_df,
        "anchor",
    )


def _build_tiles(routed_df: DataFrame) -> DataFrame:
    """Split buckets into tiles, skipping single-row buckets. Build-side rows are also probes."""
    probe_counts_df = (
        routed_df.groupBy("anchor")
        .agg(count("*").alias("visitors"))
        .filter("visitors > 1")
    )
    n_rows, n_columns = (
        ceil(col(count_col) / _BLOCK_SIZE) for count_col in ("visitors", "residents")
    )
    row, column = (pmod(xxhash64("node"), n_blocks) for n_blocks in (n_rows, n_columns))
    probe_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    build_tiles = when(
        col("is_resident"), sequence(column, n_rows * n_columns - 1, n_columns)
    )
    assignments_df = (
        shuffle_join(routed_df, probe_counts_df, "anchor")
        .select("*", posexplode(array(probe_tiles, build_tiles)).alias("side", "tiles"))
        .select("anchor", explode("tiles").alias("tile"), "side", "node")
    )
    side_aggs = [
        collect_list(when(col("side") == side, col("node"))).alias(name)
        for side, name in enumerate(["visitors", "residents"])
    ]
    return (
        _repartition_fixed(assignments_df, "anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(*side_aggs)
    )


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count, since the byte size of these rows understates their cost."""
    return df.repartition(int(df.sparkSession.conf.get(_PARTITIONS_SETTING)), *keys)


class _CoveringCode:
    """A Hamming code on one segment of ``bits``, with anchors nested under a parent ``anchor``.

    The syndrome of a bit string is the XOR of the positions of its set bits. Anchors have syndrome
    0, so flipping the bit at the position given by the syndrome yields an anchor.
    """

    def __init__(self, segment: int, length: int, threshold: int):
        self._length = length
        self._check_bits = length.bit_length() - 1
        self._reach = _COVERING_CODE_RADIUS + threshold
        bits = shiftrightunsigned("bits", segment * length).bitwiseAND(2**length - 1)
        parent_prefix = shiftleft("anchor", length + _SEGMENT_NUMBER_BITS)
        self._word = parent_prefix.bitwiseOR(segment << length).bitwiseOR(bits)

    def homes(self, members_df: DataFrame) -> DataFrame:
        return members_df.filter("is_resident").select(self._home().alias("anchor"))

    def visits(self, members_df: DataFrame) -> DataFrame:
        """Replicate rows to anchors in range. Build-side pairs only need the higher home anchor."""
        flip_masks = typed_literal(self._flips(self._reach), "array<array<bigint>>")[
            self._syndrome()
        ]
        replicas_df = members_df.withColumn("home", self._home()).select(
            "*", explode(flip_masks)
        )
        return (
            replicas_df.withColumn("anchor", self._word.bitwiseXOR(col("col")))
            .filter("anchor >= home OR NOT is_resident")
            .selectExpr(
                "anchor", "node", "is_resident AND anchor = home AS is_resident"
            )
        )

    def _home(self) -> Column:
        correction_masks = [masks[0] for masks in self._flips(_COVERING_CODE_RADIUS)]
        return self._word.bitwiseXOR(
            typed_literal(correction_masks, "array<bigint>")[self._syndrome()]
        )

    def _syndrome(self) -> Column:
        def compute_parity(bit: int) -> Column:
            parity_mask = sum(1 << pos for pos in range(self._length) if pos >> bit & 1)
            return bit_count(self._word.bitwiseAND(parity_mask)) % 2

        return sum(compute_parity(bit) * 2**bit for bit in range(self._check_bits))

    def _flips(self, radius: int) -> list[list[int]]:
        """Return XOR masks to anchors within ``radius``, by syndrome, fewest set bits first."""
        masks_by_syndrome = [[] for _ in range(2**self._check_bits)]
        for weight in range(radius + 1):
            for positions in combinations(range(self._length), weight):
                mask = reduce(or_, (1 << pos for pos in positions), 0)
                masks_by_syndrome[
                    reduce(xor, positions, 0) % len(masks_by_syndrome)
                ].append(mask)
        return masks_by_syndrome


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [
        np.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], np.int64
        )
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - len(batch)
    return np.packbits(votes > 0).view(np.int64)[0]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link pairs within ``max_distance``, compacting to star edges whenever the buffer fills."""
    pending = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for pairs in chain.from_iterable(map(_iter_candidate_pairs, batches)):
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        pending.append(pairs[:, (distances > 0) & (distances <= max_distance)])
        n_pending += pending[-1].shape[1]
        if n_pending > _MAX_PENDING_LINKS:
            star_edges = np.stack(to_star_edges(*np.hstack(pending)))
            retained, overflow = np.hsplit(star_edges, [_MAX_PENDING_LINKS // 2])
            pending, n_pending = [retained], retained.shape[1]
            yield pa.record_batch(list(overflow), ["src", "dst"])
    yield pa.record_batch(list(to_star_edges(*np.hstack(pending))), ["src", "dst"])


def _iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the cross product of each tile's two sides in bounded batches of shape (2, n)."""
    sides = tiles["visitors"], tiles["residents"]
    probe_nodes, build_nodes = (side.flatten().to_numpy() for side in sides)
    probe_sizes, build_sizes = (side.value_lengths().to_numpy() for side in sides)
    build_starts = lengths_to_bounds(build_sizes)[:-1].repeat(probe_sizes)
    pair_counts = build_sizes.repeat(probe_sizes)
    split_points = (
        np.flatnonzero(np.diff(lengths_to_bounds(pair_counts)[:-1] // _PAIR_BATCH_SIZE))
        + 1
    )
    for batch in np.split(np.arange(len(probe_nodes)), split_points):
        bounds = lengths_to_bounds(pair_counts[batch])
        probe_indices = parent_indices(bounds)
        build_indices = (build_starts[batch] - bounds[:-1])[probe_indices] + np.arange(
            len(probe_indices)
        )
        yield np.stack([probe_nodes[batch][probe_indices], build_nodes[build_indices]])
