"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, xxhash64

from clipyard.llm import queries
from clipyard.llm.cells import CellIndex
from clipyard.llm.embedding_dedup import group_similar_embeddings, compute_link_recall
from tests.compare import assert_rows_equal
from tests.llm.corpus import connected_components, frame


def create_embeddings_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return frame(spark, rows, **types)


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_with_cosine(rng, directions, cosine):
    """Generate unit vectors with exactly the given cosine similarity to ``directions``."""
    noise = rng.normal(size=directions.shape)
    orthogonal = normalize(
        noise - np.sum(noise * directions, axis=-1, keepdims=True) * directions
    )
    return cosine * directions + np.sqrt(1 - cosine**2) * orthogonal


def test_cliques_chains_duplicates_and_invalid_vectors(spark, many_partitions):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(100, 16)))
    clique = vectors_with_cosine(rng, np.tile(base_vectors[0], (90, 1)), 0.99)
    borderline = [
        *vectors_with_cosine(rng, base_vectors[1:21], 0.931),
        *vectors_with_cosine(rng, base_vectors[21:41], 0.929),
    ]
    chain = [[np.cos(n * 0.3), np.sin(n * 0.3), *[0] * 14] for n in range(12)]
    points = np.array(
        [*base_vectors, *clique, *borderline, *chain, *clique[:5], *7 * clique[:5]]
    )
    labels = np.where(np.arange(len(points)) % 10 == 3, 2, 1)
    adjacency = (normalize(points) @ normalize(points).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = connected_components(range(len(points)), lambda a, b: adjacency[a, b])
    rows = [
        (n, point.tolist(), int(label))
        for n, (point, label) in enumerate(zip(points, labels))
    ]
    expected = [
        (n, int(adjacency[n].sum()) - 1, min(components[n]), n == min(components[n]))
        for n in components
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [*[(vector, 1) for vector in invalid_vectors], ([1.0, 2.0], None)] * 2
    rows += [(-n, *singleton) for n, singleton in enumerate(singletons, 1)]
    expected += [(-n, 0, -n, True) for n in range(1, len(singletons) + 1)]
    rows += [
        (900, [1e200, 1e200], 1),
        (900, [1e200, 1e200], 1),
        (None, [1e-200, 1e-200], 1),
    ]
    expected += [(900, 2, 900, True), (900, 2, 900, True), (None, 2, 900, False)]

    index = CellIndex(cell_size=20, fan_out=4, probes=16)
    assert_rows_equal(
        group_similar_embeddings(
            create_embeddings_df(spark, rows), index=index, block_size=40
        ),
        expected,
    )


@pytest.mark.parametrize("block_size", [25, 400], ids=["set apart", "in shared blocks"])
def test_link_counts_are_exact_for_overlapping_cores_and_border_points(
    spark, block_size
):
    rng = np.random.default_rng(4)
    centroid = normalize(rng.normal(size=(1, 16)))
    centroids = np.vstack([centroid, vectors_with_cosine(rng, centroid, 0.9)]).repeat(
        300, axis=0
    )
    points = vectors_with_cosine(
        rng, centroids, rng.choice([0.999, 0.99, 0.983, 0.96], (len(centroids), 1))
    )
    df = create_embeddings_df(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    result = group_similar_embeddings(
        df, index=CellIndex(cell_size=100), block_size=block_size
    )
    exact_counts = (points @ points.T >= 0.93).sum(axis=1) - 1
    assert_rows_equal(
        result.select("vec_id", "n_links"), list(enumerate(exact_counts.tolist()))
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark):
    """Comparing all pairs of these vectors would take 20 billion dot products."""
    size = 200_000
    near_duplicate = array(
        *[1 + xxhash64("id", lit(dim)) / 2.0**67 for dim in range(8)]
    )
    df = spark.range(size).withColumns({"embedding": near_duplicate, "label": lit(0)})
    result = group_similar_embeddings(df.withColumnRenamed("id", "vec_id"))
    counts_df = result.groupBy("n_links", "component_id", "kept").count()
    assert_rows_equal(
        counts_df, [(size - 1, 0, True, 1), (size - 1, 0, False, size - 1)]
    )


def test_default_index_recall_on_near_threshold_links(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(6000, 64)))
    points = np.vstack([originals, vectors_with_cosine(rng, originals, 0.9301)])
    rows = [(n, point, 0) for n, point in enumerate(points.tolist())]
    actual_counts = (
        group_similar_embeddings(create_embeddings_df(spark, rows))
        .orderBy("vec_id")
        .toArrow()["n_links"]
        .to_numpy()
    )
    exact_counts = np.concatenate(
        [(chunk @ points.T >= 0.93).sum(1) - 1 for chunk in np.split(points, 12)]
    )
    assert (actual_counts <= exact_counts).all()
    assert actual_counts.sum() >= 0.97 * exact_counts.sum()


def test_link_recall_reflects_missed_links(spark):
    rng = np.random.default_rng(3)
    originals = normalize(rng.normal(size=(200, 32)))
    points = np.vstack([originals, vectors_with_cosine(rng, originals, 0.94)])
    df = create_embeddings_df(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    assert (
        0.3
        < compute_link_recall(
            df, index=CellIndex(cell_size=20, sample_size=60, probes=1)
        )
        < 0.9
    )


def test_similarity_threshold_is_inclusive(spark):
    """The first two vectors have a cosine similarity of exactly 0.5, even in floating point."""
    points = [[2.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1 - 1e-9, -1.0, -1.0, -1.0]]
    df = create_embeddings_df(spark, [(n, point, 0) for n, point in enumerate(points)])
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    assert_rows_equal(group_similar_embeddings(df, threshold=0.5), expected)


def test_query_finds_all_links_with_single_cell(spark, tmp_path):
    points = normalize(np.random.default_rng(6).normal(size=(300, 8)))
    df = create_embeddings_df(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.embedding_components(
        spark, str(tmp_path), cell_size=len(points), probes=1
    )
    exact_counts = (points @ points.T >= 0.93).sum(axis=1) - 1
    assert_rows_equal(
        result.select("vec_id", "n_links"), list(enumerate(exact_counts.tolist()))
    )


def test_empty_input(spark):
    assert group_similar_embeddings(create_embeddings_df(spark, [])).collect() == []
