"""Test iterative graph algorithms against known or brute-force results."""

import random

import numpy as np
import pytest

from clipyard.operators import graph
from clipyard.operators.chains import traverse_chains
from clipyard.operators.graph import breadth_first, connected_components, page_rank
from clipyard.plans.links import channel_influence
from tests.compare import assert_rows_equal, run_sql_definition, run_sql


def exact_pagerank(nodes, edges):
    """Compute exact PageRank scores by solving a linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[index[target], index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(nodes, ranks))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    cycle = [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    edges = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *cycle], "src int, dst int"
    )
    components = [range(200), range(300, 400), range(500, 503)]
    assert_rows_equal(
        connected_components(edges),
        [(node, nodes[0]) for nodes in components for node in nodes],
    )


def test_connected_components_skips_iteration_for_converged_stars_with_duplicate_edges(
    spark, monkeypatch
):
    monkeypatch.delattr("clipyard.operators.graph._large_star")
    edges = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 1), (5, 4)] * 2, "src int, dst int"
    )
    assert_rows_equal(
        connected_components(edges), [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    )


def test_page_rank_converges_with_spider_traps_hubs_and_dangling_nodes(spark):
    cycles = [(0, 1), (1, 0), *[(2 + n, 2 + (n + 1) % 5) for n in range(5)]]
    edges = [*cycles, *[(n, 7) for n in range(10, 60)], (7, 0), (7, 2), (7, 8)]
    nodes = spark.range(62).toDF("node")
    ranks = page_rank(nodes, spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert dict(ranks.collect()) == pytest.approx(
        exact_pagerank(range(62), edges), rel=1e-3
    )


def test_page_rank_broadcasts_neither_scores_nor_edges(spark, no_room_for_broadcasts):
    edges = [(0, 1), (1, 2), (0, 2), (3, 2)]
    nodes = spark.range(5).toDF("node")
    ranks = page_rank(nodes, spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert dict(ranks.collect()) == pytest.approx(
        exact_pagerank(range(5), edges), rel=1e-3
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_channel_influence_matches_page_rank_of_stored_channels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    channels = [row[0] for row in run_sql(data_dir, "FROM channels")[1]]
    links = [
        (a, b)
        for a, b in run_sql_definition(data_dir, "channel_links")
        if a != b and b in channels
    ]
    result = channel_influence(spark, data_dir).collect()

    influence = {row.channel_id: row.influence for row in result}
    assert influence == pytest.approx(exact_pagerank(channels, links), rel=1e-3)
    assert sum(influence.values()) == pytest.approx(1)
    assert all(
        row.in_links == sum(b == row.channel_id for _, b in links) for row in result
    )


def test_breadth_first_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3), (4, 5), (5, 5), (9, 1)]
    start_nodes = spark.createDataFrame([(1,), (1,), (7,)], "node int")
    distances = breadth_first(
        start_nodes, spark.createDataFrame(edges, "src int, dst int")
    )
    assert_rows_equal(distances, [(1, 0), (7, 0), (2, 1), (3, 1), (4, 2), (5, 3)])


def test_breadth_first_needs_few_iterations_on_long_chain_with_back_edges_and_shortcut(
    spark, monkeypatch
):
    labels = []

    def materialize_spy(df, label, materialize=graph.materialize):
        labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges = (
        [(n, n + 1) for n in range(2000)]
        + [(n + 1, n) for n in range(900)]
        + [(300, 1500)]
    )
    start_nodes = spark.createDataFrame([(0,)], "node int")
    distances = breadth_first(
        start_nodes, spark.createDataFrame(edges, "src int, dst int")
    )
    assert_rows_equal(
        distances, [(n, n if n < 1500 else n - 1199) for n in range(2001)]
    )
    assert labels.count("reached") < 35


def test_traverse_chains_handles_varying_lengths_cycles_and_branches(spark):
    rng, nodes, expected = random.Random(2), [], []
    for chain, length in enumerate([1, 1, 2, 3, 4, 5, 8, 8, 9, 16, 17, 33, 300]):
        path = rng.sample(range(1000), length)
        tail_next = [None, rng.choice(path), -1][chain % 3]
        weights = [rng.randrange(3) for _ in path]
        for steps, (node, next_node) in enumerate(zip(path, [*path[1:], tail_next])):
            nodes.append((chain, node, next_node, steps == 0, weights[steps]))
            expected.append((chain, node, steps, sum(weights[:steps])))
        nodes.append((chain, 2000, rng.choice(path), False, 9))
    nodes.append((99, 1, 1, False, 1))
    schema = "chain int, node int, next int, is_head boolean, weight int"
    assert_rows_equal(traverse_chains(spark.createDataFrame(nodes, schema)), expected)
