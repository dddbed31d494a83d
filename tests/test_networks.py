"""Brute-force checks of overlaps, graphs, frequent itemsets and near-duplicates, with large-data thresholds lowered."""

from random import Random

import numpy as np
import pytest

from earshot.operators import graph
from earshot.plans.graphs import twins
from tests.support import create_df, collect_sorted_rows

ITEMS = [f"I{i:02d}" for i in range(60)]


def test_pagerank_matches_power_iteration_with_salted_hub_node(cluster, monkeypatch):
    monkeypatch.setattr(graph, "LANE_EDGES", 5)
    rng, num_nodes = Random(6), 40
    weights = np.zeros((num_nodes, num_nodes), dtype=int)
    weights[0, 1:] = 1
    for _ in range(80):
        weights[rng.randrange(30), rng.randrange(num_nodes)] += rng.randint(1, 4)

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(4):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    edges = [
        (source, target, weights[source, target].item())
        for source, target in np.argwhere(weights).tolist()
    ]
    result_df = graph.pagerank(
        create_df(cluster, edges, "source int, target int, weight int"),
        iterations=4,
        damping=0.85,
    )
    assert [score for _, score in collect_sorted_rows(result_df)] == pytest.approx(
        expected.tolist(), rel=1e-12
    )


def test_pagerank_materializes_one_row_per_block_and_is_independent_of_block_size(
    spark, monkeypatch, stored_rows
):
    edges = [
        (node, (node * node + step) % 100, step)
        for node in range(90)
        for step in (1, 2)
    ]
    edges_df = create_df(spark, edges, "source int, target int, weight int")
    baseline_scores = collect_sorted_rows(
        graph.pagerank(edges_df, iterations=3, damping=0.85)
    )
    assert stored_rows() < len(edges) + 3 * len(baseline_scores)
    monkeypatch.setattr(graph, "BLOCK_EDGES", 27)
    small_block_scores = collect_sorted_rows(
        graph.pagerank(edges_df, iterations=3, damping=0.85)
    )
    assert small_block_scores == [
        (node, pytest.approx(score, rel=1e-12)) for node, score in baseline_scores
    ]


def test_shortest_paths_handle_long_chains_shortcuts_and_unreachable_nodes(spark):
    chain = [(node + 1, node) for node in range(10)]
    edges_df = create_df(
        spark,
        [*chain, (3, 0), (20, 3), (20, 1), (0, 5), (30, 31), (31, 30)],
        "source int, target int",
    )
    result_df = graph.find_shortest_paths(
        edges_df, create_df(spark, [(0,), (0,), (99,)], "node int")
    )
    paths_via_shortcut = [(node, node - 2, node - 1) for node in range(4, 11)]
    expected = [
        (0, 0, None),
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 0),
        *paths_via_shortcut,
        (20, 2, 1),
        (99, 0, None),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = Random(7).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    cycle = [(501, 502), (502, 503), (503, 501)]
    edges_df = create_df(
        spark, [*zip(chain, chain[1:]), *star, *cycle, (7, 7)], "source int, target int"
    )
    components = (range(200), range(300, 400), range(501, 504))
    assert collect_sorted_rows(graph.connected_components(edges_df)) == [
        (node, nodes[0]) for nodes in components for node in nodes
    ]
