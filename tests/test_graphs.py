"""Test the graph algorithms against dense matrix computations on small graphs."""

from collections import defaultdict
from functools import partial
from pathlib import Path
from random import Random

import numpy as np
import pytest

from airside.operators import graphs
from airside.reports.queries import airport_pagerank
from tests.comparison import sort_rows, collect_sorted_rows


def compute_exact_pagerank(edges: list[tuple], damping: float) -> dict[tuple, float]:
    """Compute exact PageRank for (graph, origin, dest, weight) edges by solving one linear system per graph."""
    scores = {}
    for graph in {edge[0] for edge in edges}:
        graph_edges = [edge[1:] for edge in edges if edge[0] == graph]
        nodes = sorted(
            {node for origin, dest, _ in graph_edges for node in (origin, dest)}
        )
        num_nodes = len(nodes)
        weights = np.zeros((len(nodes), len(nodes)))
        for origin, dest, weight in graph_edges:
            weights[nodes.index(dest), nodes.index(origin)] = weight
        weights[:, weights.sum(axis=0) == 0] = 1
        coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
        solution = np.linalg.solve(
            coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
        )
        scores |= {(graph, node): score for node, score in zip(nodes, solution)}
    return scores


def test_pagerank_handles_multiple_graphs_with_dangling_and_source_nodes(spark):
    first_graph_edges = [
        (1, "A", "B", 3),
        (1, "A", "C", 1),
        (1, "B", "A", 1),
        (1, "C", "DEAD END", 2),
        (1, "SOURCE", "A", 1),
    ]
    edges = [*first_graph_edges, (2, "A", "B", 1)]
    edges_df = spark.createDataFrame(
        edges, "graph int, origin string, dest string, weight long"
    )
    ranks_df = graphs.pagerank(
        edges_df, ["graph"], damping=0.2, tolerance=1e-4, steps_per_write=2
    )
    scores = {
        (graph, node): score for graph, node, score in collect_sorted_rows(ranks_df)
    }
    assert scores == pytest.approx(compute_exact_pagerank(edges, 0.2), abs=1e-4)


def test_connected_components_handles_long_path_self_loop_and_multiple_graphs(spark):
    path_edges = [
        (1, f"P{index + index % 2}", f"P{index + 1 - index % 2}") for index in range(60)
    ]
    edges = [
        *path_edges,
        (1, "LOOP", "LOOP"),
        (1, "X", "Y"),
        (1, "Y", "X"),
        (2, "X", "P0"),
    ]
    edges_df = spark.createDataFrame(edges, "graph int, origin string, dest string")
    nodes_by_component = defaultdict(set)
    for graph, node, label in collect_sorted_rows(
        graphs.connected_components(edges_df, ["graph"]).select(
            "graph", "node", "label"
        )
    ):
        nodes_by_component[graph, label].add(node)
    expected = [
        (1, {f"P{index}" for index in range(61)}),
        (1, {"LOOP"}),
        (1, {"X", "Y"}),
        (2, {"X", "P0"}),
    ]
    actual = [(graph, nodes) for (graph, _), nodes in nodes_by_component.items()]
    assert len(actual) == len(expected) and all(
        component in actual for component in expected
    )


def test_shortest_paths_minimize_hops_then_length(spark):
    rng, num_nodes = Random(5), 12
    edge_lengths = np.full((num_nodes, num_nodes), np.inf)
    for _ in range(26):
        edge_lengths[tuple(rng.sample(range(num_nodes), 2))] = rng.randint(1, 50)
    edges = [
        (1, str(src), str(dst), float(edge_lengths[src, dst]))
        for src, dst in np.argwhere(np.isfinite(edge_lengths))
    ]

    expected, walk_lengths = {}, edge_lengths
    for hops in range(1, num_nodes):
        for src, dst in np.argwhere(np.isfinite(walk_lengths)):
            expected.setdefault((str(src), str(dst)), (hops, walk_lengths[src, dst]))
        walk_lengths = (walk_lengths[:, :, None] + edge_lengths[None, :, :]).min(axis=1)

    edges_df = spark.createDataFrame(
        edges, "graph int, origin string, dest string, length double"
    )
    paths_df = graphs.all_pairs_shortest_paths(edges_df, ["graph"]).select(
        "origin", "dest", "hops", "length"
    )
    assert collect_sorted_rows(paths_df) == sort_rows(
        pair + cost for pair, cost in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "algorithm", [graphs.connected_components, partial(graphs.pagerank, damping=0.2)]
)
def test_iterative_algorithm_keeps_only_the_scratch_table_backing_its_result(
    spark, algorithm
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    edges_df = spark.range(12).selectExpr(
        "1 AS graph", "string(id) AS origin", "string(id + 1) AS dest", "1 AS weight"
    )
    existing_dirs = set(checkpoint_dir.glob("airside-*"))
    result_df = algorithm(edges_df, ["graph"])
    assert (
        len(set(checkpoint_dir.glob("airside-*")) - existing_dirs) == 1
        and result_df.count() == 13
    )
