"""Tests for the in-memory and join-based graph algorithms against exact solutions."""

from random import Random

import numpy as np
import pytest

from stocktake.operators.graph import connected_components, page_rank
from stocktake.queries.network import node_flow_rank
from stocktake.queries.network_sql import BLOCK_MOVES
from tests.compare import assert_same_rows, sql_rows

parametrize_graph_modes = pytest.mark.parametrize(
    "max_local_edges", [1000, 0], ids=["in_memory", "by_joins"]
)


def _solve_exact_pagerank(edges, damping):
    """Compute exact PageRank scores by solving the linear system."""
    vertices = sorted(
        {vertex for source, target, _ in edges for vertex in (source, target)}
    )
    num_vertices = len(vertices)
    weights = np.zeros((num_vertices, num_vertices))
    for source, target, weight in edges:
        weights[vertices.index(target), vertices.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_vertices) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            vertices,
            np.linalg.solve(
                coefficients, np.full(num_vertices, 1 - damping) / num_vertices
            ),
        )
    )


@parametrize_graph_modes
def test_connected_components_with_long_chain_star_and_self_loop(
    spark, max_local_edges
):
    chain = [f"chain {i:02d}" for i in Random(1).sample(range(24), 24)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"spoke {i}") for i in range(5)),
        ("loop", "loop"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "source string, target string"),
        max_local_edges,
    )
    component_by_prefix = {"c": "chain 00", "h": "hub", "s": "hub", "l": "loop"}
    assert_same_rows(
        components_df,
        [
            (vertex, component_by_prefix[vertex[0]])
            for vertex in {endpoint for edge in edges for endpoint in edge}
        ],
    )


@parametrize_graph_modes
def test_page_rank_with_cycle_dangling_vertex_and_unreachable_vertex(
    spark, max_local_edges
):
    edges = [("a", "b", 3), ("b", "a", 1), ("a", "dead end", 1), ("unreached", "b", 5)]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    scores = dict(
        page_rank(
            edges_df, damping=0.3, tolerance=1e-6, max_local_edges=max_local_edges
        ).collect()
    )
    assert scores == pytest.approx(_solve_exact_pagerank(edges, 0.3), abs=1e-6)


def test_node_flow_rank(spark, any_data):
    edges = [row[:3] for row in sql_rows(BLOCK_MOVES, any_data)]

    def count_moves(node, endpoint_index):
        return sum(edge[2] for edge in edges if edge[endpoint_index] == node)

    expected = [
        (node, count_moves(node, 1), count_moves(node, 0), score)
        for node, score in _solve_exact_pagerank(edges, 0.85).items()
    ]
    assert_same_rows(node_flow_rank(spark, any_data), expected)
