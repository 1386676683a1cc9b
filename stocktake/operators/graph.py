"""Graph algorithms over storage nodes, with edges aggregated from replicas.

These graphs do not grow with the history. The edge count is checked at runtime, and graphs with at most
``max_local_edges`` are processed on the driver, where the whole computation costs less than one Spark iteration.
Larger graphs use iterative joins, with each iteration materialized to the shared folder to truncate the lineage.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, least, lit

from stocktake.functions.measures import byte_sum, zero_if_null
from stocktake.sinks.workspace import materialize
from stocktake.sources.small import (
    SMALL_TABLE_MAX_ROWS,
    collect_if_small,
    create_local_df,
)


def aggregate_edges(adjacency_df: DataFrame) -> DataFrame:
    """Aggregate (``source``, ``targets``, ``bytes``) rows into total ``blocks`` and ``bytes`` per edge.

    Blocks of a dataset are placed and moved together, so most rows share their source and targets.
    Rows are pre-aggregated so that each distinct adjacency list is exploded only once. That shuffle
    also reduces skew by spreading the adjacency lists of a widely replicated block across all tasks.
    """
    grouped_df = adjacency_df.groupBy("source", "targets").agg(
        count("*").alias("blocks"), byte_sum("bytes").alias("bytes")
    )
    return (
        grouped_df.select(
            "source", explode("targets").alias("target"), "blocks", "bytes"
        )
        .groupBy("source", "target")
        .agg(F.sum("blocks").alias("blocks"), byte_sum("bytes").alias("bytes"))
    )


def connected_components(
    edges_df: DataFrame, max_local_edges: int = SMALL_TABLE_MAX_ROWS
) -> DataFrame:
    """Label each ``vertex`` with the smallest vertex reachable over undirected (``source``, ``target``) edges."""
    edges_df = edges_df.select("source", "target")
    local_edges = collect_if_small(edges_df, max_local_edges)
    if local_edges is None:
        return _components_by_joins(edges_df)
    vertices, source, target = _index_vertices(local_edges)
    labels = np.arange(len(vertices))
    while (labels[source] != labels[target]).any():
        np.minimum.at(labels, source, labels[target])
        np.minimum.at(labels, target, labels[source])
        labels = labels[labels]
    rows = [(vertex, vertices[label]) for vertex, label in zip(vertices, labels)]
    return create_local_df(
        edges_df.sparkSession, rows, "vertex string, component string"
    )


def _components_by_joins(edges_df: DataFrame) -> DataFrame:
    """Run minimum-label propagation with pointer jumping until the labels converge."""
    bidirectional_df = materialize(
        edges_df.selectExpr(
            "stack(2, source, target, target, source) AS (vertex, via)"
        ),
        "links",
    )
    labels_df = bidirectional_df.groupBy("vertex").agg(
        least("vertex", F.min("via")).alias("component")
    )
    while True:
        neighbors_df = bidirectional_df.union(labels_df.select("vertex", "component"))
        candidates_df = neighbors_df.join(
            labels_df.selectExpr("vertex AS via", "component AS offer"), "via"
        )
        min_labels_df = candidates_df.groupBy("vertex").agg(
            F.min("offer").alias("offer")
        )
        updated_df = labels_df.join(min_labels_df, "vertex").selectExpr(
            "vertex",
            "least(component, offer) AS component",
            "offer < component AS changed",
        )
        labels_df = materialize(updated_df, "components")
        if labels_df.filter("changed").isEmpty():
            return labels_df.drop("changed")


def page_rank(
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_local_edges: int = SMALL_TABLE_MAX_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex`` from (``source``, ``target``, ``weight``) edges.

    Each vertex distributes its score in proportion to its edge weights, or uniformly to all vertices if it
    has no outgoing edges. Iteration stops when the L1 norm of the score change is below ``tolerance``.
    """
    edges_df = edges_df.select("source", "target", "weight")
    local_edges = collect_if_small(edges_df, max_local_edges)
    if local_edges is None:
        return _page_rank_by_joins(edges_df, damping, tolerance)
    vertices, source, target = _index_vertices(local_edges)
    num_vertices = max(1, len(vertices))
    weights = np.array([edge.weight for edge in local_edges], dtype=float)
    normalized_weights = weights / np.bincount(source, weights, num_vertices)[source]
    scores = np.full(num_vertices, 1 / num_vertices)
    residual = np.inf
    while residual >= tolerance:
        contributions = damping * np.bincount(
            target, normalized_weights * scores[source], num_vertices
        )
        previous_scores = scores
        scores = contributions + (1 - contributions.sum()) / num_vertices
        residual = np.abs(scores - previous_scores).sum()
    return create_local_df(
        edges_df.sparkSession,
        list(zip(vertices, scores.tolist())),
        "vertex string, score double",
    )


def _page_rank_by_joins(
    edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalized_edges_df = materialize(
        edges_df.join(out_weights_df, "source").selectExpr(
            "*", "weight / outgoing AS share"
        ),
        "shares",
    )
    vertices_df = normalized_edges_df.selectExpr(
        "stack(2, source, target) AS vertex"
    ).distinct()
    num_vertices = vertices_df.count()
    scores_df = vertices_df.withColumn("score", lit(1 / num_vertices))
    residual = np.inf
    while residual >= tolerance:
        contributions_df = (
            normalized_edges_df.join(
                scores_df.withColumnRenamed("vertex", "source"), "source"
            )
            .groupBy(col("target").alias("vertex"))
            .agg((damping * expr("sum(share * score)")).alias("passed"))
        )
        iteration_df = materialize(
            scores_df.join(contributions_df, "vertex", "left"), "scores"
        )
        new_score = (
            zero_if_null("passed")
            + (1 - iteration_df.agg(F.sum("passed")).first()[0]) / num_vertices
        )
        residual = iteration_df.agg(F.sum(F.abs(new_score - col("score")))).first()[0]
        scores_df = iteration_df.select("vertex", new_score.alias("score"))
    return scores_df


def _index_vertices(edges: Sequence[Row]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sorted vertices and each edge's source and target as indices into that list."""
    vertices = sorted(
        {endpoint for edge in edges for endpoint in (edge.source, edge.target)}
    )
    vertex_to_index = {vertex: index for index, vertex in enumerate(vertices)}
    source, target = (
        np.array([vertex_to_index[edge[endpoint]] for edge in edges], dtype=int)
        for endpoint in ("source", "target")
    )
    return vertices, source, target
