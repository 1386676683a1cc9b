"""Graph analyses of nodes, based on shared blocks and data movement.

Per-block node lists are built from deduplicated replicas, so each node appears at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from stocktake.functions.measures import byte_total, zero_if_null
from stocktake.operators.graph import connected_components, aggregate_edges, page_rank
from stocktake.operators.holdings import DailyHoldings, current_replicas
from stocktake.sinks.workspace import materialize, materialize_and_maybe_broadcast


def compute_node_overlap(df: DataFrame) -> DataFrame:
    """Compute the currently shared blocks and bytes for each pair of nodes with a block in common.

    Each shared block contributes the smaller of its two replica sizes. To avoid a self-join on
    replicas, blocks stored on the same nodes are aggregated before node pairs are generated.
    """
    replicas = materialize(current_replicas(df, ["br_node_bytes"]), "current-replicas")
    # A block's nodes are sorted by replica size, so each node's size is the minimum in any pair with a later node.
    blocks = _collect_nodes_per_block(
        replicas, zero_if_null("br_node_bytes")
    ).withColumn("placement", sha2(to_json("nodes"), 256))
    placement_sizes = (
        blocks.select("placement", posexplode("ranks").alias("position", "bytes"))
        .groupBy("placement", "position")
        .agg(count("*").alias("blocks"), byte_total("bytes").alias("bytes"))
    )
    pairs = placement_sizes.join(
        blocks.select("placement", "nodes").distinct(), "placement"
    ).selectExpr(
        "nodes[position] AS source",
        "explode(slice(nodes, position + 2, size(nodes))) AS target",
        "blocks",
        "bytes",
    )
    overlap = pairs.groupBy(
        least("source", "target").alias("node_a"),
        greatest("source", "target").alias("node_b"),
    )
    overlap = overlap.agg(
        F.sum("blocks").alias("shared_blocks"),
        byte_total("bytes").alias("shared_bytes"),
    )
    return _with_jaccard(overlap, replicas.groupBy("node_name").count())


def _collect_nodes_per_block(replicas: DataFrame, sort_key: Column) -> DataFrame:
    """Collect each block's ``nodes`` in ascending ``sort_key`` order, with the key values in ``ranks``."""
    sorted_nodes = sort_array(collect_list(struct(sort_key.alias("rank"), "node_name")))
    return replicas.groupBy("block_name").agg(
        sorted_nodes.node_name.alias("nodes"), sorted_nodes["rank"].alias("ranks")
    )


def _with_jaccard(overlap: DataFrame, block_counts: DataFrame) -> DataFrame:
    joined = overlap.join(block_counts.toDF("node_a", "blocks_a"), "node_a").join(
        block_counts.toDF("node_b", "blocks_b"), "node_b"
    )
    return joined.selectExpr(
        *overlap.columns,
        "shared_blocks / (blocks_a + blocks_b - shared_blocks) AS jaccard",
    )


def _find_similar_nodes(replicas: DataFrame, min_jaccard: float) -> DataFrame:
    """Find node pairs that meet ``min_jaccard``, pruning candidates whose block counts differ too much to qualify."""
    block_counts = materialize_and_maybe_broadcast(
        replicas.groupBy("node_name").count(), "held-blocks"
    )
    placements = (
        _collect_nodes_per_block(replicas.join(block_counts, "node_name"), col("count"))
        .groupBy("nodes", "ranks")
        .count()
    )
    last_candidate_pos = f"size(filter(ranks, other -> own / other >= {min_jaccard}d))"
    candidates = f"slice(nodes, position + 2, {last_candidate_pos} - position - 1)"
    pairs = placements.selectExpr(
        "*", "posexplode(ranks) AS (position, own)"
    ).selectExpr(
        "nodes[position] AS node_a", f"explode({candidates}) AS node_b", "count"
    )
    overlap = pairs.groupBy("node_a", "node_b").agg(
        F.sum("count").alias("shared_blocks")
    )
    return _with_jaccard(overlap, block_counts).filter(col("jaccard") >= min_jaccard)


def cluster_similar_nodes(df: DataFrame, min_jaccard: float = 0.1) -> DataFrame:
    """Cluster nodes into connected components of the similarity graph, each labeled with its smallest node name."""
    replicas = materialize(current_replicas(df), "current-replicas")
    edges = _find_similar_nodes(replicas, min_jaccard)
    components = connected_components(
        edges.selectExpr("node_a AS source", "node_b AS target")
    )
    clustered = replicas.join(
        components.toDF("node_name", "component"), "node_name", "left"
    ).withColumn("group_node", coalesce("component", "node_name"))
    members = clustered.select("node_name", "group_node").distinct()
    cluster_sizes = members.groupBy("group_node").agg(count("*").alias("group_size"))
    block_counts = clustered.groupBy("group_node").agg(
        count_distinct("block_name").alias("group_blocks")
    )
    clusters = cluster_sizes.join(block_counts, "group_node")
    return members.join(clusters, "group_node").select("node_name", *clusters.columns)


def infer_data_moves(df: DataFrame) -> DataFrame:
    """Infer data movement between nodes over the full history.

    A move is inferred from each node a block disappears from to each node it appears on that same
    snapshot day. Its size on the source node is split evenly among the target nodes.
    """
    departure_expr = "IF(was_present, struct(node_name AS source, coalesce(previous_br_node_bytes, 0) AS bytes), NULL)"
    adjacency_lists = (
        DailyHoldings(df)
        .transitions(["br_node_bytes"])
        .filter("day_no > 1 AND was_present != is_present")
        .groupBy("block_name", "day_no")
        .agg(
            expr(f"collect_list({departure_expr}) AS departures"),
            expr(
                "sort_array(collect_list(IF(is_present, node_name, NULL))) AS targets"
            ),
        )
        .filter("size(targets) > 0")
        .selectExpr("targets", "inline(departures)")
        .withColumn("bytes", expr("bytes / size(targets)"))
    )
    return aggregate_edges(adjacency_lists).toDF(
        "from_node", "to_node", "moves", "bytes"
    )


def compute_node_pagerank(df: DataFrame) -> DataFrame:
    """Run PageRank on the data movement graph. A high ``score`` marks a node where moved data tends to end up."""
    edges = materialize_and_maybe_broadcast(
        infer_data_moves(df).selectExpr(
            "from_node AS source", "to_node AS target", "moves AS weight"
        ),
        "moves",
    )
    move_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node_name, moves_in, moves_out)"
        )
        .groupBy("node_name")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return move_counts.join(page_rank(edges).toDF("node_name", "score"), "node_name")
