"""Node graph queries and plans for read locations and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import capacity, cover, network, rebalance
from stocktake.sources.tables import Tables


def node_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise block overlap between nodes in the latest snapshot."""
    return network.compute_node_overlap(Tables(spark, data_dir).latest)


def node_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes into connected components by content similarity."""
    return network.cluster_similar_nodes(Tables(spark, data_dir).latest)


def block_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inferred block moves by source and destination node."""
    return network.infer_data_moves(Tables(spark, data_dir).history)


def node_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank nodes by PageRank on the data movement graph."""
    return network.compute_node_pagerank(Tables(spark, data_dir).history)


def dataset_node_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dataset, find a small set of disk nodes that covers all its on-disk blocks."""
    tables = Tables(spark, data_dir)
    return cover.compute_disk_set_cover(tables.latest, tables.lookups)


def disk_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan block moves that balance disk occupancy, keeping datasets co-located and replicas separate.

    Empty disk nodes are also destinations, unless a hardware inventory in ``data_dir`` marks them as retired.
    """
    tables = Tables(spark, data_dir)
    retired_nodes = capacity.find_retired_nodes(tables.pools, tables.span.last)
    return rebalance.plan_moves(tables.latest, tables.lookups, retired=retired_nodes)
