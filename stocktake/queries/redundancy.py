"""Reports on replication, completeness and custodial copies."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import redundancy
from stocktake.sources.tables import Tables


def replication_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the replication factor (stored bytes / unique bytes) per day and data tier."""
    return redundancy.compute_replication_by_tier(Tables(spark, data_dir).history)


def dataset_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's completeness per node in the latest snapshot."""
    return redundancy.summarize_dataset_replicas(Tables(spark, data_dir).latest)


def node_sole_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's sole copies (lost if the node fails) and redundant copies (reclaimable)."""
    return redundancy.count_sole_and_redundant_copies(Tables(spark, data_dir).latest)


def blocks_without_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current blocks with no complete custodial copy on any node."""
    return redundancy.find_blocks_without_custodial_copy(Tables(spark, data_dir).latest)


def disk_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disk replicas that can be deleted because the block is archived on tape and retains two disk copies."""
    tables = Tables(spark, data_dir)
    return redundancy.find_surplus_disk_replicas(tables.latest, tables.lookups)


def lost_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously stored blocks that are absent from the latest snapshot."""
    return redundancy.find_missing_blocks(Tables(spark, data_dir).history)
