"""Reports on changes between snapshot days and on replica lifecycles."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import changes, lifecycle
from stocktake.sources.tables import Tables


def node_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's daily opening balance, additions, growth, shrinkage, removals and closing balance."""
    return changes.compute_node_ledger(Tables(spark, data_dir).history)


def group_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage gained and lost by each user group between consecutive snapshot days."""
    tables = Tables(spark, data_dir)
    return changes.compute_group_flows(tables.history, tables.lookups)


def group_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the storage that changed ownership between user groups while staying on the same node."""
    tables = Tables(spark, data_dir)
    return changes.summarize_ownership_changes(tables.history, tables.lookups)


def top_dataset_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten datasets by storage turnover for each day."""
    return changes.rank_datasets_by_turnover(Tables(spark, data_dir).history)


def file_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files lost from replicas that are still subscribed, per day and node."""
    return changes.summarize_file_loss(Tables(spark, data_dir).history)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_day: date | None = None,
    new_day: date | None = None,
) -> DataFrame:
    """List the replicas added, removed or changed between two days, by default the latest two."""
    tables = Tables(spark, data_dir)
    new_day = new_day or tables.span.last
    old_day = old_day or max(
        (day for day in tables.days if day < new_day),
        default=new_day - timedelta(days=1),
    )
    return changes.compare_days(tables.holding({old_day, new_day}), old_day, new_day)


def replica_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the presence intervals of each block on a node, to detect replicas deleted and transferred again."""
    return lifecycle.compute_presence_intervals(Tables(spark, data_dir).history)


def replica_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of new replicas per node kind, treating those still present as right-censored."""
    tables = Tables(spark, data_dir)
    return lifecycle.estimate_survival_curve(tables.history, tables.lookups)
