"""Data quality reports for raw lines, stored rows, dataset names and manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import audits
from stocktake.jobs.quarantine import Quarantine
from stocktake.sinks.workspace import new_shared_path
from stocktake.sources.tables import Tables


def snapshot_line_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write malformed raw lines to a quarantine table and return their locations and rejection reasons."""
    quarantine = Quarantine(spark, path or new_shared_path(spark, "quarantine"))
    quarantine.examine(Tables(spark, data_dir).lines)
    return quarantine.read().drop("line_text")


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored snapshots with their size and time, to detect broken or misdated exports."""
    return audits.catalog(Tables(spark, data_dir).history)


def replica_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete or inconsistent rows per node."""
    return audits.count_invalid_rows(Tables(spark, data_dir).history)


def repeated_replica_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate replica rows within a snapshot, which inflate sums."""
    return audits.find_duplicate_rows(Tables(spark, data_dir).history)


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag group and node ids that are missing, unused or duplicated in the lookup tables."""
    tables = Tables(spark, data_dir)
    return audits.audit_lookup_usage(tables.history, tables.lookups)


def node_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node ids with multiple names, since a rename looks like a total loss in delta reports."""
    return audits.find_renamed_nodes(Tables(spark, data_dir).history)


def dataset_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each dataset name into its parts and check it against the naming convention."""
    return audits.audit_dataset_names(Tables(spark, data_dir).history)
