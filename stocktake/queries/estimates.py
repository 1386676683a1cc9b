"""Approximate queries for interactive use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from stocktake.analyses import estimates
from stocktake.jobs.sketches import CardinalitySketchStore
from stocktake.sinks.workspace import new_shared_path
from stocktake.sources.tables import Tables


def approx_distinct_holdings(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store daily cardinality sketches and use them to estimate distinct blocks and datasets per node and month."""
    sketch_store = CardinalitySketchStore(
        spark, path or new_shared_path(spark, "sketches")
    )
    sketch_store.load(Tables(spark, data_dir).history)
    return sketch_store.monthly()


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of replica size per day and data tier."""
    return estimates.estimate_size_quantiles(Tables(spark, data_dir).history)


def heavy_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that account for at least 0.5% of all rows."""
    return estimates.find_frequent_datasets(Tables(spark, data_dir).history)


def sampled_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy by user group and node kind from a 10% row sample."""
    tables = Tables(spark, data_dir)
    row_id = struct("snapshot_dir", "_metadata.file_name", "_metadata.row_index")
    return estimates.estimate_occupancy_from_sample(
        tables.history, tables.lookups, row_id
    )
