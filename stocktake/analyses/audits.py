"""Data quality checks for the snapshot history and the manually maintained lookup tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    max_by,
    when,
    xxhash64,
)

from stocktake.functions.days import directory_date_column, utc_day
from stocktake.operators.enrich import DATASET_NAME_PATTERN, NAME_PARTS, with_name_parts
from stocktake.operators.grouping import find_duplicate_values
from stocktake.operators.holdings import drop_null_keys
from stocktake.schema import FLAGS, MEASURES, REPLICA_KEY, SNAPSHOT_COLUMNS
from stocktake.sources.lookups import Lookups

_IDENTITY_COLUMNS = ("now_sec", "dataset_name", "block_name", "node_name", "node_id")

# SQL predicates that flag invalid snapshot rows. A comparison with null does not count as a failure.
ROW_QUALITY_CHECKS = {
    "no_identity": " OR ".join(f"{column} IS NULL" for column in _IDENTITY_COLUMNS),
    "no_size": "br_node_files IS NULL OR br_node_bytes IS NULL",
    "negative_size": f"least({', '.join(MEASURES)}) < 0",
    "over_full": "br_node_files > block_files OR br_node_bytes > block_bytes",
    "bad_flag": " OR ".join(f"({flag} IN ('y', 'n')) IS NOT TRUE" for flag in FLAGS),
    "time_reversed": "replica_time_update < replica_time_create",
}


def count_invalid_rows(df: DataFrame) -> DataFrame:
    """Count the rows per node that fail each check in :data:`ROW_QUALITY_CHECKS`."""
    failure_counts = [
        expr(f"count_if({condition}) AS {check_name}")
        for check_name, condition in ROW_QUALITY_CHECKS.items()
    ]
    return df.groupBy("node_name").agg(count("*").alias("row_count"), *failure_counts)


def catalog(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per snapshot directory.

    A low ``size_ratio`` relative to the previous directory indicates a truncated export.
    A nonzero ``off_date_rows`` indicates an export stored under the wrong date.
    """
    row_stats = (
        df.groupBy("snapshot_dir", "now_sec")
        .count()
        .withColumns({"dir_date": directory_date_column(), "day": utc_day()})
        .groupBy("snapshot_dir", "dir_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.max("now_sec").alias("last_sec"),
            expr("sum(IF(day != dir_date, count, 0)) AS off_date_rows"),
        )
    )
    replica_stats = (
        df.filter("node_name IS NOT NULL")
        .groupBy("snapshot_dir", "node_name")
        .agg(count_distinct("block_name").alias("blocks"))
        .groupBy("snapshot_dir")
        .agg(F.sum("blocks").alias("replicas"), count("*").alias("nodes"))
    )
    has_date = col("dir_date").isNotNull()
    previous_row_count = lag("row_count").over(
        Window.partitionBy(has_date).orderBy("dir_date", "snapshot_dir")
    )
    return (
        row_stats.withColumn(
            "size_ratio", when(has_date, col("row_count") / previous_row_count)
        )
        .join(replica_stats, "snapshot_dir", "left")
        .fillna(0, ["replicas", "nodes"])
        .select(
            "snapshot_dir",
            "dir_date",
            "row_count",
            "replicas",
            "nodes",
            "last_sec",
            "off_date_rows",
            "size_ratio",
        )
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Find replicas exported more than once in a snapshot. ``versions`` > 1 indicates conflicting rows.

    The first pass shuffles only a hash of each row's key to find candidate duplicates, so full
    rows are compared only for that small subset. The second pass filters out hash collisions.
    """
    key_cols = ["now_sec", *REPLICA_KEY]
    df = drop_null_keys(df).withColumn("key_hash", xxhash64(*key_cols))
    return (
        df.join(find_duplicate_values(df, "key_hash"), "key_hash", "left_semi")
        .groupBy(*SNAPSHOT_COLUMNS)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("br_node_bytes").alias("min_bytes"),
            F.max("br_node_bytes").alias("max_bytes"),
        )
        .filter("copies > 1")
    )


def audit_lookup_usage(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Classify each group and node id in the lookups or snapshots as unlisted, unused, relisted or ok."""
    id_usage = (
        df.groupBy("br_user_group_id", "node_id")
        .count()
        .selectExpr(
            "stack(2, 'group', br_user_group_id, 'node', node_id) AS (list_name, id)",
            "count",
        )
    )
    lookup_entries = lookups.group_lines.selectExpr(
        "'group'", "user_group_id", "user_group_name", "line_no"
    ).union(lookups.node_lines.selectExpr("'node'", "node_id", "node_kind", "line_no"))
    status = expr(
        """CASE WHEN list_lines = 0 THEN 'unlisted' WHEN row_count = 0 THEN 'unused'
                WHEN list_lines > 1 THEN 'relisted' ELSE 'ok' END"""
    )
    return (
        id_usage.unionByName(
            lookup_entries.toDF("list_name", "id", "label", "line_no"),
            allowMissingColumns=True,
        )
        .filter("id IS NOT NULL")
        .groupBy("list_name", "id")
        .agg(
            count("line_no").alias("list_lines"),
            expr("coalesce(sum(count), 0) AS row_count"),
            max_by("label", "line_no").alias("label"),
        )
        .withColumn("status", status)
    )


def find_renamed_nodes(df: DataFrame) -> DataFrame:
    """Find node ids with multiple names, and the time range in which each name was used.

    Reports group by name, so a rename shows up as one node losing all its data and a new node gaining it.
    """
    return (
        df.filter("node_id IS NOT NULL AND node_name IS NOT NULL")
        .groupBy("node_id", "node_name")
        .agg(
            F.min("now_sec").alias("first_sec"),
            F.max("now_sec").alias("last_sec"),
            count("*").alias("row_count"),
        )
        .withColumn("names", count("*").over(Window.partitionBy("node_id")))
        .filter("names > 1")
        .drop("names")
    )


def audit_dataset_names(df: DataFrame) -> DataFrame:
    """Parse each dataset name and count its blocks. ``conforms`` is true if all four parts are non-empty."""
    datasets = (
        df.filter("dataset_name IS NOT NULL")
        .groupBy("dataset_name")
        .agg(count_distinct("block_name").alias("blocks"))
    )
    has_all_parts = col("dataset_name").rlike(DATASET_NAME_PATTERN.replace("*", "+"))
    return with_name_parts(datasets).select(
        "dataset_name", *NAME_PARTS, has_all_parts.alias("conforms"), "blocks"
    )
