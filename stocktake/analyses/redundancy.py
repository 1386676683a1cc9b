"""Replication metrics and detection of under-replicated blocks.

Rows are deduplicated before windowing by block, so each window partition has one row per node.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
    try_divide,
)

from stocktake.functions.measures import (
    byte_total,
    is_complete,
    is_custodial,
    zero_if_null,
)
from stocktake.operators.enrich import with_derived_keys, with_node_kind
from stocktake.operators.holdings import (
    DailyHoldings,
    current_replicas,
    get_latest_snapshot_time,
)
from stocktake.schema import DISK, TAPE
from stocktake.sources.lookups import Lookups

_FILE_COUNTS = ("block_files", "br_node_files")


def compute_replication_by_tier(rows: DataFrame) -> DataFrame:
    """Compare stored and unique bytes per day and data tier, using each block's maximum reported size."""
    replicas = DailyHoldings(rows).replicas(
        ["dataset_name", "block_bytes", "br_node_bytes"]
    )
    blocks = (
        with_derived_keys(replicas, ["data_tier"])
        .groupBy("day", "data_tier", "block_name")
        .agg(
            count("*").alias("replicas"),
            F.sum("br_node_bytes").alias("stored_bytes"),
            F.max("block_bytes").alias("block_bytes"),
        )
    )
    return (
        blocks.groupBy("day", "data_tier")
        .agg(
            F.sum("replicas").alias("replicas"),
            count("*").alias("blocks"),
            byte_total("stored_bytes").alias("stored_bytes"),
            byte_total("block_bytes").alias("unique_bytes"),
        )
        .withColumn("factor", try_divide("stored_bytes", "unique_bytes"))
    )


def summarize_dataset_replicas(rows: DataFrame) -> DataFrame:
    """Summarize current blocks and bytes per dataset and node. ``whole`` flags a complete copy of the dataset."""
    replicas = current_replicas(
        rows, ["dataset_name", "block_bytes", "br_node_bytes", *_FILE_COUNTS]
    )
    block_window = Window.partitionBy("block_name", "dataset_name")
    dataset_window = Window.partitionBy("dataset_name")
    # Use exactly one replica per block to avoid double counting in the dataset totals.
    is_first_replica = col("node_name") == F.min("node_name").over(block_window)
    node_totals = (
        replicas.filter("dataset_name IS NOT NULL")
        .withColumns(
            {
                "counted": is_first_replica,
                "block_bytes": F.max("block_bytes").over(block_window),
            }
        )
        .groupBy("dataset_name", "node_name")
        .agg(
            count_if("counted").alias("counted_blocks"),
            byte_total("block_bytes", where=col("counted")).alias("counted_bytes"),
            count("*").alias("held_blocks"),
            count_if(is_complete()).alias("complete_blocks"),
            byte_total("br_node_bytes").alias("held_bytes"),
        )
    )
    return node_totals.select(
        "dataset_name",
        "node_name",
        F.sum("counted_blocks").over(dataset_window).alias("dataset_blocks"),
        F.sum("counted_bytes").over(dataset_window).alias("dataset_bytes"),
        "held_blocks",
        "complete_blocks",
        "held_bytes",
    ).withColumn("whole", expr("complete_blocks = dataset_blocks"))


def count_sole_and_redundant_copies(rows: DataFrame) -> DataFrame:
    """Count, per node, the replicas that are a block's only complete copy and those with a complete copy elsewhere."""
    copies = (
        current_replicas(rows, ["br_node_bytes", *_FILE_COUNTS])
        .withColumn("complete", is_complete())
        .withColumn(
            "complete_copies",
            count_if("complete").over(Window.partitionBy("block_name")),
        )
    )
    is_sole_copy = expr("complete AND complete_copies = 1")
    is_redundant = expr("complete_copies > int(complete)")
    return copies.groupBy("node_name").agg(
        count("*").alias("replicas"),
        count_if(is_sole_copy).alias("sole_blocks"),
        byte_total("br_node_bytes", where=is_sole_copy).alias("sole_bytes"),
        count_if(is_redundant).alias("spare_blocks"),
        byte_total("br_node_bytes", where=is_redundant).alias("spare_bytes"),
    )


def find_blocks_without_custodial_copy(rows: DataFrame) -> DataFrame:
    """Return current blocks with no complete custodial copy. ``custody_pending`` means an incomplete one exists."""
    return (
        current_replicas(
            rows, ["dataset_name", "block_bytes", "br_is_custodial", *_FILE_COUNTS]
        )
        .groupBy("block_name")
        .agg(
            F.max("dataset_name").alias("dataset_name"),
            F.max("block_bytes").alias("block_bytes"),
            count("*").alias("replicas"),
            count_if(is_complete()).alias("complete_replicas"),
            bool_or(is_custodial()).alias("custody_pending"),
            bool_or(is_custodial() & is_complete()).alias("in_custody"),
        )
        .filter("NOT in_custody")
        .drop("in_custody")
    )


def find_surplus_disk_replicas(
    rows: DataFrame, lookups: Lookups, disk_copies: int = 2
) -> DataFrame:
    """Return the complete disk replicas that can be safely deleted.

    A block must have a complete custodial copy on tape, and retains ``disk_copies`` complete copies on
    disk: custodial ones first, then those owned by a user group, then the most recently created. Custodial
    replicas are never returned.
    """
    attribute_cols = [
        "node_id",
        "br_is_custodial",
        "br_user_group_id",
        "replica_time_create",
    ]
    replicas = current_replicas(
        rows, ["dataset_name", "br_node_bytes", *attribute_cols, *_FILE_COUNTS]
    )
    block_window = Window.partitionBy("block_name")
    priority_window = block_window.orderBy(
        ~is_custodial(),
        isnull("br_user_group_id"),
        desc("replica_time_create"),
        "node_name",
    )
    on_disk = col("node_kind") == DISK
    on_tape = col("node_kind") == TAPE
    return (
        with_node_kind(replicas.filter(is_complete()), lookups)
        .withColumn("archived", bool_or(on_tape & is_custodial()).over(block_window))
        .withColumn("copy_no", count_if(on_disk).over(priority_window))
        .filter(
            col("archived") & on_disk & ~is_custodial() & (col("copy_no") > disk_copies)
        )
        .select(
            "block_name",
            "node_name",
            "dataset_name",
            "copy_no",
            zero_if_null("br_node_bytes").alias("bytes"),
        )
    )


def find_missing_blocks(rows: DataFrame) -> DataFrame:
    """Return the last known state of each block missing from the latest snapshot."""
    rows = rows.filter("now_sec IS NOT NULL AND block_name IS NOT NULL")
    # A replica rarely changes, so partial aggregation reduces its snapshots to a few rows before the shuffle.
    replica_states = rows.groupBy(
        "block_name",
        "node_name",
        "dataset_name",
        "block_bytes",
        is_custodial().alias("custodial"),
    ).agg(F.max("now_sec").alias("last_sec"))
    block_states = replica_states.groupBy("block_name", "last_sec").agg(
        F.max("dataset_name").alias("dataset_name"),
        F.max("block_bytes").alias("block_bytes"),
        count_distinct("node_name").alias("last_nodes"),
        bool_or("custodial").alias("was_custodial"),
    )
    latest_state = F.max(
        struct("last_sec", "dataset_name", "block_bytes", "last_nodes", "was_custodial")
    )
    return (
        block_states.groupBy("block_name")
        .agg(latest_state.alias("last"))
        .select("block_name", "last.*")
        .filter(col("last_sec") < lit(get_latest_snapshot_time(rows)))
    )
