"""Set cover: for each dataset, find a small set of disk nodes that together hold all its on-disk blocks."""

import sys
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
)

from stocktake.functions.measures import is_complete, zero_if_null
from stocktake.operators.enrich import with_node_kind
from stocktake.operators.holdings import current_replicas
from stocktake.schema import DISK
from stocktake.sinks.workspace import materialize, materialize_and_maybe_broadcast
from stocktake.sources.lookups import Lookups

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TASK_PLACEMENTS = 100_000

_PLACEMENTS_PER_SHARD = 2_000
_PICK_DDL = "dataset_name string, step int, node_name string, new_blocks bigint"


def compute_disk_set_cover(
    df: DataFrame, lookups: Lookups, max_task_placements: int = MAX_TASK_PLACEMENTS
) -> DataFrame:
    """Compute a greedy set cover over each dataset's complete disk replicas, with one row per selected node.

    Each step selects the node with the most uncovered blocks, breaking ties by ascending name.
    Blocks stored on the same set of nodes are interchangeable and are grouped into one *placement*.
    A dataset with at most ``max_task_placements`` placements is solved in a single task. Larger
    datasets run each step as a Spark aggregation until the remaining placements fit in one task.
    """
    replicas = current_replicas(
        df, ["dataset_name", "node_id", "block_files", "br_node_files"]
    )
    complete_disk_replicas = with_node_kind(replicas, lookups).filter(
        is_complete() & col("dataset_name").isNotNull() & (col("node_kind") == DISK)
    )
    placements = (
        complete_disk_replicas.groupBy("block_name", "dataset_name")
        .agg(sort_array(collect_list("node_name")).alias("nodes"))
        .groupBy("dataset_name", "nodes")
        .agg(F.count("*").alias("blocks"))
    )
    later_steps_window = (
        Window.partitionBy("dataset_name")
        .orderBy("step")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    selections = _pick_nodes(placements, max_task_placements)
    return selections.withColumn(
        "blocks_left", zero_if_null(F.sum("new_blocks").over(later_steps_window))
    )


def _pick_nodes(uncovered: DataFrame, max_task_placements: int) -> DataFrame:
    selections = []
    for step in count(1):
        uncovered = materialize(uncovered, "placements")
        placement_counts = uncovered.groupBy("dataset_name").count()
        large_datasets = materialize_and_maybe_broadcast(
            placement_counts.filter(col("count") > max_task_placements),
            "large-datasets",
        )
        num_shards = 1 + uncovered.count() // _PLACEMENTS_PER_SHARD
        shard_selections = _solve_cover_in_shards(
            uncovered.join(large_datasets, "dataset_name", "left_anti"), num_shards
        )
        selections.append(shard_selections.withColumn("step", col("step") + step))
        if large_datasets.isEmpty():
            return reduce(DataFrame.unionByName, selections)
        best_nodes = materialize_and_maybe_broadcast(
            _select_best_nodes(
                uncovered.join(large_datasets, "dataset_name", "left_semi")
            ),
            "best-nodes",
        )
        selections.append(best_nodes.withColumn("step", lit(step)))
        remaining = uncovered.join(best_nodes, "dataset_name").filter(
            "NOT array_contains(nodes, node_name)"
        )
        uncovered = remaining.select(*uncovered.columns)


def _select_best_nodes(placements: DataFrame) -> DataFrame:
    return (
        placements.withColumn("node_name", explode("nodes"))
        .groupBy("dataset_name", "node_name")
        .agg(F.sum("blocks").alias("blocks"))
        .groupBy("dataset_name")
        .agg(
            expr("min(struct(-blocks, node_name)).node_name AS node_name"),
            F.max("blocks").alias("new_blocks"),
        )
    )


def _solve_cover_in_shards(placements: DataFrame, num_shards: int) -> DataFrame:
    """Complete the set cover for datasets that fit in a single task, numbering steps from 0."""
    sharded = placements.withColumn(
        "shard", pmod(F.hash("dataset_name"), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(_solve_shard_cover, _PICK_DDL)


def _solve_shard_cover(placements: pa.Table) -> pa.Table:
    """Run greedy set cover, vectorizing each step across all datasets in the shard."""
    nodes = placements["nodes"].combine_chunks()
    placement_ids = nodes.value_parent_indices()
    candidates = placements.select(["dataset_name", "blocks"]).take(placement_ids)
    candidates = candidates.append_column("node_name", nodes.flatten()).append_column(
        "placement", placement_ids
    )
    key_cols = ["dataset_name", "node_name"]
    selections = []
    while candidates.num_rows:
        gains = candidates.group_by(key_cols, use_threads=False).aggregate(
            [("blocks", "sum")]
        )
        ranked = gains.sort_by(
            [("blocks_sum", "descending"), ("node_name", "ascending")]
        )
        best_nodes = ranked.take(
            pc.index_in(ranked["dataset_name"].unique(), ranked["dataset_name"])
        )
        selections.append(
            best_nodes.append_column(
                "step",
                pa.repeat(pa.scalar(len(selections), pa.int32()), best_nodes.num_rows),
            )
        )
        covered_ids = candidates.join(
            best_nodes, key_cols, join_type="left semi", use_threads=False
        )["placement"]
        candidates = candidates.filter(
            pc.invert(pc.is_in(candidates["placement"], covered_ids))
        )
    return pa.concat_tables(selections).rename_columns({"blocks_sum": "new_blocks"})
