"""Plan block moves that balance occupancy across disk nodes.

The unit of a move is a *chunk* (or parcel): all replicas of one dataset on one node. A chunk moves as a
whole to a node with no replicas of that dataset, which keeps datasets colocated and copies on separate nodes.
Only a holding larger than the target load per node is split into several chunks, which move independently.

Chunks larger than the tolerance need careful placement, but each node has only a few, so a single
task plans them. Smaller chunks cannot overshoot by more than the tolerance and are assigned using
cumulative sums, iterating until no overloaded node has a chunk that another node can accept. The plan is
deterministic and independent of how the input is partitioned.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stocktake.functions.measures import byte_total, gain, is_complete, is_custodial
from stocktake.operators.enrich import with_node_kind
from stocktake.operators.holdings import current_replicas
from stocktake.operators.ranking import with_exclusive_cumsum
from stocktake.schema import DISK
from stocktake.sinks.workspace import (
    materialize,
    materialize_and_maybe_broadcast,
    ship_package,
)
from stocktake.sources.lookups import Lookups

_CHUNK_KEY = ["dataset", "piece", "node_name"]
_MOVE_DDL = (
    "dataset string, piece bigint, node_name string, bytes double, to_node string"
)


def plan_moves(
    rows: DataFrame,
    lookups: Lookups,
    tolerance: float = 0.1,
    retired: DataFrame | None = None,
) -> DataFrame:
    """Return one row per block to move, with its ``from_node``, ``to_node`` and ``bytes``.

    The target load is the mean occupancy of the disk nodes, including empty nodes from the lookup table.
    Data moves only from nodes above the target to nodes below it, and neither overshoots by more than
    ``tolerance`` times the target. Chunks containing a custodial or incomplete replica are never moved.

    Args:
        retired: the ``node_id`` of nodes that must not receive data.
    """
    ship_package(rows.sparkSession)
    columns = [
        "dataset_name",
        "node_id",
        "block_files",
        "br_node_files",
        "br_node_bytes",
        "br_is_custodial",
    ]
    current = current_replicas(rows, columns)
    disk_nodes = materialize_and_maybe_broadcast(
        _get_disk_nodes(current, lookups, retired), "disk-nodes"
    )
    replicas = materialize(_filter_disk_replicas(current, disk_nodes), "disk-replicas")
    target_load = max(
        1.0, replicas.agg(byte_total("bytes")).first()[0] / max(1, disk_nodes.count())
    )
    nodes = _update_excess(disk_nodes.withColumn("excess", lit(-target_load)), replicas)
    nodes = materialize_and_maybe_broadcast(
        nodes.withColumns(
            {"gives": expr("excess > 0"), "takes": expr("takes AND excess < 0")}
        ),
        "loads",
    )

    replicas = _split_large_holdings(replicas, target_load)
    chunks = replicas.groupBy(*_CHUNK_KEY).agg(
        byte_total("bytes").alias("bytes"), bool_and("movable").alias("movable")
    )
    chunks = materialize(chunks, "parcels")
    candidates = chunks.filter("movable AND bytes > 0").join(
        nodes.filter("gives"), "node_name", "left_semi"
    )
    is_large = col("bytes") > tolerance * target_load
    large_moves = materialize(
        _plan_large_moves(
            candidates.filter(is_large), chunks, nodes, tolerance * target_load
        ),
        "large-moves",
    )

    moves = _add_small_moves(
        large_moves, candidates.filter(~is_large), chunks, nodes, target_load
    ).drop("bytes")
    return replicas.join(moves, _CHUNK_KEY).selectExpr(
        "block_name", "dataset_name", "node_name AS from_node", "to_node", "bytes"
    )


def _get_disk_nodes(
    replicas: DataFrame, lookups: Lookups, retired: DataFrame | None
) -> DataFrame:
    """Return the disk nodes that hold or can receive data. ``takes`` flags those that can receive it."""
    occupied_nodes = replicas.groupBy("node_name").agg(
        F.max("node_id").alias("node_id")
    )
    empty_nodes = (
        lookups.node_names()
        .join(occupied_nodes, "node_id", "left_anti")
        .join(occupied_nodes, "node_name", "left_anti")
    )
    nodes = with_node_kind(
        occupied_nodes.withColumn("holds", lit(True)).unionByName(empty_nodes, True),
        lookups,
    )
    retired_nodes = (
        occupied_nodes.limit(0) if retired is None else retired
    ).selectExpr("node_id", "true AS retired")
    disk_nodes = (
        nodes.filter(col("node_kind") == DISK)
        .join(retired_nodes, "node_id", "left")
        .filter("holds OR retired IS NULL")
    )
    return disk_nodes.selectExpr("node_name", "retired IS NULL AS takes").distinct()


def _filter_disk_replicas(replicas: DataFrame, disk_nodes: DataFrame) -> DataFrame:
    """Return the replicas on disk nodes, assigning the same ``dataset`` to all copies of a block."""
    dataset = coalesce(
        F.max("dataset_name").over(Window.partitionBy("block_name")), "block_name"
    )
    return replicas.join(disk_nodes, "node_name", "left_semi").select(
        "block_name",
        "node_name",
        "dataset_name",
        dataset.alias("dataset"),
        gain("br_node_bytes").alias("bytes"),
        (is_complete() & ~is_custodial() & expr("(br_node_bytes >= 0) IS TRUE")).alias(
            "movable"
        ),
    )


def _update_excess(nodes: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the ``bytes`` in ``deltas`` to each node's ``excess``."""
    node_deltas = deltas.groupBy("node_name").agg(byte_total("bytes").alias("added"))
    return (
        nodes.join(node_deltas, "node_name", "left")
        .withColumn("excess", expr("excess + nvl(added, 0)"))
        .drop("added")
    )


def _split_large_holdings(replicas: DataFrame, target_load: float) -> DataFrame:
    """Split each holding larger than the target load into hash buckets of about a third of that load."""
    holdings = replicas.groupBy("dataset", "node_name").agg(
        ceil(byte_total("bytes") * 3 / target_load).alias("pieces")
    )
    bucket = pmod(xxhash64("block_name"), coalesce("pieces", lit(1)))
    oversized = materialize_and_maybe_broadcast(
        holdings.filter("pieces > 3"), "cut-holdings"
    )
    return replicas.join(oversized, ["dataset", "node_name"], "left").withColumn(
        "piece", bucket
    )


def _plan_large_moves(
    large_chunks: DataFrame, parcels: DataFrame, nodes: DataFrame, slack: float
) -> DataFrame:
    affected = parcels.join(large_chunks, "dataset", "left_semi")
    holders = affected.groupBy("dataset").agg(collect_set("node_name").alias("holders"))
    grouped = (
        df.withColumn("plan", lit(0)).groupBy("plan")
        for df in (large_chunks.join(holders, "dataset"), nodes)
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(partial(_place_largest_first, slack), _MOVE_DDL)
    )


def _place_largest_first(slack: float, parcels: pa.Table, nodes: pa.Table) -> pa.Table:
    """Greedily assign each chunk, largest first, to the least loaded eligible node."""
    nodes = nodes.sort_by("node_name")
    parcels = parcels.sort_by(
        [("bytes", "descending"), *((name, "ascending") for name in _CHUNK_KEY)]
    )
    node_index = {
        name: index for index, name in enumerate(nodes["node_name"].to_pylist())
    }
    excess = nodes["excess"].to_numpy().copy()
    can_receive = nodes["takes"].to_numpy()

    origins_by_dataset: dict[str, dict[int, int]] = {}
    moved_indices, target_indices = [], []
    for index, chunk in enumerate(parcels.to_pylist()):
        source, size = node_index[chunk["node_name"]], chunk["bytes"]
        if excess[source] <= 0 or size > excess[source] + slack:
            continue
        # Track the source of each node's part of the dataset. Only chunks from the same source may share a node.
        origins = origins_by_dataset.setdefault(
            chunk["dataset"],
            {node_index[name]: node_index[name] for name in chunk["holders"]},
        )
        candidate_excess = np.where(can_receive, excess, np.inf)
        candidate_excess[
            [node for node, origin in origins.items() if origin != source]
        ] = np.inf
        target = candidate_excess.argmin()
        if candidate_excess[target] < 0 and candidate_excess[target] + size < min(
            slack, excess[source]
        ):
            excess[source] -= size
            excess[target] += size
            origins[target] = source
            moved_indices.append(index)
            target_indices.append(target)
    plan = parcels.select([*_CHUNK_KEY, "bytes"]).take(
        pa.array(moved_indices, pa.int64())
    )
    return plan.append_column(
        "to_node", nodes["node_name"].take(pa.array(target_indices, pa.int64()))
    )


def _add_small_moves(
    moves: DataFrame,
    small_chunks: DataFrame,
    parcels: DataFrame,
    nodes: DataFrame,
    target_load: float,
) -> DataFrame:
    """Extend ``moves`` until no small chunk can move. Each iteration after the first assigns at least one."""
    for iteration in count():
        deltas = moves.selectExpr(
            "stack(2, node_name, -bytes, to_node, bytes) AS (node_name, bytes)"
        )
        loads = materialize_and_maybe_broadcast(_update_excess(nodes, deltas), "loads")
        holders = parcels.selectExpr(
            "dataset AS held", "node_name AS holder", "node_name AS origin"
        )
        holders = holders.union(moves.select("dataset", "to_node", "node_name"))
        pending = small_chunks.join(
            loads.filter("excess > 0").select("node_name", "excess"), "node_name"
        )
        pending = pending.filter("bytes / 2 <= excess").join(
            moves, _CHUNK_KEY, "left_anti"
        )
        free_space = loads.filter("takes AND excess < 0").selectExpr(
            "node_name AS to_node", "-excess AS room"
        )
        if iteration == 0:
            assigned = _match_chunks_to_free_space(
                pending, free_space, holders, target_load
            )
        else:
            candidates = materialize(
                _with_candidate_target(pending, free_space, holders, iteration), "bids"
            )
            if candidates.isEmpty():
                return moves
            assigned = _take_chunks_up_to(
                "room",
                _keep_first_source(
                    _take_chunks_up_to("excess", candidates, "node_name")
                ),
                "to_node",
            )
        moves = materialize(moves.union(assigned.select(*moves.columns)), "moves")


def _take_chunks_up_to(limit_col: str, parcels: DataFrame, node_col: str) -> DataFrame:
    """Keep each node's largest chunks while they bring the running total closer to ``limit_col``."""
    size = col("bytes")
    cumulative = with_exclusive_cumsum(
        parcels, "earlier", size, [size.desc(), *_CHUNK_KEY], per=[node_col]
    )
    return cumulative.filter(col("earlier") + size / 2 <= col(limit_col)).drop(
        "earlier"
    )


def _filter_by_anti_affinity(holders: DataFrame, moves: DataFrame) -> DataFrame:
    """Drop moves whose target already holds part of the dataset, unless it came from the same source node."""
    return moves.join(
        holders,
        expr("dataset = held AND to_node = holder AND node_name != origin"),
        "left_anti",
    )


def _keep_first_source(moves: DataFrame) -> DataFrame:
    first_source = F.min("node_name").over(Window.partitionBy("dataset", "to_node"))
    return (
        moves.withColumn("first", first_source)
        .filter("node_name = first")
        .drop("first")
    )


def _with_candidate_target(
    pending: DataFrame, free_space: DataFrame, holders: DataFrame, iteration: int
) -> DataFrame:
    """Sample one eligible target node per chunk, weighted by free space. Chunks without one are dropped."""
    candidates = _filter_by_anti_affinity(
        holders, pending.join(free_space, col("bytes") <= col("room"))
    )
    uniform = (
        shiftrightunsigned(xxhash64(*_CHUNK_KEY, "to_node", lit(iteration)), 12) + 1
    ) / float(2**52)
    sampled_target = F.min(
        struct(-log(uniform) / col("room"), "to_node", "room")
    ).alias("drawn")
    chunk_cols = [*_CHUNK_KEY, "bytes", "excess"]
    return (
        candidates.groupBy(*chunk_cols)
        .agg(sampled_target)
        .select(*chunk_cols, "drawn.to_node", "drawn.room")
    )


def _match_chunks_to_free_space(
    pending: DataFrame, free_space: DataFrame, holders: DataFrame, target_load: float
) -> DataFrame:
    """Take chunks up to each node's excess, order them by hash and match their offsets to ranges of free space.

    This assigns most chunks without a cross join between chunks and nodes.
    """
    size = col("bytes")
    outgoing = with_exclusive_cumsum(
        _take_chunks_up_to("excess", pending, "node_name"),
        "at",
        size,
        [xxhash64(*_CHUNK_KEY), *_CHUNK_KEY],
    )
    free_space = with_exclusive_cumsum(free_space, "begins", col("room"), ["to_node"])
    outgoing_bytes = outgoing.agg(byte_total(size)).first()[0]
    free_bytes = free_space.agg(byte_total("room")).first()[0]

    # No free space range exceeds the target load, so bins of that width turn the range join into an equi-join.
    midpoint = (col("at") + size / 2) * max(1.0, free_bytes / max(1.0, outgoing_bytes))
    range_end = col("begins") + col("room")
    bins = free_space.withColumn(
        "cell",
        explode(
            sequence(floor(col("begins") / target_load), floor(range_end / target_load))
        ),
    )
    matched = outgoing.withColumn("cell", floor(midpoint / target_load)).join(
        materialize_and_maybe_broadcast(bins, "rooms"), "cell"
    )
    matched = matched.filter(
        (midpoint >= col("begins")) & (midpoint < range_end) & (size <= col("room"))
    )
    return _keep_first_source(_filter_by_anti_affinity(holders, matched))
