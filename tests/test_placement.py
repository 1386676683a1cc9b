"""Tests for disk set cover and rebalancing, validated against the current replicas in plain Python."""

from collections import Counter, defaultdict
from itertools import count
from statistics import mean, pstdev

import pytest

from stocktake import Tables
from stocktake.analyses.cover import MAX_TASK_PLACEMENTS, compute_disk_set_cover
from stocktake.analyses.rebalance import plan_moves
from stocktake.queries.shared_sql import IS_COMPLETE, WITH_HOLDINGS
from stocktake.sources.small import create_local_df
from tests.builders import NODE_IDS, make_history_df, make_lookups, make_replica
from tests.compare import assert_same_rows, sql_rows, values


def _compute_greedy_set_cover(replicas):
    placements = defaultdict(lambda: defaultdict(set))
    for dataset, node, block in replicas:
        placements[dataset][node].add(block)
    for dataset, blocks_by_node in placements.items():
        uncovered, step_counter = set().union(*blocks_by_node.values()), count(1)
        while uncovered:
            _, node = min(
                (-len(blocks & uncovered), node)
                for node, blocks in blocks_by_node.items()
            )
            yield dataset, next(step_counter), node, len(
                blocks_by_node[node] & uncovered
            ), len(uncovered - blocks_by_node[node])
            uncovered -= blocks_by_node[node]


@pytest.mark.parametrize("max_task_placements", [MAX_TASK_PLACEMENTS, 1])
def test_single_task_and_distributed_set_cover_match_greedy_reference(
    spark, any_data, max_task_placements
):
    sql = f"""{WITH_HOLDINGS} SELECT dataset_name, node_name, block_name FROM latest
              WHERE node_kind = 'Disk' AND dataset_name IS NOT NULL AND {IS_COMPLETE}"""
    tables = Tables(spark, any_data)
    cover_df = compute_disk_set_cover(
        tables.history, tables.lookups, max_task_placements
    )
    assert_same_rows(cover_df, list(_compute_greedy_set_cover(sql_rows(sql, any_data))))


def _simulate_rebalance_plan(spark, data_dir):
    """Validate each planned move and return the disk node loads before and after rebalancing."""
    replicas_sql = f"""{WITH_HOLDINGS}
        SELECT block_name, node_name, greatest(br_node_bytes, 0), {IS_COMPLETE} AND br_is_custodial IS DISTINCT FROM 'y'
        FROM latest QUALIFY arg_max(node_kind, node_id) OVER (PARTITION BY node_name) = 'Disk'"""
    empty_nodes_sql = f"""{WITH_HOLDINGS}, holding AS (SELECT node_name, max(node_id) AS node_id FROM latest GROUP BY ALL)
        SELECT node_name, 0 FROM (FROM storage_nodes QUALIFY line_no = max(line_no) OVER (PARTITION BY node_id))
        ANTI JOIN holding a USING (node_id) ANTI JOIN holding b USING (node_name) WHERE node_kind = 'Disk'"""
    replicas = {
        (block, node): (size, movable)
        for block, node, size, movable in sql_rows(replicas_sql, data_dir)
    }
    loads_before = Counter(dict(sql_rows(empty_nodes_sql, data_dir)))
    for (_, node), (size, _) in replicas.items():
        loads_before[node] += size

    tables = Tables(spark, data_dir)
    loads_after = loads_before.copy()
    used_placements = set(replicas)
    mean_load = mean(loads_before.values() or [0])
    for move in plan_moves(tables.history, tables.lookups).collect():
        assert replicas.pop((move.block_name, move.from_node)) == (move.bytes, True)
        assert (move.block_name, move.to_node) not in used_placements
        assert (
            move.to_node in loads_before
            and loads_before[move.to_node] < mean_load < loads_before[move.from_node]
        )
        used_placements.add((move.block_name, move.to_node))
        loads_after.update({move.from_node: -move.bytes, move.to_node: move.bytes})
    assert all(
        min(load, 0.9 * mean_load) <= loads_after[node] <= max(load, 1.1 * mean_load)
        for node, load in loads_before.items()
    )
    return list(loads_before.values()), list(loads_after.values())


def _create_retired_nodes_df(spark, *names):
    return create_local_df(
        spark, [(NODE_IDS[name],) for name in names], "node_id bigint"
    )


def test_rebalance_plan_is_valid_and_does_not_increase_imbalance(spark, any_data):
    loads_before, loads_after = _simulate_rebalance_plan(spark, any_data)
    assert sum(load**2 for load in loads_after) <= sum(load**2 for load in loads_before)


def test_rebalance_plan_at_least_halves_disk_occupancy_stddev(spark, large_data):
    loads_before, loads_after = _simulate_rebalance_plan(spark, large_data)
    assert pstdev(loads_after) <= pstdev(loads_before) / 2


def test_splits_only_dataset_replicas_above_mean_load_regardless_of_partition_count(
    spark,
):
    # With 6000 bytes on six disks the mean load is 1000, which only the hot dataset on disk_a exceeds.
    dataset_replicas = [
        ("hot", "disk_a", 2400),
        ("hot", "disk_b", 600),
        ("large", "disk_b", 900),
    ]
    dataset_replicas += [(f"small{i}", "disk_b", 30) for i in range(70)]
    blocks = [
        (name, f"{name}#{i}", node)
        for name, node, size in dataset_replicas
        for i in range(size // 10)
    ]
    rows = [
        make_replica(1, block, node, 10, dataset_name=name)
        for name, block, node in blocks
    ]
    plans = []
    for num_partitions in (1, 10, 100):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        plans.append(
            sorted(
                plan_moves(
                    make_history_df(session, *rows), make_lookups(session)
                ).collect()
            )
        )
    assert plans[0] == plans[1] == plans[2]

    loads = Counter({"disk_a": 2400, "disk_b": 3600})
    moved_bytes = defaultdict(Counter)
    for move in plans[0]:
        loads.update({move.from_node: -move.bytes, move.to_node: move.bytes})
        moved_bytes[move.dataset_name, move.from_node][move.to_node] += move.bytes
    assert all(
        list(moved_bytes[name, node].values()) in ([], [size])
        for name, node, size in dataset_replicas[1:]
    )
    assert len(loads) == 6 and pstdev(loads.values()) < 200


def test_empty_disk_receives_data_unless_retired(spark, lookups):
    history_df = make_history_df(
        spark, *(make_replica(1, f"b{i}", dataset_name=f"d{i}") for i in range(30))
    )
    moves_df = plan_moves(
        history_df,
        lookups,
        retired=_create_retired_nodes_df(spark, "disk_d", "disk_e", "disk_f"),
    )
    assert Counter(values(moves_df, "to_node")) == {"disk_b": 10, "disk_c": 10}


def test_entire_dataset_moves_to_node_without_any_of_its_blocks(spark, lookups):
    history_df = make_history_df(
        spark,
        make_replica(
            1, "kept", "disk_a", 100, dataset_name="archive", br_is_custodial="y"
        ),
        *(make_replica(1, f"b{i}", "disk_a", 30) for i in range(3)),
        make_replica(1, "b0", "disk_b", 30),
        make_replica(1, "small", "disk_c", 1, dataset_name="other"),
        make_replica(
            1, "large", "disk_d", 179, dataset_name="filling", br_node_files=9
        ),
    )
    moves_df = plan_moves(
        history_df, lookups, retired=_create_retired_nodes_df(spark, "disk_e", "disk_f")
    )
    assert (values(moves_df, "block_name"), values(moves_df, "to_node")) == (
        ["b0", "b1", "b2"],
        ["disk_c"] * 3,
    )


def test_rejected_moves_fall_back_to_other_nodes_or_candidates(spark, lookups):
    # The mean load is 200. The largest move candidates on disk_a have no valid target; the others have one each.
    blocks_by_node = {
        "disk_b": ["all0", "all1", "all2", "b0", "b1", "b2"],
        "disk_c": ["all0", "all1", "all2", "c0", "c1", "c2"],
    }
    sizes = {
        name: 20 if name.startswith("all") else 10
        for names in blocks_by_node.values()
        for name in names
    }
    custodial_replicas = [
        ("archive", "disk_a", 140),
        ("archive", "disk_b", 110),
        ("archive", "disk_c", 110),
    ]
    custodial_replicas += [
        (name, node, 10) for node, names in blocks_by_node.items() for name in names
    ]
    history_df = make_history_df(
        spark,
        *(
            make_replica(1, name, "disk_a", size, dataset_name=name)
            for name, size in sizes.items()
        ),
        *(
            make_replica(1, name, node, size, dataset_name=name, br_is_custodial="y")
            for name, node, size in custodial_replicas
        ),
    )
    moves_df = plan_moves(
        history_df,
        lookups,
        retired=_create_retired_nodes_df(spark, "disk_d", "disk_e", "disk_f"),
    )
    expected = [
        (f"{prefix}{i}", node)
        for prefix, node in (("b", "disk_c"), ("c", "disk_b"))
        for i in range(3)
    ]
    assert_same_rows(moves_df.select("block_name", "to_node"), expected)
