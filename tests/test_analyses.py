"""Tests for the analyses, using small hand-checkable scenarios and result invariants."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stocktake import Period, Tables
from stocktake.analyses import (
    audits,
    changes,
    lifecycle,
    network,
    occupancy,
    redundancy,
    transfers,
    trends,
)
from stocktake.operators.holdings import DailyHoldings, current_replicas
from tests.builders import make_history_df, january, make_replica
from tests.compare import assert_same_rows, values


def test_daily_holdings_use_latest_snapshot_and_merge_duplicates_per_column(spark):
    history_df = make_history_df(
        spark,
        make_replica(block="only earlier"),
        make_replica(hour=20, size=5, br_node_files=None),
        make_replica(hour=20, size=None, br_node_files=3),
        make_replica(hour=20, node=None),
    )
    replicas_df = DailyHoldings(history_df).replicas(["br_node_bytes", "br_node_files"])
    assert_same_rows(replicas_df, [("b1", "disk_a", 1, 5, 3, january(1))])


def test_current_replicas_is_empty_when_latest_snapshot_has_only_null_keys(spark):
    assert current_replicas(
        make_history_df(spark, make_replica(1), make_replica(2, block=None))
    ).isEmpty()


def test_ledger_reconciles_and_opening_balance_matches_previous_close(spark, odd_data):
    ledger_df = changes.compute_node_ledger(Tables(spark, odd_data).history)
    closing_expr = (
        "opening_bytes + arrived_bytes + grown_bytes - shrunk_bytes - removed_bytes"
    )
    assert ledger_df.filter(f"closing_bytes != {closing_expr}").isEmpty()
    _, opening, closing = zip(
        *sorted(
            ledger_df.groupBy("day").sum("opening_bytes", "closing_bytes").collect()
        )
    )
    assert opening == (0, *closing[:-1])


def test_cube_subtotals_sum_to_daily_total_at_every_level(spark, odd_data):
    tables = Tables(spark, odd_data)
    level_totals_df = (
        occupancy.compute_occupancy_cube(tables.history, tables.lookups)
        .groupBy("day", "level")
        .sum("replicas", "bytes")
    )
    assert set(
        values(
            level_totals_df.groupBy("day", "sum(replicas)", "sum(bytes)").count(),
            "count",
        )
    ) == {16}


def test_ownership_changes_compare_group_names_not_ids(spark, lookups):
    history_df = make_history_df(
        spark,
        make_replica(1),
        make_replica(2, br_user_group_id=3),
        make_replica(4, size=120, br_user_group_id=2),
    )
    assert_same_rows(
        changes.summarize_ownership_changes(history_df, lookups),
        [(january(4), "optics", "fields", 1, 120)],
    )
    expected_flows = [
        (january(2), "optics", 0, 0),
        (january(4), "optics", 0, -100),
        (january(4), "fields", 120, 0),
    ]
    assert_same_rows(changes.compute_group_flows(history_df, lookups), expected_flows)


def test_file_loss_excludes_reduced_subscriptions(spark):
    history_df = make_history_df(
        spark,
        *(make_replica(1, block) for block in ("damaged", "trimmed", "deleted")),
        make_replica(2, "damaged", size=70, br_node_files=7),
        make_replica(2, "trimmed", size=70, br_node_files=7, br_dest_files=7),
    )
    assert_same_rows(
        changes.summarize_file_loss(history_df), [(january(2), "disk_a", 1, 3, 30)]
    )


def test_presence_intervals_split_on_absence_but_not_on_missing_snapshot(spark):
    history_df = make_history_df(
        spark,
        make_replica(1),
        make_replica(3),
        make_replica(4, block=None),
        make_replica(7),
    )
    expected = [
        (1, january(1), january(3), 2, None, False),
        (2, january(7), january(7), 1, 4, True),
    ]
    assert_same_rows(
        lifecycle.compute_presence_intervals(history_df).drop(
            "block_name", "node_name"
        ),
        expected,
    )


def test_time_series_forward_fills_missing_snapshots_and_zero_fills_absent_nodes(spark):
    history_df = make_history_df(spark, make_replica(2), make_replica(4, block=None))
    series = (
        trends.build_node_time_series(history_df, Period(january(1), january(5)))
        .orderBy("day")
        .collect()
    )
    assert [row.bytes for row in series] == [0, 100, 100, 0, 0]
    assert [row.carried for row in series] == [True, False, True, False, True]


def test_data_move_splits_bytes_across_destination_nodes(spark):
    history_df = make_history_df(
        spark,
        *(make_replica(1, node=node) for node in ("disk_a", "tape")),
        *(make_replica(2, node=node, size=1) for node in ("disk_b", "disk_c", "tape")),
        make_replica(1, "deleted"),
    )
    assert_same_rows(
        network.infer_data_moves(history_df),
        [("disk_a", "disk_b", 1, 50), ("disk_a", "disk_c", 1, 50)],
    )


def test_node_overlap_includes_all_pairs_for_block_on_every_node(spark):
    history_df = make_history_df(
        spark, *(make_replica(node=f"node {i:03d}", size=i) for i in range(200))
    )
    overlap_stats_df = network.compute_node_overlap(history_df).agg(
        count("*"), F.sum("shared_bytes"), F.min("jaccard")
    )
    assert_same_rows(
        overlap_stats_df, [(200 * 199 // 2, sum(i * (199 - i) for i in range(200)), 1)]
    )


def test_surplus_replicas_require_complete_tape_copy_and_exclude_top_ranked_disk_copies(
    spark, lookups
):
    overrides_by_node = {
        "disk_a": {"br_user_group_id": None, "replica_time_create": 9.0},
        "disk_b": {"replica_time_create": 2.0},
        "disk_c": {"replica_time_create": 3.0},
        "disk_d": {"br_is_custodial": "y"},
        "disk_e": {"br_node_files": 9},
    }
    history_df = make_history_df(
        spark,
        *(
            make_replica(1, block, node, **overrides)
            for block in ("safe", "unsafe")
            for node, overrides in overrides_by_node.items()
        ),
        make_replica(1, "safe", "tape", br_is_custodial="y"),
        make_replica(1, "unsafe", "tape", br_is_custodial="y", br_node_files=9),
    )
    surplus_df = redundancy.find_surplus_disk_replicas(history_df, lookups).select(
        "block_name", "node_name"
    )
    assert_same_rows(surplus_df, [("safe", "disk_a"), ("safe", "disk_b")])


def test_stall_duration_starts_at_last_change_and_ignores_null_file_counts(spark):
    files_by_day = {1: 4, 2: 5, 3: 4, 5: None, 10: 4}
    history_df = make_history_df(
        spark,
        *(
            make_replica(day, br_node_files=file_count)
            for day, file_count in files_by_day.items()
        ),
    )
    assert_same_rows(
        transfers.find_stalled_replicas(history_df),
        [("b1", "disk_a", january(3), 7, 6)],
    )
    assert transfers.find_stalled_replicas(history_df, min_days=8).isEmpty()


def test_backlog_forecast_uses_trailing_week_transfer_rate(spark):
    bytes_by_day = {1: 0.0, 5: 20.0, 9: 60.0}
    history_df = make_history_df(
        spark,
        *(make_replica(day, br_node_bytes=size) for day, size in bytes_by_day.items()),
        *(make_replica(day, node="tape", br_node_bytes=1.0) for day in bytes_by_day),
    )
    assert_same_rows(
        transfers.forecast_backlog(history_df),
        [("disk_a", 40, 10, 4), ("tape", 99, 0, None)],
    )


def test_transfer_rate_includes_transient_replicas_but_not_gaps_or_local_production(
    spark,
):
    pending_rows = [
        make_replica(day, "waiting", node, br_node_bytes=0.0)
        for day in range(1, 9)
        for node in ("buffer", "disk_b")
    ]
    history_df = make_history_df(
        spark,
        *pending_rows,
        *(make_replica(day, f"passing{day}", "buffer", 70) for day in (3, 5)),
        make_replica(8, "made here", "disk_b", 700, br_src_bytes=700.0),
        *(
            make_replica(day, "old", "disk_c", 7100, br_node_bytes=7000.0)
            for day in (2, 3, 7, 8)
        ),
    )
    expected = [
        ("buffer", 100, 20, 5),
        ("disk_b", 100, 0, None),
        ("disk_c", 100, 0, None),
    ]
    assert_same_rows(transfers.forecast_backlog(history_df), expected)


def test_duplicate_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicate_rows = [
        make_replica(),
        make_replica(snapshot_dir="retry"),
        make_replica(block="b2"),
        make_replica(block="b2", size=None),
    ]
    duplicates_df = audits.find_duplicate_rows(
        make_history_df(
            spark, *duplicate_rows, make_replica(2), *[make_replica(node=None)] * 2
        )
    )
    assert_same_rows(
        duplicates_df.select("block_name", "copies", "versions"),
        [("b1", 2, 1), ("b2", 2, 2)],
    )
