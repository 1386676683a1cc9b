"""Tests for the built-in reports, using small inputs and hand-calculated expected results."""

from datetime import date

import pytest

from stocktake import Intervals, Period
from stocktake.queries import (
    audits,
    changes,
    deltas,
    network,
    occupancy,
    redundancy,
    transfers,
)
from tests.builders import january, make_replica, write_tables
from tests.compare import assert_same_rows

RAW = "/Beam/Era1-v1/RAW"
# Days 1 to 3, 4 to 6, 7 to 9, and a partial interval for day 10.
THREE_DAY_INTERVALS = Intervals(Period(january(1), january(10)), 3)


@pytest.fixture
def data(spark, tmp_path):
    """Return a function that writes input tables and returns the session and data directory to pass to a report."""
    return lambda *rows, **tables: (spark, write_tables(tmp_path, rows, **tables))


def _get_snapshot_time(day, hour=3):
    return make_replica(day, hour=hour)["now_sec"]


def test_node_delta_defaults_to_full_history_date_range(data):
    report_df = deltas.node_delta_full_history(
        *data(make_replica(32), make_replica(33, size=60))
    )
    assert_same_rows(
        report_df, [("disk_a", "2025-02-01", 100, 0), ("disk_a", "2025-02-02", 0, -40)]
    )


def test_interval_calendar(data):
    rows = (
        make_replica(0),
        make_replica(1),
        make_replica(1),
        make_replica(1, hour=17),
        make_replica(3),
        make_replica(8),
        make_replica(10, now_sec=None),
    )
    expected = [
        (1, january(1), january(3), 2, 3, 4, True),
        (2, january(4), january(6), 0, 0, 0, False),
        (3, january(7), january(9), 1, 1, 1, False),
        (4, january(10), january(10), 0, 0, 0, False),
    ]
    assert_same_rows(
        deltas.interval_calendar(*data(*rows), THREE_DAY_INTERVALS), expected
    )


def test_interval_end_stock(data):
    tied_rows = [make_replica(3, size=size, hour=17) for size in (None, 20, 30)]
    rows = (
        make_replica(3, size=90),
        *tied_rows,
        make_replica(5, size=40),
        make_replica(10, None, None, None),
        make_replica(11),
    )
    expected = [
        ("b1", "disk_a", 1, january(3), 30, 30),
        ("b1", "disk_a", 2, january(5), 40, 0),
        (None, None, 4, january(10), None, None),
    ]
    assert_same_rows(
        deltas.interval_end_stock(*data(*rows), THREE_DAY_INTERVALS), expected
    )


REPLICA_CHURN_ROWS = [
    *(make_replica(day, "stays", size=None) for day in (1, 1, 6, 7, 10)),
    *(make_replica(day, "returns") for day in (1, 2, 8)),
    *(make_replica(day, None, None) for day in (3, 4)),
]


def test_surviving_replicas(data):
    expected = [
        ("disk_a", 1, 2, 1, 0.5),
        ("disk_a", 2, 1, 1, 1),
        ("disk_a", 3, 2, 1, 0.5),
    ]
    expected += [(None, 1, 1, 1, 1), (None, 2, 1, 0, 0)]
    assert_same_rows(
        deltas.surviving_replicas(*data(*REPLICA_CHURN_ROWS), THREE_DAY_INTERVALS),
        expected,
    )


def test_vanished_replicas(data):
    expected = [
        ("returns", "disk_a", 2, january(2)),
        ("returns", "disk_a", 4, january(8)),
        (None, None, 3, january(4)),
    ]
    assert_same_rows(
        deltas.vanished_replicas(*data(*REPLICA_CHURN_ROWS), THREE_DAY_INTERVALS),
        expected,
    )


def test_replica_survival_curve(data):
    days_by_block = {
        "old": (1, 2),
        "brief": (2,),
        "with a gap": (2, 5),
        "young": (5, 8),
        "lasting": (2, 3, 8),
    }
    rows = [
        make_replica(day, block)
        for block, days in days_by_block.items()
        for day in days
    ]
    rows += [make_replica(3, "relisted", node_id=None), make_replica(5, "relisted")]
    expected = [
        ("Disk", 0, 4, 1, 0.75),
        ("Disk", 3, 3, 1, 0.5),
        ("Disk", 6, 1, 0, 0.5),
        ("null", 2, 1, 1, 0.0),
    ]
    assert_same_rows(changes.replica_survival_curve(*data(*rows)), expected)


def test_node_growth_forecast(data):
    sizes_by_node = {
        "disk_a": {1: None, 2: 10, 5: 40},
        "disk_b": {1: 100, 2: 90},
        "tape": {5: 7},
    }
    rows = [
        make_replica(day, node=node, size=size)
        for node, sizes_by_day in sizes_by_node.items()
        for day, size in sizes_by_day.items()
    ]
    report_df = occupancy.node_growth_forecast(
        *data(*rows, make_replica(2, size=999, hour=1))
    )
    assert_same_rows(report_df, [("disk_a", 3, 40.0, 340.0), ("disk_b", 2, 60.0, 0.0)])


def test_node_capacity_outlook(data):
    rows = (
        make_replica(1, size=80),
        make_replica(3, node="renamed", node_id=1),
        make_replica(3),
        make_replica(3, node="disk_b", size=None),
    )
    rows += (
        make_replica(3, node="disk_c"),
        make_replica(3, node="disk_d"),
        make_replica(1, node="tape"),
    )
    pools = [
        (1, 200, 1, None),
        (1, 50, 13, None),
        (1, None, 1, None),
        (3, 400, 1, 5),
        (5, 9, 3, 3),
        (6, 9, 4, None),
    ]
    pools = [
        (pool_id, *pool, january(start_day), end_day and january(end_day))
        for pool_id, (*pool, start_day, end_day) in enumerate(pools)
    ]
    expected = [
        (1, 100, 200, 0.5, january(19)),
        (2, 0, 0, None, None),
        (3, 100, 400, 0.25, january(6)),
        (4, 100, 0, None, january(3)),
        (5, 0, 9, 0, None),
    ]
    assert_same_rows(
        occupancy.node_capacity_outlook(*data(*rows, pools=pools)), expected
    )


def test_node_change_outliers(data):
    days = (1, 2, 3, 4, 5, 6, 9)
    # Five changes of +10 and one of -50: the median is 10, and the mean absolute deviation from it is 60 / 6.
    drained_node_rows = [
        make_replica(day, size=10 * (day - 1) or None) for day in days[:-1]
    ]
    report_df = occupancy.node_change_outliers(
        *data(*drained_node_rows, *(make_replica(day, node="tape") for day in days))
    )
    assert_same_rows(report_df, [("disk_a", january(9), -50, -6)])


def test_group_monthly_usage(data):
    rows = make_replica(29, size=30), make_replica(29, size=999, hour=1)
    rows += make_replica(30, size=40), make_replica(30, "b2", br_user_group_id=3)
    rows += make_replica(
        31, size=None, br_user_group_id=None, node_id=99
    ), make_replica(33, size=5)
    expected = [
        ("2025-01", "optics", "Disk", 3, 170 / 3, 140, 0),
        ("2025-01", "null", "unknown", 3, 0, 0, 0),
        ("2025-02", "optics", "Disk", 1, 5, 5, 5),
    ]
    assert_same_rows(occupancy.group_monthly_usage(*data(*rows)), expected)


def test_replica_age_profile(data):
    created_at_by_size = {
        1: _get_snapshot_time(100),
        2: _get_snapshot_time(70) + 1,
        4: _get_snapshot_time(70),
        8: _get_snapshot_time(5),
        16: _get_snapshot_time(100) + 1,
        32: None,
    }
    rows = [
        make_replica(100, f"b{size}", size=size, replica_time_create=created_at)
        for size, created_at in created_at_by_size.items()
    ]
    expected = [
        ("Disk", 0, 2, 3, 15),
        ("Disk", 1, 1, 4, 12),
        ("Disk", 3, 1, 8, 8),
        ("Disk", None, 2, 48, None),
    ]
    assert_same_rows(
        occupancy.replica_age_profile(*data(*rows, make_replica(99))), expected
    )


def test_node_tier_occupancy(data):
    rows = (
        make_replica(1),
        make_replica(2, size=20),
        make_replica(2, size=30),
        make_replica(2, "b2", size=10, dataset_name="odd"),
    )
    rows += make_replica(2, "b3", size=10, dataset_name=None), make_replica(
        2, node="tape", size=None
    )
    expected = [
        ("disk_a", "Disk", "pool", "RAW", 1, 30, 0.6),
        ("disk_a", "Disk", "pool", "null", 1, 10, 0.2),
        ("disk_a", "Disk", "pool", None, 0, 10, 0.2),
        ("tape", "MSS", None, "RAW", 1, 0, None),
    ]
    assert_same_rows(occupancy.node_tier_occupancy(*data(*rows)), expected)


def test_top_datasets_per_node(data):
    rows = [make_replica(1, name, size=5, dataset_name=name) for name in "éabcdefghZ"]
    rows += [
        make_replica(size=50),
        make_replica(block="b2", size=None),
        make_replica(block="b3", dataset_name=None),
    ]
    expected = [("disk_a", 1, RAW, 2, 50, 0.5), ("tape", 1, RAW, 1, 0, None)]
    expected += [
        ("disk_a", rank, name, 1, 5, 0.05)
        for rank, name in enumerate("Zabcdefgh", start=2)
    ]
    assert_same_rows(
        occupancy.top_datasets_per_node(
            *data(*rows, make_replica(node="tape", size=0))
        ),
        expected,
    )


def test_top_dataset_movers(data):
    rows = [
        make_replica(1),
        make_replica(4, node="tape", size=60),
        *(make_replica(day, "b2", dataset_name="still") for day in (1, 4)),
    ]
    rows += [make_replica(4, name, size=5, dataset_name=name) for name in "abcdefghij"]
    rows += [make_replica(4, "b3", dataset_name=None)]
    expected = [
        (january(4), 1, RAW, 60, -100),
        *(
            (january(4), *ranked_dataset, 5, 0)
            for ranked_dataset in enumerate("abcdefghi", 2)
        ),
    ]
    assert_same_rows(changes.top_dataset_movers(*data(*rows)), expected)


def test_snapshot_diff(data):
    rows = [make_replica(day, "same", size=None) for day in (1, 3)]
    rows += [
        make_replica(1, "gone"),
        make_replica(2, "between"),
        make_replica(3, "new"),
    ]
    rows += [make_replica(1), make_replica(3, br_user_group_id=None)]
    expected = [
        ("gone", "disk_a", "removed", 100, None, 1, None),
        ("new", "disk_a", "added", None, 100, None, 1),
        ("b1", "disk_a", "changed", 100, 100, 1, None),
    ]
    assert_same_rows(
        changes.snapshot_diff(*data(*rows), january(1), january(3)), expected
    )


def test_replication_factor(data):
    rows = (
        make_replica(),
        make_replica(),
        make_replica(node="tape", size=None, block_bytes=120.0),
        make_replica(node="disk_b", size=80),
    )
    report_df = redundancy.replication_factor(
        *data(*rows, make_replica(2, size=None, dataset_name=None))
    )
    assert_same_rows(
        report_df,
        [
            (january(1), "RAW", 3, 1, 180, 120, 1.5),
            (january(2), None, 1, 1, 0, 0, None),
        ],
    )


def test_dataset_completeness(data):
    rows = make_replica(), make_replica(block="b2", size=None)
    rows += make_replica(node="tape", size=130), make_replica(
        block="b3", dataset_name=None
    )
    report_df = redundancy.dataset_completeness(
        *data(*rows, make_replica(1, "b2", "tape", 5, br_node_files=None))
    )
    assert_same_rows(
        report_df,
        [
            (RAW, "disk_a", 2, 135, 2, 2, 100, True),
            (RAW, "tape", 2, 135, 2, 1, 135, False),
        ],
    )


def test_node_sole_copies(data):
    rows = (
        make_replica(),
        make_replica(),
        make_replica(node="tape", size=40, br_node_files=4),
    )
    rows += (
        make_replica(block="b2", size=None),
        make_replica(1, "b2", "tape", 7),
        make_replica(1, "b3", "buffer", block_files=None),
    )
    expected = [
        ("disk_a", 2, 1, 100, 1, 0),
        ("tape", 2, 0, 0, 2, 47),
        ("buffer", 1, 0, 0, 0, 0),
    ]
    assert_same_rows(redundancy.node_sole_copies(*data(*rows)), expected)


def test_blocks_without_custody(data):
    rows = (
        make_replica(1, "safe", br_is_custodial="y"),
        make_replica(1, "capital", size=None, br_is_custodial="Y", dataset_name=None),
        make_replica(1, "pending"),
        make_replica(
            1,
            "pending",
            "tape",
            120,
            br_is_custodial="y",
            br_node_files=9,
            dataset_name="z",
        ),
    )
    expected = [("capital", None, None, 1, 1, False), ("pending", "z", 120, 2, 1, True)]
    assert_same_rows(redundancy.blocks_without_custody(*data(*rows)), expected)


def test_lost_blocks(data):
    rows = (
        make_replica(1, br_is_custodial="y", size=500),
        make_replica(2),
        make_replica(2),
        make_replica(2, node=None, size=120),
    )
    rows += (
        make_replica(1, "b2", size=None, br_is_custodial="y"),
        make_replica(3, "kept", None),
        make_replica(4, None),
    )
    expected = [
        ("b1", _get_snapshot_time(2), RAW, 120, 1, False),
        ("b2", _get_snapshot_time(1), RAW, None, 1, True),
    ]
    assert_same_rows(redundancy.lost_blocks(*data(*rows)), expected)


def test_transfer_backlog(data):
    rows = (
        make_replica(br_node_bytes=10.0),
        make_replica(br_node_bytes=30.0, br_xfer_bytes=5.0),
        make_replica(2, size=None),
    )
    rows += make_replica(1, "surplus", br_node_bytes=500.0), make_replica(
        1, "unmeasured", br_node_bytes=None
    )
    expected = [
        (january(1), "disk_a", 300, 5, 1, 70),
        (january(2), "disk_a", 0, 0, 0, 0),
    ]
    assert_same_rows(transfers.transfer_backlog(*data(*rows)), expected)


def test_transfer_completion_times(data):
    overrides = {"replica_time_create": _get_snapshot_time(1)}
    rows = [
        make_replica(day, f"b{completion_day}", **overrides)
        for completion_day in (2, 3, 4, 5)
        for day in (completion_day, 6)
    ]
    rows += [
        make_replica(1, "older", replica_time_create=_get_snapshot_time(1) - 1),
        make_replica(1, "undated"),
    ]
    rows += [
        make_replica(1, "open", node, br_node_files=9, **overrides)
        for node in ("disk_a", "tape")
    ]
    expected = [("disk_a", 5, 4, 48, 96, 96), ("tape", 1, 0, None, None, None)]
    assert_same_rows(transfers.transfer_completion_times(*data(*rows)), expected)


def test_node_sharing_groups(data):
    # Sharing 1 of 10 blocks exactly meets the threshold for an edge between nodes; 1 of 11 does not.
    block_ids_by_node = {
        "a": range(1),
        "b": range(10),
        "Z": range(9, 10),
        "c": range(20, 31),
        "d": range(30, 31),
    }
    rows = [
        make_replica(1, f"b{block_id}", node)
        for node, block_ids in block_ids_by_node.items()
        for block_id in block_ids
    ]
    expected = [
        ("a", "Z", 3, 10),
        ("b", "Z", 3, 10),
        ("Z", "Z", 3, 10),
        ("c", "c", 1, 11),
        ("d", "d", 1, 1),
    ]
    assert_same_rows(network.node_sharing_groups(*data(*rows)), expected)


def test_snapshot_catalog(data):
    rows = [
        make_replica(snapshot_dir="z_2025-01-01", node=node)
        for node in ("disk_a", "disk_a", "tape", None)
    ]
    rows += [
        make_replica(1, snapshot_dir="a_2025-01-02"),
        make_replica(snapshot_dir="2025-02-30", now_sec=None),
    ]
    expected = [
        ("z_2025-01-01", january(1), 4, 2, 2, _get_snapshot_time(1), 0, None),
        ("a_2025-01-02", january(2), 1, 1, 1, _get_snapshot_time(1), 1, 0.25),
        ("2025-02-30", None, 1, 1, 1, None, 0, None),
    ]
    assert_same_rows(audits.snapshot_catalog(*data(*rows)), expected)


def test_replica_consistency_audit(data):
    rows = (
        make_replica(),
        make_replica(br_src_files=-1, br_xfer_bytes=-1.0),
        *[make_replica(br_node_files=11, br_is_active="Y")] * 2,
    )
    rows += make_replica(
        replica_time_create=2.0, replica_time_update=1.0
    ), make_replica(node=None, size=None, block_is_open=None)
    expected = [("disk_a", 5, 0, 0, 1, 2, 2, 1), (None, 1, 1, 1, 0, 0, 1, 0)]
    assert_same_rows(audits.replica_consistency_audit(*data(*rows)), expected)


def test_lookup_audit(data):
    groups = [(2, 1, "new"), (1, 1, "old"), (3, 2, "idle"), (4, 2, "idle")]
    nodes = [(1, 1, "disk_a", "Disk", None)]
    rows = (
        make_replica(),
        make_replica(),
        make_replica(node="tape", br_user_group_id=None),
    )
    expected = [
        ("group", 1, 2, 2, "new", "relisted"),
        ("group", 2, 2, 0, "idle", "unused"),
        ("node", 1, 1, 2, "Disk", "ok"),
        ("node", 7, 0, 1, None, "unlisted"),
    ]
    assert_same_rows(
        audits.lookup_audit(*data(*rows, groups=groups, nodes=nodes)), expected
    )


def test_dataset_name_parts(data):
    rows = [
        make_replica(day, block, dataset_name="/A/B-C-D/E")
        for day, block in ((1, "b1"), (2, "b1"), (2, "b2"))
    ]
    rows += [
        make_replica(block=None, dataset_name=name)
        for name in ("/A/-C/e ", "/A/B^x-C/E", None)
    ]
    expected = [
        ("/A/B-C-D/E", "A", "B", "C-D", "E", True, 2),
        ("/A/-C/e ", "A", "null", "C", "e ", False, 0),
        ("/A/B^x-C/E", "null", "null", "null", "null", False, 0),
    ]
    assert_same_rows(audits.dataset_name_parts(*data(*rows)), expected)


def test_node_renames(data):
    rows = make_replica(1), make_replica(2), make_replica(3, node="DISK_A", node_id=1)
    rows += make_replica(node="tape"), make_replica(node=None, node_id=7)
    expected = [
        (1, "disk_a", _get_snapshot_time(1), _get_snapshot_time(2), 2),
        (1, "DISK_A", _get_snapshot_time(3), _get_snapshot_time(3), 1),
    ]
    assert_same_rows(audits.node_renames(*data(*rows)), expected)


def test_occupancy_chart_series(data):
    rows = [
        make_replica(1, size=10, dataset_name=f"/A/B-C/{tier}") for tier in "abcdefghi"
    ]
    rows += [
        make_replica(1, size=10, dataset_name=None),
        make_replica(2, hour=1),
        make_replica(2, size=1, dataset_name="/A/B-C/i"),
    ]
    expected = [
        (date(2025, 1, 1), band, tier, 10, 0.1)
        for band, tier in enumerate("iabcdefg", start=1)
    ]
    expected += [(date(2025, 1, 1), 9, None, 20, 0.2), (date(2025, 1, 2), 1, "i", 1, 1)]
    assert_same_rows(occupancy.occupancy_chart_series(*data(*rows)), expected)
