"""Tests for node deltas (gains and losses), using hand-built cases and a day-by-day reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from stocktake import DeltaRequest, Intervals, Period, answer
from stocktake.functions.days import SECONDS_PER_DAY, day_start
from stocktake.operators.delta import node_delta
from stocktake.operators.transitions import STEPS_PER_SPAN, transitions
from stocktake.plans.period import MAX_SCAN_RANGES
from tests.builders import make_history_df, january, make_replica
from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_history

# Each case is (input rows, last day, interval length in days, expected (day, gain, loss) tuples).
DELTA_CASES = {
    "the first interval gains its whole stock": (
        [make_replica(1)],
        1,
        1,
        [(1, 100, 0)],
    ),
    "an unchanged node shows zeros": (
        [make_replica(1), make_replica(2)],
        2,
        1,
        [(1, 100, 0), (2, 0, 0)],
    ),
    "gains and losses do not cancel": (
        [make_replica(1), make_replica(2, size=70), make_replica(2, "b2", size=5)],
        2,
        1,
        [(1, 100, 0), (2, 5, -30)],
    ),
    "a gap loses all and regains all": (
        [make_replica(1), make_replica(4)],
        4,
        1,
        [(1, 100, 0), (2, 0, -100), (4, 100, 0)],
    ),
    "a row before the last day has no stock": (
        [make_replica(3), make_replica(5)],
        6,
        3,
        [(3, 100, 0), (6, 0, -100)],
    ),
    "a passing visit shows zeros twice": (
        [make_replica(2)],
        9,
        3,
        [(3, 0, 0), (6, 0, 0)],
    ),
    "the last interval is shorter": (
        [make_replica(3), make_replica(4, size=130)],
        4,
        3,
        [(3, 100, 0), (4, 30, 0)],
    ),
    "one interval can outlast the period": (
        [make_replica(2)],
        2,
        10**12,
        [(2, 100, 0)],
    ),
    "changes to and from null are not counted": (
        [make_replica(1), make_replica(2, size=None), make_replica(3, size=7)],
        3,
        1,
        [(1, 100, 0), (2, 0, 0), (3, 0, 0)],
    ),
    "the newest row of a day counts": (
        [make_replica(size=9, hour=20), make_replica()],
        1,
        1,
        [(1, 9, 0)],
    ),
    "the greatest of equally new rows counts": (
        [make_replica(size=None), make_replica(size=9), make_replica()],
        1,
        1,
        [(1, 100, 0)],
    ),
    "a null block name is one replica": (
        [make_replica(1, None), make_replica(2, None)],
        2,
        1,
        [(1, 100, 0), (2, 0, 0)],
    ),
    "rows outside the period are ignored": (
        [make_replica(0), make_replica(3), make_replica(now_sec=None)],
        2,
        1,
        [],
    ),
    "a reversed period is empty": ([make_replica(1)], 0, 2, []),
}


def _make_intervals(last_day, days=1):
    return Intervals(Period(january(1), january(last_day)), days)


@pytest.mark.parametrize("case", DELTA_CASES)
def test_node_delta(spark, case):
    rows, last_day, days, expected = DELTA_CASES[case]
    report_df = answer(
        make_history_df(spark, *rows), DeltaRequest(_make_intervals(last_day, days))
    )
    assert_same_rows(
        report_df,
        [("disk_a", str(january(day)), gain, loss) for day, gain, loss in expected],
    )


def test_filtered_out_rows_are_treated_as_absent(spark, lookups):
    history_df = make_history_df(
        spark, make_replica(1), make_replica(2, br_user_group_id=2)
    )
    report_df = answer(
        history_df,
        DeltaRequest(_make_intervals(2), "br_node_files", {"br_user_group": "optics"}),
        lookups,
    )
    assert_same_rows(
        report_df, [("disk_a", "2025-01-01", 10, 0), ("disk_a", "2025-01-02", 0, -10)]
    )


def test_file_count_deltas_do_not_overflow_int32(spark):
    history_df = make_history_df(
        spark,
        make_replica(1, br_node_files=-(2**31)),
        make_replica(2, br_node_files=2**31 - 1),
    )
    report_df = node_delta(history_df, _make_intervals(2), "br_node_files")
    assert_same_rows(
        report_df.select("delta_plus", "delta_minus"), [(0, -(2**31)), (2**32 - 1, 0)]
    )


@pytest.mark.parametrize(
    ("last_day", "days"), [(25, 1), (25, 2), (25, 7), (2 * MAX_SCAN_RANGES + 3, 2)]
)
def test_node_delta_matches_reference_implementation(spark, last_day, days):
    rows = make_edge_case_history(Random(days), range(-1, 28))
    report_df = node_delta(
        make_history_df(spark, *rows), _make_intervals(last_day, days), "br_node_bytes"
    )
    assert_same_rows(report_df, _compute_expected_deltas(rows, last_day, days))


def _compute_expected_deltas(rows, last_day, days):
    observations = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["now_sec"] is not None:
            day, size = (
                row["now_sec"] - day_start(january(0))
            ) // SECONDS_PER_DAY, row["br_node_bytes"]
            observations[row["block_name"], row["node_name"]][day].append(
                (row["now_sec"], size is not None, size)
            )
    deltas_by_key = defaultdict(list)
    for (_, node), by_day in observations.items():
        was_present, prev_size = False, 0
        for start_day in range(1, last_day + 1, days):
            end_day = min(start_day + days - 1, last_day)
            is_present = any(day in by_day for day in range(start_day, end_day + 1))
            closing_size = max(by_day[end_day])[-1] if end_day in by_day else 0
            if was_present or is_present:
                deltas_by_key[node, str(january(end_day))].append(
                    0 if None in (closing_size, prev_size) else closing_size - prev_size
                )
            was_present, prev_size = is_present, closing_size
    return [
        (*key, sum(max(d, 0) for d in deltas), sum(min(d, 0) for d in deltas))
        for key, deltas in deltas_by_key.items()
    ]


def test_transitions_for_all_presence_patterns_across_span_boundary(spark):
    steps = range(1, STEPS_PER_SPAN + 3)
    presence_masks = range(2 ** len(steps))
    sizes = {
        (str(mask), step): mask + step
        for mask in presence_masks
        for step in steps
        if mask & 2 ** (step - 1)
    }
    input_df = spark.createDataFrame(
        [
            (block, None, step, size - offset)
            for (block, step), size in sizes.items()
            for offset in (0, 1)
        ],
        "block_name string, node_name string, step int, size int",
    )
    size_pairs = {
        (block, step): (sizes.get((block, step - 1)), sizes.get((block, step)))
        for block in map(str, presence_masks)
        for step in steps
    }
    expected = [
        (*key, bool(previous), bool(current), previous, current)
        for key, (previous, current) in size_pairs.items()
        if previous or current
    ]
    assert_same_rows(
        transitions(input_df, "step", steps[-1], ["size"]).drop("node_name"), expected
    )
