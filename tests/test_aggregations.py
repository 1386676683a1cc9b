"""Tests for grouped aggregation reports on hand-built rows."""

import pytest

from stocktake import AggregateRequest, answer
from stocktake.plans.request import AGGREGATIONS
from tests.builders import make_history_df, make_replica
from tests.compare import assert_same_rows, values

NODE_BYTES_SUM = [("br_node_bytes", "sum")]


def test_all_aggregations_handle_nulls_and_duplicates(spark):
    history_df = make_history_df(
        spark,
        make_replica(3, size=None),
        *[make_replica(2, size=10)] * 2,
        make_replica(1, size=40),
        make_replica(node=None, size=None),
    )
    report_df = answer(
        history_df,
        AggregateRequest(
            ["node_name"], [("br_node_bytes", name) for name in AGGREGATIONS]
        ),
    )
    assert report_df.columns == [
        "node_name",
        *(f"{name}_br_node_bytes" for name in AGGREGATIONS),
    ]
    assert_same_rows(
        report_df,
        [
            ("disk_a", 60, 3, 10, 40, 40, None, 20),
            (None, None, 0, None, None, None, None, None),
        ],
    )


def test_first_and_last_are_independent_of_row_order(spark):
    rows = [
        make_replica(block="b2", size=1),
        make_replica(block="b2", size=2),
        make_replica(block=None, size=9),
        make_replica(size=5),
    ]
    request = AggregateRequest(
        [], [("br_node_bytes", "first"), ("br_node_bytes", "last")]
    )
    for ordered_rows in (rows, rows[::-1]):
        assert_same_rows(
            answer(make_history_df(spark, *ordered_rows), request), [(9, 2)]
        )


def test_byte_sums_stay_exact_when_partial_sums_exceed_long_range(spark):
    sizes = [2**62] * 4 + [1] * 101 + [-(2**62)] * 4
    history_df = make_history_df(
        spark, *(make_replica(size=size) for size in sizes)
    ).coalesce(1)
    assert values(
        answer(history_df, AggregateRequest([], NODE_BYTES_SUM)), "sum_br_node_bytes"
    ) == [101]


def test_file_count_sums_do_not_overflow_int32(spark):
    history_df = make_history_df(spark, *[make_replica(block_files=2**31 - 1)] * 3)
    assert values(answer(history_df, AggregateRequest()), "sum_block_files") == [
        3 * (2**31 - 1)
    ]


@pytest.mark.parametrize(
    ("filters", "blocks"),
    [
        ({"node_name": "disk_a"}, ["plain", "unowned"]),
        ({"node_name": "DISK_A"}, []),
        ({"node_kind": "MSS"}, ["archived"]),
        ({"br_user_group": "null"}, ["unowned"]),
        ({"br_user_group": "unknown"}, ["archived"]),
        ({"data_tier": "null"}, ["unowned"]),
        ({"now": "2025-01-02"}, ["archived"]),
        ({"now": "2025-1-2"}, []),
        ({"now_sec": "1735700400"}, ["plain", "unowned"]),
        ({"now_sec": "soon"}, []),
        ({"node_kind": "Disk", "acquisition_era": "Era1"}, ["plain"]),
    ],
)
def test_filters_on_stored_and_derived_keys(spark, lookups, filters, blocks):
    history_df = make_history_df(
        spark,
        make_replica(1, "plain"),
        make_replica(1, "unowned", br_user_group_id=None, dataset_name="odd"),
        make_replica(2, "archived", "tape", br_user_group_id=99, dataset_name=None),
    )
    assert (
        values(
            answer(
                history_df, AggregateRequest(["block_name"], filters=filters), lookups
            ),
            "block_name",
        )
        == blocks
    )


def test_sort_treats_null_as_lowest_and_breaks_ties_by_group_keys(spark):
    sizes = {"d": 5, "c": None, "b": 5, "a": 1}
    history_df = make_history_df(
        spark, *(make_replica(block=block, size=size) for block, size in sizes.items())
    )
    for ascending, expected in ((True, "cabd"), (False, "bdac")):
        request = AggregateRequest(
            ["block_name"], [("br_node_bytes", "mean")], [("br_node_bytes", ascending)]
        )
        assert (
            "".join(row.block_name for row in answer(history_df, request).collect())
            == expected
        )


def test_drop_empty_keys_removes_groups_with_empty_key(spark, lookups):
    empty_key_rows = [
        make_replica(block=None),
        make_replica(block=""),
        make_replica(block="null"),
        make_replica(br_user_group_id=None),
    ]
    history_df = make_history_df(
        spark, make_replica(), make_replica(br_user_group_id=99), *empty_key_rows
    )
    request = AggregateRequest(
        ["block_name", "br_user_group"], NODE_BYTES_SUM, drop_empty_keys=True
    )
    assert_same_rows(
        answer(history_df, request, lookups),
        [("b1", "optics", 100), ("b1", "unknown", 100)],
    )


@pytest.mark.parametrize(("latest_per_day", "total"), [(False, 3), (True, 2)])
def test_aggregates_all_same_day_snapshots_unless_latest_per_day(
    spark, latest_per_day, total
):
    history_df = make_history_df(
        spark, make_replica(size=1), make_replica(block="b2", size=2, hour=17)
    )
    request = AggregateRequest(["now"], NODE_BYTES_SUM, latest_per_day=latest_per_day)
    assert_same_rows(answer(history_df, request), [("2025-01-01", total)])
