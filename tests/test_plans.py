"""Tests for the physical plan properties required to scale to large inputs."""

import contextlib
import io
import re

import pytest

from stocktake import Intervals, Period, Tables, answer
from stocktake.jobs.history import HistoryStore
from stocktake.jobs.stock import StockTable
from stocktake.plans.request import OCCUPANCY
from stocktake.queries import (
    changes,
    deltas,
    network,
    occupancy,
    redundancy,
    reports,
    winter_closing,
)
from stocktake.sources.small import create_local_df
from stocktake.streaming.aggregates import TransferTracker
from tests.builders import (
    make_history_df,
    january,
    make_lookups,
    make_replica,
    write_parquet,
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def _get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def _get_shuffle_keys(df):
    return re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", _get_query_plan(df))


def _get_pushed_filters(df):
    return " ".join(re.findall("PushedFilters: (.*)", _get_query_plan(df)))


def test_occupancy_report_reads_four_columns_and_shuffles_only_aggregates(
    cluster, small_data
):
    report_df = reports.occupancy_by_group_tier_era_kind(cluster, small_data)
    assert (
        "struct<dataset_name:string,node_id:bigint,br_node_bytes:double,br_user_group_id:bigint>"
        in _get_query_plan(report_df)
    )
    assert _get_shuffle_keys(report_df) == [
        "br_user_group, data_tier, acquisition_era, node_kind"
    ]


def test_enrichment_does_not_shuffle(cluster, small_data):
    assert _get_shuffle_keys(reports.replica_enrichment(cluster, small_data)) == []


def test_lookups_above_size_limit_are_not_broadcast(cluster, small_data):
    report_df = answer(
        Tables(cluster, small_data).history,
        OCCUPANCY,
        make_lookups(cluster, max_broadcast_bytes=0),
    )
    assert "Broadcast" not in _get_query_plan(report_df)


def test_report_joins_only_lookups_required_by_its_keys(cluster, small_data):
    assert "Join" not in _get_query_plan(
        reports.totals_by_snapshot(cluster, small_data)
    )
    assert "storage_nodes" not in _get_query_plan(
        reports.unowned_space(cluster, small_data)
    )


def test_delta_shuffles_replicas_once_after_partial_aggregation(cluster, small_data):
    report_df = deltas.node_delta_weekly(cluster, small_data, winter_closing.DAILY)
    assert ["block_name" in keys for keys in _get_shuffle_keys(report_df)] == [
        True,
        False,
    ]
    assert "partial_max" in _get_query_plan(
        report_df
    ) and "Window" not in _get_query_plan(report_df)


def test_delta_from_bucketed_table_does_not_shuffle_replicas(cluster, tmp_path):
    stock_table = StockTable(cluster, str(tmp_path), buckets=2)
    stock_table.load(make_history_df(cluster, make_replica(1), make_replica(2)))
    for days in (1, 2):
        report_df = stock_table.node_delta(
            Intervals(Period(january(1), january(2)), days)
        )
        assert set(_get_shuffle_keys(report_df)) == {"node_name, interval_no"}


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (winter_closing.node_filter_report, "EqualTo(node_name,"),
        (winter_closing.node_delta_filtered, "StringContains(dataset_name,TRACKS)"),
        (winter_closing.node_delta_weekly, "Or(And(GreaterThanOrEqual(now_sec,"),
        (winter_closing.snapshot_diff, "Or(And(GreaterThanOrEqual(now_sec,"),
        (redundancy.node_sole_copies, "EqualTo(now_sec,"),
    ],
    ids=lambda value: getattr(value, "__name__", "pushed"),
)
def test_predicates_are_pushed_down_to_scan(cluster, small_data, report, pushed):
    assert pushed in _get_pushed_filters(report(cluster, small_data))


def test_reading_history_by_period_prunes_partitions(cluster, tmp_path):
    store = HistoryStore(cluster, str(tmp_path))
    store.store(make_history_df(cluster, make_replica(1), make_replica(2)))
    (file,) = store.read(Period.of_day(january(2))).inputFiles()
    assert "snapshot_date=2025-01-02" in file


@pytest.mark.parametrize(
    "report", [occupancy.top_datasets_per_node, changes.top_dataset_movers]
)
def test_top_n_applies_partial_limit_before_shuffle(cluster, small_data, report):
    assert "row_number(), 10, Partial" in _get_query_plan(report(cluster, small_data))


def test_node_overlap_aggregates_by_placement_before_pairing_nodes(cluster, small_data):
    plan = _get_query_plan(network.node_overlap(cluster, small_data))
    assert plan.count("slice(") == 1 and plan.rindex(
        "Keys [2]: [placement, "
    ) < plan.index("slice(")


def test_small_tracker_batch_filters_state_with_broadcast_semi_join(cluster, tmp_path):
    tracker = TransferTracker(cluster, str(tmp_path))
    entry_ddl = f"{tracker.key_ddl}, {tracker.value_ddl}"
    write_parquet(
        tmp_path / "updates" / "batch_id=0" / "0.parquet",
        [("b1", "tape", 1.0, None)],
        entry_ddl,
    )
    updates_df = tracker._news(
        create_local_df(
            cluster, [(name, "tape", 1.0, None) for name in ("b1", "b2")], entry_ddl
        ),
        1,
    )
    assert re.search(
        r"BroadcastHashJoin LeftSemi", _get_query_plan(updates_df)
    ) and "SortMergeJoin" not in _get_query_plan(updates_df)
    assert [row.block_name for row in updates_df.collect()] == ["b2"]
