"""Tests that stored tables stay correct across incremental loads, reruns and failure recovery.

The truncated lines are synthetic test data.
"""

from random import Random

import pytest

from stocktake import Intervals, Period, Tables
from stocktake.jobs.daily_delta import DailyDeltaStore
from stocktake.jobs.history import HistoryStore
from stocktake.jobs.quarantine import Quarantine
from stocktake.jobs.registry import ReplicaRegistry
from stocktake.jobs.rollup import DailyRollup
from stocktake.jobs.stock import StockTable
from stocktake.jobs.versions import VersionStore
from stocktake.jobs.warehouse import Warehouse
from stocktake.operators.delta import node_delta
from stocktake.operators.holdings import DailyHoldings
from stocktake.queries import redundancy
from stocktake.schema import LINE_DDL
from stocktake.sinks.tables import StateTable
from tests.builders import (
    to_csv_line,
    make_delivery_row,
    make_deliveries_df,
    write_csv_snapshots,
    make_history_df,
    january,
    make_replica,
    write_lines,
)
from tests.compare import (
    assert_same_rows,
    find_rewritten_folders,
    list_parquet_files,
    values,
)
from tests.odd_tables import make_edge_case_history

TEN_DAY_PERIOD = Period(january(1), january(10))


@pytest.fixture(scope="module")
def history(spark):
    return make_history_df(spark, *make_edge_case_history(Random(3), range(1, 11)))


def _read_bytes_per_day(rollup):
    return {row.now[-1]: row.sum_br_node_bytes for row in rollup.read().collect()}


def _raise_interrupted(*_):
    raise InterruptedError


def test_rollup_reload_overwrites_only_requested_partition(spark, lookups, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path), lookups)
    rollup.load(
        make_history_df(spark, make_replica(1), make_replica(2), make_replica(3))
    )
    files_before = list_parquet_files(tmp_path)
    rollup.load(
        make_history_df(spark, make_replica(1, size=5), make_replica(2, size=7)),
        Period.of_day(january(2)),
    )
    assert _read_bytes_per_day(rollup) == {"1": 100, "2": 7, "3": 100}
    assert find_rewritten_folders(files_before, list_parquet_files(tmp_path)) == [
        "now=2025-01-02"
    ]


def test_backfill_rewrites_partitions_of_late_and_superseded_rows(
    spark, lookups, tmp_path
):
    history_df = make_history_df(
        spark,
        make_replica(1),
        make_replica(2),
        make_replica(2, hour=17),
        make_replica(3),
    )
    misdated_row = make_replica(4, size=9, snapshot_dir=make_replica(3)["snapshot_dir"])
    late_df = make_deliveries_df(
        spark,
        make_delivery_row(make_replica(2, size=1), 8),
        make_delivery_row(misdated_row, 8),
    )
    rollup = DailyRollup(spark, str(tmp_path), lookups)
    rollup.load(history_df)
    files_before = list_parquet_files(tmp_path)
    for _ in range(2):
        assert rollup.backfill(history_df, late_df) == [
            january(2),
            january(3),
            january(4),
        ]
        assert _read_bytes_per_day(rollup) == {"1": 100, "2": 101, "4": 9}
    assert "now=2025-01-01" not in find_rewritten_folders(
        files_before, list_parquet_files(tmp_path)
    )


def test_reingest_reflects_source_changes_without_adding_duplicates(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path)).history
    base_dir = write_csv_snapshots(
        tmp_path / "exports",
        make_replica(1),
        make_replica(1),
        make_replica(1, size=2, hour=17),
        make_replica(2, size=3),
    )
    store.ingest(base_dir)
    write_lines(
        tmp_path / "exports" / make_replica(1, hour=17)["snapshot_dir"] / "part-0"
    )
    assert len(store.ingest(base_dir, Period.of_day(january(1)))) == 2
    expected = [(january(1), 100), (january(1), 100), (january(2), 3)]
    for stored_df in (store.read(), Tables(spark, str(tmp_path)).history):
        assert_same_rows(stored_df.select("snapshot_date", "br_node_bytes"), expected)


@pytest.mark.parametrize("arrival", [(5, 6, 6), (6, 5)])
def test_merge_keeps_latest_delivery_regardless_of_arrival_order(
    spark, tmp_path, arrival
):
    store = HistoryStore(spark, str(tmp_path))
    store.store(
        make_history_df(
            spark, make_replica(1), make_replica(2), make_replica(2, node="tape")
        )
    )
    files_before = list_parquet_files(tmp_path)
    for day in arrival:
        store.merge(
            make_deliveries_df(spark, make_delivery_row(make_replica(2, size=day), day))
        )
    totals_df = store.node_totals().drop("snapshot_dir")
    assert_same_rows(
        totals_df, [("disk_a", "history", 1, 100), ("disk_a", "late", 1, 6)]
    )
    assert len(find_rewritten_folders(files_before, list_parquet_files(tmp_path))) == 1


def test_incremental_deltas_need_only_saved_state_and_new_days(
    spark, history, tmp_path
):
    for start_day, end_day in ((1, 3), (4, 4), (4, 4), (5, 10)):
        batch_df = history.filter(Period(january(start_day), january(end_day)).covers())
        DailyDeltaStore(spark, str(tmp_path), january(1)).extend(
            batch_df, until=january(end_day)
        )
    stored_df = DailyDeltaStore(spark, str(tmp_path), january(1)).read()
    assert_same_rows(
        stored_df, node_delta(history, Intervals(TEN_DAY_PERIOD), "br_node_bytes")
    )


def test_delta_job_recovers_from_failure_before_state_commit(
    spark, history, tmp_path, monkeypatch
):
    store = DailyDeltaStore(spark, str(tmp_path), january(1))
    store.extend(history, until=january(6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StateTable, "advance", _raise_interrupted)
        store.extend(history, until=january(8))
    store.extend(history, until=january(10))
    assert_same_rows(
        store.read(), node_delta(history, Intervals(TEN_DAY_PERIOD), "br_node_bytes")
    )


def test_corrected_deltas_match_full_recompute(spark, tmp_path):
    store = DailyDeltaStore(spark, str(tmp_path), january(1))
    store.extend(
        make_history_df(
            spark, make_replica(2, node="tape"), make_replica(5), make_replica(6)
        ),
        until=january(6),
    )
    corrected_df = make_history_df(
        spark, make_replica(5), make_replica(6, size=40), make_replica(7)
    )
    store.correct(corrected_df, [january(2), january(6), january(7)])
    store.extend(corrected_df, until=january(10))
    assert_same_rows(
        store.read(),
        node_delta(corrected_df, Intervals(TEN_DAY_PERIOD), "br_node_bytes"),
    )


def test_stock_table_loads_incrementally_and_keeps_original_bucket_count(
    spark, history, tmp_path
):
    StockTable(spark, str(tmp_path), buckets=3).load(
        history, Period(january(1), january(6))
    )
    stock = StockTable(spark.newSession(), str(tmp_path), buckets=5)
    StockTable(spark, str(tmp_path)).load(history, Period(january(6), january(10)))
    for intervals in (
        Intervals(TEN_DAY_PERIOD),
        Intervals(Period(january(2), january(9)), 3),
    ):
        assert_same_rows(
            stock.node_delta(intervals), node_delta(history, intervals, "br_node_bytes")
        )
    assert stock.buckets == 3 and spark.catalog.listTables() == []


def test_stock_reload_clears_day_with_no_source_rows(spark, tmp_path):
    stock = StockTable(spark, str(tmp_path))
    period = Period(january(1), january(2))
    stock.load(make_history_df(spark, make_replica(1), make_replica(2)))
    stock.load(make_history_df(spark, make_replica(1)), period)
    expected = [("disk_a", "2025-01-01", 100, 0), ("disk_a", "2025-01-02", 0, -100)]
    assert_same_rows(stock.node_delta(Intervals(period)), expected)


def test_registry_upsert_keeps_latest_size_regardless_of_batch_order(spark, tmp_path):
    newer_df = make_history_df(
        spark,
        make_replica(3, size=30),
        make_replica(3, "new", size=None),
        make_replica(9, None),
    )
    older_df = make_history_df(spark, make_replica(1), make_replica(2, "gone"))
    registry = ReplicaRegistry(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        registry.upsert(batch_df)
    day1_ts, day2_ts, day3_ts = (make_replica(day)["now_sec"] for day in (1, 2, 3))
    expected = [
        ("b1", day1_ts, day3_ts, 30, True),
        ("new", day3_ts, day3_ts, None, True),
        ("gone", day2_ts, day2_ts, 100, False),
    ]
    assert_same_rows(registry.read().drop("node_name"), expected)


def test_version_store_reconstructs_holdings_for_every_day(spark, history, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    versions.rebuild(history)
    columns = versions.holdings_on(january(1)).columns
    holdings = DailyHoldings(history)
    replicas = holdings.replicas(columns[2:]).select("day", *columns).collect()
    for day in holdings.days:
        assert_same_rows(
            versions.holdings_on(day), [row[1:] for row in replicas if row.day == day]
        )


def test_repaired_directory_is_removed_from_quarantine(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.examine(
        spark.createDataFrame(
            [("one", "f", 1, " cut,off"), ("two", "f", 1, "")], LINE_DDL
        )
    )
    quarantine.examine(
        spark.createDataFrame([("two", "f", 1, to_csv_line(make_replica()))], LINE_DDL)
    )
    assert_same_rows(
        quarantine.read(), [("one", "f", 1, " cut,off", "short", 2, "now_sec")]
    )


def test_warehouse_tables_stay_consistent_across_loads_and_merges(
    spark, lookups, tmp_path, monkeypatch
):
    base_dir = write_csv_snapshots(
        tmp_path / "exports",
        make_replica(1),
        make_replica(2, size=120),
        make_replica(3, size=90),
        make_replica(4, size=95),
    )
    write_lines(
        tmp_path / "exports" / make_replica(1)["snapshot_dir"] / "part-1", "cut,off"
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), lookups)
    assert warehouse.load(base_dir, Period.of_day(january(9))) == []
    for day in (1, 3, 2):
        assert warehouse.load(base_dir, Period.of_day(january(day))) == [january(day)]

    late_df = make_deliveries_df(spark, make_delivery_row(make_replica(3, size=50), 5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DailyRollup, "load_days", _raise_interrupted)
        warehouse.merge(late_df)
    assert warehouse.merge(late_df) == [january(3)]
    assert (
        warehouse.merge(
            make_deliveries_df(spark, make_delivery_row(make_replica(3, size=1), 4))
        )
        == []
    )
    warehouse.load(base_dir, Period.of_day(january(4)))

    assert values(warehouse.quarantine.read(), "line_text") == ["cut,off"]
    assert _read_bytes_per_day(warehouse.rollup) == {
        "1": 100,
        "2": 120,
        "3": 50,
        "4": 95,
    }
    deltas_by_day = {1: (100, 0), 2: (20, 0), 3: (0, -70), 4: (45, 0)}
    assert_same_rows(
        warehouse.deltas.read(),
        [
            ("disk_a", str(january(day)), *deltas)
            for day, deltas in deltas_by_day.items()
        ],
    )


@pytest.mark.parametrize(
    "step",
    [(HistoryStore, "_settled"), (DailyDeltaStore, "correct")],
    ids=lambda step: step[1],
)
def test_retry_of_interrupted_reload_corrects_overwritten_days(
    spark, lookups, tmp_path, monkeypatch, step
):
    warehouse = Warehouse(spark, str(tmp_path), lookups)
    period = Period.of_day(january(2))
    misdated_row = make_replica(1, snapshot_dir=make_replica(2)["snapshot_dir"])
    warehouse.load(
        write_csv_snapshots(tmp_path / "exports", misdated_row, make_replica(2)), period
    )
    base_dir = write_csv_snapshots(tmp_path / "exports", make_replica(2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, _raise_interrupted)
        warehouse.load(base_dir, period)
    assert warehouse.load(base_dir, period) == [january(1), january(2)]
    assert _read_bytes_per_day(warehouse.rollup) == {"2": 100}
    assert_same_rows(warehouse.deltas.read(), [("disk_a", "2025-01-02", 100, 0)])


def test_incremental_load_prunes_partitions_and_includes_misdated_rows(
    spark, lookups, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), lookups)
    warehouse.adopt(
        make_history_df(spark, *(make_replica(day) for day in (1, 2, 3, 4)))
    )
    (first_day_file,) = tmp_path.glob(
        "block_replicas.parquet/snapshot_date=2025-01-01/*/*.parquet"
    )
    first_day_file.write_bytes(b"made unreadable for the test")
    files_before = list_parquet_files(tmp_path / "node_delta" / "deltas")

    misdated_row = make_replica(
        3, "b2", size=7, snapshot_dir=make_replica(5)["snapshot_dir"]
    )
    base_dir = write_csv_snapshots(
        tmp_path / "exports",
        make_replica(4, size=110),
        make_replica(5, size=90),
        make_replica(5, size=90),
        misdated_row,
    )
    assert warehouse.load_new(base_dir) == [january(3), january(4), january(5)]
    assert warehouse.load_new(base_dir) == []

    totals_by_day = {
        1: (100, 100, 0),
        2: (100, 0, 0),
        3: (107, 7, 0),
        4: (110, 10, -7),
        5: (180, 0, -20),
    }
    assert_same_rows(
        warehouse.accounts(),
        [
            ("disk_a", str(january(day)), *totals)
            for day, totals in totals_by_day.items()
        ],
    )
    assert _read_bytes_per_day(warehouse.rollup) == {
        str(day): totals[0] for day, totals in totals_by_day.items()
    }
    assert find_rewritten_folders(
        files_before, list_parquet_files(tmp_path / "node_delta" / "deltas")
    ) == [f"date=2025-01-0{day}" for day in "345"]
    assert len(warehouse.history.holding([january(3)]).inputFiles()) == 2
    (input_file,) = redundancy.node_sole_copies(spark, str(tmp_path)).inputFiles()
    assert "snapshot_date=2025-01-05" in input_file
