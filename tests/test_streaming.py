"""Tests for streaming tables with late data and replays, restarting from the checkpoint for every batch."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from stocktake import Intervals, Period
from stocktake.operators.delta import node_delta
from stocktake.sinks.tables import PartitionedTable, StateTable
from stocktake.sources.snapshots import watch_snapshots
from stocktake.sources.tables import read_history_stream
from stocktake.streaming.aggregates import (
    DailyOccupancy,
    ReportingPeriods,
    TransferLoad,
    TransferTracker,
)
from stocktake.streaming.delta import NodeDelta
from stocktake.streaming.rows import DistinctRows, IngestedRows
from tests.builders import (
    to_csv_line,
    write_csv_snapshots,
    make_history_df,
    january,
    make_replica,
    write_lines,
    write_parquet,
)
from tests.compare import (
    assert_same_rows,
    find_rewritten_folders,
    list_parquet_files,
    values,
)
from tests.odd_tables import make_edge_case_history


def _ingest_rows(table, *rows):
    """Write any given rows to a new source file, then process all of the table's pending input."""
    source_dir = Path(table.folder) / "inbox"
    if rows:
        write_parquet(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", rows)
    table.catch_up(read_history_stream(table.spark, str(source_dir)))


def _ingest_rows_with_restart(table, *rows, after=(PartitionedTable, "replace")):
    """Fail the stream after a write but before the batch commits, then restart it to replay the batch."""
    original_write = getattr(*after)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*after, write_then_fail)
        _ingest_rows(table, *rows)
    _ingest_rows(table)


def _get_snapshot_time(day):
    return make_replica(day)["now_sec"]


def test_appends_each_csv_file_once_and_skips_undated_directories(spark, tmp_path):
    table = IngestedRows(spark, str(tmp_path / "table"))
    base_dir = tmp_path / "exports"
    assert table.read().isEmpty()
    initial_rows = [make_replica(2), make_replica(2)]
    new_rows = [make_replica(snapshot_dir="[redo] 2025-01-01"), make_replica(2, "b2")]
    write_csv_snapshots(
        base_dir,
        *initial_rows,
        make_replica(snapshot_dir="manual"),
        make_replica(snapshot_dir="time=2025-02-30"),
    )
    table.catch_up(watch_snapshots(spark, str(base_dir)))
    write_csv_snapshots(base_dir, *new_rows, file_name="part-1")
    for _ in range(2):
        table.catch_up(watch_snapshots(spark, str(base_dir), files_per_batch=2))
    assert_same_rows(table.read(), make_history_df(spark, *initial_rows, *new_rows))


def test_stream_parses_blank_lines_and_invalid_numbers_like_batch_reader(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        to_csv_line(make_replica(br_node_bytes=text))
        for text in ("12d", "12f", "0x1p3", "12")
    ]
    write_lines(tmp_path / "exports" / "2025-01-01" / "part-0", *lines, "  ", "")
    table = IngestedRows(spark, str(tmp_path / "table"))
    table.catch_up(watch_snapshots(spark, str(tmp_path / "exports")))
    assert values(table.read(), "br_node_bytes") == [None, None, None, None, 12]


def test_occupancy_counts_late_rows_and_replayed_batch_exactly_once(
    spark, lookups, tmp_path
):
    table = DailyOccupancy(spark, str(tmp_path), lookups)
    _ingest_rows(table, make_replica(1), make_replica(400), make_replica(now_sec=None))
    _ingest_rows_with_restart(
        table, make_replica(1, size=5), make_replica(2, size=None)
    )
    expected = [("2025-01-01", 105), ("2025-01-02", None), (str(january(400)), 100)]
    assert_same_rows(table.read().select("now", "sum_br_node_bytes"), expected)


def test_compaction_preserves_results_and_avoids_reading_old_batches(
    spark, lookups, tmp_path
):
    table = DailyOccupancy(spark, str(tmp_path), lookups)
    table.batches_per_compaction = 2
    _ingest_rows(table, make_replica(1), make_replica(2))
    _ingest_rows_with_restart(
        table, make_replica(2, size=1), after=(StateTable, "advance")
    )
    _ingest_rows(table, make_replica(2, size=2), make_replica(3, size=7))
    for file in (tmp_path / "updates" / "batch_id=0").glob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert values(table.read(), "sum_br_node_bytes") == [7, 100, 103]


def test_deduplicates_redelivered_rows_but_keeps_distinct_rows_with_same_hash(
    spark, tmp_path
):
    # Spark's hash functions skip nulls, so these two rows collide.
    row = make_replica(br_src_files=1, br_dest_files=None)
    colliding_row = make_replica(br_src_files=None, br_dest_files=1)
    table = DistinctRows(spark, str(tmp_path))
    _ingest_rows(table, row, row, make_replica(now_sec=None))
    _ingest_rows_with_restart(
        table,
        row | {"snapshot_dir": "retry"},
        colliding_row,
        make_replica(2, node=None),
    )
    _ingest_rows(table, colliding_row)
    assert_same_rows(
        table.read(),
        make_history_df(spark, row, colliding_row, make_replica(2, node=None)).drop(
            "snapshot_dir"
        ),
    )


def test_streaming_deltas_match_batch_result_regardless_of_arrival_order(
    spark, tmp_path
):
    rows = make_edge_case_history(Random(5), range(8))
    period = Period(january(1), january(6))
    table = NodeDelta(spark, str(tmp_path), period, "br_node_bytes")
    _ingest_rows(table, *rows[::2])
    _ingest_rows_with_restart(table, *rows[1::2])
    assert_same_rows(
        table.read(),
        node_delta(make_history_df(spark, *rows), Intervals(period), "br_node_bytes"),
    )


def test_late_row_rewrites_only_same_day_and_next_day_partitions(spark, tmp_path):
    table = NodeDelta(spark, str(tmp_path), Period(january(1), january(5)))
    _ingest_rows(table, *(make_replica(day) for day in (1, 3, 4, 5)))
    files_before = list_parquet_files(tmp_path / "deltas")
    _ingest_rows(table, make_replica(2))
    assert find_rewritten_folders(
        files_before, list_parquet_files(tmp_path / "deltas")
    ) == ["date=2025-01-02", "date=2025-01-03"]
    assert (
        values(table.read(), "delta_plus"),
        values(table.read(), "delta_minus"),
    ) == ([0, 0, 0, 0, 100], [0] * 5)


def test_transfer_is_counted_in_every_sliding_window_covering_its_day(spark, tmp_path):
    table = TransferLoad(spark, str(tmp_path), days=2)
    _ingest_rows(
        table,
        make_replica(3, hour=0, br_xfer_bytes=30.0),
        make_replica(3, br_xfer_bytes=0.0),
    )
    _ingest_rows(table, make_replica(2, hour=23.99999, br_xfer_bytes=10.0))
    expected = [
        (january(1), 1, 10, 10),
        (january(2), 2, 20, 30),
        (january(3), 1, 30, 30),
    ]
    assert_same_rows(table.read().drop("node_name"), expected)


def test_late_row_merges_two_reporting_periods(spark, tmp_path):
    table = ReportingPeriods(spark, str(tmp_path))
    _ingest_rows(
        table,
        make_replica(1),
        make_replica(1),
        make_replica(6),
        make_replica(3, node=None),
    )
    assert_same_rows(
        table.read(),
        [
            ("disk_a", _get_snapshot_time(1), _get_snapshot_time(1), 2),
            ("disk_a", _get_snapshot_time(6), _get_snapshot_time(6), 1),
        ],
    )
    _ingest_rows(table, make_replica(3, hour=15))
    assert_same_rows(
        table.read(), [("disk_a", _get_snapshot_time(1), _get_snapshot_time(6), 4)]
    )


def test_transfer_is_tracked_until_complete_and_never_reopened(spark, tmp_path):
    table = TransferTracker(spark, str(tmp_path))
    table.batches_per_compaction = 2
    _ingest_rows(
        table,
        make_replica(2, "slow", br_node_files=1),
        make_replica(2, "quick"),
        make_replica(2, "stuck", br_node_files=0),
    )
    assert values(table.read(), "status") == ["pending", "pending"]
    _ingest_rows_with_restart(
        table,
        make_replica(3, "slow"),
        make_replica(1, "quick", br_node_files=9),
        after=(StateTable, "advance"),
    )
    _ingest_rows(
        table,
        make_replica(4, "slow", br_node_files=2),
        make_replica(4, "whole"),
        make_replica(5, "whole", br_node_files=1),
    )
    expected = [
        ("slow", _get_snapshot_time(2), _get_snapshot_time(3), "complete"),
        ("quick", _get_snapshot_time(1), _get_snapshot_time(2), "complete"),
        ("stuck", _get_snapshot_time(2), None, "pending"),
    ]
    assert_same_rows(table.read().drop("node_name"), expected)
