"""Tests that jobs sorting snapshot rows read only a few files per task, regardless of the session's partition size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stocktake import Intervals, Period, Tables
from stocktake.jobs.warehouse import Warehouse
from stocktake.queries import changes, deltas, stores
from stocktake.schema import DELIVERY_DDL
from stocktake.sources.tables import read_history_stream
from stocktake.streaming.delta import NodeDelta
from tests.builders import (
    make_delivery_row,
    january,
    make_lookups,
    make_replica,
    write_parquet,
)
from tests.compare import assert_same_rows

NUM_FILES = 52
# Spark assigns each file an open cost of 4 MB, so four files fill a small task.
NUM_SMALL_TASKS = NUM_FILES // 4
PERIOD = Period(january(1), january(2))
EXPECTED_DELTAS = [
    ("disk_a", "2025-01-01", 100 * NUM_FILES, 0),
    ("disk_a", "2025-01-02", 0, -30 * NUM_FILES),
]


@pytest.fixture
def data(tmp_path):
    for file_index in range(NUM_FILES):
        rows = [
            make_replica(1, f"b{file_index}"),
            make_replica(2, f"b{file_index}", size=70),
        ]
        write_parquet(
            tmp_path / "block_replicas.parquet" / f"{file_index}.parquet", rows
        )
    return str(tmp_path)


@pytest.fixture
def roomy(spark, request):
    """Yield a session configured to read all files in one task, with the test name as its job group ID."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)
    yield session
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def _get_stage_task_counts(session):
    tracker = session.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(
        session.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return {stage.numTasks for stage in stages if stage}


def test_full_history_delta_uses_small_tasks(roomy, data):
    assert_same_rows(
        deltas.node_delta_full_history(roomy, data, Intervals(PERIOD)), EXPECTED_DELTAS
    )
    assert NUM_SMALL_TASKS in _get_stage_task_counts(roomy)


def test_stream_writes_sorted_readings_once_per_batch(
    roomy, data, tmp_path, monkeypatch
):
    written_dirs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        written_dirs.append(path.rpartition("/")[2])
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    table = NodeDelta(roomy, f"{data}/stream", PERIOD)
    table.catch_up(read_history_stream(roomy, f"{data}/block_replicas.parquet"))
    assert_same_rows(table.read(), EXPECTED_DELTAS)
    assert written_dirs == ["readings", "deltas"]
    files = (tmp_path / "stream" / "readings").rglob("*.parquet")
    block_names_per_file = [
        pq.ParquetFile(file).read()["block_name"].to_pylist() for file in files
    ]
    assert sum(
        map(len, block_names_per_file)
    ) == 2 * NUM_FILES and block_names_per_file == list(
        map(sorted, block_names_per_file)
    )


def test_warehouse_load_uses_small_tasks_and_zstd_compression(roomy, data, tmp_path):
    warehouse = Warehouse(roomy, f"{data}/warehouse", make_lookups(roomy))
    warehouse.adopt(Tables(roomy, data).history)
    assert_same_rows(warehouse.accounts().drop("sum_br_node_bytes"), EXPECTED_DELTAS)
    assert NUM_SMALL_TASKS in _get_stage_task_counts(roomy)
    files = (tmp_path / "warehouse" / "block_replicas.parquet").rglob("part-*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_late_snapshot_merge_uses_small_tasks(roomy, data, tmp_path):
    write_parquet(
        tmp_path / "late_replicas.parquet",
        [make_delivery_row(make_replica(2), 3)],
        DELIVERY_DDL,
    )
    totals_df = stores.late_snapshot_merge(roomy, data).drop(
        "snapshot_dir", "node_name"
    )
    assert_same_rows(
        totals_df, [("history", NUM_FILES, 100 * NUM_FILES), ("late", 1, 100)]
    )
    assert NUM_SMALL_TASKS in _get_stage_task_counts(roomy)


def test_top_dataset_movers_uses_small_tasks(roomy, data):
    assert_same_rows(
        changes.top_dataset_movers(roomy, data),
        [(january(2), 1, "/Beam/Era1-v1/RAW", 0, -30 * NUM_FILES)],
    )
    assert NUM_SMALL_TASKS in _get_stage_task_counts(roomy)


def test_incremental_delta_job_uses_small_tasks(roomy, data):
    assert_same_rows(
        stores.incremental_delta_job(roomy, data, period=PERIOD), EXPECTED_DELTAS
    )
    assert NUM_SMALL_TASKS in _get_stage_task_counts(roomy)
