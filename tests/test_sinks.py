"""Tests for run output folders, persisted tables and scratch directories."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, desc, lit, repeat, udf

from stocktake.sinks.runs import (
    next_run_folders,
    preview,
    with_written_order,
    write_run,
)
from stocktake.sinks.tables import PartitionedTable, StateTable
from stocktake.sinks.workspace import (
    materialize,
    materialize_and_maybe_broadcast,
    get_shared_folder,
    short_lived_scratch,
)
from stocktake.sources.files import exists
from tests.builders import read_run_folder_rows
from tests.compare import (
    assert_same_rows,
    find_rewritten_folders,
    list_parquet_files,
    values,
)

SCHEMA = "day string, size bigint"


def _create_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _create_failing_df(spark):
    """Return a DataFrame whose last task fails while the other tasks write their files."""
    return spark.range(0, 8, numPartitions=8).selectExpr(
        "'a' AS day", "IF(id = 7, raise_error('stop'), id) AS size"
    )


def test_run_folder_numbering_continues_from_same_day_runs(spark, tmp_path):
    now = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert next_run_folders(spark, f"{tmp_path}/new", 1, now) == [
        f"{tmp_path}/new/2025-01-02_03h04m05s_execution_1"
    ]
    for name in (
        "2025-01-01_23h00m00s_execution_1",
        "2025-01-02_01h00m00s_execution_1",
    ):
        (tmp_path / name).mkdir()
    expected = [
        f"{tmp_path}/2025-01-02_03h04m05s_execution_{run_number}"
        for run_number in (2, 3)
    ]
    assert next_run_folders(spark, str(tmp_path), 2, now) == expected


@pytest.mark.parametrize("header", [False, True])
def test_written_report_round_trips(spark, tmp_path, header):
    texts = [
        "a,b",
        ' "quoted" ',
        "Zoë \U0001f4be",
        "back\\slash",
        "#hash",
        "null",
        "day",
        "",
        None,
    ]
    rows = [*((text, 2**62) for text in texts), (None, None)]
    assert_same_rows(
        write_run(_create_df(spark, *rows).coalesce(1), f"{tmp_path}/[run]", header),
        rows,
    )
    assert (read_run_folder_rows(tmp_path / "[run]")[0] == ["day", "size"]) == header


def test_existing_run_is_not_overwritten(spark, tmp_path):
    write_run(_create_df(spark, ("a", 1)), f"{tmp_path}/run")
    with pytest.raises(AnalysisException, match="already exists"):
        write_run(_create_df(spark, ("b", 2)), f"{tmp_path}/run")
    assert read_run_folder_rows(tmp_path / "run") == [["a", "1"]]


def test_part_files_in_name_order_preserve_sort_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    written_df = write_run(session.range(200).orderBy(desc("id")), f"{tmp_path}/run")
    assert len(list((tmp_path / "run").glob("part-*"))) > 1
    assert read_run_folder_rows(tmp_path / "run") == [
        [str(i)] for i in reversed(range(200))
    ]
    assert_same_rows(with_written_order(written_df), [(i, 200 - i) for i in range(200)])


def test_preview_prints_and_numbers_first_fifty_rows(spark, capsys):
    preview_df = preview(spark.range(1000, 1100).orderBy(desc("id")))
    assert_same_rows(
        preview_df, [(row_number, 1100 - row_number) for row_number in range(1, 51)]
    )
    output = capsys.readouterr().out
    assert "1050" in output and "1049" not in output


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    assert table.read().isEmpty()
    table.replace(_create_df(spark, ("a", 1), ("b", 2), ("b", 3)))
    files_before = list_parquet_files(tmp_path / "table")
    table.replace(_create_df(spark, ("b", 4)))
    assert_same_rows(table.read(), [("a", 1), ("b", 4)])
    assert find_rewritten_folders(
        files_before, list_parquet_files(tmp_path / "table")
    ) == ["day=b"]


def test_scoped_overwrite_clears_matching_partitions_missing_from_input(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    table.replace(_create_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.replace(_create_df(spark, ("c", 4)), scope=col("day") > "a")
    assert_same_rows(table.read(), [("a", 1), ("c", 4)])


def test_scoped_overwrite_evaluates_input_once(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["day"])
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(day):
        call_count.add(1)
        return day

    table.replace(_create_df(spark, ("a", 1), ("50% b", 2)))
    table.replace(
        _create_df(spark, ("a", 3)).withColumn("day", count_calls("day")),
        scope=lit(True),
    )
    assert call_count.value == 1
    assert_same_rows(table.read(), [("a", 3)])


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    table.replace(_create_df(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="stop"):
        table.replace(_create_failing_df(spark), regroup=False)
    assert_same_rows(table.read(), [("a", 1)])


def test_state_update_is_atomic(spark, tmp_path):
    state = StateTable(spark, str(tmp_path), SCHEMA)
    assert state.label() is None and state.read().isEmpty()
    state.advance(_create_df(spark, ("a", 1)), "first")
    with pytest.raises(PySparkException, match="stop"):
        state.advance(_create_failing_df(spark), "second")
    assert (state.label(), values(state.read(), "size")) == ("first", [1])
    state.advance(state.read().withColumn("size", col("size") + 1), "second")
    assert (state.label(), values(state.read(), "size")) == ("second", [2])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    (file_before,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    with short_lived_scratch():
        (file_inside,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    (file_after,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert [exists(spark, file) for file in (file_before, file_inside, file_after)] == [
        True,
        False,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session)


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "broadcast"),
    [(5, 9999, True), (4, 9999, False), (5, 4999, False)],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, capsys, max_rows, max_bytes, broadcast
):
    materialized_df = materialize_and_maybe_broadcast(
        spark.range(5).withColumn("name", repeat(lit("x"), 1000)),
        "test",
        max_rows,
        max_bytes,
    )
    materialized_df.explain("extended")
    assert (values(materialized_df, "id"), "broadcast" in capsys.readouterr().out) == (
        [0, 1, 2, 3, 4],
        broadcast,
    )
