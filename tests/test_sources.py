"""Tests for CSV snapshot discovery and parsing. The malformed lines are synthetic test data."""

from functools import partial

import pytest

from stocktake import Period
from stocktake.jobs.quarantine import find_malformed_lines
from stocktake.schema import SNAPSHOT_COLUMNS
from stocktake.sources.snapshots import (
    find_snapshots,
    read_snapshot_files,
    read_snapshot_lines,
    read_snapshots,
    watch_snapshots,
)
from tests.builders import (
    to_csv_line,
    write_csv_snapshots,
    make_history_df,
    january,
    make_replica,
    write_lines,
)
from tests.compare import assert_same_rows, values


def test_find_snapshots_filters_by_first_date_in_name_with_inclusive_bounds(
    spark, tmp_path
):
    included_dirs = [
        "redo_2025-01-03_copied_2025-02-10",
        "time=2025-01-02_03h",
        "time=2025-01-02_17h",
        "time=2025-01-04",
    ]
    excluded_dirs = [
        "time=2025-01-01",
        "time=2025-01-05",
        "2025-01-09_from_2025-01-03",
        "manual",
        "2025-02-30",
        ".2025-01-03",
    ]
    base_dir = tmp_path / "exports_2025-01-03"
    for name in included_dirs + excluded_dirs:
        (base_dir / name).mkdir(parents=True)
    assert (
        find_snapshots(spark, str(base_dir), Period(january(2), january(4)))
        == included_dirs
    )


def test_find_snapshots_raises_on_missing_base_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_snapshots(spark, str(tmp_path / "nowhere"))


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = [
        *[make_replica(1, "b,1 ", block_id=2**40)] * 2,
        make_replica(2, " Zoë\\", None, None, snapshot_dir="a+b %20[x]{y}*_2025-01-02"),
    ]
    base_dir = write_csv_snapshots(tmp_path, *rows)
    assert_same_rows(
        read_snapshots(spark, base_dir, find_snapshots(spark, base_dir)),
        make_history_df(spark, *rows),
    )


@pytest.mark.parametrize(
    ("column", "spellings", "parsed"),
    [
        (
            "node_name",
            ["null", "", '""', '"null"', "NULL", "a,b"],
            [None, None, None, None, "NULL", "a,b"],
        ),
        (
            "block_files",
            ["12x40", "1.0", str(2**31), '""', "-007", '"5"'],
            [None, None, None, None, -7, 5],
        ),
        (
            "now_sec",
            ["n/a", "NaN", "1e999", "1.5e3", "2000.0000000000000000000002"],
            [None, None, None, 1500, 2000],
        ),
        (
            "block_bytes",
            ["12d", "12f", "0x1p3", "Infinity", "9" * 400, "12"],
            [None, None, None, None, None, 12],
        ),
        ("dataset_name", ['"say ""hi"""', " padded "], ['say "hi"', " padded "]),
    ],
)
def test_empty_or_invalid_field_parses_as_null_without_affecting_other_columns(
    spark, tmp_path, column, spellings, parsed
):
    write_lines(
        tmp_path / "part",
        *(to_csv_line(make_replica() | {column: text}) for text in spellings),
    )
    df = read_snapshot_files(spark, str(tmp_path))
    assert_same_rows(
        df.select(column, "br_node_bytes"), [(value, 100) for value in parsed]
    )


def test_keeps_short_long_and_header_lines_and_skips_empty_lines(spark, tmp_path):
    write_lines(
        tmp_path / "part",
        "5,short",
        "",
        to_csv_line(make_replica()) + ",extra",
        ",".join(SNAPSHOT_COLUMNS),
    )
    df = read_snapshot_files(spark, str(tmp_path)).select(
        "dataset_name", "br_node_bytes"
    )
    assert_same_rows(
        df, [("short", None), ("/Beam/Era1-v1/RAW", 100), ("dataset_name", None)]
    )


def test_keeps_whitespace_only_lines(spark, tmp_path):
    write_lines(tmp_path / "part", "   ", "\t")
    assert values(read_snapshot_files(spark, str(tmp_path)), "now_sec") == [None, None]


@pytest.mark.parametrize("name", ["_part-1", ".part-1"])
def test_rejects_hidden_data_files_but_allows_marker_files(spark, tmp_path, name):
    base_dir = write_csv_snapshots(tmp_path, make_replica())
    snapshot_dir = make_replica()["snapshot_dir"]
    write_lines(tmp_path / snapshot_dir / "_SUCCESS", "done")
    assert read_snapshots(spark, base_dir, [snapshot_dir]).count() == 1
    write_csv_snapshots(tmp_path, make_replica(), file_name=name)
    for read in (partial(read_snapshots, names=[snapshot_dir]), watch_snapshots):
        with pytest.raises(OSError, match=name):
            read(spark, base_dir)


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    lines_by_number = {
        line_no: f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 101)
    }
    for name in ("part 0", "part+1"):
        write_lines(tmp_path / "2025-01-01" / name, *lines_by_number.values())
    expected = [
        ("2025-01-01", name, *line)
        for name in ("part 0", "part+1")
        for line in lines_by_number.items()
    ]
    assert_same_rows(
        read_snapshot_lines(session, str(tmp_path), ["2025-01-01"]), expected
    )


def test_empty_snapshot_list_returns_no_rows(spark, tmp_path):
    assert values(read_snapshots(spark, str(tmp_path), []), "br_node_bytes") == []
    assert values(read_snapshot_lines(spark, str(tmp_path), []), "line_no") == []


def test_find_malformed_lines_reports_first_matching_reason(spark):
    errors_by_line = {
        "": ("empty", 0, ""),
        "n/a,name": ("short", 2, "now_sec"),
        to_csv_line(make_replica()) + ",": ("long", 29, ""),
        to_csv_line(make_replica(block_files=2**31, node_id="1.0")): (
            "bad_number",
            28,
            "block_files,node_id",
        ),
        to_csv_line(make_replica(br_node_bytes="12d")): (
            "bad_number",
            28,
            "br_node_bytes",
        ),
    }
    valid_lines = [
        to_csv_line(make_replica()),
        to_csv_line(
            make_replica(block="a,b", block_bytes="1e3", node_id='"7"', block_id='""')
        ),
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in [*errors_by_line, *valid_lines]], "line_text string"
    )
    assert_same_rows(
        find_malformed_lines(lines_df),
        [(line, *error) for line, error in errors_by_line.items()],
    )
