"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest

from stocktake.cli import USAGE_ERROR, main
from stocktake.queries.catalog import discover_reports
from stocktake.schema import DELIVERY_DDL
from tests.builders import (
    make_delivery_row,
    write_csv_snapshots,
    make_replica,
    read_run_folder_rows,
    write_lines,
    write_parquet,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its output lines."""
    monkeypatch.setattr("stocktake.cli.build_session", lambda master: spark)

    def run_command(command, expected_status=0):
        assert main(command.split()) == expected_status
        captured = capsys.readouterr()
        return (captured.err if expected_status else captured.out).splitlines()

    return run_command


@pytest.fixture
def base_dir(tmp_path):
    return write_csv_snapshots(
        tmp_path / "exports",
        make_replica(1),
        make_replica(2, size=70),
        make_replica(2, node="tape", size=5),
    )


@pytest.fixture
def data(tmp_path):
    """Create a data directory containing only the manually maintained lookup CSVs."""
    write_lines(tmp_path / "data" / "user_groups.csv", "1,optics")
    write_lines(
        tmp_path / "data" / "storage_nodes.csv",
        "1,disk_a,Disk,pool",
        "7,tape,MSS,robot",
    )
    return tmp_path / "data"


def test_report(run, base_dir, data, tmp_path):
    *_, output_dir = run(
        f"report --basedir {base_dir} --groups {data}/user_groups.csv --nodes {data}/storage_nodes.csv "
        f"--fromdate 2025-01-01 --todate 2025-01-02 --fout {tmp_path}/out --header "
        "--keys br_user_group,node_kind --results br_node_bytes --aggregations max --order br_node_bytes --asc 1"
    )
    header = ["br_user_group", "node_kind", "max_br_node_bytes"]
    assert read_run_folder_rows(output_dir) == [
        header,
        ["optics", "MSS", "5.0"],
        ["optics", "Disk", "100.0"],
    ]


def test_invalid_command_exits_with_single_error_message(run, tmp_path):
    (message,) = run("report --keys site --aggregations median", USAGE_ERROR)
    assert all(
        part in message
        for part in ("keys: 'site'", "aggregations: 'median'", "source:")
    )
    (message,) = run(
        "query snapshot_diff old_day=monday node=tape --data nowhere", USAGE_ERROR
    )
    assert (
        "'monday' is not written like YYYY-MM-DD" in message
        and "takes old_day, new_day" in message
    )
    assert (
        "give node=TEXT"
        in run("query node_filter_report --data nowhere", USAGE_ERROR)[0]
    )
    assert (
        "does not exist" in run(f"report --basedir {tmp_path}/nowhere", USAGE_ERROR)[0]
    )


def test_reports_and_queries_reflect_loaded_and_merged_data(
    run, base_dir, data, tmp_path
):
    load_output = run(
        f"load --basedir {base_dir} --data {data} --days 2025-01-01..2025-01-02"
    )
    assert load_output == ["2 days brought up to date: 2025-01-01 2025-01-02"]
    assert run(f"load --basedir {base_dir} --data {data}") == [
        "0 days brought up to date:"
    ]
    write_parquet(
        data / "late_replicas.parquet",
        [make_delivery_row(make_replica(2, size=60), 3)],
        DELIVERY_DDL,
    )
    assert run(f"merge --data {data}")[0].endswith(": 2025-01-02")
    expected = [
        ["disk_a", "2025-01-01", "100.0", "0.0"],
        ["disk_a", "2025-01-02", "0.0", "-40.0"],
    ]
    for command in (
        "report --fromdate 2025-01-01 --todate 2025-01-02 --results br_node_bytes --aggregations delta",
        "query node_delta_weekly intervals=2025-01-01..2025-01-02/1",
        "query node_delta_full_history",
    ):
        (output_dir,) = run(f"{command} --data {data} --fout {tmp_path}/out")
        assert sorted(read_run_folder_rows(output_dir)) == expected


@pytest.mark.parametrize(
    "view", ["rows", "occupancy", "delta --days 2025-01-01..2025-01-02"]
)
def test_watch(run, base_dir, data, tmp_path, view):
    (output_dir,) = run(
        f"watch {view} --basedir {base_dir} --data {data} --table {tmp_path}/table --fout {tmp_path}/out"
    )
    assert sorted("5.0" in fields for fields in read_run_folder_rows(output_dir)) == [
        False,
        False,
        True,
    ]


def test_requests(run, tmp_path):
    request_row = {
        "request_id": 7,
        "opt_header": False,
        "opt_fromdate": "2025-01-01",
        "opt_todate": "2025-01-01",
    }
    data = write_tables(tmp_path / "data", [make_replica()], requests=[request_row])
    request_id, output_dir = run(f"requests --data {data} --fout {tmp_path}/out")[
        0
    ].split()
    assert (request_id, read_run_folder_rows(output_dir)) == (
        "7",
        [["/Beam/Era1-v1/RAW", "disk_a", "10", "100.0"]],
    )


def test_queries_lists_all_builtin_reports_with_description_and_parameters(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries"))
    assert list(descriptions) == list(discover_reports())
    assert descriptions["node_delta_weekly"].endswith(
        "per node and week. [intervals=FIRST..LAST/DAYS]"
    )
    assert descriptions["node_filter_report"].endswith(" node=TEXT")


@pytest.mark.parametrize("page", ["README.md", "docs/reports.md"])
def test_all_builtin_reports_are_documented(page):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [name for name in discover_reports() if f"`{name}`" not in text] == []
