"""End-to-end tests for the report job and request table processing, from input to output files."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from stocktake import InvalidRequest, Options, Tables, answer
from stocktake.jobs.history import HistoryStore
from stocktake.jobs.report import run_report
from stocktake.jobs.requests import RequestRunner, union_aggregate_runs
from stocktake.operators.validation import validate_requests
from tests.builders import (
    write_csv_snapshots,
    january,
    make_replica,
    read_run_folder_rows,
    write_tables,
)
from tests.compare import assert_same_rows

GROUP_BY_NODE_OPTIONS = {"keys": "node_name", "results": "br_node_files"}
TWO_DAY_OPTIONS = {"fromdate": "2025-01-02", "todate": "2025-01-03"}


@pytest.fixture
def base_dir(tmp_path):
    return write_csv_snapshots(
        tmp_path / "exports",
        *(make_replica(day, br_node_files=10**day) for day in (1, 2, 3, 4)),
    )


def test_reads_snapshots_in_period_and_writes_run_folder(
    spark, base_dir, tmp_path, capsys
):
    options = Options(**GROUP_BY_NODE_OPTIONS, **TWO_DAY_OPTIONS, header=True)
    run = run_report(
        spark, options, base_dir=base_dir, output_dir=str(tmp_path / "out")
    )
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d_\d\dh\d\dm\d\ds_execution_1", Path(run.folder).name
    )
    assert read_run_folder_rows(run.folder) == [
        ["node_name", "sum_br_node_files"],
        ["disk_a", "1100"],
    ]
    assert "2 snapshot directories" in capsys.readouterr().out


def test_defaults_to_today_and_console_output(spark, base_dir, capsys):
    run = run_report(
        spark,
        Options(**GROUP_BY_NODE_OPTIONS),
        base_dir=base_dir,
        today=january(4),
        verbose=True,
    )
    assert run.folder is None
    assert re.search(
        r"data_tier: string.*\|disk_a +\|10000 ", capsys.readouterr().out, re.DOTALL
    )


def test_explicit_path_overrides_base_dir_and_dates(spark, base_dir):
    path = f"{base_dir}/{make_replica(1)['snapshot_dir']}"
    run = run_report(
        spark,
        Options(**GROUP_BY_NODE_OPTIONS, **TWO_DAY_OPTIONS),
        path=path,
        base_dir=base_dir,
    )
    assert_same_rows(run.rows, [(1, "disk_a", 10)])


def test_history_store_and_csv_source_produce_same_report(spark, base_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.ingest(base_dir)
    options = Options(**GROUP_BY_NODE_OPTIONS, **TWO_DAY_OPTIONS, aggregations="delta")
    for source in ({"history": store}, {"base_dir": base_dir}):
        run = run_report(spark, options, output_dir=str(tmp_path / "out"), **source)
        assert_same_rows(
            run.rows,
            [("disk_a", "2025-01-02", 100, 0), ("disk_a", "2025-01-03", 900, 0)],
        )


@pytest.mark.parametrize("aggregations", ["sum", "delta"])
def test_period_without_snapshots_writes_no_output(
    spark, base_dir, tmp_path, aggregations
):
    options = Options(
        "2024-01-01", "2024-01-31", **GROUP_BY_NODE_OPTIONS, aggregations=aggregations
    )
    run = run_report(
        spark, options, base_dir=base_dir, output_dir=str(tmp_path / "out")
    )
    assert run.folder is None and run.rows.isEmpty() and not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("options", "source", "parts"),
    [
        (Options(keys="site"), {}, ["keys", "source"]),
        (
            Options(**GROUP_BY_NODE_OPTIONS, aggregations="delta"),
            {"path": "nowhere"},
            ["dates"],
        ),
        (Options(filt="node_kind:Disk"), {"base_dir": "nowhere"}, ["lists"]),
    ],
)
def test_invalid_request_is_rejected_before_spark_is_used(options, source, parts):
    with pytest.raises(InvalidRequest) as exc_info:
        run_report(None, options, **source)
    assert list(exc_info.value.faults) == parts


def test_request_table_validation_matches_per_request_validation(spark, any_data):
    requests_df = Tables(spark, any_data).requests
    options_by_id = {
        row.request_id: Options.from_columns(row.asDict())
        for row in requests_df.collect()
    }
    expected = [
        (request_id, options.mode, not options.faults(), ",".join(options.faults()))
        for request_id, options in options_by_id.items()
    ]
    assert_same_rows(validate_requests(requests_df), expected)


def test_writes_one_run_folder_per_valid_request_with_results(spark, tmp_path, caplog):
    node_options = {
        f"opt_{name}": value for name, value in GROUP_BY_NODE_OPTIONS.items()
    }
    requests = [
        {
            "request_id": 1,
            "opt_header": True,
            **node_options,
            "opt_order": "node_name",
            "opt_asc": "0",
        },
        {"request_id": 2, "opt_header": True, "opt_keys": "site"},
        {"request_id": 3, "opt_header": True, "opt_filt": "node_name:absent"},
        {
            "request_id": 4,
            "opt_header": False,
            **node_options,
            "opt_aggregations": "delta",
            "opt_filt": "node_kind:MSS",
        },
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            [make_replica(1), make_replica(1, node="tape"), make_replica(2)],
            requests=requests,
        ),
    )
    runner = RequestRunner(
        tables.history, tables.lookups, str(tmp_path / "out"), today=january(1)
    )
    rows_by_request = {
        request.request_id: read_run_folder_rows(run.folder)
        for request, run in runner.run(tables.requests)
    }
    assert rows_by_request == {
        1: [["node_name", "sum_br_node_files"], ["tape", "10"], ["disk_a", "10"]],
        4: [["tape", "2025-01-01", "10", "0"]],
    }
    assert len(list((tmp_path / "out").iterdir())) == 2
    assert "request 2 is refused: keys: 'site'" in caplog.text


def test_duplicate_requests_are_computed_once_and_unioned_with_constant_plan_size(
    spark, tmp_path, monkeypatch, capsys
):
    base_request = {
        f"opt_{name}": value for name, value in GROUP_BY_NODE_OPTIONS.items()
    } | {"opt_order": "node_name", "opt_asc": "0"}
    requests = [
        base_request | {"request_id": request_id, "opt_header": request_id % 2 == 0}
        for request_id in range(6)
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, [make_replica(1), make_replica(1, node="tape")], requests=requests
        ),
    )
    monkeypatch.setattr(
        "stocktake.jobs.requests.answer", answer_spy := Mock(wraps=answer)
    )
    completed_runs = RequestRunner(
        tables.history, tables.lookups, str(tmp_path / "out"), january(1)
    ).run(tables.requests)
    assert answer_spy.call_count == 1
    assert [read_run_folder_rows(run.folder)[-2:] for _, run in completed_runs] == [
        [["tape", "10"], ["disk_a", "10"]]
    ] * 6

    def count_plan_lines(runs):
        union_aggregate_runs(spark, runs).explain()
        return len(capsys.readouterr().out.splitlines())

    assert count_plan_lines(completed_runs[:2]) == count_plan_lines(completed_runs)
    expected = [
        (request_id, node, "br_node_files", "sum", 10)
        for request_id in range(6)
        for node in ("disk_a", "tape")
    ]
    assert_same_rows(union_aggregate_runs(spark, completed_runs), expected)
