"""Tests for enrichment with derived key columns."""

import re
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException

from stocktake import Lookups
from stocktake.functions.days import directory_date, directory_date_column
from stocktake.operators.enrich import (
    DATASET_NAME_PATTERN,
    NAME_PARTS,
    enrich,
    has_name_part,
    with_name_parts,
)
from tests.builders import make_history_df, make_lookups, make_replica, write_lines
from tests.compare import assert_same_rows, values

DATASET_NAME_CASES = {
    "/Beam/Era1-v1/RAW": ("Beam", "Era1", "v1", "RAW"),
    "/P/B-C-D/E": ("P", "B", "C-D", "E"),
    "/P-Q/Live/E": ("null", "null", "null", "null"),
    "/P/-v1/E": ("P", "null", "v1", "E"),
    "/P/x^y-v1/E": ("null", "null", "null", "null"),
    "/P/B-C/": ("P", "B", "C", "null"),
    "/P/Ära-C/raw ": ("P", "Ära", "C", "raw "),
    "/P/B-C/E/F": ("null", "null", "null", "null"),
    "": ("null", "null", "null", "null"),
    None: (None, None, None, None),
}


def _create_dataset_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], "dataset_name string")


def test_parses_valid_and_malformed_dataset_names(spark):
    assert_same_rows(
        with_name_parts(_create_dataset_names_df(spark, DATASET_NAME_CASES)),
        [(name, *parts) for name, parts in DATASET_NAME_CASES.items()],
    )


def test_name_parts_match_regex_groups(spark):
    names = [
        "".join(chars)
        for length in range(8)
        for chars in product("/-^ä", repeat=length)
    ]
    matches = {name: re.match(DATASET_NAME_PATTERN, name) for name in names}
    groups = {
        name: match.groups() if match else [""] * 4 for name, match in matches.items()
    }
    expected = [
        (name, *(part or "null" for part in parts)) for name, parts in groups.items()
    ]
    assert_same_rows(with_name_parts(_create_dataset_names_df(spark, names)), expected)


@pytest.mark.parametrize("part", ["acquisition_era", "data_tier"])
@pytest.mark.parametrize("label", ["B", "E", "raw ", "null", ""])
def test_name_part_filter_matches_derived_value(spark, part, label):
    expected = [
        (name,)
        for name, parts in DATASET_NAME_CASES.items()
        if parts[NAME_PARTS.index(part)] == label
    ]
    assert_same_rows(
        _create_dataset_names_df(spark, DATASET_NAME_CASES).filter(
            has_name_part(part, label)
        ),
        expected,
    )


def test_derived_date_uses_utc_and_calendar_year(spark, lookups):
    rows = [
        make_replica(-1),
        make_replica(0, hour=23.9999),
        make_replica(1, hour=0),
        make_replica(now_sec=-0.5),
        make_replica(now_sec=None),
    ]
    days = values(enrich(make_history_df(spark, *rows), lookups), "now")
    assert days == [None, "1969-12-31", "2024-12-30", "2024-12-31", "2025-01-01"]


def test_directory_date_parsing_matches_in_python_and_spark(spark):
    names = [
        "time=2025-01-31_02h",
        "a2025-02-03b2025-02-10",
        "2025-02-30_2025-03-01",
        "0000-01-01",
        "12025-01-011",
        "",
    ]
    dates_df = _create_dataset_names_df(spark, names).select(
        "dataset_name", directory_date_column("dataset_name")
    )
    assert_same_rows(dates_df, [(name, directory_date(name)) for name in names])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_lookup_join_uses_last_entry_per_id_and_preserves_row_count(
    spark, max_broadcast_bytes
):
    history_df = make_history_df(
        spark,
        *[make_replica(node_id=7, br_user_group_id=2)] * 2,
        make_replica(node_id=None, br_user_group_id=None),
        make_replica(node_id=99, br_user_group_id=99),
    )
    enriched_df = enrich(
        history_df, make_lookups(spark, max_broadcast_bytes=max_broadcast_bytes)
    )
    expected = [
        ("fields", "MSS"),
        ("fields", "MSS"),
        ("null", "null"),
        ("unknown", "unknown"),
    ]
    assert_same_rows(enriched_df.select("br_user_group", "node_kind"), expected)


def test_strict_lookups_reject_unmatched_id_but_allow_null_id(spark):
    strict_lookups = make_lookups(spark, strict=True)
    assert values(
        enrich(make_history_df(spark, make_replica(node_id=None)), strict_lookups),
        "node_kind",
    ) == ["null"]
    with pytest.raises(SparkRuntimeException, match="node_id 99 is not listed"):
        enrich(
            make_history_df(spark, make_replica(node_id=99)), strict_lookups
        ).collect()


def test_lookups_are_read_from_csv_in_line_order(spark, tmp_path):
    write_lines(tmp_path / "groups.csv", "1,zeta", '2,"a, b"', "1,älpha ")
    write_lines(tmp_path / "nodes.csv", "7,tape,MSS,robot", "7,tape,Buffer,")
    lookups = Lookups.from_csv(
        spark, str(tmp_path / "groups.csv"), str(tmp_path / "nodes.csv")
    )
    assert_same_rows(lookups.groups(), [(1, "älpha "), (2, "a, b")])
    assert_same_rows(lookups.nodes(), [(7, "Buffer", None)])


def test_verbose_prints_schema_and_first_rows(spark, lookups, capsys):
    enrich(make_history_df(spark, make_replica()), lookups, verbose=True)
    stdout = capsys.readouterr().out
    assert "node_kind: string" in stdout and "optics" in stdout
