"""Tests for parsing and validating report options before any data is read."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocktake import (
    AggregateRequest,
    DeltaRequest,
    Intervals,
    InvalidRequest,
    Options,
    Period,
)
from stocktake.functions.days import directory_date, parse_date
from tests.builders import january

WEEK_OPTIONS = {"fromdate": "2025-01-01", "todate": "2025-01-07"}


def test_defaults_sum_blocks_per_dataset_and_node():
    request = Options().request()
    assert request.keys == ("dataset_name", "node_name")
    assert request.pairs == (("block_files", "sum"), ("block_bytes", "sum"))
    assert not request.order and not request.filters


@pytest.mark.parametrize(
    "dates", [{}, {"fromdate": "2025-01-01"}, {"fromdate": "", "todate": "no date"}]
)
def test_period_defaults_to_today_unless_both_dates_are_set(dates):
    assert Options(**dates).period(today=january(9)) == Period.of_day(january(9))


def test_default_period_uses_current_utc_date():
    before = datetime.now(UTC).date()
    assert before <= Options().period().first <= datetime.now(UTC).date()


def test_keys_and_results_are_trimmed_and_lowercased():
    request = Options(
        keys=" NOW , br_is_custiodial", results="BR_NODE_BYTES ", aggregations=" max"
    ).request()
    assert (request.keys, request.pairs) == (
        ("now", "br_is_custodial"),
        (("br_node_bytes", "max"),),
    )


@pytest.mark.parametrize(
    ("results", "aggregations", "paired"),
    [
        ("block_files,block_bytes", "min,max", ["min", "max"]),
        ("block_files,block_bytes,br_src_files", "min,max", ["min", "max", "min"]),
        ("block_files", "count,max", ["count"]),
        ("block_files,block_files", "min,max", ["max"]),
    ],
)
def test_aggregations_are_cycled_or_truncated_to_match_results(
    results, aggregations, paired
):
    assert [
        name
        for _, name in Options(results=results, aggregations=aggregations)
        .request()
        .pairs
    ] == paired


@pytest.mark.parametrize(
    ("asc", "ascending"),
    [
        ("0, 1", [False, True]),
        (None, [True, True]),
        ("0", [True, True]),
        ("0,x", [True, True]),
    ],
)
def test_sort_defaults_to_ascending_unless_every_column_has_a_valid_flag(
    asc, ascending
):
    assert [
        flag
        for _, flag in Options(order="node_name,block_bytes", asc=asc).request().order
    ] == ascending


@pytest.mark.parametrize(
    ("filt", "filters"),
    [
        ("node_name: A ", {"node_name": " A "}),
        ("node_name:", {}),
        ("br_is_custiodial:y", {"br_is_custodial": "y"}),
    ],
)
def test_filter_value_is_preserved_verbatim(filt, filters):
    assert Options(filt=filt).request().filters == filters


@pytest.mark.parametrize(
    ("interval", "days"), [(None, 1), (" 3 ", 3), ("0", 1), ("-4", 1)]
)
def test_delta_anywhere_in_aggregations_creates_delta_request(interval, days):
    request = Options(
        **WEEK_OPTIONS,
        results="br_node_files",
        aggregations="sum, delta",
        interval=interval,
    ).request()
    assert request == DeltaRequest(
        Intervals(Period(january(1), january(7)), days), "br_node_files"
    )


@pytest.mark.parametrize(
    ("call", "part"),
    [
        ({"fromdate": "2025-02-30", "todate": "2025-03-01"}, "dates"),
        ({"fromdate": "2025-1-1", "todate": "2025-03-01"}, "dates"),
        ({"keys": "node_name,"}, "keys"),
        ({"results": "bytes"}, "results"),
        ({"aggregations": "SUM"}, "aggregations"),
        ({"order": "data_tier"}, "order"),
        ({"filt": "node_kind=Disk"}, "filt"),
        ({"filt": "node_kind:Disk:MSS"}, "filt"),
        ({"filt": "Node_Kind:Disk"}, "filt"),
        (
            {"aggregations": "delta", "results": "block_bytes", "interval": "1.5"},
            "interval",
        ),
        ({"aggregations": "delta"}, "measures"),
    ],
)
def test_detects_each_invalid_option(call, part):
    assert list(Options(**call).faults()) == [part]


def test_single_exception_reports_all_validation_errors():
    options = Options(
        "then",
        "now",
        "site",
        "size,files",
        "avg,delta",
        "rank",
        None,
        "often",
        "owner:me",
    )
    with pytest.raises(
        InvalidRequest, match="'site'.*'size', 'files'.*'avg'.*'rank'.*'owner'.*'often'"
    ) as exc_info:
        options.request()
    assert (
        ",".join(exc_info.value.faults)
        == "dates,keys,results,aggregations,order,filt,interval,measures"
    )


def test_directly_constructed_requests_are_validated():
    with pytest.raises(InvalidRequest) as exc_info:
        AggregateRequest(
            ["site"],
            [("block_bytes", "delta")],
            [("block_files", True)],
            {"owner": "me"},
        )
    assert list(exc_info.value.faults) == ["keys", "aggregations", "order", "filters"]
    with pytest.raises(InvalidRequest, match="results"):
        DeltaRequest(Intervals(Period.of_day(january(1))), "node_id")
    with pytest.raises(ValueError, match="at least one day"):
        Intervals(Period.of_day(january(1)), 0)


@given(
    st.lists(st.none() | st.text(",: 01deltanow", max_size=12), min_size=9, max_size=9)
)
def test_arbitrary_input_returns_request_or_raises_invalid_request(raw_options):
    options = Options(*raw_options)
    if options.faults():
        with pytest.raises(InvalidRequest):
            options.request()
    else:
        assert isinstance(options.request(), AggregateRequest | DeltaRequest)


@given(st.dates())
def test_date_parsing_round_trips(day):
    assert (
        parse_date(day.isoformat())
        == directory_date(f"time={day.isoformat()}_copied_2020-01-01")
        == day
    )


def test_widen_is_clamped_to_period_bounds():
    period = Period(january(1), january(9))
    assert period.widen([january(1), january(5)], before=1, after=1) == list(
        map(january, [1, 2, 4, 5, 6])
    )
    assert (
        Period(date.min, date.max).widen([date.min, date.max], before=1)[0] == date.min
    )
