"""Builds the report for a request from snapshot rows, regardless of their source."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    desc,
    lit,
    struct,
    try_divide,
)

from stocktake.functions.days import parse_date
from stocktake.functions.measures import measure_sum
from stocktake.operators.delta import node_delta
from stocktake.operators.enrich import NAME_PARTS, has_name_part, with_derived_keys
from stocktake.operators.holdings import DailyHoldings
from stocktake.plans.period import Period
from stocktake.plans.request import (
    AggregateRequest,
    DeltaRequest,
    Request,
    result_column_name,
)
from stocktake.schema import NULL_LABEL
from stocktake.sources.lookups import NO_LOOKUPS, Lookups

# Sort order for the first and last aggregations. The measure itself breaks the remaining ties.
ROW_ORDER = ("now_sec", "block_name", "node_id", "block_id")


def answer(
    rows: DataFrame, request: Request, lookups: Lookups = NO_LOOKUPS
) -> DataFrame:
    """Build the report for ``request``, computing only the derived keys it references."""
    selected_df = select_rows(rows, request, lookups)
    if isinstance(request, DeltaRequest):
        return node_delta(selected_df, request.intervals, request.measure)
    return _aggregate(with_derived_keys(selected_df, request.keys, lookups), request)


def select_rows(
    rows: DataFrame, request: Request, lookups: Lookups = NO_LOOKUPS
) -> DataFrame:
    """Select the input rows for a request."""
    if isinstance(request, DeltaRequest):
        rows = rows.filter(request.intervals.period.covers())
    elif request.latest_per_day:
        rows = DailyHoldings(rows).closing_rows()
    return apply_filters(rows, request.filters, lookups)


def apply_filters(
    rows: DataFrame, filters: Mapping[str, str], lookups: Lookups = NO_LOOKUPS
) -> DataFrame:
    """Keep the rows in which every key of ``filters`` equals its value. Nulls never match.

    Where a derived key implies a predicate on a stored column, that predicate is pushed down to the scan.
    """
    for key, value in filters.items():
        if key == "now":
            day = parse_date(str(value))
            rows = rows.filter(Period.of_day(day).covers() if day else lit(False))
        elif key == "now_sec":
            rows = rows.filter(col(key) == lit(value).try_cast("double"))
        elif key in NAME_PARTS:
            rows = rows.filter(has_name_part(key, value))
        else:
            rows = with_derived_keys(rows, [key], lookups).filter(col(key) == value)
    return rows


def _aggregate(rows: DataFrame, request: AggregateRequest) -> DataFrame:
    keys = list(dict.fromkeys(request.keys))
    agg_exprs = {
        result_column_name(*pair): _aggregation(*pair, keys) for pair in request.pairs
    }
    if request.drop_empty_keys:
        agg_exprs["_keyed"] = _has_all_keys(keys)
    report_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    if request.drop_empty_keys:
        report_df = report_df.filter("_keyed").drop("_keyed")
    if "now" in keys:
        report_df = report_df.withColumn("now", col("now").cast("string"))
    return sort_report(report_df, request)


def sort_report(report_df: DataFrame, request: Request) -> DataFrame:
    """Sort the report if the request specifies an order. The grouping keys break ties."""
    if isinstance(request, DeltaRequest) or not request.order:
        return report_df
    sort_exprs = [
        (asc if ascending else desc)(request.sort_columns[name])
        for name, ascending in request.order
    ]
    return report_df.orderBy(*sort_exprs, *request.keys)


def _has_all_keys(keys: Collection[str]) -> Column:
    """Check that all of a group's keys are non-empty.

    This is an aggregate because Spark would push a plain predicate on the keys below the
    aggregation, where it would recompute every derived key several times per row.
    """
    non_empty_checks = (~col(key).cast("string").isin("", NULL_LABEL) for key in keys)
    return bool_and(reduce(and_, non_empty_checks, lit(True)))


def _aggregation(measure: str, aggregation: str, keys: Collection[str]) -> Column:
    if aggregation == "sum":
        return measure_sum(measure)
    if aggregation == "mean":
        return try_divide(measure_sum(measure), count(measure))
    if aggregation in ("first", "last"):
        sort_key = struct(*(name for name in ROW_ORDER if name not in keys), measure)
        return (F.min if aggregation == "first" else F.max)(sort_key)[measure]
    return {"count": count, "min": F.min, "max": F.max}[aggregation](measure)
