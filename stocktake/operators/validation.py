"""Validates a table of raw report requests using the same rules as :class:`stocktake.Options`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

from stocktake.functions.days import parse_date_column
from stocktake.plans.options import (
    AGGREGATE,
    DELTA,
    INTEGER_PATTERN,
    ACCEPTED_AGGREGATIONS,
    ACCEPTED_KEYS,
)
from stocktake.plans.request import DEFAULT_AGGREGATION, DEFAULT_KEYS, DEFAULT_MEASURES
from stocktake.schema import MEASURES


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's ``mode``, whether it is ``valid``, and its failed checks in ``errors``."""
    parsed_df = requests_df.withColumns(
        {
            "keys": _entries(lower(_option("keys")), DEFAULT_KEYS),
            "results": _entries(lower(_option("results")), DEFAULT_MEASURES),
            "aggregations": _entries(_option("aggregations"), [DEFAULT_AGGREGATION]),
            "order": _entries(_option("order"), []),
        }
    )
    fromdate = _option("fromdate")
    todate = _option("todate")
    filter_parts = split(_option("filt"), ":")
    has_invalid_date = (
        parse_date_column(fromdate).isNull() | parse_date_column(todate).isNull()
    )
    is_delta = array_contains("aggregations", DELTA)
    error_conditions = {
        "dates": fromdate.isNotNull() & todate.isNotNull() & has_invalid_date,
        "keys": _has_unknown_names("keys", _string_array(ACCEPTED_KEYS)),
        "results": _has_unknown_names("results", _string_array(MEASURES)),
        "aggregations": _has_unknown_names(
            "aggregations", _string_array(ACCEPTED_AGGREGATIONS)
        ),
        "order": _has_unknown_names("order", concat("keys", "results")),
        "filt": (array_size(filter_parts) != 2)
        | ~array_contains(_string_array(ACCEPTED_KEYS), filter_parts[0]),
        "interval": is_delta & ~_option("interval").rlike(rf"\A{INTEGER_PATTERN}\z"),
        "measures": is_delta & (array_size("results") != 1),
    }
    errors = concat_ws(
        ",",
        *(
            when(condition, check_name)
            for check_name, condition in error_conditions.items()
        ),
    )
    return parsed_df.withColumn("errors", errors).select(
        "request_id",
        when(is_delta, DELTA).otherwise(AGGREGATE).alias("mode"),
        (col("errors") == "").alias("valid"),
        "errors",
    )


def _option(name: str) -> Column:
    return expr(f"nullif(opt_{name}, '')")


def _string_array(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")


def _entries(text: Column, default: Sequence[str]) -> Column:
    trimmed = regexp_replace(text, r"\A\s+|\s+\z", "")
    return coalesce(split(trimmed, r"\s*,\s*"), _string_array(default))


def _has_unknown_names(names: str, allowed: Column) -> Column:
    return exists(names, lambda name: ~array_contains(allowed, name))
