"""Derive UTC dates from epoch seconds and directory names, independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, regexp_extract, substring

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Date format used in options and snapshot directory names.
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Captures a date unless it is in year 0, which Spark accepts but Python's calendar does not.
_DATE_GROUP = f"(?:0000-[0-9]{{2}}-[0-9]{{2}}|({DATE_PATTERN}))"

_EPOCH = date(1970, 1, 1)


def day_start(day: date) -> float:
    """Return midnight UTC at the start of ``day``, in epoch seconds."""
    return float((day - _EPOCH).days * SECONDS_PER_DAY)


def day_end(day: date) -> float:
    """Return the exclusive end of ``day`` (the next midnight UTC), in epoch seconds."""
    return day_start(day) + SECONDS_PER_DAY


def date_literal(day: date) -> Column:
    """Return a date literal column. Unlike ``lit``, it is exact for every year from 1 to 9999."""
    return expr(f"DATE '{day.isoformat()}'")


def utc_day(epoch_col: str = "now_sec") -> Column:
    """Convert a column of epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    in_range = (
        f"{epoch_col} >= {day_start(date.min)}d AND {epoch_col} < {day_end(date.max)}d"
    )
    return expr(
        f"IF({in_range}, date_from_unix_date(int(floor({epoch_col} / {SECONDS_PER_DAY}))), NULL)"
    )


def month_of(date_col: str) -> Column:
    """Format a date column as yyyy-MM."""
    return substring(col(date_col).cast("string"), 1, 7)


def parse_date(text: str) -> date | None:
    """Parse ``text`` strictly as a yyyy-mm-dd date, returning None if it is invalid."""
    try:
        return date.fromisoformat(text) if re.fullmatch(DATE_PATTERN, text) else None
    except ValueError:
        return None


def parse_date_column(text: Column) -> Column:
    """Return the column expression equivalent of :func:`parse_date`."""
    return _extract_first_date(text, rf"\A{_DATE_GROUP}\z")


def directory_date(name: str) -> date | None:
    """Extract the first yyyy-mm-dd date from a directory name, returning None if it is missing or invalid."""
    match = re.search(DATE_PATTERN, name)
    return parse_date(match.group()) if match else None


def directory_date_column(name: str = "snapshot_dir") -> Column:
    """Return the column expression equivalent of :func:`directory_date`."""
    return _extract_first_date(col(name), _DATE_GROUP)


def _extract_first_date(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("date")
