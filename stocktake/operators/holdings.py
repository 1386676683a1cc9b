"""Daily replica holdings of the federation, with duplicate exports and duplicate rows removed.

A *snapshot day* is a UTC day with any row, and its *closing snapshot* is the rows with that day's
maximum ``now_sec``. A *day's replicas* are those rows, deduplicated by non-null block and node
using each column's maximum non-null value. The *current replicas* are those of the latest day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit

from stocktake.functions.days import utc_day
from stocktake.operators.grouping import aggregate_by
from stocktake.operators.transitions import transitions
from stocktake.schema import REPLICA_KEY
from stocktake.sources.small import SMALL_TABLE_MAX_ROWS, create_local_df


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null snapshot time, block name or node name."""
    return df.filter(
        "now_sec IS NOT NULL AND block_name IS NOT NULL AND node_name IS NOT NULL"
    )


def get_latest_snapshot_time(df: DataFrame) -> float | None:
    """Return the maximum ``now_sec``. Filtering on it as a literal lets Parquet skip all other snapshots."""
    return df.agg(F.max("now_sec")).first()[0]


def get_daily_closing_times(df: DataFrame) -> dict[date, float]:
    """Map each snapshot day to the time of its closing snapshot, in date order.

    This scans a single column and collects only one row per day to the driver.
    """
    closing_times = df.groupBy(utc_day().alias("day")).agg(F.max("now_sec")).collect()
    return dict(
        sorted((day, seconds) for day, seconds in closing_times if day is not None)
    )


def snapshot_days(df: DataFrame) -> list[date]:
    """Return the UTC days that have rows, in ascending order."""
    return list(get_daily_closing_times(df))


def current_replicas(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated replicas of the latest snapshot, with ``columns``."""
    return _deduplicate_replicas(
        df.filter(col("now_sec") == get_latest_snapshot_time(df)), [], columns
    )


def _deduplicate_replicas(
    df: DataFrame, extra_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    keys = [*REPLICA_KEY, *extra_keys]
    max_exprs = (F.max(column).alias(column) for column in columns)
    return aggregate_by(
        drop_null_keys(df).selectExpr(*keys, *columns), keys, *max_exprs
    )


@dataclass(frozen=True)
class DailyHoldings:
    """A daily view of snapshot rows. ``day_no`` is the 1-based index of a snapshot day."""

    rows: DataFrame

    @cached_property
    def _closing_times(self) -> dict[date, float]:
        return get_daily_closing_times(self.rows)

    @property
    def days(self) -> list[date]:
        """The snapshot days, in ascending order."""
        return list(self._closing_times)

    @cached_property
    def calendar(self) -> DataFrame:
        """A lookup table with the ``day_no``, ``day`` and closing ``now_sec`` of every snapshot day."""
        records = [
            (day_no, *entry)
            for day_no, entry in enumerate(self._closing_times.items(), start=1)
        ]
        calendar_df = create_local_df(
            self.rows.sparkSession, records, "day_no int, day date, now_sec double"
        )
        return (
            broadcast(calendar_df)
            if len(records) <= SMALL_TABLE_MAX_ROWS
            else calendar_df
        )

    def day(self, day_no: Column) -> Column:
        """Return the date for ``day_no``, or null if it is past the last snapshot day."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return get(expr(f"CAST(array({date_literals}) AS array<date>)"), day_no - 1)

    @property
    def last_day(self) -> Column:
        return lit(max(self.days, default=None)).cast("date")

    def closing_rows(self) -> DataFrame:
        """Return the rows of every closing snapshot, not deduplicated, with ``day_no`` and ``day``."""
        return self.rows.join(self.calendar, "now_sec")

    def replicas(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return each day's deduplicated replicas, with ``day_no``, ``day`` and ``columns``."""
        replicas_df = _deduplicate_replicas(self.closing_rows(), ["day_no"], columns)
        return replicas_df.withColumn("day", self.day(col("day_no")))

    def current(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return the same result as :func:`current_replicas`, reusing the cached closing times."""
        latest_time = max(self._closing_times.values(), default=None)
        return _deduplicate_replicas(
            self.rows.filter(col("now_sec") == latest_time), [], columns
        )

    def transitions(self, columns: Sequence[str] = ()) -> DataFrame:
        """Pair each day's replicas with those of the previous snapshot day, adding ``day_no`` and ``day``.

        See :func:`stocktake.operators.transitions.transitions` for the other columns.
        """
        transitions_df = transitions(
            drop_null_keys(self.closing_rows()), "day_no", len(self.days), columns
        )
        return transitions_df.withColumn("day", self.day(col("day_no")))
