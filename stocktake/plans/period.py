"""UTC date ranges and their division into fixed-length intervals."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, datediff, expr, least, lit

from stocktake.functions.days import date_literal, day_end, day_start, utc_day

# Maximum number of separate time ranges to push down to a scan for row group pruning.
MAX_SCAN_RANGES = 100


@dataclass(frozen=True)
class Period:
    """The days from ``first`` to ``last``, both included. A reversed period is empty."""

    first: date
    last: date

    @classmethod
    def of_day(cls, day: date) -> "Period":
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse ``<first>..<last>``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def widen(
        self, days: Collection[date], before: int = 0, after: int = 0
    ) -> list[date]:
        """Pad each of ``days`` by ``before`` and ``after`` days, and return the sorted dates within the period."""
        padded = {
            day.toordinal() + offset
            for day in days
            for offset in range(-before, after + 1)
        }
        return [
            date.fromordinal(day)
            for day in sorted(padded)
            if self.first.toordinal() <= day <= self.last.toordinal()
        ]

    def covers(self, time_col: str = "now_sec") -> Column:
        """Check whether a time is in the period. Compares raw epoch seconds, so Parquet can skip row groups."""
        return expr(
            f"{time_col} >= {day_start(self.first)}d AND {time_col} < {day_end(self.last)}d"
        )

    def includes(self, day: Column) -> Column:
        """Check whether a date or yyyy-MM-dd string is in the period."""
        return day.between(self.first.isoformat(), self.last.isoformat())


ALL_TIME = Period(date.min, date.max)


def build_day_filter(days: Collection[date]) -> Column:
    """Build a filter for ``now_sec`` on any of ``days``, using epoch-second ranges for predicate pushdown."""
    periods: list[Period] = []
    for day in sorted(set(days)):
        is_consecutive = periods and (day - periods[-1].last).days == 1
        periods.append(Period(periods.pop().first if is_consecutive else day, day))
    return _any_of([period.covers() for period in periods])


def is_in_days(day: str, days: Collection[date]) -> Column:
    """Check whether the value of a date or yyyy-MM-dd string column is in ``days``."""
    return col(day).cast("string").isin([value.isoformat() for value in days])


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, keeping the expression shallow for long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


@dataclass(frozen=True)
class Intervals:
    """A period split into intervals of ``days`` days, numbered from 1. The last may be shorter."""

    period: Period
    days: int = 1

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"an interval lasts at least one day, not {self.days}")

    @classmethod
    def parse(cls, text: str) -> "Intervals":
        """Parse ``<first>..<last>/<days>``. The interval length defaults to one day."""
        period, _, days = text.partition("/")
        return cls(Period.parse(period), int(days or 1))

    def __str__(self) -> str:
        return f"{self.period}/{self.days}"

    @property
    def count(self) -> int:
        return -(-self.period.days // self.days)

    @property
    def _length(self) -> int:
        """The interval length, capped at the period length so that date arithmetic cannot overflow."""
        return max(1, min(self.days, self.period.days))

    def number(self, day: Column) -> Column:
        """Return the 1-based interval number for a day in the period."""
        return (datediff(day, date_literal(self.period.first)) / self._length).cast(
            "int"
        ) + 1

    def first_day(self, interval_no: Column) -> Column:
        return date_add(
            date_literal(self.period.first), (interval_no - 1) * self._length
        )

    def last_day(self, interval_no: Column) -> Column:
        return least(
            date_add(self.first_day(interval_no), self._length - 1),
            date_literal(self.period.last),
        )

    def on_last_days(self) -> Column:
        """Check whether ``now_sec`` falls on the last day of an interval."""
        if self.days == 1:
            return self.period.covers()
        if self.count > MAX_SCAN_RANGES:
            return self.period.covers() & (
                utc_day() == self.last_day(self.number(utc_day()))
            )
        end_offsets = (
            min(interval_no * self.days, self.period.days)
            for interval_no in range(1, self.count + 1)
        )
        return build_day_filter(
            [self.period.first + timedelta(days=offset - 1) for offset in end_offsets]
        )
