"""Parses and validates user-supplied report options and converts them to a request."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import cycle

from stocktake.functions.days import parse_date
from stocktake.plans.period import Intervals, Period
from stocktake.plans.request import (
    AGGREGATIONS,
    DEFAULT_AGGREGATION,
    DEFAULT_KEYS,
    DEFAULT_MEASURES,
    AggregateRequest,
    DeltaRequest,
    InvalidRequest,
    Request,
    check_allowed_names,
)
from stocktake.schema import KEY_ALIASES, KEYS, MEASURES

AGGREGATE, DELTA = "aggregate", "delta"

ACCEPTED_KEYS = (*KEYS, *KEY_ALIASES)
ACCEPTED_AGGREGATIONS = (*AGGREGATIONS, DELTA)
INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"


def _entries(text: str | None) -> list[str]:
    return [entry.strip(string.whitespace) for entry in text.split(",")] if text else []


def _resolve_alias(name: str) -> str:
    return KEY_ALIASES.get(name, name)


@dataclass(frozen=True)
class Options:
    """Options for one invocation of the report tool. An option that is None or empty is unset.

    Lists are comma-separated and their entries trimmed; keys and results are also lower-cased.

    Attributes:
        fromdate, todate: yyyy-mm-dd, inclusive. If either is missing, both default to today.
        keys: the grouping keys.
        results: the measures.
        aggregations: paired with the results in order, cycling if the list is shorter.
            ``delta`` anywhere in the list requests gains and losses per node instead.
        order: keys and results to sort by.
        asc: 1 or 0 for each name in ``order``; anything else sorts all of them ascending.
        interval: the delta interval length in days; values below 1 are clamped to 1.
        filt: a ``key:value`` filter, used verbatim. An empty value keeps all rows.
        header: whether CSV files include a header row.
        drop_empty_keys, latest_per_day: see :class:`AggregateRequest`.
    """

    fromdate: str | None = None
    todate: str | None = None
    keys: str | None = None
    results: str | None = None
    aggregations: str | None = None
    order: str | None = None
    asc: str | None = None
    interval: str | None = None
    filt: str | None = None
    header: bool = False
    drop_empty_keys: bool = False
    latest_per_day: bool = False

    @classmethod
    def from_columns(cls, row: Mapping[str, object]) -> "Options":
        """Build options from the ``opt_<name>`` columns of a request table row."""
        return cls(
            **{
                name.removeprefix("opt_"): value
                for name, value in row.items()
                if name.startswith("opt_")
            }
        )

    @property
    def mode(self) -> str:
        return DELTA if DELTA in self._aggregations else AGGREGATE

    @property
    def has_dates(self) -> bool:
        return bool(self.fromdate and self.todate)

    def faults(self) -> dict[str, str]:
        """Return an error message for each failed check, or an empty dict if the options are valid."""
        errors = {}
        if self.has_dates and not (
            parse_date(self.fromdate) and parse_date(self.todate)
        ):
            errors["dates"] = (
                f"{self.fromdate!r} and {self.todate!r} must both be real yyyy-mm-dd dates"
            )
        errors |= check_allowed_names("keys", self._keys, ACCEPTED_KEYS)
        errors |= check_allowed_names("results", self._results, MEASURES)
        errors |= check_allowed_names(
            "aggregations", self._aggregations, ACCEPTED_AGGREGATIONS
        )
        errors |= check_allowed_names(
            "order", _entries(self.order), self._keys + self._results
        )
        if self.filt and self.filt.count(":") != 1:
            errors["filt"] = f"{self.filt!r} is not of the form key:value"
        elif self.filt:
            errors |= check_allowed_names(
                "filt", [self.filt.partition(":")[0]], ACCEPTED_KEYS
            )
        if self.mode == DELTA:
            if self.interval and not re.fullmatch(
                INTEGER_PATTERN, self.interval, re.ASCII
            ):
                errors["interval"] = f"{self.interval!r} is not a whole number of days"
            if len(self._results) != 1:
                errors["measures"] = (
                    f"a delta takes exactly one result, not {len(self._results)}"
                )
        return errors

    def period(self, today: date | None = None) -> Period:
        """Return the requested date range. ``today`` defaults to the current UTC day."""
        self._check()
        if self.has_dates:
            return Period(parse_date(self.fromdate), parse_date(self.todate))
        return Period.of_day(today or datetime.now(UTC).date())

    def request(self, today: date | None = None) -> Request:
        """Build the request, or raise :class:`InvalidRequest` with all validation errors."""
        self._check()
        key, _, value = (self.filt or "").partition(":")
        filters = {_resolve_alias(key): value} if value else {}
        if self.mode == DELTA:
            intervals = Intervals(self.period(today), max(1, int(self.interval or 1)))
            return DeltaRequest(intervals, self._results[0], filters)
        last_aggregation_by_measure = dict(
            zip(self._results, cycle(self._aggregations))
        )
        return AggregateRequest(
            keys=tuple(map(_resolve_alias, self._keys)),
            pairs=tuple(last_aggregation_by_measure.items()),
            order=self._sort_order,
            filters=filters,
            drop_empty_keys=self.drop_empty_keys,
            latest_per_day=self.latest_per_day,
        )

    def _check(self) -> None:
        if errors := self.faults():
            raise InvalidRequest(errors)

    @property
    def _keys(self) -> list[str]:
        return [name.lower() for name in _entries(self.keys) or DEFAULT_KEYS]

    @property
    def _results(self) -> list[str]:
        return [name.lower() for name in _entries(self.results) or DEFAULT_MEASURES]

    @property
    def _aggregations(self) -> list[str]:
        return _entries(self.aggregations) or [DEFAULT_AGGREGATION]

    @property
    def _sort_order(self) -> tuple[tuple[str, bool], ...]:
        names = _entries(self.order)
        flags = _entries(self.asc)
        flags_valid = len(flags) == len(names) and set(flags) <= {"0", "1"}
        return tuple(
            (_resolve_alias(name), not flags_valid or flags[i] == "1")
            for i, name in enumerate(names)
        )
