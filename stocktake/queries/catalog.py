"""Discovers the built-in reports and parses their settings."""

import inspect
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from stocktake.plans.period import Intervals, Period
from stocktake.plans.request import InvalidRequest
from stocktake.queries import (
    audits,
    changes,
    deltas,
    estimates,
    network,
    occupancy,
    predictions,
    redundancy,
    reports,
    requests,
    stores,
    transfers,
)

Report = Callable[..., DataFrame]

# Format hint and parser for each setting type.
_SETTING_PARSERS = {
    str: ("TEXT", str),
    bool: ("true|false", json.loads),
    date: ("YYYY-MM-DD", date.fromisoformat),
    Period: ("FIRST..LAST", Period.parse),
    Intervals: ("FIRST..LAST/DAYS", Intervals.parse),
}

_MODULES = (
    reports,
    deltas,
    requests,
    occupancy,
    changes,
    redundancy,
    transfers,
    network,
    audits,
    stores,
    estimates,
    predictions,
)


def discover_reports() -> dict[str, Report]:
    """Return every public function defined in the report modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@dataclass(frozen=True)
class Setting:
    """A report parameter other than the SparkSession and the data directory."""

    name: str
    form: str
    read: Callable[[str], object]
    required: bool

    def __str__(self) -> str:
        return (
            f"{self.name}={self.form}"
            if self.required
            else f"[{self.name}={self.form}]"
        )


def get_report_settings(report: Report) -> list[Setting]:
    settings = []
    for param in list(inspect.signature(report).parameters.values())[2:]:
        param_type, *_ = get_args(param.annotation) or [param.annotation]
        settings.append(
            Setting(
                param.name,
                *_SETTING_PARSERS[param_type],
                required=param.default is param.empty,
            )
        )
    return settings


def parse_settings(report: Report, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into arguments, or raise :class:`InvalidRequest` with all validation errors."""
    settings = {setting.name: setting for setting in get_report_settings(report)}
    raw_args = dict(assignment.partition("=")[::2] for assignment in assignments)
    parsed_args = {}
    errors = {
        name: f"give {setting}"
        for name, setting in settings.items()
        if setting.required and name not in raw_args
    }
    for name, raw_value in raw_args.items():
        if name not in settings:
            errors[name] = (
                f"{report.__name__} takes {', '.join(settings) or 'no settings'}"
            )
            continue
        try:
            parsed_args[name] = settings[name].read(raw_value)
        except ValueError:
            errors[name] = f"{raw_value!r} is not written like {settings[name].form}"
    if errors:
        raise InvalidRequest(errors)
    return parsed_args
