"""Report request types: grouped aggregations and per-node deltas (gains and losses)."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from stocktake.plans.period import Intervals
from stocktake.schema import KEYS, MEASURES, OCCUPANCY_KEYS

AGGREGATIONS = ("sum", "count", "min", "max", "first", "last", "mean")

DEFAULT_KEYS = ("dataset_name", "node_name")
DEFAULT_MEASURES = ("block_files", "block_bytes")
DEFAULT_AGGREGATION = "sum"


class InvalidRequest(ValueError):
    """Reports all validation errors of a request. ``faults`` maps each invalid field to its error message."""

    def __init__(self, errors: Mapping[str, str]):
        super().__init__(
            "; ".join(
                f"{field_name}: {message}" for field_name, message in errors.items()
            )
        )
        self.faults = dict(errors)


def check_allowed_names(
    field_name: str, names: Iterable[str], allowed: Collection[str]
) -> dict[str, str]:
    """Return an error keyed by ``field_name`` if any name is not in ``allowed``, otherwise an empty dict."""
    unknown = [repr(name) for name in dict.fromkeys(names) if name not in allowed]
    return (
        {field_name: f"{', '.join(unknown)} not among {', '.join(allowed)}"}
        if unknown
        else {}
    )


def result_column_name(measure: str, aggregation: str) -> str:
    """Return the output column name for an aggregated measure, such as ``sum_block_bytes``."""
    return f"{aggregation}_{measure}"


@dataclass(frozen=True)
class AggregateRequest:
    """Group snapshot rows by ``keys`` and aggregate measures.

    Attributes:
        keys: stored or derived grouping keys; if empty, the result is one grand total.
        pairs: (measure, aggregation) for each result column. A measure may appear several times.
        order: (name, ascending) to sort by. A name is a key, a result column or a measure, which
            resolves to its last result column. Null sorts lowest, and the keys break ties.
        filters: keeps the rows in which every given key has the given value.
        drop_empty_keys: drops the groups with a key that is null, empty or labelled "null".
        latest_per_day: uses only the latest snapshot of each day, to avoid double counting.
    """

    keys: Sequence[str] = DEFAULT_KEYS
    pairs: Sequence[tuple[str, str]] = tuple(
        (measure, DEFAULT_AGGREGATION) for measure in DEFAULT_MEASURES
    )
    order: Sequence[tuple[str, bool]] = ()
    filters: Mapping[str, str] = field(default_factory=dict)
    drop_empty_keys: bool = False
    latest_per_day: bool = False

    def __post_init__(self) -> None:
        errors = {
            **check_allowed_names("keys", self.keys, KEYS),
            **check_allowed_names(
                "results", (measure for measure, _ in self.pairs), MEASURES
            ),
            **check_allowed_names(
                "aggregations",
                (aggregation for _, aggregation in self.pairs),
                AGGREGATIONS,
            ),
            **check_allowed_names(
                "order", (name for name, _ in self.order), self.sort_columns
            ),
            **check_allowed_names("filters", self.filters, KEYS),
        }
        if not self.pairs:
            errors["results"] = "at least one measure is needed"
        if errors:
            raise InvalidRequest(errors)

    @property
    def used_keys(self) -> set[str]:
        return {*self.keys, *self.filters}

    @property
    def sort_columns(self) -> dict[str, str]:
        """A mapping from each name that the report can be sorted by to its output column."""
        columns = [*self.keys, *(result_column_name(*pair) for pair in self.pairs)]
        return {name: name for name in columns} | {
            pair[0]: result_column_name(*pair) for pair in self.pairs
        }


@dataclass(frozen=True)
class DeltaRequest:
    """Compute each node's gains and losses in ``measure`` per interval.

    Rows excluded by ``filters`` are treated as absent.
    """

    intervals: Intervals
    measure: str = "br_node_bytes"
    filters: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        errors = check_allowed_names(
            "results", [self.measure], MEASURES
        ) | check_allowed_names("filters", self.filters, KEYS)
        if errors:
            raise InvalidRequest(errors)

    @property
    def used_keys(self) -> set[str]:
        return set(self.filters)


Request = AggregateRequest | DeltaRequest

# The main occupancy report and its daily time series.
OCCUPANCY = AggregateRequest(OCCUPANCY_KEYS, (("br_node_bytes", "sum"),))
DAILY_OCCUPANCY = AggregateRequest(("now", *OCCUPANCY_KEYS), OCCUPANCY.pairs)
