"""Arithmetic on file and byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, rint, when

_COARSE_UNIT = float(2**24)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def byte_sum(value: Column | str) -> Column:
    """Sum integer byte counts stored as doubles, with a result that does not depend on row order.

    A plain double sum loses precision at 9 PB, so two runs, or two days with the same
    holdings, would disagree; a long sum overflows at 9 EB. Each value is therefore split into a
    multiple of 2^24 and a small remainder. Both parts sum exactly (the first up to 2^77 bytes)
    at the speed of a double sum. Nulls are ignored, and empty or all-null input yields null.
    """
    value = _to_column(value)
    coarse = rint(value * (1 / _COARSE_UNIT)) * _COARSE_UNIT
    return F.sum(coarse) + F.sum(value - coarse)


def byte_total(value: Column | str, where: Column | None = None) -> Column:
    """Apply :func:`byte_sum` to the rows matching ``where``, returning 0 instead of null."""
    return zero_if_null(
        byte_sum(value if where is None else when(where, _to_column(value)))
    )


def measure_sum(measure: str, value: Column | str | None = None) -> Column:
    """Sum a measure, or ``value`` in that measure's unit: bytes as double, files as long."""
    sum_fn = byte_sum if measure.endswith("_bytes") else F.sum
    return sum_fn(measure if value is None else value)


def gain(delta: Column | str) -> Column:
    """Return ``delta`` if it is positive, otherwise 0. Null is treated as 0."""
    return greatest(delta, lit(0))


def loss(delta: Column | str) -> Column:
    """Return ``delta`` if it is negative, otherwise 0. Null is treated as 0."""
    return least(delta, lit(0))


def is_complete() -> Column:
    """Check whether the node holds every file of the block. False if either count is null."""
    return expr("(br_node_files >= block_files) IS TRUE")


def is_custodial() -> Column:
    """Check whether the replica is the custodial (archival) copy. The flag must be exactly ``y``."""
    return expr("br_is_custodial <=> 'y'")
