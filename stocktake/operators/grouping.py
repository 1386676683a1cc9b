"""Helpers for grouping by wide keys, such as block names or entire rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StringType, StructType

from stocktake.sinks.workspace import materialize


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` over the other columns.

    Spark uses sort-based aggregation for the maximum of a string or struct, and sorting is fast only when
    rows differ in the first eight bytes of the sort key. Block names share their dataset name as a prefix,
    so in that case a hash is prepended to the grouping keys. The original keys still determine the groups.
    """
    if not aggregates:
        return df.select(*keys).distinct()
    if not any(
        isinstance(field.dataType, StringType | StructType)
        for field in df.schema
        if field.name not in keys
    ):
        return df.groupBy(*keys).agg(*aggregates)
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column``, usually a hash of a wide key, that occur in more than one row.

    The result is materialized so that Spark knows its size and can broadcast it if it is small.
    """
    return materialize(
        df.groupBy(column).count().filter("count > 1").select(column), "repeated"
    )
