"""Compute storage gains and losses between the ends of consecutive intervals.

A replica's ``stock`` is its closing value for an interval: the measure of its latest row on the
interval's last day, or 0 if it has no row that day. Timestamp ties are broken by the highest
measure, with nulls ranked lowest. Its *delta* is the closing value minus that of the previous
interval, taken as 0 before the first interval. A delta to or from a null closing value counts
as 0. Null block and node names are treated as regular key values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from stocktake.functions.days import utc_day
from stocktake.functions.measures import gain, loss, measure_sum, zero_if_null
from stocktake.operators.grouping import aggregate_by
from stocktake.operators.transitions import transitions
from stocktake.plans.period import Intervals
from stocktake.schema import REPLICA_KEY, SNAPSHOT_SCHEMA


def delta_input_ddl(measure: str) -> str:
    """Return the DDL schema of the input columns needed to compute a delta of ``measure``."""
    measure_type = SNAPSHOT_SCHEMA[measure].dataType.simpleString()
    return (
        f"block_name string, node_name string, now_sec double, {measure} {measure_type}"
    )


def node_delta_ddl(measure: str) -> str:
    """Return the DDL schema of the :func:`node_delta` output."""
    total_type = "double" if measure.endswith("_bytes") else "bigint"
    return f"node_name string, date string, delta_plus {total_type}, delta_minus {total_type}"


def assign_intervals(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Filter rows to the period and add ``day``, ``interval_no`` and ``on_last_day``."""
    return (
        df.filter(intervals.period.covers())
        .withColumn("day", utc_day())
        .withColumn("interval_no", intervals.number(col("day")))
        .withColumn("on_last_day", col("day") == intervals.last_day(col("interval_no")))
    )


def get_latest_replica_rows(
    df: DataFrame, measure: str, *group_columns: str
) -> DataFrame:
    """Return ``now_sec`` and ``measure`` from the latest row per replica and ``group_columns``."""
    keys = [*REPLICA_KEY, *group_columns]
    readings_df = df.select(*keys, struct("now_sec", measure).alias("reading"))
    return aggregate_by(readings_df, keys, F.max("reading").alias("newest")).select(
        *keys, "newest.*"
    )


def replica_delta(df: DataFrame, intervals: Intervals, measure: str) -> DataFrame:
    """Compute ``stock``, ``delta_plus`` and ``delta_minus`` per replica and ``interval_no``.

    A replica appears in every interval in which it has rows, and in the following interval.
    """
    reading = when(col("on_last_day"), struct("now_sec", measure))
    readings_df = assign_intervals(df, intervals).withColumn("reading", reading)
    closing_value = _stock(col("reading"), measure)
    delta = closing_value - _stock(col("previous_reading"), measure)
    return transitions(readings_df, "interval_no", intervals.count, ["reading"]).select(
        *REPLICA_KEY,
        "interval_no",
        closing_value.alias("stock"),
        gain(delta).alias("delta_plus"),
        loss(delta).alias("delta_minus"),
    )


def node_delta(df: DataFrame, intervals: Intervals, measure: str) -> DataFrame:
    """Sum gains and losses per node and interval. ``date`` is the last day of the interval.

    Closing values depend only on each interval's last day, so only those rows are shuffled by replica:
    a seventh of the history for weekly intervals. The other days are read only for their node names.
    """
    deltas_df = replica_delta(df.filter(intervals.on_last_days()), intervals, measure)
    if intervals.days > 1:
        deltas_df = deltas_df.unionByName(
            _reporting_nodes(df, intervals), allowMissingColumns=True
        )
    return (
        deltas_df.groupBy("node_name", "interval_no")
        .agg(
            *(
                zero_if_null(measure_sum(measure, column)).alias(column)
                for column in ("delta_plus", "delta_minus")
            )
        )
        .withColumn("date", intervals.last_day(col("interval_no")).cast("string"))
        .select("node_name", "date", "delta_plus", "delta_minus")
    )


def _stock(reading: Column, measure: str) -> Column:
    """Return the reading's measure, or 0 if there is no reading.

    File counts are widened to bigint so that their differences cannot overflow.
    """
    return when(reading.isNull(), lit(0).cast("bigint")).otherwise(reading[measure])


def _reporting_nodes(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Pair each node with every interval in which it has rows, and with the following interval."""
    interval_no = col("interval_no")
    return (
        assign_intervals(df, intervals)
        .select("node_name", interval_no)
        .distinct()
        .withColumn("interval_no", explode(array(interval_no, interval_no + 1)))
        .filter(interval_no <= intervals.count)
    )
