"""Diagnostic views for delta reports: interval coverage, closing sizes, and retained or removed replicas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from stocktake.functions.days import utc_day
from stocktake.operators.delta import assign_intervals, get_latest_replica_rows
from stocktake.operators.transitions import transitions
from stocktake.plans.period import Intervals
from stocktake.schema import REPLICA_KEY


def compute_interval_coverage(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Return each interval's date range with its snapshot and row counts.

    If ``end_covered`` is false, the last day has no snapshot and a delta report shows all data as lost.
    """
    snapshots = assign_intervals(df.groupBy("now_sec").count(), intervals)
    coverage = snapshots.groupBy("interval_no").agg(
        count_distinct("day").alias("snapshot_days"),
        count("*").alias("snapshots"),
        F.sum("count").alias("row_count"),
        bool_or("on_last_day").alias("end_covered"),
    )
    interval_no = col("id").cast("int")
    calendar = df.sparkSession.range(1, intervals.count + 1).select(
        interval_no.alias("interval_no"),
        intervals.first_day(interval_no).alias("first_day"),
        intervals.last_day(interval_no).alias("last_day"),
    )
    return calendar.join(coverage, "interval_no", "left").fillna(0).fillna(False)


def compute_closing_stock(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Return each replica's latest size per interval and its closing size (0 if absent on the last day)."""
    latest_df = get_latest_replica_rows(
        assign_intervals(df, intervals), "br_node_bytes", "interval_no"
    )
    on_last_day = utc_day() == intervals.last_day(col("interval_no"))
    return latest_df.select(
        *REPLICA_KEY,
        "interval_no",
        utc_day().alias("newest_day"),
        col("br_node_bytes").alias("newest_bytes"),
        when(on_last_day, col("br_node_bytes")).otherwise(0).alias("stock_bytes"),
    )


def count_retained_replicas(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Count the replicas per node and interval that also appear in the next interval. Excludes the last interval."""
    return (
        transitions(assign_intervals(df, intervals), "interval_no", intervals.count)
        .filter("was_present")
        .groupBy("node_name", (col("interval_no") - 1).alias("interval_no"))
        .agg(count("*").alias("replicas"), count_if("is_present").alias("survivors"))
        .withColumn("survival_rate", expr("survivors / replicas"))
    )


def find_removed_replicas(df: DataFrame, intervals: Intervals) -> DataFrame:
    """Find replicas that are missing from an interval but were present in the previous one."""
    return (
        transitions(
            assign_intervals(df, intervals), "interval_no", intervals.count, ["day"]
        )
        .filter("NOT is_present")
        .selectExpr(*REPLICA_KEY, "interval_no", "previous_day AS last_seen_day")
    )
