"""Transfer backlog, progress and completion times for data subscribed to each node."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    last,
    lit,
    try_divide,
    when,
)

from stocktake.functions.days import SECONDS_PER_HOUR
from stocktake.functions.measures import byte_total, gain, is_complete, zero_if_null
from stocktake.operators.holdings import DailyHoldings, drop_null_keys, snapshot_days
from stocktake.operators.ranking import exact_percentiles
from stocktake.plans.period import build_day_filter
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize


def first_complete_sec() -> Column:
    """Aggregate a replica's rows to the earliest snapshot time at which it was complete, or null if it never was."""
    return F.min(when(is_complete(), col("now_sec")))


def compute_backlog(rows: DataFrame) -> DataFrame:
    """Compute the bytes subscribed, in transfer and still missing from pending replicas, per day and node."""
    missing_bytes = expr("br_dest_bytes - br_node_bytes")
    return (
        DailyHoldings(rows)
        .replicas(["br_dest_bytes", "br_node_bytes", "br_xfer_bytes"])
        .groupBy("day", "node_name")
        .agg(
            byte_total("br_dest_bytes").alias("subscribed_bytes"),
            byte_total("br_xfer_bytes").alias("transfer_bytes"),
            count_if(missing_bytes > 0).alias("waiting_replicas"),
            byte_total(missing_bytes, where=missing_bytes > 0).alias("missing_bytes"),
        )
    )


def forecast_backlog(rows: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Estimate the days each node with a backlog needs to clear it at its recent throughput.

    Throughput sums the bytes each replica received on each snapshot day in the last ``lookback_days``, including
    replicas since deleted and excluding data produced at the node. Each replica is compared with its last known
    size, back to the snapshot before the lookback period, so gaps in the exports do not count as transfers.
    A node's initial holdings do not count either, and its throughput is measured from when it is first seen.
    ``days_to_clear`` is null if throughput is zero or unknown.
    """
    days = snapshot_days(rows)
    recent_dates = [day for day in days if (days[-1] - day).days <= lookback_days]
    holdings = DailyHoldings(
        rows.filter(build_day_filter(days[-len(recent_dates) - 1 :]))
    )
    preceding_window = (
        Window.partitionBy(*REPLICA_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def positive_delta(measure: str) -> Column:
        return gain(
            col(measure)
            - zero_if_null(last(measure, ignorenulls=True).over(preceding_window))
        )

    received_bytes = gain(
        positive_delta("br_node_bytes") - positive_delta("br_src_bytes")
    )
    baseline_day = greatest(
        F.min("day").over(Window.partitionBy("node_name")),
        lit(min(recent_dates, default=None)),
    )
    return (
        holdings.replicas(["br_dest_bytes", "br_node_bytes", "br_src_bytes"])
        .withColumns(
            {
                "received": received_bytes,
                "missing": gain(expr("br_dest_bytes - br_node_bytes")),
            }
        )
        .groupBy("node_name", "day")
        .agg(*(byte_total(name).alias(name) for name in ("received", "missing")))
        .withColumn("since", baseline_day)
        .groupBy("node_name")
        .agg(
            byte_total("missing", where=col("day") == holdings.last_day).alias(
                "missing_bytes"
            ),
            try_divide(
                byte_total("received", where=expr("day > since")),
                datediff(holdings.last_day, F.min("since")),
            ).alias("bytes_per_day"),
        )
        .filter("missing_bytes > 0")
        .withColumn("days_to_clear", try_divide("missing_bytes", "bytes_per_day"))
    )


def find_stalled_replicas(rows: DataFrame, min_days: int = 7) -> DataFrame:
    """Return current replicas that lack subscribed files and whose file count has not changed for ``min_days``."""
    holdings = DailyHoldings(rows)
    pending = (
        holdings.current(["br_dest_files", "br_node_files"])
        .filter("br_node_files < br_dest_files")
        .selectExpr(
            *REPLICA_KEY,
            "br_node_files AS last_files",
            "bigint(br_dest_files) - br_node_files AS missing_files",
        )
    )
    # Few replicas are pending. Materializing them gives Spark their size, so it can drop the rest before any shuffle.
    progress = (
        holdings.closing_rows()
        .filter("br_node_files IS NOT NULL")
        .join(materialize(pending, "waiting"), list(REPLICA_KEY))
        .groupBy(*REPLICA_KEY, "last_files", "missing_files", "day")
        .agg(F.max("br_node_files").alias("files"))
    )
    last_differing_day = expr("max(IF(files != last_files, day, NULL))").over(
        Window.partitionBy(*REPLICA_KEY)
    )
    return (
        progress.withColumn("last_differed", last_differing_day)
        .filter("last_differed IS NULL OR day > last_differed")
        .groupBy(*REPLICA_KEY, "missing_files")
        .agg(F.min("day").alias("since_day"))
        .withColumn("stalled_days", datediff(holdings.last_day, "since_day"))
        .filter(col("stalled_days") >= min_days)
        .select(*REPLICA_KEY, "since_day", "stalled_days", "missing_files")
    )


def compute_completion_times(rows: DataFrame) -> DataFrame:
    """Summarize, per node, the hours from a replica's creation to the first snapshot in which it is complete.

    Replicas created before the history starts are excluded, as their transfers were not fully observed.
    """
    rows = drop_null_keys(rows)
    history_start = rows.agg(F.min("now_sec")).first()[0]
    transfers = (
        rows.groupBy(*REPLICA_KEY)
        .agg(
            F.min("replica_time_create").alias("ordered"),
            first_complete_sec().alias("completed"),
        )
        .filter(col("ordered") >= lit(history_start))
        .selectExpr("node_name", f"(completed - ordered) / {SECONDS_PER_HOUR} AS hours")
    )
    percentiles = exact_percentiles(
        transfers,
        ["node_name"],
        "hours",
        {"median_hours": 50, "p90_hours": 90},
        bucket_width=1 / 60,
    )
    return (
        transfers.groupBy("node_name")
        .agg(
            count("*").alias("transfers"),
            count("hours").alias("finished"),
            F.max("hours").alias("max_hours"),
        )
        .join(percentiles, "node_name", "left")
        .select(
            "node_name",
            "transfers",
            "finished",
            "median_hours",
            "p90_hours",
            "max_hours",
        )
    )
