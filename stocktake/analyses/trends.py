"""Occupancy time series. Every window partition here has one row per day or per chart band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from stocktake.functions.measures import byte_total
from stocktake.operators.holdings import DailyHoldings
from stocktake.operators.ranking import top_n_per_group
from stocktake.plans.period import Period
from stocktake.sinks.workspace import materialize


def build_node_time_series(rows: DataFrame, period: Period) -> DataFrame:
    """Return each node's daily occupancy over the period, with its seven-day moving average and running maximum.

    Days without a snapshot are flagged as ``carried`` and forward-filled, or set to 0 before the first snapshot.
    """
    holdings = DailyHoldings(rows.filter(period.covers()))
    day_no = col("day_no")
    snapshot_day = col("snapshot_day")
    fill_start = when(day_no == 1, lit(period.first)).otherwise(snapshot_day)
    fill_end = coalesce(date_sub(holdings.day(day_no + 1), 1), lit(period.last))
    daily_series = (
        _fill_missing_days(_sum_daily_node_bytes(holdings), holdings)
        .withColumn("snapshot_day", holdings.day(day_no))
        .withColumn("day", explode(sequence(fill_start, fill_end)))
        .selectExpr(
            "node_name",
            "day",
            "IF(day < snapshot_day, 0, bytes) AS bytes",
            "day != snapshot_day AS carried",
        )
    )
    node_window = Window.partitionBy("node_name").orderBy("day")
    return daily_series.withColumns(
        {
            "mean_7d": avg("bytes").over(node_window.rowsBetween(-6, 0)),
            "peak_bytes": F.max("bytes").over(node_window),
        }
    )


def build_stacked_series(daily: DataFrame, key: str, top_n: int = 8) -> DataFrame:
    """Convert a daily occupancy report to stacked chart bands, with each band's ``share`` of the daily total.

    The ``top_n`` values of ``key`` by total bytes over all days each get a band, numbered from
    the largest. All other values are grouped into one extra band with a null ``label``.
    """
    daily = materialize(
        daily.selectExpr(
            "date(now) AS day", f"{key} AS label", "sum_br_node_bytes AS bytes"
        ),
        "chart",
    )
    totals = (
        daily.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(byte_total("bytes").alias("total"))
    )
    # At most ``top_n`` rows, which Spark finds without sorting all totals in a single partition.
    top_labels = broadcast(
        top_n_per_group(totals, [], [desc("total"), asc("label")], top_n)
    )
    band = coalesce("place", lit(top_n + 1))
    label = when(col("place").isNotNull(), col("label"))
    return (
        daily.join(top_labels, "label", "left")
        .groupBy("day", band.alias("band"), label.alias("label"))
        .agg(byte_total("bytes").alias("bytes"))
        .withColumn(
            "share", try_divide("bytes", F.sum("bytes").over(Window.partitionBy("day")))
        )
    )


def forecast_growth(rows: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Evaluate each node's least-squares trend on the last snapshot day and ``days_ahead`` later, floored at 0.

    The fit uses only days on which the node has replicas. Nodes with fewer than two such days are excluded.
    """
    holdings = DailyHoldings(rows)
    offset = datediff(holdings.day(col("day_no")), holdings.last_day)
    intercept = regr_intercept("bytes", "offset")
    slope = regr_slope("bytes", "offset")
    return (
        _sum_daily_node_bytes(holdings)
        .withColumn("offset", offset)
        .groupBy("node_name")
        .agg(
            count("*").alias("days"),
            greatest(intercept, lit(0)).alias("trend_bytes"),
            greatest(intercept + slope * days_ahead, lit(0)).alias("forecast_bytes"),
        )
        .filter("days >= 2")
    )


def detect_change_outliers(rows: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return the days on which a node's change in occupancy is an outlier.

    ``score`` is the change's deviation from the node's median change, divided by the mean absolute
    deviation from that median. A node whose change is constant has no outliers.
    """
    holdings = DailyHoldings(rows)
    node_window = Window.partitionBy("node_name")
    return (
        _fill_missing_days(_sum_daily_node_bytes(holdings), holdings)
        .withColumn(
            "net_bytes", col("bytes") - lag("bytes").over(node_window.orderBy("day_no"))
        )
        .filter("day_no > 1")
        .withColumn(
            "surprise",
            col("net_bytes") - percentile("net_bytes", 0.5).over(node_window),
        )
        .withColumn(
            "score", try_divide("surprise", avg(F.abs("surprise")).over(node_window))
        )
        .filter(F.abs("score") > threshold)
        .select(
            "node_name", holdings.day(col("day_no")).alias("day"), "net_bytes", "score"
        )
    )


def _sum_daily_node_bytes(holdings: DailyHoldings) -> DataFrame:
    replicas = holdings.replicas(["br_node_bytes"])
    return replicas.groupBy("node_name", "day_no").agg(
        byte_total("br_node_bytes").alias("bytes")
    )


def _fill_missing_days(node_bytes: DataFrame, holdings: DailyHoldings) -> DataFrame:
    """Zero-fill the snapshot days on which a node has no rows."""
    node_window = Window.partitionBy("node_name").orderBy("day_no")
    return (
        node_bytes.withColumns(
            {
                "since": when(lag("day_no").over(node_window).isNull(), 1).otherwise(
                    col("day_no")
                ),
                "until": lead("day_no", 1, len(holdings.days) + 1).over(node_window)
                - 1,
            }
        )
        .selectExpr(
            "node_name",
            "bytes",
            "day_no AS seen",
            "explode(sequence(since, until)) AS day_no",
        )
        .selectExpr("node_name", "day_no", "IF(day_no = seen, bytes, 0) AS bytes")
    )
