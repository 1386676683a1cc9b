"""Compare storage usage with the hardware inventory. Nodes are keyed by ``node_id``, so renames have no effect."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from stocktake.functions.days import date_literal
from stocktake.functions.measures import byte_total, zero_if_null
from stocktake.operators.holdings import DailyHoldings


def find_retired_nodes(pools: DataFrame, day: date) -> DataFrame:
    """Return the ``node_id`` of each node in the inventory that has no capacity on ``day``."""
    return pools.select("node_id").subtract(
        _get_daily_capacities(pools, day, days_ahead=0).select("node_id")
    )


def forecast_capacity(
    df: DataFrame, pools: DataFrame, days_ahead: int = 365
) -> DataFrame:
    """Compute each node's utilization on the latest snapshot day and forecast when it will first exceed capacity.

    Current usage is extrapolated with a least-squares slope fitted to the days on which the node had replicas.
    Capacity changes as pools enter and leave service. ``full_day`` is null if the node stays within capacity
    for ``days_ahead`` days, and ``fill_level`` is null if it has no capacity.
    """
    holdings = DailyHoldings(df)
    latest_day = max(holdings.days, default=None)
    capacities = _get_daily_capacities(
        pools if latest_day else pools.limit(0), latest_day or date.min, days_ahead
    )
    current_capacity = capacities.filter("ahead = 0").selectExpr(
        "node_id", "capacity AS capacity_bytes"
    )
    nodes = (
        _fit_growth_trends(holdings)
        .join(current_capacity, "node_id", "full")
        .filter("has_replicas OR capacity_bytes > 0")
    )
    nodes = nodes.fillna(0, ["used_bytes", "capacity_bytes", "rise", "run"])
    # Keep the slope as a fraction so rounding does not flag an exactly full node as over capacity.
    exceeds_capacity = col("ahead") * col("rise") > (
        zero_if_null("capacity") - col("used_bytes")
    ) * expr("greatest(run, 1)")
    return (
        nodes.withColumn("ahead", explode(sequence(lit(0), lit(days_ahead))))
        .join(capacities, ["node_id", "ahead"], "left")
        .groupBy("node_id", "used_bytes", "capacity_bytes")
        .agg(
            try_divide("used_bytes", "capacity_bytes").alias("fill_level"),
            date_add(
                holdings.last_day, F.min(when(exceeds_capacity, col("ahead")))
            ).alias("full_day"),
        )
    )


def _get_daily_capacities(
    pools: DataFrame, start_day: date, days_ahead: int
) -> DataFrame:
    """Return each node's ``capacity`` by day offset (``ahead``) from ``start_day``, omitting days with no capacity."""
    first_offset = greatest(datediff("first_day", date_literal(start_day)), lit(0))
    last_offset = least(datediff("last_day", date_literal(start_day)), lit(days_ahead))
    active_pools = pools.filter((col("pool_bytes") > 0) & (first_offset <= last_offset))
    pool_days = active_pools.withColumn(
        "ahead", explode(sequence(first_offset, last_offset))
    )
    return pool_days.groupBy("node_id", "ahead").agg(
        byte_total("pool_bytes").alias("capacity")
    )


def _fit_growth_trends(holdings: DailyHoldings) -> DataFrame:
    """Return each node's daily growth slope (``rise`` / ``run``) and its current ``has_replicas`` and ``used_bytes``."""
    occupancy = (
        holdings.closing_rows()
        .filter("block_name IS NOT NULL AND node_id IS NOT NULL")
        .groupBy(
            "block_name",
            "node_id",
            datediff("day", holdings.last_day).cast("double").alias("x"),
        )
        .agg(F.max("br_node_bytes").alias("bytes"))
        .groupBy("node_id", "x")
        .agg(byte_total("bytes").alias("bytes"))
        .withColumn(
            "y", col("bytes") - F.min("bytes").over(Window.partitionBy("node_id"))
        )
    )
    return occupancy.groupBy("node_id").agg(
        expr("bool_or(x = 0) AS has_replicas"),
        expr("max(IF(x = 0, bytes, NULL)) AS used_bytes"),
        expr("count(*) * sum(x * y) - sum(x) * sum(y) AS rise"),
        expr("count(*) * sum(x * x) - sum(x) * sum(x) AS run"),
    )
