"""Current and historical occupancy reports at each aggregation level."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import capacity, occupancy, trends
from stocktake.operators.report import answer
from stocktake.plans.period import Period
from stocktake.plans.request import OCCUPANCY, AggregateRequest
from stocktake.sources.tables import Tables


def occupancy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily occupancy cube over user group, data tier, acquisition era and node kind."""
    tables = Tables(spark, data_dir)
    return occupancy.compute_occupancy_cube(tables.history, tables.lookups)


def node_tier_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current occupancy per node and data tier, with the node's kind and technology."""
    tables = Tables(spark, data_dir)
    return occupancy.compute_usage_by_node_and_tier(tables.latest, tables.lookups)


def top_datasets_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest datasets on each node in the latest snapshot."""
    return occupancy.find_largest_datasets(Tables(spark, data_dir).latest)


def group_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean, peak and closing occupancy per user group and node kind."""
    tables = Tables(spark, data_dir)
    return occupancy.compute_monthly_usage(tables.history, tables.lookups)


def replica_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age distribution of current replicas per node kind in 30-day buckets."""
    tables = Tables(spark, data_dir)
    return occupancy.compute_age_distribution(tables.latest, tables.lookups)


def node_occupancy_series(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build a gap-filled daily occupancy series per node for charting, by default over the full history."""
    tables = Tables(spark, data_dir)
    period = period or tables.span
    return trends.build_node_time_series(tables.holding(period), period)


def occupancy_chart_series(
    spark: SparkSession, data_dir: str, key: str = "data_tier"
) -> DataFrame:
    """Build occupancy time series for a stacked chart: one per top value of ``key`` and one for the rest."""
    tables = Tables(spark, data_dir)
    request = AggregateRequest(("now", key), OCCUPANCY.pairs, latest_per_day=True)
    return trends.build_stacked_series(
        answer(tables.history, request, tables.lookups), key
    )


def node_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each node's occupancy 30 days ahead from its linear trend."""
    return trends.forecast_growth(Tables(spark, data_dir).history)


def node_capacity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's utilization and forecast when it fills up, accounting for added and retired hardware."""
    tables = Tables(spark, data_dir)
    return capacity.forecast_capacity(tables.history, tables.pools)


def node_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each node's daily occupancy change, such as mass deletions or broken exports."""
    return trends.detect_change_outliers(Tables(spark, data_dir).history)
