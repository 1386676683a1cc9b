"""Period-end reports for winter 2024/25, with parameters pinned for reproducibility.

The general reports depend on the available data and the current date. These return the same results as the
history grows, and are the ones the ``*_sql`` modules reimplement. Copy this module to pin another period.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktake.plans.period import Intervals, Period
from stocktake.queries import (
    changes,
    deltas,
    occupancy,
    predictions,
    reports,
    requests,
    stores,
)

WINTER = Period(date(2024, 12, 16), date(2025, 1, 31))
DAILY, FIVE_DAILY, WEEKLY = (Intervals(WINTER, days) for days in (1, 5, 7))


def node_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the datasets on the main archive node per day."""
    return reports.node_filter_report(spark, data_dir, node="L0_QM_Bravadun_MSS")


def node_delta_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gains and losses per node for the winter period."""
    return deltas.node_delta_full_history(spark, data_dir, DAILY)


def node_delta_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly gains and losses per node for the winter period."""
    return deltas.node_delta_weekly(spark, data_dir, WEEKLY)


def node_delta_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file count deltas for the main data tier per five-day interval."""
    return deltas.node_delta_filtered(spark, data_dir, FIVE_DAILY, tier="TRACKS")


def delta_per_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's delta per five-day interval."""
    return deltas.delta_per_replica(spark, data_dir, FIVE_DAILY)


def interval_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weekly intervals of the winter period with their snapshot coverage."""
    return deltas.interval_calendar(spark, data_dir, WEEKLY)


def interval_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's stock at the end of each week."""
    return deltas.interval_end_stock(spark, data_dir, WEEKLY)


def surviving_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replicas retained from one five-day interval to the next."""
    return deltas.surviving_replicas(spark, data_dir, FIVE_DAILY)


def vanished_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the replicas present in one five-day interval but missing from the next."""
    return deltas.vanished_replicas(spark, data_dir, FIVE_DAILY)


def incremental_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the daily deltas for the winter period."""
    return stores.incremental_delta_job(spark, data_dir, period=WINTER)


def bucketed_delta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly deltas for the winter period from the bucketed stock table."""
    return stores.bucketed_delta_job(spark, data_dir, intervals=WEEKLY)


def restored_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the year-end holdings from the version table."""
    return stores.restored_holdings(spark, data_dir, day=date(2024, 12, 31))


def node_occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily occupancy per node for the winter period."""
    return occupancy.node_occupancy_series(spark, data_dir, WINTER)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replicas added, removed and changed in January."""
    return changes.snapshot_diff(spark, data_dir, date(2025, 1, 1), WINTER.last)


def request_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregation requests as of the last day of the period."""
    return requests.request_reports_job(spark, data_dir, today=WINTER.last)


def request_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delta requests as of the last day of the period."""
    return requests.request_deltas_job(spark, data_dir, today=WINTER.last)


def replica_removal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict replica removals in the last week with a model trained on earlier data."""
    return predictions.replica_removal_model(spark, data_dir, date(2025, 1, 24))


def transfer_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transfer times in the last twelve days with a model trained on earlier transfers."""
    return predictions.transfer_time_model(spark, data_dir, date(2025, 1, 20))


def owner_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest owner groups with a model trained on replicas requested before mid-January."""
    return predictions.owner_group_model(spark, data_dir, date(2025, 1, 15))
