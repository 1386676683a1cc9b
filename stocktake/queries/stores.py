"""Jobs that build each persisted table from the history, apply a routine update and return the result.

If ``path`` is omitted, the table is written to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.functions.days import day_start
from stocktake.jobs.daily_delta import DailyDeltaStore
from stocktake.jobs.history import HistoryStore
from stocktake.jobs.registry import ReplicaRegistry
from stocktake.jobs.rollup import DailyRollup
from stocktake.jobs.stock import StockTable
from stocktake.jobs.versions import VersionStore
from stocktake.plans.period import Intervals, Period
from stocktake.sinks.workspace import new_shared_path
from stocktake.sources.tables import Tables


def daily_rollup_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the daily occupancy rollup, then reload the last day as the daily run does."""
    tables = Tables(spark, data_dir)
    rollup = DailyRollup(
        spark, path or new_shared_path(spark, "rollup"), tables.lookups
    )
    rollup.load(tables.history)
    rollup.load_last_day(tables.history)
    return rollup.read()


def rollup_backfill_job(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the daily occupancy rollup, then backfill the days affected by late deliveries."""
    tables = Tables(spark, data_dir)
    rollup = DailyRollup(
        spark, path or new_shared_path(spark, "rollup"), tables.lookups
    )
    rollup.load(tables.history)
    rollup.backfill(tables.history, tables.deliveries)
    return rollup.read()


def late_snapshot_merge(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the history, merge in late deliveries and return totals per snapshot directory and node."""
    tables = Tables(spark, data_dir)
    history_store = HistoryStore(spark, path or new_shared_path(spark, "history"))
    history_store.store(tables.history)
    history_store.merge(tables.deliveries)
    return history_store.node_totals()


def incremental_delta_job(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Bulk load the daily node deltas, then add the last two days incrementally, one run per day."""
    tables = Tables(spark, data_dir)
    period = period or tables.span
    delta_store = DailyDeltaStore(
        spark, path or new_shared_path(spark, "daily-delta"), period.first
    )
    for days_left in (2, 1, 0):
        delta_store.extend(
            tables.history, until=period.last - timedelta(days=days_left)
        )
    return delta_store.read()


def bucketed_delta_job(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    intervals: Intervals | None = None,
) -> DataFrame:
    """Write daily stock bucketed by replica, then compute weekly node deltas without shuffling replicas."""
    tables = Tables(spark, data_dir)
    stock_table = StockTable(spark, path or new_shared_path(spark, "stock"))
    stock_table.load(tables.history)
    return stock_table.node_delta(intervals or Intervals(tables.span, 7))


def replica_registry_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Seed the replica registry with the rows before the last snapshot day, then upsert the rest."""
    tables = Tables(spark, data_dir)
    registry = ReplicaRegistry(spark, path or new_shared_path(spark, "registry"))
    is_before_last_day = col("now_sec") < day_start(tables.span.last)
    registry.upsert(tables.history.filter(is_before_last_day))
    registry.upsert(tables.history.filter(~is_before_last_day))
    return registry.read()


def replica_version_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build a table of replica versions with validity dates (SCD Type 2) from the history."""
    version_store = VersionStore(spark, path or new_shared_path(spark, "versions"))
    version_store.rebuild(Tables(spark, data_dir).history)
    return version_store.read()


def restored_holdings(
    spark: SparkSession, data_dir: str, path: str | None = None, *, day: date
) -> DataFrame:
    """Build the version table from the history, then reconstruct the replicas as of ``day`` from that table alone."""
    version_store = VersionStore(spark, path or new_shared_path(spark, "versions"))
    version_store.rebuild(Tables(spark, data_dir).history)
    return version_store.holdings_on(day)
