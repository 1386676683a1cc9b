"""Delta reports over fixed intervals, with supporting drill-down views.

If ``intervals`` is omitted, the intervals run from the first snapshot day to the last.
"""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses.intervals import (
    compute_interval_coverage,
    compute_closing_stock,
    count_retained_replicas,
    find_removed_replicas,
)
from stocktake.jobs.report import output_report
from stocktake.operators.delta import replica_delta
from stocktake.operators.report import answer
from stocktake.plans.period import Intervals
from stocktake.plans.request import DeltaRequest
from stocktake.sinks.workspace import new_shared_path, small_tasks
from stocktake.sources.tables import Tables


def _load_rows_and_intervals(
    spark: SparkSession, data_dir: str, intervals: Intervals | None, days: int
) -> tuple[DataFrame, Intervals]:
    tables = Tables(spark, data_dir)
    intervals = intervals or Intervals(tables.span, days)
    return tables.holding(intervals.period), intervals


def node_delta_full_history(
    spark: SparkSession,
    data_dir: str,
    intervals: Intervals | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute daily bytes gained and lost per node and write the report to a run directory."""
    history_df, intervals = _load_rows_and_intervals(spark, data_dir, intervals, days=1)
    with small_tasks(history_df):
        return output_report(
            answer(history_df, DeltaRequest(intervals)),
            output_dir or new_shared_path(spark, "reports"),
        ).rows


def node_delta_weekly(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Compute weekly bytes gained and lost per node."""
    history_df, intervals = _load_rows_and_intervals(spark, data_dir, intervals, days=7)
    return answer(history_df, DeltaRequest(intervals))


def node_delta_filtered(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None, *, tier: str
) -> DataFrame:
    """Count files gained and lost per node and five-day interval, filtered to one data tier."""
    history_df, intervals = _load_rows_and_intervals(spark, data_dir, intervals, days=5)
    return answer(
        history_df, DeltaRequest(intervals, "br_node_files", {"data_tier": tier})
    )


def delta_per_replica(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Return each replica's closing size and byte delta per five-day interval."""
    deltas_df = replica_delta(
        *_load_rows_and_intervals(spark, data_dir, intervals, days=5), "br_node_bytes"
    )
    return deltas_df.withColumnRenamed("stock", "stock_bytes")


def interval_calendar(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Return the snapshot coverage of each weekly interval."""
    return compute_interval_coverage(
        *_load_rows_and_intervals(spark, data_dir, intervals, days=7)
    )


def interval_end_stock(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Return each replica's latest observed size and closing size per week."""
    return compute_closing_stock(
        *_load_rows_and_intervals(spark, data_dir, intervals, days=7)
    )


def surviving_replicas(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Count the replicas each node retains from one five-day interval to the next."""
    return count_retained_replicas(
        *_load_rows_and_intervals(spark, data_dir, intervals, days=5)
    )


def vanished_replicas(
    spark: SparkSession, data_dir: str, intervals: Intervals | None = None
) -> DataFrame:
    """Find replicas present in one five-day interval but absent from the next."""
    return find_removed_replicas(
        *_load_rows_and_intervals(spark, data_dir, intervals, days=5)
    )
