"""Incremental table of daily gains and losses per node, extended without rescanning old snapshots."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.operators.delta import (
    get_latest_replica_rows,
    node_delta,
    node_delta_ddl,
    delta_input_ddl,
)
from stocktake.plans.period import Intervals, Period, is_in_days, build_day_filter
from stocktake.sinks.tables import PartitionedTable, StateTable
from stocktake.sinks.workspace import small_tasks

_ONE_DAY = timedelta(days=1)


class DailyDeltaStore:
    """Stores daily deltas from ``first_day`` onward, plus each replica's state on the last processed day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_day: date,
        measure: str = "br_node_bytes",
    ):
        self._deltas = PartitionedTable(
            spark, f"{path}/deltas", node_delta_ddl(measure), ["date"]
        )
        self._stock = StateTable(spark, f"{path}/stock", delta_input_ddl(measure))
        self._first_day = first_day
        self._measure = measure

    def read(self) -> DataFrame:
        return self._deltas.read()

    @property
    def processed(self) -> Period:
        """The date range processed so far; empty before the first run."""
        watermark = self._stock.label()
        return Period(
            self._first_day,
            date.fromisoformat(watermark) if watermark else self._first_day - _ONE_DAY,
        )

    def extend(self, history_df: DataFrame, until: date) -> None:
        """Add deltas after the last processed day through ``until``, reading only the new days.

        Deltas are written before the state is updated, so retries are idempotent: an interrupted run
        restarts from the previous state and overwrites the same partitions, and rerunning a completed one is a no-op.
        """
        last_processed_day = self.processed.last
        if until <= last_processed_day:
            return
        new_period = Period(last_processed_day + _ONE_DAY, until)
        state_df = self._stock.read()
        input_df = (
            history_df.filter(new_period.covers())
            .select(*state_df.columns)
            .union(state_df)
        )
        deltas_df = node_delta(
            input_df, Intervals(Period(last_processed_day, until)), self._measure
        )
        with small_tasks(input_df):
            self._deltas.replace(deltas_df.filter(new_period.includes(col("date"))))
        self._keep_stock(history_df, until)

    def correct(self, history_df: DataFrame, changed_days: Collection[date]) -> None:
        """Recompute deltas for each changed day and the day after it, within the processed range."""
        processed_period = self.processed
        days_to_reprocess = [day for day in changed_days if day in processed_period]
        if not days_to_reprocess:
            return
        input_df = history_df.filter(
            build_day_filter(
                processed_period.widen(days_to_reprocess, before=1, after=1)
            )
        )
        is_stale = is_in_days(
            "date", processed_period.widen(days_to_reprocess, after=1)
        )
        deltas_df = node_delta(input_df, Intervals(processed_period), self._measure)
        with small_tasks(input_df):
            self._deltas.replace(deltas_df.filter(is_stale), scope=is_stale)
        if processed_period.last in days_to_reprocess:
            self._keep_stock(history_df, processed_period.last)

    def _keep_stock(self, history_df: DataFrame, day: date) -> None:
        with small_tasks(history_df):
            self._stock.advance(
                get_latest_replica_rows(
                    history_df.filter(build_day_filter([day])), self._measure
                ),
                day.isoformat(),
            )
