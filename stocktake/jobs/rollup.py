"""Daily occupancy rollup, materialized so that trend queries do not have to scan snapshots."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.operators.deliveries import Deliveries
from stocktake.operators.holdings import snapshot_days
from stocktake.operators.report import answer
from stocktake.plans.period import ALL_TIME, Period, is_in_days, build_day_filter
from stocktake.plans.request import OCCUPANCY, AggregateRequest
from stocktake.schema import OCCUPANCY_KEYS
from stocktake.sinks.tables import PartitionedTable
from stocktake.sources.lookups import Lookups


class DailyRollup:
    """Stores occupied bytes grouped by ``keys`` and partitioned by day.

    The default keys are user group, data tier, acquisition era and node kind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookups: Lookups,
        keys: Sequence[str] = OCCUPANCY_KEYS,
    ):
        self._request = AggregateRequest(("now", *keys), OCCUPANCY.pairs)
        key_ddl = ", ".join(f"{key} string" for key in self._request.keys)
        self._table = PartitionedTable(
            spark, path, f"{key_ddl}, sum_br_node_bytes double", ["now"]
        )
        self._lookups = lookups

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, history_df: DataFrame, period: Period = ALL_TIME) -> None:
        """Aggregate the days in ``period``, overwriting only their partitions."""
        self._replace(history_df.filter(period.covers()), period.includes(col("now")))

    def load_days(self, history_df: DataFrame, days: Collection[date]) -> None:
        """Aggregate the given days, overwriting only their partitions."""
        if days:
            self._replace(
                history_df.filter(build_day_filter(days)), is_in_days("now", days)
            )

    def load_last_day(self, history_df: DataFrame) -> None:
        """Run the daily load, aggregating the latest day that has a snapshot."""
        self._replace(
            history_df.filter(build_day_filter(snapshot_days(history_df)[-1:]))
        )

    def backfill(self, history_df: DataFrame, deliveries_df: DataFrame) -> list[date]:
        """Recompute the days affected by late deliveries and return those days.

        Call this before merging the deliveries into the history: the rows they overwrite are
        needed to determine the affected days.
        """
        late_deliveries = Deliveries(deliveries_df)
        affected_days = late_deliveries.touched_days(history_df)
        self.load_days(late_deliveries.applied_to(history_df), affected_days)
        return affected_days

    def _replace(self, df: DataFrame, partition_filter: Column | None = None) -> None:
        self._table.replace(
            answer(df, self._request, self._lookups), scope=partition_filter
        )
