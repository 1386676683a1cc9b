"""Orchestrates daily updates of a federation's tables, stored under a single data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stocktake.jobs.daily_delta import DailyDeltaStore
from stocktake.jobs.history import HistoryStore
from stocktake.jobs.quarantine import Quarantine
from stocktake.jobs.rollup import DailyRollup
from stocktake.plans.period import Period
from stocktake.sources.lookups import NO_LOOKUPS, Lookups
from stocktake.sources.snapshots import find_snapshots, read_snapshot_lines

# Days before the first snapshot have no deltas, so a start date this early adds no cost.
_DELTA_START_DATE = date(1, 1, 2)


class Warehouse:
    """Manages the typed ``history``, its ``quarantine``, and the daily ``rollup``, ``node_totals`` and ``deltas``.

    Each update returns the days it refreshed. It reads only the stored snapshots needed for those days and
    rewrites no others. The history tracks changed days until all downstream tables are refreshed, so updates
    are idempotent and complete any work left by an interrupted run. The history is stored at the path that
    :class:`stocktake.Tables` expects, so the built-in reports can run directly on the data directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, lookups: Lookups = NO_LOOKUPS
    ):
        self._spark = spark
        self.history = HistoryStore(spark, f"{data_dir}/block_replicas.parquet")
        self.quarantine = Quarantine(spark, f"{data_dir}/quarantine")
        self.rollup = DailyRollup(spark, f"{data_dir}/daily_occupancy", lookups)
        self.node_totals = DailyRollup(
            spark, f"{data_dir}/node_occupancy", lookups, keys=["node_name"]
        )
        self.deltas = DailyDeltaStore(
            spark, f"{data_dir}/node_delta", _DELTA_START_DATE
        )

    def adopt(self, snapshots_df: DataFrame) -> list[date]:
        """Bootstrap from existing typed snapshot rows. A later export with the same directory name overwrites them."""
        self.history.store(snapshots_df)
        return self._catch_up(until=date.max)

    def load_new(self, base_dir: str) -> list[date]:
        """Run the nightly incremental load of all dated CSV directories in ``base_dir`` not yet ingested."""
        ingested_dirs = self.history.manifest().taken_in
        self._take_in(
            base_dir,
            [
                name
                for name in find_snapshots(self._spark, base_dir)
                if name not in ingested_dirs
            ],
        )
        return self._catch_up(until=date.max)

    def load(self, base_dir: str, period: Period) -> list[date]:
        """Ingest or re-ingest all CSV directories in ``period``. Deltas are not extended past its end."""
        self._take_in(base_dir, find_snapshots(self._spark, base_dir, period))
        return self._catch_up(until=period.last)

    def merge(self, deliveries_df: DataFrame) -> list[date]:
        """Merge late deliveries. Deltas after the last processed day are deferred to the next load."""
        self.history.merge(deliveries_df)
        return self._catch_up(until=date.min)

    def accounts(self) -> DataFrame:
        """Return total bytes, gains and losses per ``node_name`` and ``date``, through the last snapshot day."""
        last_day = max(self.history.manifest().snapshot_days, default=date.min)
        deltas_df = self.deltas.read().filter(col("date") <= last_day.isoformat())
        totals_df = self.node_totals.read().withColumnRenamed("node_name", "node")
        return deltas_df.join(
            totals_df, expr("node_name <=> node AND date = now"), "left"
        ).select("node_name", "date", "sum_br_node_bytes", "delta_plus", "delta_minus")

    def _take_in(self, base_dir: str, names: list[str]) -> None:
        if names:
            self.quarantine.examine(
                read_snapshot_lines(self._spark, base_dir, names), names
            )
            self.history.ingest_directories(base_dir, names)

    def _catch_up(self, until: date) -> list[date]:
        with self.history.changed_days() as changed_days:
            changed_df = self.history.holding(changed_days)
            self.rollup.load_days(changed_df, changed_days)
            self.node_totals.load_days(changed_df, changed_days)

            processed_period = self.deltas.processed
            days_to_reprocess = [day for day in changed_days if day in processed_period]
            self.deltas.correct(
                self.history.holding(
                    processed_period.widen(days_to_reprocess, before=1, after=1)
                ),
                days_to_reprocess,
            )
            if pending_days := [
                day
                for day in self.history.manifest().snapshot_days
                if processed_period.last < day <= until
            ]:
                self.deltas.extend(
                    self.history.holding(pending_days), until=pending_days[-1]
                )
        return changed_days
