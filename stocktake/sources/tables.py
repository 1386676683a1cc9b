"""Readers for a federation's typed Parquet tables, stored in a single data directory."""

from collections.abc import Container
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.holdings import snapshot_days
from stocktake.plans.period import Period
from stocktake.schema import DELIVERY_DDL, HISTORY_DDL, LINE_DDL, VACATED
from stocktake.sources.files import exists
from stocktake.sources.history import Manifest, StoredHistory
from stocktake.sources.lookups import GROUP_FIELDS, NODE_FIELDS, Lookups
from stocktake.sources.small import create_local_df

GROUP_DDL = f"line_no bigint, {GROUP_FIELDS}"
NODE_DDL = f"line_no bigint, {NODE_FIELDS}"
POOL_DDL = (
    "pool_id bigint, node_id bigint, pool_bytes double, first_day date, last_day date"
)
REQUEST_DDL = (
    "request_id bigint, opt_fromdate string, opt_todate string, opt_keys string, opt_results string, "
    "opt_aggregations string, opt_order string, opt_asc string, opt_interval string, opt_filt string, "
    "opt_header boolean"
)


@dataclass(frozen=True)
class Tables:
    """Lazily loads each table from ``<data_dir>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def history(self) -> DataFrame:
        """``block_replicas``: all stored snapshot rows, either unpartitioned or partitioned by the daily load."""
        df = self._read("block_replicas", f"{HISTORY_DDL}, {VACATED} boolean")
        return (
            df.filter(f"{VACATED} IS NULL") if "snapshot_date" in df.columns else df
        ).drop(VACATED)

    @cached_property
    def days(self) -> list[date]:
        """The sorted UTC dates for which the history has rows."""
        return (
            self._manifest.snapshot_days
            if self._manifest
            else snapshot_days(self.history)
        )

    @property
    def span(self) -> Period:
        """The period from the first snapshot day to the last, or today if there are no snapshots."""
        return (
            Period(self.days[0], self.days[-1])
            if self.days
            else Period.of_day(datetime.now(UTC).date())
        )

    def holding(self, days: Container[date]) -> DataFrame:
        """Return a superset of the history rows for ``days``, pruning partitions if a manifest is available."""
        if not self._manifest:
            return self.history
        stored_history = StoredHistory(self.spark, self._path("block_replicas"))
        return stored_history.holding([day for day in self.days if day in days])

    @property
    def latest(self) -> DataFrame:
        """:meth:`holding` for the latest snapshot day, which is sufficient for reports on current replicas."""
        return self.holding(self.days[-1:]) if self._manifest else self.history

    @cached_property
    def pools(self) -> DataFrame:
        """``storage_pools``: the hardware inventory, or an empty DataFrame if the table does not exist."""
        if exists(self.spark, self._path("storage_pools")):
            return self._read("storage_pools", POOL_DDL)
        return create_local_df(self.spark, [], POOL_DDL)

    @cached_property
    def deliveries(self) -> DataFrame:
        """``late_replicas``: full snapshots that arrived late or were redelivered."""
        return self._read("late_replicas", DELIVERY_DDL)

    @cached_property
    def lines(self) -> DataFrame:
        """``snapshot_lines``: the raw text of snapshots that are not loaded yet."""
        return self._read("snapshot_lines", LINE_DDL)

    @cached_property
    def requests(self) -> DataFrame:
        """``report_requests``: report tool invocations with their raw, user-supplied options."""
        return self._read("report_requests", REQUEST_DDL)

    @cached_property
    def lookups(self) -> Lookups:
        """``user_groups`` and ``storage_nodes``, read from manually maintained ``.csv`` files if present."""
        if exists(self.spark, groups_path := f"{self.data_dir}/user_groups.csv"):
            return Lookups.from_csv(
                self.spark, groups_path, f"{self.data_dir}/storage_nodes.csv"
            )
        return Lookups(
            self._read("user_groups", GROUP_DDL), self._read("storage_nodes", NODE_DDL)
        )

    @cached_property
    def _manifest(self) -> Manifest | None:
        manifest = Manifest.load(self.spark, self._path("block_replicas"))
        return manifest if manifest and not manifest.unsettled else None

    def _path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))


def read_history_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed snapshot rows from Parquet files as they arrive in ``source_dir``."""
    reader = spark.readStream.schema(HISTORY_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
