"""Streaming aggregations of occupancy, transfers and node activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    timestamp_seconds,
    when,
)

from stocktake.functions.days import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from stocktake.functions.measures import byte_sum, is_complete
from stocktake.operators.holdings import drop_null_keys
from stocktake.operators.report import answer
from stocktake.plans.period import ALL_TIME
from stocktake.plans.request import DAILY_OCCUPANCY
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize_and_maybe_broadcast
from stocktake.sources.lookups import Lookups
from stocktake.streaming.base import RunningAggregate


class DailyOccupancy(RunningAggregate):
    """Occupied bytes per day, user group, data tier, acquisition era and node kind."""

    key_ddl = ", ".join(f"{key} string" for key in DAILY_OCCUPANCY.keys)
    value_ddl = "sum_br_node_bytes double"

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups):
        super().__init__(spark, folder)
        self._lookups = lookups.pinned()

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return answer(
            stream_df.filter(ALL_TIME.covers()), DAILY_OCCUPANCY, self._lookups
        )


class TransferLoad(RunningAggregate):
    """Bytes in transfer to each node, over sliding windows of ``days`` days starting at every UTC midnight."""

    key_ddl = "first_day date, node_name string"
    value_ddl = "row_count bigint, mean_xfer_bytes double, max_xfer_bytes double"

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self._days = days

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(
            timestamp_seconds(floor("now_sec")), f"{self._days} days", "1 day"
        )
        first_day = expr(
            f"date_from_unix_date(int(unix_seconds(window.start) div {SECONDS_PER_DAY}))"
        )
        return (
            stream_df.filter(ALL_TIME.covers() & (col("br_xfer_bytes") > 0))
            .groupBy(window, "node_name")
            .agg(
                count("*").alias("row_count"),
                (byte_sum("br_xfer_bytes") / count("*")).alias("mean_xfer_bytes"),
                F.max("br_xfer_bytes").alias("max_xfer_bytes"),
            )
            .withColumn("first_day", first_day)
            .drop("window")
        )


class ReportingPeriods(RunningAggregate):
    """Continuous reporting periods per node. A gap longer than ``gap_hours`` ends a period.

    The stream keeps the first and last timestamp per node and day, which Spark partially aggregates
    before the shuffle regardless of skew. Days are sessionized into periods at read time, so a
    late row that closes a gap needs no retraction.
    """

    key_ddl = "node_name string, day date"
    value_ddl = "first_sec double, last_sec double, row_count bigint"

    def __init__(self, spark: SparkSession, folder: str, gap_hours: float = 60):
        super().__init__(spark, folder)
        self._gap_seconds = gap_hours * SECONDS_PER_HOUR
        if self._gap_seconds < SECONDS_PER_DAY:
            raise ValueError(
                "snapshots are daily, so the gap must be at least 24 hours"
            )

    def read(self) -> DataFrame:
        node_window = Window.partitionBy("node_name").orderBy("day")
        gap_seconds = col("first_sec") - lag("last_sec").over(node_window)
        return (
            self._groups()
            .withColumn("after_gap", gap_seconds > self._gap_seconds)
            .withColumn("period", count_if("after_gap").over(node_window))
            .groupBy("node_name", "period")
            .agg(
                F.min("first_sec").alias("first_sec"),
                F.max("last_sec").alias("last_sec"),
                F.sum("row_count").alias("row_count"),
            )
            .drop("period")
        )

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(ALL_TIME.covers() & col("node_name").isNotNull())
            .groupBy("node_name", utc_day().alias("day"))
            .agg(
                F.min("now_sec").alias("first_sec"),
                F.max("now_sec").alias("last_sec"),
                count("*").alias("row_count"),
            )
        )


class TransferTracker(RunningAggregate):
    """Tracks each replica that was first seen incomplete until a snapshot shows it complete.

    The state has an entry for every replica, since a late row can show that any of them was initially
    incomplete. Use the RocksDB state store, which :func:`stocktake.build_session` configures.
    """

    key_ddl = "block_name string, node_name string"
    value_ddl = "incomplete_sec double, complete_sec double"

    def read(self) -> DataFrame:
        tracked_df = self._groups().filter(
            "complete_sec IS NULL OR complete_sec > incomplete_sec"
        )
        status_expr = "IF(complete_sec IS NULL, 'pending', 'complete') AS status"
        return tracked_df.selectExpr(
            *REPLICA_KEY, "incomplete_sec AS first_sec", "complete_sec", status_expr
        )

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            drop_null_keys(stream_df)
            .filter("block_files IS NOT NULL AND br_node_files IS NOT NULL")
            .groupBy(*REPLICA_KEY)
            .agg(
                F.min(when(~is_complete(), col("now_sec"))).alias("incomplete_sec"),
                F.min(when(is_complete(), col("now_sec"))).alias("complete_sec"),
            )
            .filter("incomplete_sec IS NOT NULL")
        )

    def _news(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return only the changed rows, since every snapshot emits an update for every replica.

        Both timestamps can only decrease, so an update that matches any stored row is unchanged. A small
        batch is broadcast for the semi join, which avoids shuffling the stored rows.
        """
        updates_df = materialize_and_maybe_broadcast(updates_df, "touched")
        existing_df = (
            self._entries()
            .filter(col("batch_id") < batch_id)
            .join(updates_df, list(REPLICA_KEY), "left_semi")
        )
        return updates_df.exceptAll(existing_df.select(*updates_df.columns))
