"""Daily gains and losses per node, updated incrementally as snapshots arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stocktake.functions.days import utc_day
from stocktake.operators.delta import (
    get_latest_replica_rows,
    node_delta,
    node_delta_ddl,
    delta_input_ddl,
)
from stocktake.operators.holdings import snapshot_days
from stocktake.plans.period import Intervals, Period, is_in_days
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.tables import PartitionedTable
from stocktake.sinks.workspace import small_splits, small_tasks
from stocktake.streaming.base import StreamingTable


class NodeDelta(StreamingTable):
    """Maintains the daily :func:`stocktake.operators.delta.node_delta` of ``measure`` over ``period``.

    Each input partition of a batch is deduplicated to the latest row per replica and day. A row can affect the delta
    of its own day and the next, so a batch recomputes only those days, using their rows and the previous day's.

    A block's replicas arrive together and stay colocated, so its long name is shuffled and stored only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period,
        measure: str = "br_dest_bytes",
    ):
        super().__init__(spark, folder)
        readings_schema = f"{delta_input_ddl(measure)}, day date, batch_id bigint"
        self._readings = PartitionedTable(
            spark, f"{folder}/readings", readings_schema, ["day", "batch_id"]
        )
        self._deltas = PartitionedTable(
            spark, f"{folder}/deltas", node_delta_ddl(measure), ["date"]
        )
        self._period = period
        self._measure = measure

    def read(self) -> DataFrame:
        return self._deltas.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with small_splits(stream_df.sparkSession):
            return super().start(stream_df, trigger_interval)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        readings_df = stream_df.filter(self._period.covers()).select(
            *REPLICA_KEY, "now_sec", self._measure
        )
        return readings_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumns(
            {"day": utc_day(), "split": spark_partition_id()}
        )
        latest_df = get_latest_replica_rows(
            dated_df.repartition("day", "split"), self._measure, "day", "split"
        ).drop("split")
        sorted_df = latest_df.withColumn(
            "batch_id", lit(batch_id)
        ).sortWithinPartitions("day", "batch_id", *REPLICA_KEY)
        with small_tasks(batch_df):
            self._readings.replace(sorted_df, regroup=False)
        batch_days = snapshot_days(batch_df)
        # The micro-batch has its own session, so config changes do not affect other queries.
        readings_table = replace(self._readings, spark=batch_df.sparkSession)
        readings_df = readings_table.only_days(
            self._period.widen(batch_days, before=1, after=1)
        ).read()
        deltas_df = node_delta(readings_df, Intervals(self._period), self._measure)
        with small_tasks(readings_df):
            self._deltas.replace(
                deltas_df.filter(
                    is_in_days("date", self._period.widen(batch_days, after=1))
                )
            )
