"""Base classes for streaming tables.

Snapshot rows are accepted however late they arrive, so no watermarks are used. State size is
proportional to the result instead: aggregates keep one entry per group, and tables that need earlier
rows read only the affected days back from storage.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stocktake.sinks.tables import PartitionedTable, StateTable
from stocktake.sinks.workspace import short_lived_scratch, limit_codegen_method_size


class StreamingTable(ABC):
    """A table populated from a stream of snapshot rows. ``folder`` holds its data and its checkpoint.

    Restarting with the same folder resumes from the checkpoint. Writes are idempotent: a replayed
    batch overwrites its previous output, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as "10 minutes", or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with limit_codegen_method_size(stream_df.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that populates the table."""


class RunningAggregate(StreamingTable):
    """A streaming aggregation that writes its updated groups after every micro-batch.

    Each batch writes only the groups it updated, partitioned by ``batch_id``, and a group's latest
    row is its current value. Every ``batches_per_compaction`` batches the latest rows are compacted
    into one table, so a read scans at most that table and a few batches.
    """

    key_ddl: str
    value_ddl: str
    batches_per_compaction = 16

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{self.key_ddl}, {self.value_ddl}, batch_id bigint"
        self._updates = PartitionedTable(
            spark, f"{folder}/updates", schema, ["batch_id"]
        )
        self._compacted = StateTable(spark, f"{folder}/compacted", schema)

    def read(self) -> DataFrame:
        return self._groups()

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream into the columns of ``key_ddl`` and ``value_ddl``."""

    def _news(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated groups that need to be written."""
        return updates_df

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    @short_lived_scratch()
    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        batch_id_column = lit(batch_id).cast("bigint")
        self._updates.replace(
            self._news(updates_df, batch_id).withColumn("batch_id", batch_id_column),
            regroup=False,
        )
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self._compacted.advance(
                self._groups().withColumn("batch_id", batch_id_column), str(batch_id)
            )

    def _groups(self) -> DataFrame:
        keys, values = (
            StructType.fromDDL(ddl).names for ddl in (self.key_ddl, self.value_ddl)
        )
        return (
            self._entries()
            .groupBy(*keys)
            .agg(*(max_by(name, "batch_id").alias(name) for name in values))
        )

    def _entries(self) -> DataFrame:
        """Return the union of the compacted table and the updates from later batches."""
        last_compacted_batch = self._compacted.label()
        if last_compacted_batch is None:
            return self._updates.read()
        uncompacted_updates = self._updates.only(
            lambda batch_id: int(batch_id) > int(last_compacted_batch)
        )
        return self._compacted.read().unionByName(uncompacted_updates.read())
