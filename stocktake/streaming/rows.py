"""Streaming ingestion and deduplication of snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from stocktake.functions.days import utc_day
from stocktake.functions.measures import byte_sum
from stocktake.operators.grouping import find_duplicate_values
from stocktake.operators.holdings import snapshot_days
from stocktake.plans.period import ALL_TIME
from stocktake.schema import HISTORY_DDL, SNAPSHOT_COLUMNS, SNAPSHOT_DDL
from stocktake.sinks.tables import PartitionedTable
from stocktake.sinks.workspace import materialize, short_lived_scratch
from stocktake.sources.files import exists
from stocktake.sources.small import create_local_df
from stocktake.streaming.base import StreamingTable


class IngestedRows(StreamingTable):
    """Appends every incoming row exactly once to a typed table, partitioned by snapshot directory.

    Use :func:`stocktake.sources.snapshots.watch_snapshots` as the source.
    """

    def read(self) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/rows"):
            return create_local_df(self.spark, [], HISTORY_DDL)
        df = self.spark.read.schema(HISTORY_DDL).parquet(f"{self.folder}/rows")
        return df.selectExpr("snapshot_dir", *SNAPSHOT_COLUMNS)

    def node_totals(self) -> DataFrame:
        """Return row, file and byte totals per snapshot directory and node."""
        return (
            self.read()
            .groupBy("snapshot_dir", "node_name")
            .agg(
                count("*").alias("row_count"),
                F.sum("br_node_files").alias("sum_br_node_files"),
                byte_sum("br_node_bytes").alias("sum_br_node_bytes"),
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy("snapshot_dir")
            .option("path", f"{self.folder}/rows")
        )


class DistinctRows(StreamingTable):
    """Appends each distinct snapshot row once, regardless of how often or how late it arrives.

    Rows are deduplicated against the table itself, since a state store would need a full second copy.
    Duplicates have the same day and hash, so a batch shuffles only the hashes for the days it contains.
    A row with a unique hash is new; the few remaining rows are compared on all columns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SNAPSHOT_DDL}, row_hash bigint, day date, batch_id bigint"
        self._table = PartitionedTable(
            spark, f"{folder}/rows", schema, ["day", "batch_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("row_hash", "day", "batch_id")

    def node_totals(self) -> DataFrame:
        """Return the distinct row count and total bytes per snapshot time and node."""
        agg_exprs = count("*").alias("row_count"), byte_sum("br_node_bytes").alias(
            "sum_br_node_bytes"
        )
        return self.read().groupBy("now_sec", "node_name").agg(*agg_exprs)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        snapshot_df = stream_df.filter(ALL_TIME.covers()).selectExpr(*SNAPSHOT_COLUMNS)
        return snapshot_df.withColumn(
            "row_hash", xxhash64("*")
        ).writeStream.foreachBatch(self._store)

    @short_lived_scratch()
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "arrivals")
        existing_df = (
            self._table.only_days(snapshot_days(batch_df))
            .read()
            .filter(col("batch_id") < batch_id)
        )
        incoming_df = batch_df.withColumn("batch_id", lit(batch_id))
        combined_df = incoming_df.unionByName(existing_df.drop("day"))
        duplicate_hashes_df = find_duplicate_values(combined_df, "row_hash")
        first_occurrences_df = (
            combined_df.join(duplicate_hashes_df, "row_hash", "left_semi")
            .groupBy(*batch_df.columns)
            .agg(F.min("batch_id").alias("batch_id"))
            .filter(col("batch_id") == batch_id)
        )
        new_rows_df = incoming_df.join(
            duplicate_hashes_df, "row_hash", "left_anti"
        ).unionByName(first_occurrences_df)
        self._table.replace(new_rows_df.withColumn("day", utc_day()), regroup=False)
