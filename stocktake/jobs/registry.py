"""A registry of every replica ever seen, upserted as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stocktake.operators.holdings import get_latest_snapshot_time, drop_null_keys
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.tables import StateTable

_SCHEMA = "block_name string, node_name string, first_sec double, last_sec double, br_node_bytes double, present boolean"


class ReplicaRegistry:
    """Tracks when each replica was first and last seen, its latest size, and whether it is still ``present``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StateTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, batch_df: DataFrame) -> None:
        """Insert new replicas, update existing ones and retain those missing from the batch.

        Records are merged using only min and max, so upserts are idempotent and order-independent,
        and a late-arriving older row never overwrites a newer size.
        """
        # Sizes rarely change, so pre-aggregating reduces a batch of many snapshots to a few rows per replica.
        updates_df = (
            drop_null_keys(batch_df)
            .groupBy(*REPLICA_KEY, "br_node_bytes")
            .agg(
                F.min("now_sec").alias("first_sec"), F.max("now_sec").alias("last_sec")
            )
        )
        existing_df = self.read().drop("present")
        latest_snapshot_time = get_latest_snapshot_time(
            drop_null_keys(batch_df)
            .select("now_sec")
            .union(existing_df.select("last_sec"))
        )
        merged_df = (
            existing_df.unionByName(updates_df)
            .groupBy(*REPLICA_KEY)
            .agg(
                F.min("first_sec").alias("first_sec"),
                F.max(struct("last_sec", "br_node_bytes")).alias("last"),
            )
            .select(*REPLICA_KEY, "first_sec", "last.*")
        )
        self._table.advance(
            merged_df.withColumn("present", col("last_sec") == latest_snapshot_time),
            "registry",
        )
