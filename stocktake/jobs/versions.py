"""Replica version history (SCD Type 2) for point-in-time queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.analyses.lifecycle import build_version_history
from stocktake.sinks.tables import StateTable

_SCHEMA = (
    "block_name string, node_name string, valid_from date, valid_to date, "
    "br_node_bytes double, br_user_group_id bigint, br_is_custodial string"
)


class VersionStore:
    """Stores the output of :func:`stocktake.analyses.lifecycle.build_version_history`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StateTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, history_df: DataFrame) -> None:
        """Rebuild the table from ``history_df``. Readers see the previous table until the new one is complete."""
        self._table.advance(build_version_history(history_df), "versions")

    def holdings_on(self, day: date) -> DataFrame:
        """Return the replicas as of the latest snapshot day on or before ``day``."""
        has_started = col("valid_from") <= day
        not_expired = col("valid_to").isNull() | (col("valid_to") > day)
        return (
            self.read().filter(has_started & not_expired).drop("valid_from", "valid_to")
        )
