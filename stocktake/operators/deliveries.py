"""Handle late-arriving and redelivered snapshots. Each delivery replaces its entire snapshot directory."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.holdings import snapshot_days
from stocktake.sinks.workspace import materialize_and_maybe_broadcast


@dataclass(frozen=True)
class Deliveries:
    """Snapshot rows with a ``delivered_at`` column. Only the latest delivery of each directory is used."""

    rows: DataFrame

    @cached_property
    def directories(self) -> DataFrame:
        """The latest ``delivered_at`` for each delivered ``snapshot_dir``."""
        latest_df = self.rows.groupBy("snapshot_dir").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        return materialize_and_maybe_broadcast(latest_df, "deliveries")

    def newest(self) -> DataFrame:
        """Return the rows from the latest delivery of each directory."""
        return self.rows.join(
            self.directories, ["snapshot_dir", "delivered_at"], "left_semi"
        )

    def touched_days(self, history_df: DataFrame) -> list[date]:
        """Return the days covered by the latest deliveries or by the ``history_df`` rows they replace."""
        replaced_df = history_df.join(self.directories, "snapshot_dir", "left_semi")
        return snapshot_days(
            replaced_df.select("now_sec").union(self.newest().select("now_sec"))
        )

    def applied_to(self, history_df: DataFrame) -> DataFrame:
        """Return ``history_df`` with the latest deliveries upserted by ``snapshot_dir``."""
        unchanged_df = history_df.join(self.directories, "snapshot_dir", "left_anti")
        return unchanged_df.unionByName(self.newest(), allowMissingColumns=True)
