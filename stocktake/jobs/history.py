"""Stores snapshot history as typed Parquet so that reports do not have to parse CSV."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stocktake.functions.days import directory_date_column
from stocktake.functions.measures import byte_sum
from stocktake.operators.deliveries import Deliveries
from stocktake.plans.period import ALL_TIME, Period
from stocktake.sinks.workspace import (
    materialize_and_maybe_broadcast,
    limit_codegen_method_size,
    small_splits,
)
from stocktake.sources.history import Manifest, StoredHistory
from stocktake.sources.snapshots import find_snapshots, read_snapshots


class HistoryStore(StoredHistory):
    """Writes the history table and keeps its manifest in sync.

    Every write overwrites whole snapshot directories, so none is duplicated or mixes two sources.
    Input rows are already grouped by directory and are written without a shuffle. Each task sorts
    full-width rows by directory, so input splits are kept small.
    """

    def node_totals(self) -> DataFrame:
        """Return row counts and total bytes per directory and node. ``origin`` identifies late deliveries."""
        origin = expr("IF(delivered_at IS NULL, 'history', 'late') AS origin")
        agg_exprs = count("*").alias("row_count"), byte_sum("br_node_bytes").alias(
            "sum_br_node_bytes"
        )
        return (
            self._table.read()
            .groupBy("snapshot_dir", "node_name", origin)
            .agg(*agg_exprs)
        )

    def store(self, df: DataFrame) -> None:
        """Write typed snapshot rows, overwriting the directories they belong to."""
        self._replace(df, _collect_directory_names(df), taken_in=False)

    def ingest(self, base_dir: str, period: Period = ALL_TIME) -> list[str]:
        """Ingest the period's dated CSV directories from ``base_dir`` and return their names."""
        names = find_snapshots(self._spark, base_dir, period)
        self.ingest_directories(base_dir, names)
        return names

    def ingest_directories(self, base_dir: str, names: list[str]) -> None:
        """Ingest the given CSV directories from ``base_dir``, overwriting stored ones with the same names."""
        with limit_codegen_method_size(self._spark):
            self._replace(
                read_snapshots(self._spark, base_dir, names), names, taken_in=True
            )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Upsert late deliveries by snapshot directory.

        Stored rows retain ``delivered_at`` and are never overwritten by an older delivery, so
        merging is idempotent and order-independent.
        """
        existing_df = (
            self._dated_like(_collect_directory_names(deliveries_df))
            .read()
            .filter("delivered_at IS NOT NULL")
        )
        watermarks_df = materialize_and_maybe_broadcast(
            existing_df.groupBy("snapshot_dir").agg(
                F.max("delivered_at").alias("held")
            ),
            "held-deliveries",
        )
        late_deliveries = Deliveries(
            deliveries_df.join(watermarks_df, "snapshot_dir", "left").filter(
                "held IS NULL OR delivered_at >= held"
            )
        )
        self._replace(
            late_deliveries.newest().drop("held"),
            _collect_directory_names(late_deliveries.directories),
            taken_in=True,
        )

    @contextmanager
    def changed_days(self) -> Iterator[list[date]]:
        """Yield the days to refresh in downstream tables, and clear them if the block exits without an error."""
        manifest = self._settled(self.manifest())
        yield sorted(manifest.changed_days)
        if manifest.changed_days:
            manifest.changed_days = set()
            manifest.save(self._spark, self._table.path)

    def _replace(self, df: DataFrame, names: Collection[str], taken_in: bool) -> None:
        """Overwrite directories, first marking their existing days as changed so that a retry still refreshes them."""
        if not names:
            return
        manifest = self.manifest()
        manifest.changed_days.update(*(manifest.days.get(name) or () for name in names))
        manifest.days |= dict.fromkeys(names)
        manifest.save(self._spark, self._table.path)

        dated_df = df.withColumn("snapshot_date", directory_date_column())
        with small_splits(df.sparkSession):
            self._dated_like(names).replace(
                dated_df, scope=col("snapshot_dir").isin(*names), regroup=False
            )
        manifest.taken_in.update(names if taken_in else ())
        self._settled(manifest).save(self._spark, self._table.path)

    def _settled(self, manifest: Manifest) -> Manifest:
        """Update the manifest with the days found in directories that were being overwritten."""
        if pending_dirs := manifest.unsettled:
            days_by_dir = self._days_in(self._directories(pending_dirs))
            manifest.days |= {name: days_by_dir.get(name, []) for name in pending_dirs}
            manifest.changed_days.update(*days_by_dir.values())
        return manifest


def _collect_directory_names(df: DataFrame) -> list[str]:
    return [
        name for (name,) in df.select("snapshot_dir").distinct().fillna("").collect()
    ]
