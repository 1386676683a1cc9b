"""Reader for the history table, with a manifest that maps each snapshot directory to the days it contains.

The date in a directory name may not match its rows, because exports can land under the wrong date.
"""

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from stocktake.functions.days import directory_date, utc_day
from stocktake.plans.period import Period
from stocktake.schema import SNAPSHOT_DDL
from stocktake.sinks.tables import PartitionedTable
from stocktake.sources.files import list_names, read_file, rename, write_file


@dataclass
class Manifest:
    """Index of the history table. It has one entry per snapshot directory, so it grows with days, not row count.

    Attributes:
        days: the UTC days of each directory's rows, or None while it is being overwritten and may contain any day.
        taken_in: the directories already ingested from an export or a delivery, which nightly runs skip.
        changed_days: the days whose rows have changed since the derived tables were last refreshed.
    """

    days: dict[str, list[date] | None] = field(default_factory=dict)
    taken_in: set[str] = field(default_factory=set)
    changed_days: set[date] = field(default_factory=set)

    @property
    def snapshot_days(self) -> list[date]:
        return sorted({day for days in self.days.values() for day in days or ()})

    @property
    def unsettled(self) -> list[str]:
        return [name for name, days in self.days.items() if days is None]

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> "Manifest | None":
        """Load the table's latest manifest version, or return None if there is none."""
        if not (versions := _list_manifests(spark, table_path)):
            return None
        data = json.loads(read_file(spark, f"{table_path}/_manifest/{versions[-1]}"))
        days = {
            name: iso_days and list(map(date.fromisoformat, iso_days))
            for name, iso_days in data["days"].items()
        }
        return cls(
            days,
            set(data["taken_in"]),
            set(map(date.fromisoformat, data["changed_days"])),
        )

    def save(self, spark: SparkSession, table_path: str) -> None:
        """Write a new manifest version to a temporary file, then commit it by renaming."""
        version = 1 + max(
            (
                int(name.partition(".")[0])
                for name in _list_manifests(spark, table_path)
            ),
            default=0,
        )
        text = json.dumps(
            asdict(self),
            default=lambda value: (
                sorted(value) if isinstance(value, set) else str(value)
            ),
        )
        temp_path = f"{table_path}/_manifest/draft-{uuid.uuid4().hex}"
        write_file(spark, temp_path, text.encode())
        rename(spark, temp_path, f"{table_path}/_manifest/{version:09d}.json")


def _list_manifests(spark: SparkSession, table_path: str) -> list[str]:
    return [
        name
        for name in list_names(spark, f"{table_path}/_manifest")
        if name.endswith(".json")
    ]


class StoredHistory:
    """The history table, partitioned by ``snapshot_date`` and then by ``snapshot_dir``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"snapshot_dir string, snapshot_date date, {SNAPSHOT_DDL}, delivered_at timestamp"
        self._spark = spark
        self._table = PartitionedTable(
            spark, path, schema, ["snapshot_date", "snapshot_dir"]
        )

    def manifest(self) -> Manifest:
        """Return the current manifest, or build one by scanning the table if none exists."""
        return Manifest.load(self._spark, self._table.path) or Manifest(
            self._days_in(self.read())
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or only the directories dated within ``period`` without listing files in the others."""
        table = self._table.only_days(period) if period else self._table
        return table.read().drop("delivered_at")

    def holding(self, days: Collection[date]) -> DataFrame:
        """Read the directories that contain rows for any of ``days``, regardless of the date in their names."""
        days, entries = set(days), self.manifest().days.items()
        return self._directories(
            [
                name
                for name, dates in entries
                if dates is None or days.intersection(dates)
            ]
        )

    def _directories(self, names: Collection[str]) -> DataFrame:
        return (
            self._dated_like(names)
            .read()
            .filter(col("snapshot_dir").isin(*names))
            .drop("delivered_at")
        )

    def _dated_like(self, names: Collection[str]) -> PartitionedTable:
        return self._table.only_days(set(map(directory_date, names)))

    @staticmethod
    def _days_in(df: DataFrame) -> dict[str, list[date]]:
        days_df = df.select("snapshot_dir", utc_day().alias("day")).distinct()
        return dict(
            days_df.groupBy("snapshot_dir")
            .agg(sort_array(collect_list("day")))
            .collect()
        )
