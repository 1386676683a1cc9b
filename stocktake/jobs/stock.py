"""Daily replica state, bucketed so that deltas can be computed without shuffling replicas."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, xxhash64

from stocktake.functions.days import parse_date, utc_day
from stocktake.operators.delta import (
    get_latest_replica_rows,
    node_delta,
    delta_input_ddl,
)
from stocktake.operators.holdings import snapshot_days
from stocktake.plans.period import ALL_TIME, Intervals, Period
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import setting
from stocktake.sources.files import list_names, make_folder
from stocktake.sources.small import create_local_df

REPLICAS_PER_BUCKET = 100_000


class StockTable:
    """Stores one row per replica and day, partitioned by day and bucketed by replica key.

    Computing a delta requires co-locating each replica's rows. That shuffle happens once, at load
    time; afterwards all days of a replica are in the same bucket. Rows are deduplicated on load, so
    buckets stay balanced even when the snapshots are skewed.

    The first load fixes the bucket count, estimating it from the number of replicas unless ``buckets``
    is given. The count is stored in the directory name, so the table is read consistently on any cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        measure: str = "br_node_bytes",
    ):
        self._spark = spark
        self._path = path
        self._first_buckets = buckets
        self._measure = measure

    @property
    def buckets(self) -> int | None:
        """The number of buckets; None before the first load."""
        dir_names = list_names(self._spark, self._path)
        matches = (
            re.fullmatch(rf"{self._measure}_in_(\d+)_buckets", name)
            for name in dir_names
        )
        return next((int(match[1]) for match in matches if match), None)

    def load(self, history_df: DataFrame, period: Period = ALL_TIME) -> None:
        """Overwrite only the partitions in ``period``, clearing any that no longer have source rows."""
        snapshots_df = history_df.filter(period.covers()).withColumn("day", utc_day())
        buckets = (
            self.buckets or self._first_buckets or _estimate_bucket_count(snapshots_df)
        )
        state_df = get_latest_replica_rows(snapshots_df, self._measure, "day").select(
            *REPLICA_KEY, "now_sec", self._measure, "day"
        )
        existing_days = (
            parse_date(name.removeprefix("day="))
            for name in list_names(self._spark, self._location(buckets))
        )
        if days_to_overwrite := {day for day in existing_days if day in period}:
            # A placeholder row forces the partition to be overwritten; its null timestamp excludes it from results.
            placeholder_rows = [
                (day,)
                for day in days_to_overwrite.difference(snapshot_days(snapshots_df))
            ]
            state_df = state_df.unionByName(
                create_local_df(self._spark, placeholder_rows, "day date"),
                allowMissingColumns=True,
            )
        with self._in_catalog(buckets) as table_name:
            state_df.repartition(buckets, *REPLICA_KEY).write.insertInto(
                table_name, overwrite=True
            )

    def node_delta(self, intervals: Intervals) -> DataFrame:
        """Compute :func:`stocktake.operators.delta.node_delta` from the period's stored partitions."""
        if not (buckets := self.buckets):
            raise FileNotFoundError(
                f"no stock of {self._measure} was loaded into {self._path}"
            )
        with self._in_catalog(buckets) as table_name:
            state_df = self._spark.table(table_name).filter(
                intervals.period.includes(col("day"))
            )
        return node_delta(state_df, intervals, self._measure)

    def _location(self, buckets: int) -> str:
        return f"{self._path}/{self._measure}_in_{buckets}_buckets"

    @contextmanager
    def _in_catalog(self, buckets: int) -> Iterator[str]:
        """Temporarily register the files as an external table, since Spark bucketing requires a catalog entry."""
        table_name = f"stocktake_stock_{uuid.uuid4().hex}"
        make_folder(self._spark, self._location(buckets))
        with setting(self._spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({delta_input_ddl(self._measure)}, day date)
                    USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                    PARTITIONED BY (day) CLUSTERED BY ({", ".join(REPLICA_KEY)}) INTO {buckets} BUCKETS
                    LOCATION :location""",
                {"location": self._location(buckets)},
            )
            try:
                yield table_name
            finally:
                self._spark.sql(f"DROP TABLE {table_name}")


def _estimate_bucket_count(snapshots_df: DataFrame) -> int:
    return (
        1
        + snapshots_df.agg(approx_count_distinct(xxhash64(*REPLICA_KEY))).first()[0]
        // REPLICAS_PER_BUCKET
    )
