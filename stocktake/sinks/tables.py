"""Parquet tables that stay consistent when a job is interrupted and rerun."""

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stocktake.functions.days import parse_date
from stocktake.schema import VACATED
from stocktake.sources.files import exists, list_names, literal_path
from stocktake.sources.small import create_local_df

# Block names are mostly random hex digits, which the default codec cannot compress.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is only updated by overwriting whole partitions.

    Spark stages the new partitions and commits them once every task has succeeded, so writes are idempotent:
    retrying a completed or interrupted write creates no duplicates and leaves other partitions untouched.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    visible: Callable[[str], bool] | None = None

    def only(self, predicate: Callable[[str], bool]) -> "PartitionedTable":
        """Return a view of the table restricted to the partitions that match ``predicate``.

        The predicate receives the first partition column's value as it appears in the directory name.
        Ordinary partition pruning avoids reading the other files. This also avoids listing them,
        which gets slower as the table grows.
        """
        return PartitionedTable(
            self.spark, self.path, self.schema, self.partition_by, predicate
        )

    def only_days(self, days: Container[date | None]) -> "PartitionedTable":
        """Restrict the table to ``days`` using :meth:`only`. The first partition column must hold dates."""
        return self.only(lambda value: parse_date(value) in days)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        if not (paths := self._folders()):
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, {VACATED} boolean").option(
            "basePath", self.path
        )
        stored_df = reader.parquet(*map(literal_path, paths))
        # Spark writes empty strings and nulls to the same partition directory.
        stored_df = stored_df.fillna("", list(self.partition_by))
        return stored_df.filter(f"{VACATED} IS NULL").selectExpr(
            *StructType.fromDDL(self.schema).names
        )

    def replace(
        self, df: DataFrame, scope: Column | None = None, *, regroup: bool = True
    ) -> None:
        """Overwrite every partition present in ``df``.

        Args:
            scope: a predicate on the partition columns. Matching partitions are overwritten even if
                ``df`` has no rows for them, leaving one tombstone row that :meth:`read` filters out.
            regroup: repartition to write one file per partition in parallel, which suits daily totals.
                Disable it for data that scales with snapshot size; each task then writes its own rows.
        """
        old_files = (
            self._sample_files(scope) if scope is not None and self._folders() else []
        )
        num_partitions = self.spark.sparkContext.defaultParallelism
        self._write(
            df.repartition(num_partitions, *self.partition_by) if regroup else df
        )
        # Spark never reuses file names, so a partition whose old file still exists received no new rows.
        if tombstones := [
            (*partition, True)
            for *partition, uri in old_files
            if exists(self.spark, unquote(uri))
        ]:
            tombstone_schema = (
                self.read().select(*self.partition_by, lit(True).alias(VACATED)).schema
            )
            self._write(create_local_df(self.spark, tombstones, tombstone_schema))

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=COMPRESSION
        )

    def _folders(self) -> list[str]:
        if self.visible is None:
            return [self.path] if exists(self.spark, self.path) else []
        prefix = f"{self.partition_by[0]}="
        partition_dirs = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        )
        return [
            f"{self.path}/{name}"
            for name in partition_dirs
            if self.visible(name.removeprefix(prefix))
        ]

    def _sample_files(self, scope: Column) -> list[Row]:
        """Return one row per existing partition matching ``scope``, with the URI of one of its files."""
        return (
            self.read()
            .filter(scope)
            .groupBy(*self.partition_by)
            .agg(F.min("_metadata.file_path"))
            .collect()
        )


@dataclass(frozen=True)
class StateTable:
    """Versioned state persisted between runs in directories named ``<version>_<label>``.

    A run never writes to the directory it reads from. A version is committed only once Spark writes
    its ``_SUCCESS`` marker, so an interrupted run leaves the previous version current. Older versions
    are retained and can be expired at any time.
    """

    spark: SparkSession
    path: str
    schema: str

    def label(self) -> str | None:
        """Return the label of the latest committed version, or None if there is none."""
        version_dir = self._folder_in_force()
        return version_dir.partition("_")[2] if version_dir else None

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        if version_dir := self._folder_in_force():
            return self.spark.read.schema(self.schema).parquet(
                literal_path(f"{self.path}/{version_dir}")
            )
        return create_local_df(self.spark, [], self.schema)

    def advance(self, df: DataFrame, label: str) -> None:
        """Write ``df`` as the next state version."""
        next_version = 1 + max(map(_parse_version_number, self._folders()), default=0)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("errorifexists").parquet(
            f"{self.path}/{next_version:06d}_{label}", compression=COMPRESSION
        )

    def _folder_in_force(self) -> str | None:
        committed = (
            name
            for name in reversed(self._folders())
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        )
        return next(committed, None)

    def _folders(self) -> list[str]:
        names = list_names(self.spark, self.path)
        return sorted(
            (name for name in names if name.partition("_")[0].isdecimal()),
            key=_parse_version_number,
        )


def _parse_version_number(folder_name: str) -> int:
    return int(folder_name.partition("_")[0])
