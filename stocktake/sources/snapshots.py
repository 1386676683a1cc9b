"""Readers for raw snapshot exports, each a dated directory of headerless CSV files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.functions.days import directory_date, directory_date_column
from stocktake.functions.fields import (
    COLUMN_TYPES,
    field_text_sql,
    cast_field_sql,
    with_fields,
)
from stocktake.plans.period import ALL_TIME, Period
from stocktake.schema import HISTORY_DDL, LINE_DDL
from stocktake.sources.files import exists, glob_files, list_names, literal_path
from stocktake.sources.positions import path_segment, with_row_number
from stocktake.sources.small import create_local_df

_DATED_DIRECTORY_GLOB = "*[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*"

# Hidden files that are safe to skip: commit markers, checksums, and in-progress uploads.
_NON_DATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_started_\w+|_committed_\w+|\.DS_Store)$|\.(crc|tmp|_COPYING_)$"
)


def find_snapshots(
    spark: SparkSession, base_dir: str, period: Period = ALL_TIME
) -> list[str]:
    """Return the entry names in ``base_dir`` whose first yyyy-mm-dd date falls within ``period``.

    The listing is not recursive, so snapshots outside the period are never accessed.
    """
    if not exists(spark, base_dir):
        raise FileNotFoundError(f"the snapshot folder {base_dir} does not exist")
    names = (name for name in list_names(spark, base_dir) if not name.startswith("."))
    return [name for name in names if directory_date(name) in period]


def read_snapshots(
    spark: SparkSession, base_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read the named snapshots under ``base_dir`` in one scan, keeping duplicate rows."""
    if not names:
        return create_local_df(spark, [], HISTORY_DDL)
    return read_snapshot_files(spark, _snapshot_paths(base_dir, names))


def read_snapshot_lines(
    spark: SparkSession, base_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read the raw lines of the named snapshots, each with its directory, file name and line number."""
    if not names:
        return create_local_df(spark, [], LINE_DDL)
    lines_df = spark.read.text(_snapshot_paths(base_dir, names)).withColumns(
        {"snapshot_dir": path_segment(-2), "file_name": path_segment(-1)}
    )
    numbered_df = with_row_number(lines_df, "line_no", per_file=True)
    return numbered_df.select(
        "snapshot_dir", "file_name", "line_no", col("value").alias("line_text")
    )


def read_snapshot_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files, directories or glob patterns into ``snapshot_dir`` and the 28 typed columns.

    Every non-empty line becomes a row. The literal null, an empty field and "" all parse as null. A malformed
    number nulls only its own field, missing fields are null, and extra fields are ignored.

    Raises:
        OSError: if a data file's name starts with ``_`` or ``.``, since Spark would silently skip it.
    """
    _check_no_hidden_data_files(spark, [paths] if isinstance(paths, str) else paths)
    return _parse_snapshot_lines(spark.read.text(paths))


def watch_snapshots(
    spark: SparkSession, base_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from CSV files as they arrive in dated directories under ``base_dir``.

    Lines are parsed as in :func:`read_snapshot_files`. The check for hidden data files runs at each stream startup.
    """
    directory_glob = f"{literal_path(base_dir)}/{_DATED_DIRECTORY_GLOB}"
    _check_no_hidden_data_files(spark, [directory_glob])
    # Without recursiveFileLookup, one path containing a glob character makes Spark read the other
    # files in its micro-batch twice.
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_snapshot_lines(reader.text(directory_glob)).filter(
        directory_date_column().isNotNull()
    )


def _snapshot_paths(base_dir: str, names: Sequence[str]) -> list[str]:
    return [literal_path(f"{base_dir}/{name}") for name in names]


def _check_no_hidden_data_files(spark: SparkSession, paths: Sequence[str]) -> None:
    files = (
        file
        for path in paths
        for pattern in (path, f"{path}/[_.]*")
        for file in glob_files(spark, pattern)
    )
    if hidden_files := [
        file
        for file in files
        if re.search(r"/[_.][^/]*$", file) and not _NON_DATA_FILE_PATTERN.search(file)
    ]:
        raise OSError(
            f"Spark cannot read files whose names start with _ or a dot; rename {', '.join(hidden_files)}"
        )


def _parse_snapshot_lines(lines_df: DataFrame) -> DataFrame:
    non_empty_df = lines_df.filter("value != ''").withColumn(
        "snapshot_dir", path_segment(-2)
    )
    text_exprs = (
        f"{field_text_sql(position)} AS {name}"
        for position, name in enumerate(COLUMN_TYPES)
    )
    cast_exprs = (
        f"{cast_field_sql(name, data_type)} AS {name}"
        for name, data_type in COLUMN_TYPES.items()
    )
    return (
        with_fields(non_empty_df, "value")
        .selectExpr("snapshot_dir", *text_exprs)
        .selectExpr("snapshot_dir", *cast_exprs)
    )
