"""Report sinks: a new CSV output directory per run, or the console."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from stocktake.sources.files import list_names, literal_path
from stocktake.sources.positions import with_row_number
from stocktake.sources.small import create_local_df

# Run directory name: the start time and the run's sequence number within that day.
RUN_FOLDER_FORMAT = "{started:%Y-%m-%d_%Hh%Mm%Ss}_execution_{number}"

PREVIEW_ROWS = 50

# Standard CSV quoting with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def next_run_folders(
    spark: SparkSession, output_dir: str, count: int, now: datetime | None = None
) -> list[str]:
    """Return paths for the next ``count`` runs, continuing the numbering of today's entries in ``output_dir``."""
    now = now or datetime.now(UTC)
    existing_run_count = sum(
        now.date().isoformat() in name for name in list_names(spark, output_dir)
    )
    run_numbers = range(existing_run_count + 1, existing_run_count + count + 1)
    return [
        f"{output_dir}/{RUN_FOLDER_FORMAT.format(started=now, number=number)}"
        for number in run_numbers
    ]


def write_run(report_df: DataFrame, run_dir: str, header: bool = False) -> DataFrame:
    """Write a report as CSV to ``run_dir``, which must not exist yet, and read it back.

    A sorted report keeps its order when the part files are read in file name order.
    """
    report_df.write.mode("errorifexists").options(header=header, **_CSV_FORMAT).csv(
        run_dir
    )
    return read_runs(report_df.sparkSession, [run_dir], report_df.schema, header)


def read_runs(
    spark: SparkSession, run_dirs: Sequence[str], schema: StructType | str, header: bool
) -> DataFrame:
    """Read the run directories in a single scan. Columns are matched by position."""
    # No field can equal a newline, so only an unquoted empty field is read as null.
    reader = spark.read.schema(schema).options(
        header=header, nullValue="\n", **_CSV_FORMAT
    )
    return reader.csv(list(map(literal_path, run_dirs)))


def with_written_order(written_df: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` in file order to the DataFrame returned by :func:`write_run`."""
    return with_row_number(written_df, "row_no", per_file=False)


def preview(report_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Print and return the first ``num_rows`` rows of a report, with a 1-based ``row_no`` column."""
    numbered_rows = [
        (row_no, *row) for row_no, row in enumerate(report_df.take(num_rows), start=1)
    ]
    schema = StructType([StructField("row_no", IntegerType()), *report_df.schema])
    preview_df = create_local_df(report_df.sparkSession, numbered_rows, schema)
    preview_df.show(num_rows, truncate=False)
    return preview_df
