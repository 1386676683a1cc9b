"""Source file names and line numbers for rows read from text files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from stocktake.sinks.workspace import materialize, materialize_and_maybe_broadcast

_FILE_SPLIT_KEY = ["_file", "_start"]


def path_segment(position: int) -> Column:
    """Return the URL-decoded name of a row's source file (-1) or directory (-2), preserving plus signs."""
    encoded = substring_index(
        substring_index("_metadata.file_path", "/", position), "/", 1
    )
    return when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)


def with_row_number(df: DataFrame, column_name: str, *, per_file: bool) -> DataFrame:
    """Add a 1-based row number to a DataFrame that comes directly from a file scan.

    Numbering restarts for each file if ``per_file`` is set, otherwise for each directory, with files
    ordered by name. The rows are not shuffled: each task numbers the rows of its file split, and
    these are offset by the row count of the preceding splits. The intermediate result is
    materialized because a second scan might split the files differently.
    """
    split_columns = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    indexed_df = materialize(
        df.withColumns({**split_columns, "_id": monotonically_increasing_id()}),
        "positions",
    )
    partition_key = col("_file") if per_file else regexp_replace("_file", "[^/]+$", "")
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(partition_key).orderBy(*_FILE_SPLIT_KEY)
    )
    offsets_df = indexed_df.groupBy(*_FILE_SPLIT_KEY).agg(
        (cumulative_count - F.max("_id")).alias("_offset")
    )
    return indexed_df.join(
        materialize_and_maybe_broadcast(offsets_df, "offsets"), _FILE_SPLIT_KEY
    ).select(*df.columns, expr("_id + _offset").alias(column_name))
