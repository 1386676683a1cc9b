"""Validates raw snapshot lines against the schema and quarantines malformed ones with a failure reason."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stocktake.functions.fields import (
    COLUMN_TYPES,
    field_text_sql,
    cast_field_sql,
    with_fields,
)
from stocktake.schema import LINE_DDL
from stocktake.sinks.tables import PartitionedTable

_TYPES = list(COLUMN_TYPES.values())

# Fast-path patterns for fields that need no cast to validate: any text, and unquoted numbers too short to overflow.
_PLAIN_FIELDS = {
    "string": '(?>"[^"]*"|[^,"]*)',
    "int": r"(?>-?\d{1,9}|null|)",
    "bigint": r"(?>-?\d{1,18}|null|)",
    "double": r"(?>-?\d{1,300}(?:\.\d+)?|null|)",
}
_PLAIN_LINE = rf"\A{','.join(_PLAIN_FIELDS[data_type] for data_type in _TYPES)}\z"


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return rows with a malformed ``line_text``, adding ``reason``, ``field_count`` and ``bad_columns``.

    The reason is the first match among empty, short, long and bad_number. Nearly all lines pass a
    single regex check; only the rest are split and validated field by field. No shuffle is needed.
    """
    reason = expr(f"""CASE WHEN field_count = 0 THEN 'empty'
                 WHEN field_count < {len(_TYPES)} THEN 'short'
                 WHEN field_count > {len(_TYPES)} THEN 'long'
                 WHEN bad_columns != '' THEN 'bad_number' END""")
    return (
        with_fields(lines_df.filter(~col("line_text").rlike(_PLAIN_LINE)), "line_text")
        .withColumns(
            {
                f"_{col_name}": expr(field_text_sql(position))
                for position, col_name in enumerate(COLUMN_TYPES)
            }
        )
        .withColumns(
            {
                "field_count": expr("IF(line_text = '', 0, size(fields))"),
                "bad_columns": _find_invalid_columns(),
            }
        )
        .select(*lines_df.columns, reason.alias("reason"), "field_count", "bad_columns")
        .filter("reason IS NOT NULL")
    )


def _find_invalid_columns() -> Column:
    """Build a comma-separated list of the numeric columns whose non-null value cannot be cast to their type."""
    checks = (
        f"IF(_{col_name} IS NOT NULL AND {cast_field_sql(f'_{col_name}', data_type)} IS NULL, '{col_name}', NULL)"
        for col_name, data_type in COLUMN_TYPES.items()
        if data_type != "string"
    )
    return expr(f"concat_ws(',', {', '.join(checks)})")


class Quarantine:
    """Stores malformed lines verbatim with their source location, partitioned by snapshot directory."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LINE_DDL}, reason string, field_count int, bad_columns string"
        self._table = PartitionedTable(spark, path, schema, ["snapshot_dir"])

    def read(self) -> DataFrame:
        return self._table.read()

    def examine(
        self, lines_df: DataFrame, directories: Sequence[str] | None = None
    ) -> None:
        """Validate whole ``directories`` (default: all in ``lines_df``) and overwrite their quarantine partitions.

        Previous results are cleared even if no malformed lines are found.
        """
        snapshot_dirs = (
            list(directories)
            if directories
            else lines_df.select("snapshot_dir").distinct()
        )
        partition_filter = col("snapshot_dir").isin(snapshot_dirs)
        self._table.replace(
            find_malformed_lines(lines_df).hint("rebalance", "snapshot_dir"),
            scope=partition_filter,
            regroup=False,
        )
