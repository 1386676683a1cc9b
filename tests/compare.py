"""Helpers for comparing results with expected rows, DuckDB reference queries and earlier file listings."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result in column names, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (_sorted_rows(data) for data in (actual, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in _sorted_rows(df.select(column))]


def list_parquet_files(base_dir: Path) -> dict[str, set[str]]:
    """Return the Parquet file names in each subdirectory. Spark never reuses a file name across writes."""
    files = list(base_dir.rglob("*.parquet"))
    return {
        str(parent.relative_to(base_dir)): {
            file.name for file in files if file.parent == parent
        }
        for parent in {file.parent for file in files}
    }


def find_rewritten_folders(
    before: dict[str, set[str]], after: dict[str, set[str]]
) -> list[str]:
    """Return the subdirectories that differ between two results of :func:`list_parquet_files`."""
    return sorted(
        name for name in before | after if before.get(name) != after.get(name)
    )


def _sorted_rows(data: DataFrame | list) -> list[tuple]:
    rows = map(tuple, data.collect() if isinstance(data, DataFrame) else data)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
