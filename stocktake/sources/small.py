"""Size checks that guard collect and broadcast operations."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Nothing above these sizes is collected or broadcast.
SMALL_TABLE_MAX_ROWS = 100_000
SMALL_TABLE_MAX_BYTES = 8 * 2**20


def is_broadcastable(df: DataFrame, max_bytes: int = SMALL_TABLE_MAX_BYTES) -> bool:
    """Return whether the optimizer's size estimate is at most ``max_bytes``. Does not trigger a job."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    )


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS
) -> list[Row] | None:
    """Collect all rows, or return None above ``max_rows`` so the caller falls back to distributed processing."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation, whose size is known to the planner and which needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
