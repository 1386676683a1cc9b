"""Daily HyperLogLog sketches for estimating distinct block and dataset counts per node."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from stocktake.functions.days import month_of, utc_day
from stocktake.plans.period import ALL_TIME, Period
from stocktake.sinks.tables import PartitionedTable

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


class CardinalitySketchStore:
    """Stores one sketch of block names and one of dataset names per node and day, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "day date, node_name string, blocks binary, datasets binary"
        self._table = PartitionedTable(spark, path, schema, ["day"])

    def load(self, history_df: DataFrame, period: Period = ALL_TIME) -> None:
        """Build sketches for the days in ``period``, overwriting only their partitions."""
        sketches_df = (
            history_df.filter(period.covers() & col("node_name").isNotNull())
            .select(
                utc_day().alias("day"),
                "node_name",
                _hash_name("block_name"),
                _hash_name("dataset_name"),
            )
            .groupBy("node_name", "day")
            .agg(
                hll_sketch_agg("block_name", _REGISTER_BITS).alias("blocks"),
                hll_sketch_agg("dataset_name", _REGISTER_BITS).alias("datasets"),
            )
        )
        self._table.replace(sketches_df, scope=period.includes(col("day")))

    def monthly(self) -> DataFrame:
        """Estimate distinct ``blocks`` and ``datasets`` per node and month, using only the stored sketches."""
        estimates = [
            hll_sketch_estimate(hll_union_agg(col_name)).alias(col_name)
            for col_name in ("blocks", "datasets")
        ]
        return (
            self._table.read()
            .groupBy("node_name", month_of("day").alias("month"))
            .agg(*estimates)
        )


def _hash_name(col_name: str) -> Column:
    """Hash long names to eight bytes, preserving nulls. Sketches ignore empty strings but do count their hash."""
    return when(col(col_name).isNotNull(), xxhash64(col_name)).alias(col_name)
