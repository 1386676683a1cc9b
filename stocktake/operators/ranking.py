"""Rankings, cumulative sums and percentiles that never shuffle a whole group to one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, spark_partition_id, when

from stocktake.sinks.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle, so only a few rows
    per partition of a large group are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows within each ``per`` group.

    Rows are range-partitioned and the partitions are summed in parallel. Only the partition totals
    are combined in a single task.
    """
    ranged_df = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    range_keys = [*per, "_range"]
    range_offset = F.sum(F.sum(value)).over(
        Window.partitionBy(*per).orderBy("_range")
    ) - F.sum(value)
    offsets_df = ranged_df.groupBy(*range_keys).agg(range_offset.alias("_offset"))
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum = col("_offset") + F.sum(value).over(range_window) - value
    return ranged_df.join(offsets_df, range_keys).select(
        *df.columns, cumsum.alias(output_col)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: float,
) -> DataFrame:
    """Compute nearest-rank percentiles per group: the non-null value at ascending rank ceil(n * pct / 100).

    A histogram with buckets of ``bucket_width`` locates the bucket containing each rank. Only the
    distinct values of those buckets are then sorted, so no task sorts or holds a whole group.
    """
    bucket_keys = [*group_cols, "_bucket"]
    counts_df = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    counts_df = counts_df.withColumn("_bucket", floor(col(value_col) / bucket_width))

    def reaches_pct(rank_col: str, pct: int) -> Column:
        return col(rank_col) * 100 >= col("_size") * pct

    group_window = Window.partitionBy(*group_cols)
    bucket_count = F.sum("count")
    histogram_df = counts_df.groupBy(*bucket_keys).agg(
        F.sum(bucket_count).over(group_window).alias("_size"),
        (
            F.sum(bucket_count).over(group_window.orderBy("_bucket")) - bucket_count
        ).alias("_before"),
        F.sum(bucket_count).over(group_window.orderBy("_bucket")).alias("_through"),
    )
    contains_rank = [
        reaches_pct("_through", pct) & ~reaches_pct("_before", pct)
        for pct in percentiles.values()
    ]
    rank = col("_before") + F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    candidates = {
        name: when(reaches_pct("_position", pct), col(value_col))
        for name, pct in percentiles.items()
    }
    return (
        counts_df.join(histogram_df.filter(reduce(or_, contains_rank)), bucket_keys)
        .withColumn("_position", rank)
        .groupBy(*group_cols)
        .agg(*(F.min(candidate).alias(name) for name, candidate in candidates.items()))
    )
