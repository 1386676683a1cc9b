"""Approximate aggregations with known error, each computed in one scan without shuffling the raw rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from stocktake.functions.days import utc_day
from stocktake.functions.measures import byte_total
from stocktake.operators.enrich import with_derived_keys
from stocktake.sources.lookups import Lookups

# Number of intermediate groups used to combine per-task sketches before the final merge.
_MERGE_GROUPS = 256

# The error of a frequent-items sketch with k counters is at most this factor times N / k.
_SKETCH_ERROR_FACTOR = 3.5


def estimate_size_quantiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of replica size per day and data tier.

    Each estimate is an observed size whose rank is within ``rank_error`` times the row count of the exact rank.
    """
    valid_df = df.filter("now_sec IS NOT NULL AND br_node_bytes IS NOT NULL")
    quantiles = percentile_approx(
        "br_node_bytes", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        with_derived_keys(valid_df, ["data_tier"])
        .groupBy(utc_day().alias("day"), "data_tier")
        .agg(count("*").alias("row_count"), quantiles.alias("sizes"))
        .selectExpr(
            "*",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
        .drop("sizes")
    )


def find_frequent_datasets(
    df: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all datasets that account for at least ``min_share`` of the rows with a non-null dataset name.

    No dataset below ``min_share - error`` is returned. Counts come from a fixed-size frequent-items
    sketch and are accurate to within ``error / 2`` times the row count.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (error / 2))
    max_datasets = math.ceil(1 / (min_share - error))
    sketches = (
        df.filter("dataset_name IS NOT NULL")
        .select(
            "dataset_name", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(dataset_name, {num_counters}) AS sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant: a global aggregation would also run on empty partitions, where combining sketches fails.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {max_datasets}))")
        .filter(col("count") >= col("total") * (min_share - error / 2))
        .selectExpr("item AS dataset_name", "count AS estimated_rows")
    )


def estimate_occupancy_from_sample(
    df: DataFrame,
    lookups: Lookups,
    row_id: Column,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate occupancy by user group and node kind from a Bernoulli sample of the rows.

    Rows are sampled by a hash of ``row_id``, which must be unique even across duplicate rows. This
    makes the sample deterministic across runs, partitionings and task retries.
    """
    normalized_hash = xxhash64(row_id, lit(seed)) / float(2**64) + 0.5
    group_cols = ["br_user_group", "node_kind"]
    estimated_bytes = byte_total("br_node_bytes") * (1 / fraction)
    return (
        with_derived_keys(df.filter(normalized_hash < fraction), group_cols, lookups)
        .groupBy(*group_cols)
        .agg(count("*").alias("sampled_rows"), estimated_bytes.alias("estimated_bytes"))
    )
