"""Storage usage breakdowns by user group, dataset and node."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    grouping_id,
    try_divide,
    when,
)

from stocktake.functions.days import SECONDS_PER_DAY, month_of
from stocktake.functions.measures import byte_total, gain
from stocktake.operators.enrich import with_derived_keys, with_node_kind
from stocktake.operators.holdings import DailyHoldings, current_replicas
from stocktake.operators.ranking import top_n_per_group
from stocktake.schema import OCCUPANCY_KEYS
from stocktake.sources.lookups import Lookups


def compute_occupancy_cube(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate daily replica counts and bytes for every subset of group, tier, era and node kind.

    ``level`` is a bitmask of the rolled-up dimensions, from 8 for the group down to 1 for the node
    kind. Subtotals are computed from the finest-grained aggregate to avoid re-aggregating the replicas.
    """
    replicas = DailyHoldings(df).replicas(
        ["dataset_name", "node_id", "br_user_group_id", "br_node_bytes"]
    )
    base_aggregate = (
        with_derived_keys(replicas, OCCUPANCY_KEYS, lookups)
        .groupBy("day", *OCCUPANCY_KEYS)
        .agg(count("*").alias("replicas"), byte_total("br_node_bytes").alias("bytes"))
    )
    grouping_sets = [
        ("day", *keys)
        for size in range(5)
        for keys in combinations(OCCUPANCY_KEYS, size)
    ]
    return (
        base_aggregate.groupingSets(grouping_sets, "day", *OCCUPANCY_KEYS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("replicas").alias("replicas"),
            byte_total("bytes").alias("bytes"),
        )
        .select("day", "level", *OCCUPANCY_KEYS, "replicas", "bytes")
    )


def compute_usage_by_node_and_tier(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute current usage per node and data tier, with each tier's share of the node's total."""
    replicas = current_replicas(df, ["dataset_name", "node_id", "br_node_bytes"])
    node_bytes = F.sum("bytes").over(Window.partitionBy("node_name"))
    return (
        with_derived_keys(with_node_kind(replicas, lookups), ["data_tier"])
        .groupBy("node_name", "node_kind", "node_technology", "data_tier")
        .agg(
            count_distinct("dataset_name").alias("datasets"),
            byte_total("br_node_bytes").alias("bytes"),
        )
        .withColumn("node_share", try_divide("bytes", node_bytes))
    )


def find_largest_datasets(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` datasets on each node by current size."""
    dataset_sizes = (
        current_replicas(df, ["dataset_name", "br_node_bytes"])
        .filter("dataset_name IS NOT NULL")
        .groupBy("node_name", "dataset_name")
        .agg(count("*").alias("blocks"), byte_total("br_node_bytes").alias("bytes"))
    )
    node_totals = dataset_sizes.groupBy("node_name").agg(
        byte_total("bytes").alias("node_bytes")
    )
    return (
        top_n_per_group(
            dataset_sizes, ["node_name"], [desc("bytes"), asc("dataset_name")], top_n
        )
        .join(node_totals, "node_name")
        .withColumn("node_share", try_divide("bytes", "node_bytes"))
        .select("node_name", "place", "dataset_name", "blocks", "bytes", "node_share")
    )


def compute_monthly_usage(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute mean, peak and closing usage per user group and node kind over each month's snapshot days.

    Snapshot days on which a group has no replicas on that node kind count as 0.
    """
    holdings = DailyHoldings(df)
    group_cols = ["br_user_group", "node_kind"]
    daily_usage = (
        with_derived_keys(
            holdings.replicas(["node_id", "br_user_group_id", "br_node_bytes"]),
            group_cols,
            lookups,
        )
        .groupBy("day", *group_cols)
        .agg(byte_total("br_node_bytes").alias("bytes"))
    )
    month_window = Window.partitionBy("month")
    calendar = holdings.calendar.withColumn("month", month_of("day")).select(
        "day",
        "month",
        count("*").over(month_window).alias("days"),
        F.max("day").over(month_window).alias("closing_day"),
    )
    peak = F.max("bytes")
    return (
        daily_usage.join(calendar, "day")
        .groupBy("month", *group_cols, "days")
        .agg(
            (byte_total("bytes") / col("days")).alias("mean_bytes"),
            when(count("*") < col("days"), gain(peak))
            .otherwise(peak)
            .alias("peak_bytes"),
            byte_total("bytes", where=expr("day = closing_day")).alias("closing_bytes"),
        )
    )


def compute_age_distribution(
    df: DataFrame, lookups: Lookups, band_days: int = 30
) -> DataFrame:
    """Aggregate current replicas by node kind and age band, with cumulative bytes for that band and all older ones.

    The band is null if the creation time is missing or in the future.
    """
    replicas = current_replicas(
        df, ["now_sec", "node_id", "replica_time_create", "br_node_bytes"]
    )
    age_seconds = expr("now_sec - replica_time_create")
    age_band = when(
        age_seconds >= 0, floor(age_seconds / (band_days * SECONDS_PER_DAY))
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("node_kind").orderBy(desc("age_band"))
    )
    return (
        with_node_kind(replicas, lookups)
        .groupBy("node_kind", age_band.alias("age_band"))
        .agg(count("*").alias("replicas"), byte_total("br_node_bytes").alias("bytes"))
        .withColumn(
            "bytes_this_old", when(col("age_band").isNotNull(), cumulative_bytes)
        )
    )
