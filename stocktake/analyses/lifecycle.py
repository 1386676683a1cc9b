"""Replica lifecycle analyses: creation, modification and removal.

Days on which a replica did not change are filtered out before its events are sorted, so the window
functions process only a small fraction of the history, with at most one row per replica and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    product,
)

from stocktake.operators.enrich import with_node_kind
from stocktake.operators.holdings import DailyHoldings, drop_null_keys
from stocktake.schema import REPLICA_KEY
from stocktake.sources.lookups import Lookups

VERSIONED_COLUMNS = ("br_node_bytes", "br_user_group_id", "br_is_custodial")


def build_version_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each replica's size, owner and custodial flag.

    ``valid_to`` is the first snapshot day on which the version is no longer valid, or null if it is still current.
    """
    unchanged = " AND ".join(
        f"{column} <=> previous_{column}" for column in VERSIONED_COLUMNS
    )
    return (
        DailyHoldings(df)
        .transitions(VERSIONED_COLUMNS)
        .filter(f"NOT (was_present AND is_present AND {unchanged})")
        .withColumn(
            "valid_to",
            lead("day").over(Window.partitionBy(*REPLICA_KEY).orderBy("day")),
        )
        .filter("is_present")
        .selectExpr(*REPLICA_KEY, "day AS valid_from", "valid_to", *VERSIONED_COLUMNS)
    )


def compute_presence_intervals(df: DataFrame) -> DataFrame:
    """Return each contiguous interval in which a block is present on a node, and the gap since the previous one."""
    holdings = DailyHoldings(df)
    replica_window = Window.partitionBy(*REPLICA_KEY).orderBy("day_no")
    last_day_no = col("last_day_no")
    interval_starts = (
        holdings.transitions()
        .filter("was_present != is_present")
        .withColumns(
            {
                "spell_no": count_if("is_present").over(replica_window).cast("int"),
                "last_day_no": lead("day_no", 1, len(holdings.days) + 1).over(
                    replica_window
                )
                - 1,
                "left_after": lag("day_no").over(replica_window) - 1,
            }
        )
        .filter("is_present")
    )
    return interval_starts.select(
        *REPLICA_KEY,
        "spell_no",
        col("day").alias("first_day"),
        holdings.day(last_day_no).alias("last_day"),
        (last_day_no - col("day_no") + 1).cast("bigint").alias("seen_days"),
        datediff("day", holdings.day(col("left_after"))).alias("days_away"),
        (last_day_no == len(holdings.days)).alias("ongoing"),
    )


def estimate_survival_curve(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of new replicas for each node kind.

    A replica is new if it is absent on the first snapshot day. Its lifetime runs from the first to the
    last day it was seen, and is right-censored if it is still present on the last snapshot day.
    """
    holdings = DailyHoldings(df)
    day_ranges = (
        drop_null_keys(holdings.closing_rows())
        .groupBy(*REPLICA_KEY, "node_id")
        .agg(F.min("day_no").alias("first_no"), F.max("day_no").alias("last_no"))
    )
    lifetimes = (
        day_ranges.groupBy(*REPLICA_KEY)
        .agg(
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
            expr("max(struct(-first_no, node_id)).node_id AS node_id"),
        )
        .filter("first_no > 1")
        .withColumn(
            "life_days",
            datediff(holdings.day(col("last_no")), holdings.day(col("first_no"))),
        )
    )
    lifetime_window = Window.partitionBy("node_kind").orderBy("life_days")
    return (
        with_node_kind(lifetimes, lookups)
        .groupBy("node_kind", "life_days")
        .agg(
            count("*").alias("replicas"),
            count_if(col("last_no") < len(holdings.days)).alias("ended"),
        )
        .withColumn(
            "at_risk",
            F.sum("replicas").over(
                lifetime_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .withColumn(
            "survival", product(expr("1 - ended / at_risk")).over(lifetime_window)
        )
        .select("node_kind", "life_days", "at_risk", "ended", "survival")
    )
