"""Changes between snapshot days. Null sizes are treated as 0 in all sums."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, expr, lit, when

from stocktake.functions.measures import byte_total, gain, loss, zero_if_null
from stocktake.operators.enrich import with_user_group
from stocktake.operators.holdings import DailyHoldings, drop_null_keys
from stocktake.operators.ranking import top_n_per_group
from stocktake.plans.period import build_day_filter
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize, small_tasks
from stocktake.sources.lookups import Lookups


def compute_node_ledger(df: DataFrame) -> DataFrame:
    """Compute each node's daily byte balance: closing = opening + arrived + grown - shrunk - removed."""
    old_bytes = zero_if_null("previous_br_node_bytes")
    new_bytes = zero_if_null("br_node_bytes")
    was_present = col("was_present")
    is_present = col("is_present")
    return (
        DailyHoldings(df)
        .transitions(["br_node_bytes"])
        .groupBy("day", "node_name")
        .agg(
            byte_total(old_bytes).alias("opening_bytes"),
            byte_total(new_bytes, where=~was_present).alias("arrived_bytes"),
            byte_total(
                gain(new_bytes - old_bytes), where=was_present & is_present
            ).alias("grown_bytes"),
            byte_total(
                gain(old_bytes - new_bytes), where=was_present & is_present
            ).alias("shrunk_bytes"),
            byte_total(old_bytes, where=~is_present).alias("removed_bytes"),
            byte_total(new_bytes).alias("closing_bytes"),
        )
    )


def compute_group_flows(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute daily gains and losses per user group. An ownership change moves bytes from the old group to the new."""
    return _aggregate_flows(_get_transitions_with_owners(df, lookups), "br_user_group")


def summarize_ownership_changes(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the replicas and bytes that changed user group while staying on the same node."""
    return (
        _get_transitions_with_owners(df, lookups)
        .filter("previous_br_user_group != br_user_group")
        .groupBy(
            "day",
            col("previous_br_user_group").alias("from_group"),
            col("br_user_group").alias("to_group"),
        )
        .agg(count("*").alias("replicas"), byte_total("br_node_bytes").alias("bytes"))
    )


def rank_datasets_by_turnover(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top datasets by turnover (bytes gained plus bytes lost)."""
    flows = _aggregate_flows(
        DailyHoldings(df).transitions(["dataset_name", "br_node_bytes"]), "dataset_name"
    )
    turnover = expr("delta_plus - delta_minus")
    with small_tasks(df):
        flows = materialize(flows.filter(turnover > 0), "dataset-flows")
    top_datasets = top_n_per_group(
        flows, ["day"], [turnover.desc(), asc("dataset_name")], top_n
    )
    return top_datasets.select(
        "day", "place", "dataset_name", "delta_plus", "delta_minus"
    )


def summarize_file_loss(df: DataFrame) -> DataFrame:
    """Summarize, per day and node, the replicas that lost files the node is still subscribed to.

    Requested deletions also reduce the subscription, so they do not count as data loss.
    """
    return (
        DailyHoldings(df)
        .transitions(["br_node_files", "br_node_bytes", "br_dest_files"])
        .filter(
            "br_node_files < previous_br_node_files AND br_node_files < br_dest_files"
        )
        .groupBy("day", "node_name")
        .agg(
            count("*").alias("replicas"),
            F.sum(expr("bigint(previous_br_node_files) - br_node_files")).alias(
                "lost_files"
            ),
            byte_total(gain(expr("previous_br_node_bytes - br_node_bytes"))).alias(
                "lost_bytes"
            ),
        )
    )


def compare_days(df: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Return the replicas that were added, removed, or changed size or owner between two days."""
    agg_exprs = []
    for side, day in (("old", old_day), ("new", new_day)):
        on_day = col("day") == lit(day)
        agg_exprs += [
            bool_or(on_day).alias(f"in_{side}"),
            F.max(when(on_day, col("br_node_bytes"))).alias(f"{side}_bytes"),
            F.max(when(on_day, col("br_user_group_id"))).alias(f"{side}_group_id"),
        ]
    change_type = expr(
        """CASE WHEN NOT in_old THEN 'added'
                WHEN NOT in_new THEN 'removed'
                WHEN NOT (old_bytes <=> new_bytes AND old_group_id <=> new_group_id) THEN 'changed' END"""
    )
    closing_rows = DailyHoldings(
        df.filter(build_day_filter([old_day, new_day]))
    ).closing_rows()
    return (
        drop_null_keys(closing_rows)
        .groupBy(*REPLICA_KEY)
        .agg(*agg_exprs)
        .select(
            *REPLICA_KEY,
            change_type.alias("change_type"),
            "old_bytes",
            "new_bytes",
            "old_group_id",
            "new_group_id",
        )
        .filter("change_type IS NOT NULL")
    )


def _get_transitions_with_owners(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return daily transitions with the previous and current user group, each null if the replica is absent that day."""
    transitions = DailyHoldings(df).transitions(["br_user_group_id", "br_node_bytes"])
    for owner_col, presence_col in (
        ("previous_br_user_group", "was_present"),
        ("br_user_group", "is_present"),
    ):
        enriched = with_user_group(transitions, lookups, f"{owner_col}_id", owner_col)
        transitions = enriched.withColumn(
            owner_col, expr(f"IF({presence_col}, {owner_col}, NULL)")
        )
    return transitions


def _aggregate_flows(transitions: DataFrame, key_col: str) -> DataFrame:
    """Aggregate gains and losses by day and ``key_col``, excluding the first day.

    If a replica's key is unchanged, its size delta is attributed to that key. Otherwise its old size
    is subtracted from the old key and its new size is added to the new key. Null keys are ignored.
    """
    old_bytes = "coalesce(previous_br_node_bytes, 0)"
    new_bytes = "coalesce(br_node_bytes, 0)"
    same_key = f"{key_col} <=> previous_{key_col}"
    new_key_delta = f"{key_col}, {new_bytes} - IF({same_key}, {old_bytes}, 0)"
    old_key_delta = f"IF({same_key}, NULL, previous_{key_col}), -{old_bytes}"
    return (
        transitions.filter("day_no > 1")
        .selectExpr(
            "day", f"stack(2, {new_key_delta}, {old_key_delta}) AS ({key_col}, change)"
        )
        .filter(f"{key_col} IS NOT NULL")
        .groupBy("day", key_col)
        .agg(
            byte_total(gain("change")).alias("delta_plus"),
            byte_total(loss("change")).alias("delta_minus"),
        )
    )
