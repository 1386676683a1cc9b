"""Aggregate reports over the snapshot history."""

from dataclasses import replace
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from stocktake.jobs.report import output_report
from stocktake.operators.enrich import enrich
from stocktake.operators.report import answer
from stocktake.plans.request import DAILY_OCCUPANCY, OCCUPANCY, AggregateRequest
from stocktake.schema import DERIVED_KEYS, MEASURES, REPLICA_KEY
from stocktake.sources.tables import Tables

_NODE_SUM_PAIRS = (("br_node_files", "sum"), ("br_node_bytes", "sum"))


def _run_report(
    spark: SparkSession, data_dir: str, request: AggregateRequest
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return answer(tables.history, request, tables.lookups)


def occupancy_by_group_tier_era_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main occupancy report: bytes by user group, data tier, acquisition era and node kind."""
    return _run_report(spark, data_dir, OCCUPANCY)


def occupancy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main occupancy report per day. Multiple snapshots on the same day are summed."""
    return _run_report(spark, data_dir, DAILY_OCCUPANCY)


def occupancy_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main occupancy report per day, using only each day's latest snapshot."""
    return _run_report(spark, data_dir, replace(DAILY_OCCUPANCY, latest_per_day=True))


def occupancy_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main occupancy report, excluding rows with an empty grouping key."""
    return _run_report(spark, data_dir, replace(OCCUPANCY, drop_empty_keys=True))


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and sum of replica size by data tier and node kind."""
    agg_pairs = [
        ("br_node_bytes", aggregation)
        for aggregation in ("count", "min", "max", "mean", "sum")
    ]
    return _run_report(
        spark, data_dir, AggregateRequest(("data_tier", "node_kind"), agg_pairs)
    )


def first_last_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's first and last observed size."""
    agg_pairs = (("br_node_bytes", "first"), ("br_node_bytes", "last"))
    return _run_report(spark, data_dir, AggregateRequest(REPLICA_KEY, agg_pairs))


def paired_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each file measure and sum each byte measure by custodial flag and node kind."""
    agg_pairs = list(zip(MEASURES, cycle(("mean", "sum"))))
    return _run_report(
        spark, data_dir, AggregateRequest(("br_is_custodial", "node_kind"), agg_pairs)
    )


def totals_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored files and bytes per snapshot timestamp."""
    return _run_report(spark, data_dir, AggregateRequest(("now_sec",), _NODE_SUM_PAIRS))


def node_filter_report(spark: SparkSession, data_dir: str, *, node: str) -> DataFrame:
    """Sum files and bytes per day and dataset for the given node."""
    return _run_report(
        spark,
        data_dir,
        AggregateRequest(
            ("now", "dataset_name"), _NODE_SUM_PAIRS, filters={"node_name": node}
        ),
    )


def unowned_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes not assigned to any user group, per day and node."""
    request = AggregateRequest(
        ("now", "node_name"), OCCUPANCY.pairs, filters={"br_user_group": "null"}
    )
    return _run_report(spark, data_dir, request)


def report_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the top 50 rows by size of the default report, which sums block files and bytes per dataset and node."""
    sort_order = (("block_bytes", False), ("dataset_name", True), ("node_name", True))
    return output_report(
        _run_report(spark, data_dir, AggregateRequest(order=sort_order))
    ).rows


def replica_enrichment(
    spark: SparkSession, data_dir: str, verbose: bool = False
) -> DataFrame:
    """Enrich each snapshot row with its day, user group, data tier, acquisition era and node kind."""
    tables = Tables(spark, data_dir)
    enriched_df = enrich(tables.history, tables.lookups, verbose)
    return enriched_df.select(
        "now_sec", "dataset_name", *REPLICA_KEY, "br_node_bytes", *DERIVED_KEYS
    )
