"""Tests comparing every built-in report with an independent DuckDB SQL implementation."""

import pytest

from stocktake.queries import (
    audits,
    audits_sql,
    changes,
    changes_sql,
    deltas_sql,
    network,
    network_sql,
    occupancy,
    occupancy_sql,
    redundancy,
    redundancy_sql,
    reports,
    reports_sql,
    requests,
    requests_sql,
    stores,
    stores_sql,
    transfers,
    transfers_sql,
    winter_closing,
)
from tests.compare import assert_matches_sql

SQL_BY_REPORT = {
    reports.occupancy_by_group_tier_era_kind: reports_sql.OCCUPANCY_BY_GROUP_TIER_ERA_KIND,
    reports.occupancy_over_time: reports_sql.OCCUPANCY_OVER_TIME,
    reports.occupancy_latest_per_day: reports_sql.OCCUPANCY_LATEST_PER_DAY,
    reports.occupancy_known_keys: reports_sql.OCCUPANCY_KNOWN_KEYS,
    reports.measure_statistics: reports_sql.MEASURE_STATISTICS,
    reports.first_last_measures: reports_sql.FIRST_LAST_MEASURES,
    reports.paired_aggregations: reports_sql.PAIRED_AGGREGATIONS,
    reports.totals_by_snapshot: reports_sql.TOTALS_BY_SNAPSHOT,
    winter_closing.node_filter_report: reports_sql.NODE_FILTER_REPORT,
    reports.unowned_space: reports_sql.UNOWNED_SPACE,
    reports.report_preview_job: reports_sql.LARGEST_DEFAULT_REPORT_ROWS,
    reports.replica_enrichment: reports_sql.REPLICA_ENRICHMENT,
    requests.request_validation: requests_sql.REQUEST_VALIDATION,
    winter_closing.request_reports_job: requests_sql.REQUESTED_AGGREGATES,
    winter_closing.request_deltas_job: requests_sql.REQUESTED_DELTAS,
    winter_closing.node_delta_full_history: deltas_sql.NODE_DELTA_DAILY,
    winter_closing.node_delta_weekly: deltas_sql.NODE_DELTA_WEEKLY,
    winter_closing.node_delta_filtered: deltas_sql.NODE_DELTA_FILTERED,
    winter_closing.delta_per_replica: deltas_sql.DELTA_PER_REPLICA,
    winter_closing.interval_calendar: deltas_sql.INTERVAL_CALENDAR,
    winter_closing.interval_end_stock: deltas_sql.INTERVAL_END_STOCK,
    winter_closing.surviving_replicas: deltas_sql.SURVIVING_REPLICAS,
    winter_closing.vanished_replicas: deltas_sql.VANISHED_REPLICAS,
    stores.daily_rollup_job: stores_sql.DAILY_ROLLUP,
    stores.rollup_backfill_job: stores_sql.BACKFILLED_ROLLUP,
    stores.late_snapshot_merge: stores_sql.MERGED_HISTORY_TOTALS,
    winter_closing.incremental_delta_job: deltas_sql.NODE_DELTA_DAILY,
    winter_closing.bucketed_delta_job: deltas_sql.NODE_DELTA_WEEKLY,
    stores.replica_registry_upsert: stores_sql.REPLICA_REGISTRY,
    stores.replica_version_history: stores_sql.REPLICA_VERSIONS,
    winter_closing.restored_holdings: stores_sql.YEAR_END_HOLDINGS,
    audits.snapshot_line_quarantine: audits_sql.FAULTY_LINES,
    audits.snapshot_catalog: audits_sql.SNAPSHOT_CATALOG,
    audits.replica_consistency_audit: audits_sql.REPLICA_CONSISTENCY_AUDIT,
    audits.repeated_replica_rows: audits_sql.REPEATED_REPLICA_ROWS,
    audits.lookup_audit: audits_sql.LOOKUP_AUDIT,
    audits.node_renames: audits_sql.NODE_RENAMES,
    audits.dataset_name_parts: audits_sql.DATASET_NAME_PARTS,
    occupancy.occupancy_subtotals: occupancy_sql.OCCUPANCY_SUBTOTALS,
    occupancy.node_tier_occupancy: occupancy_sql.NODE_TIER_OCCUPANCY,
    occupancy.top_datasets_per_node: occupancy_sql.TOP_DATASETS_PER_NODE,
    occupancy.group_monthly_usage: occupancy_sql.GROUP_MONTHLY_USAGE,
    occupancy.replica_age_profile: occupancy_sql.REPLICA_AGE_PROFILE,
    winter_closing.node_occupancy_series: occupancy_sql.NODE_OCCUPANCY_SERIES,
    occupancy.occupancy_chart_series: occupancy_sql.TIER_CHART_SERIES,
    occupancy.node_growth_forecast: occupancy_sql.NODE_GROWTH_FORECAST,
    occupancy.node_capacity_outlook: occupancy_sql.NODE_CAPACITY_OUTLOOK,
    occupancy.node_change_outliers: occupancy_sql.NODE_CHANGE_OUTLIERS,
    changes.node_stock_ledger: changes_sql.NODE_STOCK_LEDGER,
    changes.group_delta: changes_sql.GROUP_DELTA,
    changes.group_handovers: changes_sql.GROUP_HANDOVERS,
    changes.top_dataset_movers: changes_sql.TOP_DATASET_MOVERS,
    changes.file_losses: changes_sql.FILE_LOSSES,
    winter_closing.snapshot_diff: changes_sql.SNAPSHOT_DIFF,
    changes.replica_presence_spells: changes_sql.REPLICA_PRESENCE_SPELLS,
    changes.replica_survival_curve: changes_sql.REPLICA_SURVIVAL_CURVE,
    redundancy.replication_factor: redundancy_sql.REPLICATION_FACTOR,
    redundancy.dataset_completeness: redundancy_sql.DATASET_COMPLETENESS,
    redundancy.node_sole_copies: redundancy_sql.NODE_SOLE_COPIES,
    redundancy.blocks_without_custody: redundancy_sql.BLOCKS_WITHOUT_CUSTODY,
    redundancy.disk_cleanup_plan: redundancy_sql.SURPLUS_DISK_REPLICAS,
    redundancy.lost_blocks: redundancy_sql.LOST_BLOCKS,
    transfers.transfer_backlog: transfers_sql.TRANSFER_BACKLOG,
    transfers.backlog_outlook: transfers_sql.BACKLOG_OUTLOOK,
    transfers.stalled_transfers: transfers_sql.STALLED_TRANSFERS,
    transfers.transfer_completion_times: transfers_sql.TRANSFER_COMPLETION_TIMES,
    network.node_overlap: network_sql.NODE_OVERLAP,
    network.node_sharing_groups: network_sql.NODE_SHARING_GROUPS,
    network.block_moves: network_sql.BLOCK_MOVES,
}


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_matches_sql(spark, any_data, report):
    assert_matches_sql(report(spark, any_data), SQL_BY_REPORT[report], any_data)
