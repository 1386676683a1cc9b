"""DuckDB SQL for the interval reports."""

from stocktake.queries.shared_sql import ENRICHED_HISTORY, node_totals, with_intervals

_DAILY = with_intervals("block_replicas", "br_node_bytes", 1)
_FIVE_DAILY = with_intervals("block_replicas", "br_node_bytes", 5)
_WEEKLY = with_intervals("block_replicas", "br_node_bytes", 7)
_ONE_TIER = f"(FROM {ENRICHED_HISTORY} WHERE data_tier = 'TRACKS')"

NODE_DELTA_DAILY = _DAILY + node_totals()

NODE_DELTA_WEEKLY = _WEEKLY + node_totals()

NODE_DELTA_FILTERED = with_intervals(
    _ONE_TIER, "br_node_files::BIGINT", 5
) + node_totals("BIGINT")

DELTA_PER_REPLICA = f"""{_FIVE_DAILY}
SELECT block_name, node_name, interval_no, stock AS stock_bytes, delta_plus, delta_minus FROM changes"""

INTERVAL_CALENDAR = f"""{_WEEKLY}
SELECT interval_no, i.first_day, i.last_day, count(DISTINCT day) AS snapshot_days,
    count(DISTINCT now_sec) AS snapshots, count(day) AS row_count,
    coalesce(max(day) = i.last_day, false) AS end_covered
FROM intervals i LEFT JOIN dated USING (interval_no)
GROUP BY interval_no, i.first_day, i.last_day"""

INTERVAL_END_STOCK = f"""{_WEEKLY}
SELECT block_name, node_name, interval_no, newest_day, newest AS newest_bytes, stock AS stock_bytes FROM stock"""

SURVIVING_REPLICAS = f"""{_FIVE_DAILY}
SELECT node_name, interval_no - 1 AS interval_no, count(*) AS replicas, count(newest_day) AS survivors,
    count(newest_day) / count(*) AS survival_rate
FROM changes WHERE previous_day IS NOT NULL GROUP BY ALL"""

VANISHED_REPLICAS = f"""{_FIVE_DAILY}
SELECT a.block_name, a.node_name, a.interval_no + 1 AS interval_no, a.newest_day AS last_seen_day
FROM stock a ANTI JOIN stock b ON b.interval_no = a.interval_no + 1
    AND a.block_name IS NOT DISTINCT FROM b.block_name AND a.node_name IS NOT DISTINCT FROM b.node_name
WHERE a.interval_no < (SELECT max(interval_no) FROM intervals)"""
