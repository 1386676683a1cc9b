"""DuckDB SQL for the expected contents of the persisted tables after their updates."""

from stocktake.queries.shared_sql import WITH_HOLDINGS, enriched_subquery

_MERGED = """(
    SELECT *, 'history' AS origin FROM block_replicas ANTI JOIN late_replicas USING (snapshot_dir)
    UNION ALL BY NAME
    SELECT *, 'late' AS origin FROM late_replicas
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY snapshot_dir))"""

_ROLLUP = """
SELECT now, br_user_group, data_tier, acquisition_era, node_kind,
    sum(br_node_bytes::HUGEINT)::DOUBLE AS sum_br_node_bytes
FROM {} WHERE now_sec IS NOT NULL GROUP BY ALL"""

DAILY_ROLLUP = _ROLLUP.format(enriched_subquery("block_replicas"))

BACKFILLED_ROLLUP = _ROLLUP.format(enriched_subquery(_MERGED))

MERGED_HISTORY_TOTALS = f"""
SELECT snapshot_dir, node_name, origin, count(*) AS row_count, sum(br_node_bytes::HUGEINT)::DOUBLE AS sum_br_node_bytes
FROM {_MERGED} GROUP BY ALL"""

REPLICA_REGISTRY = """
SELECT block_name, node_name, min(now_sec) AS first_sec, max(now_sec) AS last_sec,
    first(br_node_bytes ORDER BY now_sec DESC, br_node_bytes DESC NULLS LAST) AS br_node_bytes,
    max(now_sec) = max(max(now_sec)) OVER () AS present
FROM block_replicas
WHERE now_sec IS NOT NULL AND block_name IS NOT NULL AND node_name IS NOT NULL
GROUP BY block_name, node_name"""

REPLICA_VERSIONS = f"""{WITH_HOLDINGS}, islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY block_name, node_name, br_node_bytes, br_user_group_id, br_is_custodial ORDER BY day) AS island
    FROM daily
), runs AS (
    SELECT block_name, node_name, br_node_bytes, br_user_group_id, br_is_custodial, island,
        min(day) AS valid_from, max(day_no) + 1 AS day_no
    FROM islands GROUP BY ALL
)
SELECT block_name, node_name, valid_from, day AS valid_to, br_node_bytes, br_user_group_id, br_is_custodial
FROM runs LEFT JOIN days USING (day_no)"""

YEAR_END_HOLDINGS = f"""{WITH_HOLDINGS}
SELECT block_name, node_name, br_node_bytes, br_user_group_id, br_is_custodial
FROM daily WHERE day = (SELECT max(day) FROM days WHERE day <= '2024-12-31')"""
