"""DuckDB SQL for the change and lifecycle reports."""

from stocktake.queries.shared_sql import TOTAL_TEMPLATE, WITH_HOLDINGS


def _with_flows(group_col: str) -> str:
    """Build the CTEs that compute daily positive and negative byte deltas per ``group_col``.

    Each replica's size is added on its snapshot day and subtracted on the next, so the sum is its change.
    """
    return f"""{WITH_HOLDINGS}, entries AS (
    SELECT day_no, block_name, node_name, {group_col}, br_node_bytes AS amount FROM daily
    UNION ALL SELECT day_no + 1, block_name, node_name, {group_col}, -br_node_bytes FROM daily
), changes AS (
    SELECT day_no, block_name, node_name, {group_col}, {TOTAL_TEMPLATE.format("amount")} AS change
    FROM entries WHERE {group_col} IS NOT NULL GROUP BY ALL
), flows AS (
    SELECT day, {group_col}, {TOTAL_TEMPLATE.format("greatest(change, 0)")} AS delta_plus,
        {TOTAL_TEMPLATE.format("least(change, 0)")} AS delta_minus
    FROM changes JOIN days USING (day_no) WHERE day_no > 1 GROUP BY ALL
)"""


GROUP_DELTA = f"{_with_flows('br_user_group')} SELECT * FROM flows"

TOP_DATASET_MOVERS = f"""{_with_flows("dataset_name")}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY delta_minus - delta_plus, dataset_name))::INT AS place,
    dataset_name, delta_plus, delta_minus
FROM flows WHERE delta_plus > delta_minus QUALIFY place <= 10"""

NODE_STOCK_LEDGER = f"""{WITH_HOLDINGS}, sides AS (
    FROM (SELECT day_no, block_name, node_name, coalesce(br_node_bytes, 0) AS new FROM daily)
    FULL JOIN (SELECT day_no + 1 AS day_no, block_name, node_name, coalesce(br_node_bytes, 0) AS old FROM daily)
    USING (day_no, block_name, node_name)
)
SELECT day, node_name, {TOTAL_TEMPLATE.format("old")} AS opening_bytes,
    {TOTAL_TEMPLATE.format("if(old IS NULL, new, 0)")} AS arrived_bytes,
    {TOTAL_TEMPLATE.format("if(new > old, new - old, 0)")} AS grown_bytes,
    {TOTAL_TEMPLATE.format("if(new < old, old - new, 0)")} AS shrunk_bytes,
    {TOTAL_TEMPLATE.format("if(new IS NULL, old, 0)")} AS removed_bytes, {TOTAL_TEMPLATE.format("new")} AS closing_bytes
FROM sides JOIN days USING (day_no) GROUP BY ALL"""

GROUP_HANDOVERS = f"""{WITH_HOLDINGS}
SELECT b.day, a.br_user_group AS from_group, b.br_user_group AS to_group, count(*) AS replicas,
    {TOTAL_TEMPLATE.format("b.br_node_bytes")} AS bytes
FROM daily a JOIN daily b ON a.block_name = b.block_name AND a.node_name = b.node_name AND a.day_no + 1 = b.day_no
WHERE a.br_user_group <> b.br_user_group GROUP BY ALL"""

FILE_LOSSES = f"""{WITH_HOLDINGS}
SELECT b.day, b.node_name, count(*) AS replicas, sum(a.br_node_files::BIGINT - b.br_node_files)::BIGINT AS lost_files,
    {TOTAL_TEMPLATE.format("greatest(a.br_node_bytes - b.br_node_bytes, 0)")} AS lost_bytes
FROM daily a JOIN daily b ON a.block_name = b.block_name AND a.node_name = b.node_name AND a.day_no + 1 = b.day_no
WHERE b.br_node_files < a.br_node_files AND b.br_node_files < b.br_dest_files GROUP BY ALL"""

SNAPSHOT_DIFF = f"""{WITH_HOLDINGS}
SELECT block_name, node_name,
    CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.br_node_bytes AS old_bytes, b.br_node_bytes AS new_bytes,
    a.br_user_group_id AS old_group_id, b.br_user_group_id AS new_group_id
FROM (FROM daily WHERE day = '2025-01-01') a
FULL JOIN (FROM daily WHERE day = '2025-01-31') b USING (block_name, node_name)
WHERE change_type <> 'changed' OR old_bytes IS DISTINCT FROM new_bytes OR old_group_id IS DISTINCT FROM new_group_id"""

REPLICA_PRESENCE_SPELLS = f"""{WITH_HOLDINGS}, spells AS (
    SELECT block_name, node_name, min(day) AS first_day, max(day) AS last_day, count(*) AS seen_days
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY block_name, node_name ORDER BY day) AS island FROM daily)
    GROUP BY block_name, node_name, island
)
SELECT block_name, node_name, (row_number() OVER stays)::INT AS spell_no, first_day, last_day, seen_days,
    (first_day - lag(last_day) OVER stays)::INT AS days_away, last_day = (SELECT max(day) FROM days) AS ongoing
FROM spells WINDOW stays AS (PARTITION BY block_name, node_name ORDER BY first_day)"""

REPLICA_SURVIVAL_CURVE = f"""{WITH_HOLDINGS}, lives AS (
    SELECT arg_min(node_kind, day) AS node_kind, (max(day) - min(day))::INT AS life_days,
        max(day) < (SELECT max(day) FROM days) AS is_over
    FROM daily GROUP BY block_name, node_name HAVING min(day_no) > 1
), steps AS (
    SELECT node_kind, life_days,
        (sum(count(*)) OVER (PARTITION BY node_kind ORDER BY life_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_over) AS ended
    FROM lives GROUP BY node_kind, life_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY node_kind ORDER BY life_days) AS survival FROM steps"""
