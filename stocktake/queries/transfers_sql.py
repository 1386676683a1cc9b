"""DuckDB SQL equivalents of the transfer reports."""

from stocktake.queries.shared_sql import IS_COMPLETE, TOTAL_TEMPLATE, WITH_HOLDINGS

TRANSFER_BACKLOG = f"""{WITH_HOLDINGS}
SELECT day, node_name, {TOTAL_TEMPLATE.format("br_dest_bytes")} AS subscribed_bytes,
    {TOTAL_TEMPLATE.format("br_xfer_bytes")} AS transfer_bytes,
    count(*) FILTER (br_dest_bytes > br_node_bytes) AS waiting_replicas,
    {TOTAL_TEMPLATE.format("greatest(br_dest_bytes - br_node_bytes, 0)")} AS missing_bytes
FROM daily GROUP BY ALL"""

STALLED_TRANSFERS = f"""{WITH_HOLDINGS}, steady AS (
    SELECT block_name, node_name, day AS steady_day
    FROM daily WHERE br_node_files IS NOT NULL
    WINDOW from_here AS (PARTITION BY block_name, node_name ORDER BY day DESC)
    QUALIFY min(br_node_files) OVER from_here = max(br_node_files) OVER from_here
)
SELECT block_name, node_name, min(steady_day) AS since_day, (day - min(steady_day))::INT AS stalled_days,
    br_dest_files::BIGINT - br_node_files AS missing_files
FROM latest JOIN steady USING (block_name, node_name)
WHERE br_node_files < br_dest_files
GROUP BY block_name, node_name, day, missing_files HAVING stalled_days >= 7"""

TRANSFER_COMPLETION_TIMES = f"""
WITH usable AS (
    FROM block_replicas WHERE now_sec IS NOT NULL AND block_name IS NOT NULL AND node_name IS NOT NULL
), ordered AS (
    SELECT node_name, (min(now_sec) FILTER ({IS_COMPLETE}) - min(replica_time_create)) / 3600 AS hours
    FROM usable GROUP BY block_name, node_name
    HAVING min(replica_time_create) >= (SELECT min(now_sec) FROM usable)
)
SELECT node_name, count(*) AS transfers, count(hours) AS finished,
    (list(hours ORDER BY hours NULLS LAST))[(count(hours) + 1) // 2] AS median_hours,
    (list(hours ORDER BY hours NULLS LAST))[(9 * count(hours) + 9) // 10] AS p90_hours, max(hours) AS max_hours
FROM ordered GROUP BY node_name"""

BACKLOG_OUTLOOK = f"""{WITH_HOLDINGS}, week AS (FROM days WHERE day >= (SELECT max(day) FROM days) - 7),
steps AS (
    SELECT *, greatest(min(day) OVER (PARTITION BY node_name), (SELECT min(day) FROM week)) AS since,
        greatest(br_node_bytes - coalesce(lag(br_node_bytes IGNORE NULLS) OVER seen, 0), 0) AS grown,
        greatest(br_src_bytes - coalesce(lag(br_src_bytes IGNORE NULLS) OVER seen, 0), 0) AS made
    FROM daily WHERE day_no >= (SELECT min(day_no) FROM week) - 1
    WINDOW seen AS (PARTITION BY block_name, node_name ORDER BY day)
), paces AS (
    SELECT node_name, {TOTAL_TEMPLATE.format("if(day > since, greatest(grown - made, 0), 0)")}
        / nullif((SELECT max(day) FROM days) - min(since), 0) AS bytes_per_day
    FROM steps GROUP BY node_name
)
SELECT node_name, {TOTAL_TEMPLATE.format("greatest(br_dest_bytes - br_node_bytes, 0)")} AS missing_bytes, bytes_per_day,
    missing_bytes / nullif(bytes_per_day, 0) AS days_to_clear
FROM latest JOIN paces USING (node_name) GROUP BY node_name, bytes_per_day HAVING missing_bytes > 0"""
