"""DuckDB SQL for the node graph queries."""

from stocktake.queries.shared_sql import TOTAL_TEMPLATE, WITH_HOLDINGS

_WITH_OVERLAP = f"""{WITH_HOLDINGS}, held AS (
    SELECT block_name, node_name, coalesce(br_node_bytes, 0) AS size, count(*) OVER (PARTITION BY node_name) AS blocks
    FROM latest
), shared AS (
    SELECT a.node_name AS node_a, b.node_name AS node_b, count(*) AS shared_blocks,
        {TOTAL_TEMPLATE.format("least(a.size, b.size)")} AS shared_bytes, a.blocks + b.blocks - count(*) AS either
    FROM held a JOIN held b USING (block_name) GROUP BY a.node_name, b.node_name, a.blocks, b.blocks
)"""

NODE_OVERLAP = f"""{_WITH_OVERLAP}
SELECT node_a, node_b, shared_blocks, shared_bytes, shared_blocks / either AS jaccard
FROM shared WHERE node_a < node_b"""

NODE_SHARING_GROUPS = f"""{_WITH_OVERLAP}, reach AS (
    SELECT DISTINCT node_name, node_name AS reached FROM latest
    UNION SELECT node_name, node_b FROM reach JOIN shared ON reached = node_a WHERE 10 * shared_blocks >= either
), members AS (
    SELECT node_name, min(reached) AS group_node FROM reach GROUP BY node_name
), totals AS (
    SELECT group_node, count(DISTINCT node_name) AS group_size, count(DISTINCT block_name) AS group_blocks
    FROM members JOIN latest USING (node_name) GROUP BY group_node
)
SELECT node_name, group_node, group_size, group_blocks FROM members JOIN totals USING (group_node)"""

BLOCK_MOVES = f"""{WITH_HOLDINGS}, earlier AS (
    SELECT day_no + 1 AS day_no, block_name, node_name, coalesce(br_node_bytes, 0) AS size FROM daily
), departures AS (
    FROM earlier ANTI JOIN daily USING (day_no, block_name, node_name)
), arrivals AS (
    SELECT day_no, block_name, node_name, count(*) OVER (PARTITION BY day_no, block_name) AS ways
    FROM daily ANTI JOIN earlier USING (day_no, block_name, node_name)
)
SELECT d.node_name AS from_node, a.node_name AS to_node, count(*) AS moves, sum(size / ways) AS bytes
FROM departures d JOIN arrivals a USING (day_no, block_name) GROUP BY ALL"""
