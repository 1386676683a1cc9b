"""DuckDB SQL for the redundancy reports."""

from stocktake.queries.shared_sql import IS_COMPLETE, TOTAL_TEMPLATE, WITH_HOLDINGS

REPLICATION_FACTOR = f"""{WITH_HOLDINGS}
SELECT day, data_tier, count(*) AS replicas, count(DISTINCT block_name) AS blocks,
    {TOTAL_TEMPLATE.format("br_node_bytes")} AS stored_bytes, {TOTAL_TEMPLATE.format("if(copy_no = 1, block_bytes, 0)")} AS unique_bytes,
    stored_bytes / nullif(unique_bytes, 0) AS factor
FROM (
    SELECT *, row_number() OVER (PARTITION BY day, data_tier, block_name ORDER BY block_bytes DESC NULLS LAST) copy_no
    FROM daily)
GROUP BY day, data_tier"""

DATASET_COMPLETENESS = f"""{WITH_HOLDINGS}, datasets AS (
    SELECT dataset_name, count(*) AS dataset_blocks, {TOTAL_TEMPLATE.format("size")} AS dataset_bytes
    FROM (SELECT dataset_name, block_name, max(block_bytes) AS size FROM latest GROUP BY ALL) GROUP BY ALL
)
SELECT dataset_name, node_name, dataset_blocks, dataset_bytes, count(*) AS held_blocks,
    count(*) FILTER ({IS_COMPLETE}) AS complete_blocks, {TOTAL_TEMPLATE.format("br_node_bytes")} AS held_bytes,
    complete_blocks = dataset_blocks AS whole
FROM latest JOIN datasets USING (dataset_name)
GROUP BY dataset_name, node_name, dataset_blocks, dataset_bytes"""

NODE_SOLE_COPIES = f"""{WITH_HOLDINGS}, copies AS (
    SELECT *, {IS_COMPLETE} AS complete, EXISTS (
        FROM latest b
        WHERE b.block_name = a.block_name AND b.node_name <> a.node_name AND b.br_node_files >= b.block_files) AS spare
    FROM latest a
)
SELECT node_name, count(*) AS replicas, count(*) FILTER (complete AND NOT spare) AS sole_blocks,
    {TOTAL_TEMPLATE.format("if(complete AND NOT spare, br_node_bytes, 0)")} AS sole_bytes,
    count(*) FILTER (spare) AS spare_blocks, {TOTAL_TEMPLATE.format("if(spare, br_node_bytes, 0)")} AS spare_bytes
FROM copies GROUP BY node_name"""

BLOCKS_WITHOUT_CUSTODY = f"""{WITH_HOLDINGS}
SELECT block_name, max(dataset_name) AS dataset_name, max(block_bytes) AS block_bytes, count(*) AS replicas,
    count(*) FILTER ({IS_COMPLETE}) AS complete_replicas, count(*) FILTER (br_is_custodial = 'y') > 0 AS custody_pending
FROM latest
WHERE block_name NOT IN (SELECT block_name FROM latest WHERE br_is_custodial = 'y' AND {IS_COMPLETE})
GROUP BY block_name"""

LOST_BLOCKS = """
SELECT block_name, now_sec AS last_sec, max(dataset_name) AS dataset_name, max(block_bytes) AS block_bytes,
    count(DISTINCT node_name) AS last_nodes, count(*) FILTER (br_is_custodial = 'y') > 0 AS was_custodial
FROM (
    FROM block_replicas WHERE now_sec IS NOT NULL AND block_name IS NOT NULL
    QUALIFY now_sec = max(now_sec) OVER (PARTITION BY block_name) AND now_sec < max(now_sec) OVER ())
GROUP BY block_name, now_sec"""

SURPLUS_DISK_REPLICAS = f"""{WITH_HOLDINGS}, whole AS (FROM latest WHERE {IS_COMPLETE})
SELECT block_name, node_name, dataset_name, row_number() OVER merit AS copy_no, coalesce(br_node_bytes, 0) AS bytes
FROM whole
WHERE node_kind = 'Disk'
    AND block_name IN (SELECT block_name FROM whole WHERE node_kind = 'MSS' AND br_is_custodial = 'y')
WINDOW merit AS (PARTITION BY block_name ORDER BY br_is_custodial IS DISTINCT FROM 'y', br_user_group_id IS NULL,
    replica_time_create DESC NULLS LAST, node_name)
QUALIFY copy_no > 2 AND br_is_custodial IS DISTINCT FROM 'y'"""
