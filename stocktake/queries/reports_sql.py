"""DuckDB SQL for the aggregate reports."""

from stocktake.queries.shared_sql import ENRICHED_HISTORY

_KEYS = "br_user_group, data_tier, acquisition_era, node_kind"
_BYTES = "sum(br_node_bytes::HUGEINT)::DOUBLE AS sum_br_node_bytes"
_FILES = "sum(br_node_files)::BIGINT AS sum_br_node_files"

OCCUPANCY_BY_GROUP_TIER_ERA_KIND = (
    f"SELECT {_KEYS}, {_BYTES} FROM {ENRICHED_HISTORY} GROUP BY ALL"
)

OCCUPANCY_OVER_TIME = (
    f"SELECT now, {_KEYS}, {_BYTES} FROM {ENRICHED_HISTORY} GROUP BY ALL"
)

OCCUPANCY_LATEST_PER_DAY = f"""
SELECT now, {_KEYS}, {_BYTES}
FROM (FROM {ENRICHED_HISTORY} QUALIFY now_sec = max(now_sec) OVER (PARTITION BY now))
GROUP BY ALL"""

OCCUPANCY_KNOWN_KEYS = f"""
SELECT {_KEYS}, {_BYTES}
FROM {ENRICHED_HISTORY}
WHERE br_user_group NOT IN ('', 'null') AND data_tier NOT IN ('', 'null')
    AND acquisition_era NOT IN ('', 'null') AND node_kind NOT IN ('', 'null')
GROUP BY ALL"""

MEASURE_STATISTICS = f"""
SELECT data_tier, node_kind, count(br_node_bytes) AS count_br_node_bytes, min(br_node_bytes) AS min_br_node_bytes,
    max(br_node_bytes) AS max_br_node_bytes, avg(br_node_bytes) AS mean_br_node_bytes, {_BYTES}
FROM {ENRICHED_HISTORY} GROUP BY ALL"""

_ROW_ORDER = "ORDER BY now_sec NULLS FIRST, node_id NULLS FIRST, block_id NULLS FIRST, br_node_bytes NULLS FIRST"

FIRST_LAST_MEASURES = f"""
SELECT block_name, node_name, first(br_node_bytes {_ROW_ORDER}) AS first_br_node_bytes,
    last(br_node_bytes {_ROW_ORDER}) AS last_br_node_bytes
FROM block_replicas GROUP BY ALL"""

PAIRED_AGGREGATIONS = f"""
SELECT br_is_custodial, node_kind,
    avg(block_files) AS mean_block_files, sum(block_bytes::HUGEINT)::DOUBLE AS sum_block_bytes,
    avg(br_src_files) AS mean_br_src_files, sum(br_src_bytes::HUGEINT)::DOUBLE AS sum_br_src_bytes,
    avg(br_dest_files) AS mean_br_dest_files, sum(br_dest_bytes::HUGEINT)::DOUBLE AS sum_br_dest_bytes,
    avg(br_node_files) AS mean_br_node_files, sum(br_node_bytes::HUGEINT)::DOUBLE AS sum_br_node_bytes,
    avg(br_xfer_files) AS mean_br_xfer_files, sum(br_xfer_bytes::HUGEINT)::DOUBLE AS sum_br_xfer_bytes
FROM {ENRICHED_HISTORY} GROUP BY ALL"""

TOTALS_BY_SNAPSHOT = (
    f"SELECT now_sec, {_FILES}, {_BYTES} FROM block_replicas GROUP BY ALL"
)

NODE_FILTER_REPORT = f"""
SELECT now, dataset_name, {_FILES}, {_BYTES}
FROM {ENRICHED_HISTORY} WHERE node_name = 'L0_QM_Bravadun_MSS' GROUP BY ALL"""

UNOWNED_SPACE = f"SELECT now, node_name, {_BYTES} FROM {ENRICHED_HISTORY} WHERE br_user_group = 'null' GROUP BY ALL"

LARGEST_DEFAULT_REPORT_ROWS = """
SELECT (row_number() OVER (
    ORDER BY sum_block_bytes DESC NULLS LAST, dataset_name NULLS FIRST, node_name NULLS FIRST))::INT AS row_no, *
FROM (
    SELECT dataset_name, node_name, sum(block_files)::BIGINT AS sum_block_files,
        sum(block_bytes::HUGEINT)::DOUBLE AS sum_block_bytes
    FROM block_replicas GROUP BY ALL)
QUALIFY row_no <= 50"""

REPLICA_ENRICHMENT = f"""
SELECT now_sec, dataset_name, block_name, node_name, br_node_bytes, now, {_KEYS} FROM {ENRICHED_HISTORY}"""
