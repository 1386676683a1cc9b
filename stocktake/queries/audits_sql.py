"""DuckDB SQL reference queries for the audit reports."""

from stocktake.queries.shared_sql import DIRECTORY_DATE, UTC_DAY
from stocktake.schema import MEASURES, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

_TYPES = [field.dataType.simpleString() for field in SNAPSHOT_SCHEMA]

FAULTY_LINES = rf"""
WITH split AS (
    SELECT *, if(line_text = '', [], regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)) AS fields
    FROM snapshot_lines
), cells AS (
    SELECT snapshot_dir, file_name, line_no, generate_subscripts(fields, 1) AS i, trim(unnest(fields), '"') AS cell
    FROM split
), bad AS (
    SELECT snapshot_dir, file_name, line_no, string_agg({list(SNAPSHOT_COLUMNS)}[i], ',' ORDER BY i) AS names
    FROM cells
    WHERE cell NOT IN ('', 'null') AND NOT CASE {_TYPES}[i]
        WHEN 'int' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'bigint' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'double' THEN cell SIMILAR TO '-?\d+(\.\d+)?([eE][-+]?\d+)?' AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE
        ELSE true END
    GROUP BY ALL
)
SELECT snapshot_dir, file_name, line_no,
    CASE WHEN line_text = '' THEN 'empty' WHEN len(fields) < 28 THEN 'short' WHEN len(fields) > 28 THEN 'long'
        WHEN names IS NOT NULL THEN 'bad_number' END AS reason,
    len(fields)::INT AS field_count, coalesce(names, '') AS bad_columns
FROM split LEFT JOIN bad USING (snapshot_dir, file_name, line_no)
WHERE reason IS NOT NULL"""

SNAPSHOT_CATALOG = f"""
WITH directories AS (
    SELECT snapshot_dir, {DIRECTORY_DATE} AS dir_date, count(*) AS row_count,
        count(DISTINCT (block_name, node_name)) FILTER (block_name IS NOT NULL AND node_name IS NOT NULL) AS replicas,
        count(DISTINCT node_name) AS nodes, max(now_sec) AS last_sec,
        count(*) FILTER ({UTC_DAY} <> {DIRECTORY_DATE}) AS off_date_rows
    FROM block_replicas GROUP BY snapshot_dir
)
SELECT *, CASE WHEN dir_date IS NOT NULL
    THEN row_count / lag(row_count) OVER (ORDER BY dir_date NULLS LAST, snapshot_dir) END AS size_ratio
FROM directories"""

REPLICA_CONSISTENCY_AUDIT = f"""
SELECT node_name, count(*) AS row_count,
    count(*) FILTER (now_sec + node_id IS NULL OR (dataset_name || block_name || node_name) IS NULL) AS no_identity,
    count(*) FILTER (br_node_files + br_node_bytes IS NULL) AS no_size,
    count(*) FILTER ({" OR ".join(f"{measure} < 0" for measure in MEASURES)}) AS negative_size,
    count(*) FILTER (br_node_files > block_files OR br_node_bytes > block_bytes) AS over_full,
    count(*) FILTER (
        NOT concat(dataset_is_open, '|', block_is_open, '|', br_is_active, '|', br_is_custodial)
        SIMILAR TO '[yn]([|][yn]){{3}}'
    ) AS bad_flag,
    count(*) FILTER (replica_time_update < replica_time_create) AS time_reversed
FROM block_replicas GROUP BY node_name"""

REPEATED_REPLICA_ROWS = f"""
SELECT now_sec, block_name, node_name, count(*) AS copies, count(DISTINCT ({", ".join(SNAPSHOT_COLUMNS)})) AS versions,
    min(br_node_bytes) AS min_bytes, max(br_node_bytes) AS max_bytes
FROM block_replicas
WHERE now_sec IS NOT NULL AND block_name IS NOT NULL AND node_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

LOOKUP_AUDIT = """
WITH listed AS (
    SELECT 'group' AS list_name, user_group_id AS id, count(*) AS n, arg_max(user_group_name, line_no) AS label
    FROM user_groups GROUP BY ALL
    UNION ALL SELECT 'node', node_id, count(*), arg_max(node_kind, line_no) FROM storage_nodes GROUP BY ALL
), used AS (
    SELECT 'group' AS list_name, br_user_group_id AS id, count(*) AS n FROM block_replicas GROUP BY ALL
    UNION ALL SELECT 'node', node_id, count(*) FROM block_replicas GROUP BY ALL
)
SELECT list_name, id, coalesce(listed.n, 0) AS list_lines, coalesce(used.n, 0) AS row_count, label,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN used.n IS NULL THEN 'unused'
        WHEN listed.n > 1 THEN 'relisted' ELSE 'ok' END AS status
FROM listed FULL JOIN used USING (list_name, id)
WHERE id IS NOT NULL"""

DATASET_NAME_PARTS = """
SELECT dataset_name, coalesce(nullif(p.a, ''), 'null') AS primary_dataset,
    coalesce(nullif(p.b, ''), 'null') AS acquisition_era, coalesce(nullif(p.c, ''), 'null') AS processing_era,
    coalesce(nullif(p.d, ''), 'null') AS data_tier, '' NOT IN (p.a, p.b, p.c, p.d) AS conforms, blocks
FROM (
    SELECT dataset_name, count(DISTINCT block_name) AS blocks,
        regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', ['a', 'b', 'c', 'd']) AS p
    FROM block_replicas WHERE dataset_name IS NOT NULL GROUP BY dataset_name)"""

NODE_RENAMES = """
SELECT node_id, node_name, min(now_sec) AS first_sec, max(now_sec) AS last_sec, count(*) AS row_count
FROM block_replicas WHERE node_id IS NOT NULL AND node_name IS NOT NULL
GROUP BY node_id, node_name QUALIFY count(*) OVER (PARTITION BY node_id) > 1"""
