"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is exposed as a view of the same name."""

# Sums integer byte counts exactly, treating null as 0. Usage: TOTAL_TEMPLATE.format(expression).
TOTAL_TEMPLATE = "coalesce(sum(({})::HUGEINT), 0)::DOUBLE"

UTC_DAY = "DATE '1970-01-01' + floor(now_sec / 86400)::INT"

DIRECTORY_DATE = r"try_cast(regexp_extract(snapshot_dir, '\d{4}-\d{2}-\d{2}') AS DATE)"

IS_COMPLETE = "coalesce(br_node_files >= block_files, false)"

_ERA_AND_TIER = "^/[^/]*/([^/^-]*)-[^/]*/([^/]*)$"


def enriched_subquery(relation: str) -> str:
    """Build a subquery that enriches ``relation`` with the five derived keys and ``node_technology``."""
    return f"""(
    SELECT r.*, strftime({UTC_DAY}, '%Y-%m-%d') AS now, n.node_technology,
        CASE WHEN br_user_group_id IS NULL THEN 'null' ELSE coalesce(user_group_name, 'unknown') END AS br_user_group,
        CASE WHEN r.node_id IS NULL THEN 'null' ELSE coalesce(n.node_kind, 'unknown') END AS node_kind,
        CASE regexp_extract(dataset_name, '{_ERA_AND_TIER}', 1) WHEN '' THEN 'null'
            ELSE regexp_extract(dataset_name, '{_ERA_AND_TIER}', 1) END AS acquisition_era,
        CASE regexp_extract(dataset_name, '{_ERA_AND_TIER}', 2) WHEN '' THEN 'null'
            ELSE regexp_extract(dataset_name, '{_ERA_AND_TIER}', 2) END AS data_tier
    FROM {relation} r
    LEFT JOIN (FROM user_groups QUALIFY line_no = max(line_no) OVER (PARTITION BY user_group_id)) g
        ON g.user_group_id = r.br_user_group_id
    LEFT JOIN (FROM storage_nodes QUALIFY line_no = max(line_no) OVER (PARTITION BY node_id)) n
        ON n.node_id = r.node_id)"""


ENRICHED_HISTORY = enriched_subquery("block_replicas")

# WITH clause defining CTEs for the snapshot days, the daily replicas and the latest replicas.
WITH_HOLDINGS = f"""
WITH RECURSIVE days AS (
    SELECT day, now_sec, row_number() OVER (ORDER BY day) AS day_no
    FROM (SELECT {UTC_DAY} AS day, max(now_sec) AS now_sec FROM block_replicas WHERE now_sec IS NOT NULL GROUP BY 1)
), merged AS (
    SELECT day, day_no, block_name, node_name, max(COLUMNS(* EXCLUDE (day, day_no, block_name, node_name)))
    FROM block_replicas JOIN days USING (now_sec)
    WHERE block_name IS NOT NULL AND node_name IS NOT NULL
    GROUP BY day, day_no, block_name, node_name
), daily AS {enriched_subquery("merged")},
latest AS (FROM daily WHERE day_no = (SELECT max(day_no) FROM days))"""


def with_intervals(
    relation: str,
    measure: str,
    days: int,
    start: str = "2024-12-16",
    end: str = "2025-01-31",
) -> str:
    """Build a WITH clause defining ``intervals`` and each replica's ``stock`` and ``changes`` per interval."""
    return f"""
WITH intervals AS (
    SELECT (row_number() OVER (ORDER BY began))::INT AS interval_no, began::DATE AS first_day,
        least(began::DATE + {days - 1}, DATE '{end}') AS last_day
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL {days} DAY) t(began)
), dated AS (
    FROM (SELECT *, {UTC_DAY} AS day FROM {relation}) JOIN intervals ON day BETWEEN first_day AND last_day
), stock AS (
    SELECT block_name, node_name, interval_no, day AS newest_day, {measure} AS newest,
        CASE WHEN day = last_day THEN {measure} ELSE 0 END AS stock
    FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY block_name, node_name, interval_no ORDER BY now_sec DESC, {measure} DESC NULLS LAST) = 1
), sides AS (
    SELECT coalesce(a.block_name, b.block_name) AS block_name, coalesce(a.node_name, b.node_name) AS node_name,
        coalesce(a.interval_no, b.interval_no + 1) AS interval_no, a.newest_day, b.newest_day AS previous_day,
        CASE WHEN a.interval_no IS NULL THEN 0 ELSE a.stock END AS stock,
        CASE WHEN b.interval_no IS NULL THEN 0 ELSE b.stock END AS previous
    FROM stock a FULL JOIN stock b ON a.interval_no = b.interval_no + 1
        AND a.block_name IS NOT DISTINCT FROM b.block_name AND a.node_name IS NOT DISTINCT FROM b.node_name
), changes AS (
    SELECT *, CASE WHEN stock > previous THEN stock - previous ELSE 0 END AS delta_plus,
        CASE WHEN stock < previous THEN stock - previous ELSE 0 END AS delta_minus
    FROM sides JOIN intervals USING (interval_no)
)"""


def node_totals(sql_type: str = "DOUBLE") -> str:
    """Build the SELECT that follows :func:`with_intervals`, summing gains and losses per node and interval."""
    return f"""
SELECT node_name, last_day::VARCHAR AS date,
    sum(delta_plus::HUGEINT)::{sql_type} AS delta_plus, sum(delta_minus::HUGEINT)::{sql_type} AS delta_minus
FROM changes GROUP BY ALL"""
