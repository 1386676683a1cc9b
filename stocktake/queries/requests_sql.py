"""DuckDB SQL for validating and running report requests."""

from stocktake.queries.shared_sql import DIRECTORY_DATE, ENRICHED_HISTORY
from stocktake.schema import MEASURES

_TIME_TEXT = "rtrim(rtrim(now_sec::VARCHAR, '0'), '.')"

_KEY_TEXTS = {
    "now": "now",
    "now_sec": _TIME_TEXT,
    "dataset_name": "dataset_name",
    "block_name": "block_name",
    "node_name": "node_name",
    "br_is_custodial": "br_is_custodial",
    "br_is_custiodial": "br_is_custodial",
    "br_user_group": "br_user_group",
    "data_tier": "data_tier",
    "acquisition_era": "acquisition_era",
    "node_kind": "node_kind",
}
_KEY_CASES = " ".join(
    f"WHEN '{name}' THEN {sql_expr}" for name, sql_expr in _KEY_TEXTS.items()
)
_MEASURE_CASES = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in MEASURES)

_WITH_CHECKS = rf"""
WITH typed AS (
    SELECT request_id, nullif(opt_fromdate, '') AS fromdate, nullif(opt_todate, '') AS todate,
        [lower(trim(x)) FOR x IN split(coalesce(nullif(opt_keys, ''), 'dataset_name,node_name'), ',')] AS keys,
        [lower(trim(x)) FOR x IN split(coalesce(nullif(opt_results, ''), 'block_files,block_bytes'), ',')] AS results,
        [trim(x) FOR x IN split(coalesce(nullif(opt_aggregations, ''), 'sum'), ',')] AS aggregations,
        [trim(x) FOR x IN split(nullif(opt_order, ''), ',')] AS sort_names,
        coalesce(nullif(opt_interval, ''), '1') AS days, split(nullif(opt_filt, ''), ':') AS filt
    FROM report_requests
), checked AS (
    SELECT *, if('delta' IN aggregations, 'delta', 'aggregate') AS mode, concat_ws(',',
        if(fromdate IS NOT NULL AND todate IS NOT NULL AND NOT list_bool_and(
            [x SIMILAR TO '\d{{4}}-\d\d-\d\d' AND try_cast(x AS DATE) IS NOT NULL FOR x IN [fromdate, todate]]
        ), 'dates', NULL),
        if(NOT keys <@ {list(_KEY_TEXTS)}, 'keys', NULL),
        if(NOT results <@ {list(MEASURES)}, 'results', NULL),
        if(NOT aggregations <@ ['sum', 'count', 'min', 'max', 'first', 'last', 'mean', 'delta'], 'aggregations', NULL),
        if(NOT sort_names <@ (keys || results), 'order', NULL),
        if(len(filt) <> 2 OR filt[1] NOT IN {list(_KEY_TEXTS)}, 'filt', NULL),
        if(mode = 'delta' AND NOT trim(days) SIMILAR TO '[+-]?\d+', 'interval', NULL),
        if(mode = 'delta' AND len(results) <> 1, 'measures', NULL)) AS errors
    FROM typed
)"""

_WITH_ROWS = f"""{_WITH_CHECKS}, calls AS MATERIALIZED (
    SELECT *, try_cast(if(fromdate IS NULL OR todate IS NULL, '2025-01-31', fromdate) AS DATE) AS first_day,
        try_cast(if(fromdate IS NULL OR todate IS NULL, '2025-01-31', todate) AS DATE) AS last_day
    FROM checked WHERE errors = ''
), selected AS (
    FROM calls JOIN (SELECT *, {DIRECTORY_DATE} AS dir_date FROM {ENRICHED_HISTORY})
        ON dir_date BETWEEN first_day AND last_day
    WHERE CASE WHEN coalesce(filt[2], '') = '' THEN true
        WHEN filt[1] = 'now_sec' THEN now_sec = try_cast(filt[2] AS DOUBLE)
        ELSE filt[2] = CASE filt[1] {_KEY_CASES} END END
)"""

REQUEST_VALIDATION = (
    f"{_WITH_CHECKS} SELECT request_id, mode, errors = '' AS valid, errors FROM checked"
)

REQUESTED_AGGREGATES = f"""{_WITH_ROWS}, pairs AS (
    SELECT request_id, results[i] AS measure, arg_max(aggregations[(i - 1) % len(aggregations) + 1], i) AS aggregation
    FROM (SELECT *, generate_subscripts(results, 1) AS i FROM calls WHERE mode = 'aggregate') GROUP BY ALL
), readings AS (
    SELECT request_id, measure, aggregation, CASE measure {_MEASURE_CASES} END AS x,
        array_to_string([coalesce(CASE k {_KEY_CASES} END, '<null>') FOR k IN keys], '|') AS key_values,
        row_number() OVER (ORDER BY now_sec NULLS FIRST, block_name NULLS FIRST, node_id NULLS FIRST,
            block_id NULLS FIRST, x NULLS FIRST) AS place
    FROM selected JOIN pairs USING (request_id)
)
SELECT request_id, key_values, measure, aggregation,
    CASE aggregation WHEN 'sum' THEN sum(x::HUGEINT)::DOUBLE WHEN 'count' THEN count(x) WHEN 'min' THEN min(x)
        WHEN 'max' THEN max(x) WHEN 'mean' THEN avg(x) WHEN 'first' THEN arg_min_null(x, place)
        ELSE arg_max_null(x, place) END AS value
FROM readings GROUP BY request_id, key_values, measure, aggregation"""

REQUESTED_DELTAS = f"""{_WITH_ROWS}, dated AS (
    SELECT request_id, block_name, node_name, now_sec, now::DATE AS day, first_day, last_day,
        greatest(1, try_cast(days AS INT)) AS length, CASE results[1] {_MEASURE_CASES} END AS x,
        first_day + ((day - first_day) // length * length)::INT AS began
    FROM selected WHERE mode = 'delta' AND now::DATE BETWEEN first_day AND last_day
), stock AS (
    SELECT *, if(day = least(began + length - 1, last_day), x, 0) AS stock FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY request_id, block_name, node_name, began ORDER BY now_sec DESC, x DESC NULLS LAST) = 1
), entries AS (
    SELECT request_id, block_name, node_name, least(began + length - 1, last_day) AS ended, stock FROM stock
    UNION ALL
    SELECT request_id, block_name, node_name, least(began + 2 * length - 1, last_day), -stock
    FROM stock WHERE began + length <= last_day
), changes AS (
    SELECT request_id, node_name, ended, if(count(stock) = count(*), sum(stock::HUGEINT), 0) AS change
    FROM entries GROUP BY request_id, block_name, node_name, ended
)
SELECT request_id, node_name, ended::VARCHAR AS date,
    sum(greatest(change, 0))::DOUBLE AS delta_plus, sum(least(change, 0))::DOUBLE AS delta_minus
FROM changes GROUP BY ALL"""
