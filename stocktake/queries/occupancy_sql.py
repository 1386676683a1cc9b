"""DuckDB SQL for the occupancy reports."""

from stocktake.queries.shared_sql import ENRICHED_HISTORY, TOTAL_TEMPLATE, WITH_HOLDINGS

_BYTES = TOTAL_TEMPLATE.format("br_node_bytes")

OCCUPANCY_SUBTOTALS = f"""{WITH_HOLDINGS}
SELECT day, grouping(br_user_group, data_tier, acquisition_era, node_kind)::INT AS level,
    br_user_group, data_tier, acquisition_era, node_kind, count(*) AS replicas, {_BYTES} AS bytes
FROM daily GROUP BY day, CUBE (br_user_group, data_tier, acquisition_era, node_kind)"""

NODE_TIER_OCCUPANCY = f"""{WITH_HOLDINGS}
SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY node_name), 0) AS node_share
FROM (
    SELECT node_name, node_kind, node_technology, data_tier, count(DISTINCT dataset_name) AS datasets, {_BYTES} AS bytes
    FROM latest GROUP BY ALL)"""

TOP_DATASETS_PER_NODE = f"""{WITH_HOLDINGS}
SELECT node_name, (row_number() OVER (PARTITION BY node_name ORDER BY bytes DESC, dataset_name))::INT AS place,
    dataset_name, blocks, bytes, bytes / nullif(sum(bytes) OVER (PARTITION BY node_name), 0) AS node_share
FROM (
    SELECT node_name, dataset_name, count(*) AS blocks, {_BYTES} AS bytes
    FROM latest WHERE dataset_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

GROUP_MONTHLY_USAGE = f"""{WITH_HOLDINGS}, usage AS (
    SELECT day, br_user_group, node_kind, {_BYTES} AS bytes FROM daily GROUP BY ALL
), grid AS (
    FROM (SELECT DISTINCT strftime(day, '%Y-%m') AS month, br_user_group, node_kind FROM usage)
    JOIN days ON month = strftime(day, '%Y-%m')
)
SELECT month, br_user_group, node_kind, count(*) AS days, avg(coalesce(bytes, 0)) AS mean_bytes,
    max(coalesce(bytes, 0)) AS peak_bytes, arg_max(coalesce(bytes, 0), day) AS closing_bytes
FROM grid LEFT JOIN usage USING (day, br_user_group, node_kind) GROUP BY ALL"""

REPLICA_AGE_PROFILE = f"""{WITH_HOLDINGS}, bands AS (
    SELECT node_kind, count(*) AS replicas, {_BYTES} AS bytes, CASE WHEN replica_time_create <= now_sec
        THEN floor((now_sec - replica_time_create) / 2592000)::BIGINT END AS age_band
    FROM latest GROUP BY ALL
)
SELECT node_kind, age_band, replicas, bytes,
    (SELECT sum(b.bytes) FROM bands b WHERE b.node_kind = a.node_kind AND b.age_band >= a.age_band) AS bytes_this_old
FROM bands a"""

NODE_OCCUPANCY_SERIES = f"""{WITH_HOLDINGS}, held AS (
    SELECT node_name, day AS source_day, {_BYTES} AS bytes
    FROM daily WHERE day BETWEEN '2024-12-16' AND '2025-01-31' GROUP BY ALL
), grid AS (
    SELECT node_name, unnest(generate_series(DATE '2024-12-16', DATE '2025-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT node_name FROM held)
), series AS (
    SELECT node_name, day, coalesce(bytes, 0) AS bytes, day IS DISTINCT FROM source_day AS carried
    FROM (
        SELECT *, (SELECT max(d.day) FROM days d WHERE d.day BETWEEN '2024-12-16' AND g.day) AS source_day FROM grid g)
    LEFT JOIN held USING (node_name, source_day)
)
SELECT *, avg(bytes) OVER (PARTITION BY node_name ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
    max(bytes) OVER (PARTITION BY node_name ORDER BY day) AS peak_bytes
FROM series"""

NODE_GROWTH_FORECAST = f"""{WITH_HOLDINGS}
SELECT node_name, count(*) AS days, greatest(0, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x)) AS trend_bytes,
    greatest(0, avg(y) + covar_pop(x, y) / var_pop(x) * (30 - avg(x))) AS forecast_bytes
FROM (SELECT node_name, day - (SELECT max(day) FROM days) AS x, {_BYTES} AS y FROM daily GROUP BY node_name, day)
GROUP BY node_name HAVING count(*) >= 2"""

NODE_CHANGE_OUTLIERS = f"""{WITH_HOLDINGS}, held AS (
    SELECT node_name, day, {_BYTES} AS bytes
    FROM (SELECT node_name, unnest((SELECT list(day) FROM days)) AS day FROM (SELECT DISTINCT node_name FROM daily))
    LEFT JOIN daily USING (node_name, day) GROUP BY ALL
), net AS (
    SELECT node_name, day, bytes - lag(bytes) OVER (PARTITION BY node_name ORDER BY day) AS net_bytes
    FROM held QUALIFY net_bytes IS NOT NULL
), centred AS (
    SELECT *, net_bytes - median(net_bytes) OVER (PARTITION BY node_name) AS distance FROM net
)
SELECT node_name, day, net_bytes, distance / nullif(avg(abs(distance)) OVER (PARTITION BY node_name), 0) AS score
FROM centred QUALIFY abs(score) > 5"""

TIER_CHART_SERIES = f"""{WITH_HOLDINGS}, closing AS (FROM {ENRICHED_HISTORY} JOIN days USING (now_sec)),
bands AS (
    SELECT data_tier AS label, row_number() OVER (ORDER BY {TOTAL_TEMPLATE.format("br_node_bytes")} DESC, data_tier) AS place
    FROM closing WHERE data_tier IS NOT NULL GROUP BY data_tier QUALIFY place <= 8
), points AS (
    SELECT day, coalesce(place, 9)::INT AS band, label, {TOTAL_TEMPLATE.format("br_node_bytes")} AS bytes
    FROM closing LEFT JOIN bands ON label = data_tier GROUP BY ALL
)
SELECT *, bytes / nullif(sum(bytes) OVER (PARTITION BY day), 0) AS share FROM points"""

NODE_CAPACITY_OUTLOOK = f"""{WITH_HOLDINGS}, occupied AS (
    SELECT node_id, day - (SELECT max(day) FROM days) AS x, {TOTAL_TEMPLATE.format("bytes")} AS bytes
    FROM (SELECT node_id, day, max(br_node_bytes) AS bytes FROM block_replicas JOIN days USING (now_sec)
          WHERE block_name IS NOT NULL AND node_id IS NOT NULL GROUP BY block_name, node_id, day)
    GROUP BY node_id, day
), trends AS (
    SELECT node_id, max(bytes) FILTER (x = 0) AS used, if(count(*) > 1, regr_slope(bytes, x), 0) AS growth
    FROM occupied GROUP BY node_id
), coming AS (
    SELECT node_id, used, coalesce(growth, 0) AS growth, unnest(range(366))::INT AS n
    FROM trends FULL JOIN (SELECT DISTINCT node_id FROM storage_pools) USING (node_id)
), capacities AS (
    SELECT c.*, {TOTAL_TEMPLATE.format("pool_bytes")} AS capacity
    FROM (SELECT *, (SELECT max(day) FROM days) + n AS day FROM coming) c
    LEFT JOIN storage_pools p
        ON p.node_id = c.node_id AND pool_bytes > 0 AND day BETWEEN first_day AND coalesce(last_day, day)
    GROUP BY ALL
)
SELECT node_id, coalesce(used, 0) AS used_bytes, arg_min(capacity, n) AS capacity_bytes,
    used_bytes / nullif(capacity_bytes, 0) AS fill_level,
    min(day) FILTER (coalesce(used, 0) + n * growth > capacity) AS full_day
FROM capacities GROUP BY node_id, used HAVING used IS NOT NULL OR capacity_bytes > 0"""
