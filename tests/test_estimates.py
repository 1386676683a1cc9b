"""Tests that each estimate stays within its error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right

import pytest

from stocktake.analyses.estimates import find_frequent_datasets
from stocktake.queries import estimates
from stocktake.queries.shared_sql import ENRICHED_HISTORY
from tests.builders import make_replica, write_tables
from tests.compare import assert_same_rows, sql_rows


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def _index_by_key(rows, num_key_columns=2):
    return {tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows}


def test_distinct_holdings(spark, data):
    sql = f"""SELECT node_name, now[:7], count(DISTINCT block_name), count(DISTINCT dataset_name)
              FROM {ENRICHED_HISTORY} WHERE now IS NOT NULL AND node_name IS NOT NULL GROUP BY ALL"""
    exact = _index_by_key(sql_rows(sql, data))
    estimated = _index_by_key(estimates.approx_distinct_holdings(spark, data).collect())
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in exact.items()
    )


def test_size_quantiles(spark, data):
    sql = f"""SELECT now::DATE, data_tier, list(br_node_bytes ORDER BY br_node_bytes)
              FROM {ENRICHED_HISTORY} WHERE now IS NOT NULL AND br_node_bytes IS NOT NULL GROUP BY ALL"""
    exact = _index_by_key(sql_rows(sql, data))
    estimated = _index_by_key(estimates.approx_size_quantiles(spark, data).collect())
    assert estimated.keys() == exact.keys()
    for key, (sizes,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert max(min_rank, math.floor((probability - 0.005) * count)) <= min(
                max_rank, math.ceil((probability + 0.005) * count)
            )


def _assert_frequent_item_estimates(estimated, exact):
    total = sum(exact.values())
    assert {
        name for name, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for name, count in estimated.items():
        assert (
            exact[name] >= 0.004 * total and abs(count - exact[name]) <= 0.001 * total
        )


def test_heavy_datasets(spark, data):
    sql = "SELECT dataset_name, count(*) FROM block_replicas WHERE dataset_name IS NOT NULL GROUP BY ALL"
    _assert_frequent_item_estimates(
        dict(estimates.heavy_datasets(spark, data).collect()), dict(sql_rows(sql, data))
    )


def test_heavy_datasets_when_most_partitions_are_empty(
    spark, resized_spark, small_data
):
    assert_same_rows(
        *(
            estimates.heavy_datasets(session, small_data)
            for session in (spark, resized_spark)
        )
    )


def test_heavy_datasets_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 198 = 1 THEN 'just in' WHEN id % 252 = 2 THEN 'just out'
              ELSE string(id) END AS dataset_name"""
    datasets_df = spark.range(300_000).selectExpr(name_expr)
    estimated = dict(find_frequent_datasets(datasets_df).collect())
    assert estimated.keys() == {"a third", "just in"}
    _assert_frequent_item_estimates(
        estimated, dict(datasets_df.groupBy("dataset_name").count().collect())
    )


def test_sampled_occupancy(spark, data):
    sql = f"""SELECT br_user_group, node_kind, count(*), sum(size), sum(size * size)
              FROM (SELECT *, coalesce(br_node_bytes, 0) AS size FROM {ENRICHED_HISTORY}) GROUP BY ALL"""
    exact = _index_by_key(sql_rows(sql, data))
    estimated = _index_by_key(estimates.sampled_occupancy(spark, data).collect())
    assert estimated.keys() <= exact.keys()
    for key, (count, total_bytes, sum_of_squares) in exact.items():
        sampled_count, estimated_bytes = estimated.get(key, (0, 0))
        assert abs(sampled_count - count / 10) <= 2 * math.sqrt(count) + 3
        assert abs(estimated_bytes - total_bytes) <= 30 * math.sqrt(sum_of_squares)


def test_sample_is_independent_of_partitioning(spark, resized_spark, medium_data):
    assert_same_rows(
        *(
            estimates.sampled_occupancy(session, medium_data)
            for session in (spark, resized_spark)
        )
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    (group,) = estimates.sampled_occupancy(
        spark, write_tables(tmp_path, [make_replica()] * 2500)
    ).collect()
    assert (
        200 <= group.sampled_rows <= 300
        and group.estimated_bytes == group.sampled_rows * 1000
    )
