"""Tests comparing percentiles, top-N and cumulative sums with plain Python implementations."""

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from stocktake.operators.ranking import (
    exact_percentiles,
    top_n_per_group,
    with_exclusive_cumsum,
)
from tests.compare import assert_same_rows

_RNG = Random(2)
VALUES_BY_GROUP = {
    "large": [_RNG.choice([0.0, _RNG.uniform(-5, 50)]) for _ in range(500)],
    "ten": [float(number) for number in range(10)],
    "single": [-3.5],
}


@pytest.fixture(scope="module")
def rows(spark):
    non_null_rows = [
        (name, value) for name, values in VALUES_BY_GROUP.items() for value in values
    ]
    return spark.createDataFrame(
        [*non_null_rows, ("large", None), ("unmeasured", None)],
        "name string, value double",
    )


@pytest.mark.parametrize("bucket_width", [0.01, 7, 1000])
def test_percentiles_are_independent_of_bucket_width(rows, bucket_width):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for name, values in VALUES_BY_GROUP.items()
    ]
    assert_same_rows(
        exact_percentiles(rows, ["name"], "value", percentiles, bucket_width), expected
    )


def test_top_n_per_group(rows):
    top_by_group = {
        name: sorted(values, reverse=True)[:3]
        for name, values in VALUES_BY_GROUP.items()
    } | {"unmeasured": [None]}
    expected = [
        (name, value, rank)
        for name, values in top_by_group.items()
        for rank, value in enumerate(values, start=1)
    ]
    assert_same_rows(top_n_per_group(rows, ["name"], [desc("value")], 3), expected)


def test_exclusive_cumsum_spans_range_partitions_and_resets_per_group(resized_spark):
    df = resized_spark.range(300).withColumn("part", col("id") % 2)
    cumsum_df = with_exclusive_cumsum(
        df, "before", col("id"), ["id"], per=["part"]
    ).orderBy("part", "id")
    expected = [
        total
        for group in (0, 1)
        for total in accumulate(range(group, 298, 2), initial=0)
    ]
    assert [row.before for row in cumsum_df.collect()] == expected
