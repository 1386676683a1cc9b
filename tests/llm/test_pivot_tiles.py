from pyspark.sql.functions import spark_partition_id

from stocktake.llm.pivots import PivotIndex, _build_tiles
from stocktake.sinks.workspace import setting


def test_tiles_of_large_posting_list_are_spread_across_partitions_without_broadcast(
    spark,
):
    index = PivotIndex(described_by=2, listed_under=1, min_shared=2, block_size=10)
    skewed_vectors = spark.range(100).selectExpr(
        "id AS vertex", "array(1d, id / 1e6) AS vector", "array(0, 1) AS pivots"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "8"),
    ):
        partitions = (
            _build_tiles(skewed_vectors, index)
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    row_counts = [partition["count"] for partition in partitions]
    assert sum(row_counts) == 1000 and max(row_counts) < 400
