"""Cluster datasets by the shape of their storage occupancy over time, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    struct,
)

from stocktake.functions.measures import byte_total
from stocktake.models.training import repartition_deterministically
from stocktake.operators.holdings import DailyHoldings
from stocktake.sinks.workspace import materialize, materialize_and_maybe_broadcast

_DISTANCE_DECIMALS = 10


def cluster_datasets(df: DataFrame, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return each dataset's ``cluster`` and the ``distance`` from its curve to the cluster centroid.

    A curve is the dataset's bytes on each snapshot day, normalized by ``peak_bytes`` so that
    clustering depends on shape rather than size. Datasets that were always empty are excluded.
    """
    curves_df = materialize(_build_occupancy_curves(DailyHoldings(df)), "curves")
    row_count = curves_df.count()
    if row_count == 0:
        return curves_df.selectExpr(
            "dataset_name", "peak_bytes", "0 AS cluster", "0d AS distance"
        )
    features_df = repartition_deterministically(
        curves_df, ["dataset_name"], row_count
    ).withColumn("features", array_to_vector("curve"))
    # The default solver fails if initialization finds fewer than k centroids, which happens with few distinct curves.
    clustered_df = (
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster")
        .fit(features_df)
        .transform(features_df)
    )

    # Recompute the centroids, because the model's are one iteration behind its final assignments.
    centroids_df = clustered_df.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    distance = expr(
        "sqrt(aggregate(zip_with(curve, mean, (x, m) -> x - m), 0d, (total, d) -> total + d * d))"
    )
    return clustered_df.join(
        materialize_and_maybe_broadcast(centroids_df, "cluster-means"), "cluster"
    ).select(
        "dataset_name",
        "peak_bytes",
        "cluster",
        F.round(distance, _DISTANCE_DECIMALS).alias("distance"),
    )


def _build_occupancy_curves(holdings: DailyHoldings) -> DataFrame:
    """Build each dataset's normalized occupancy curve, filling missing days with zero.

    The map collected for each dataset has at most one entry per snapshot day.
    """
    num_days = max(1, len(holdings.days))
    zeros = map_from_arrays(
        sequence(lit(1), lit(num_days)), array_repeat(lit(0.0), num_days)
    )
    normalized_by_day = map_zip_with(
        zeros, "by_day", lambda _, zero, size: coalesce(size, zero) / col("peak_bytes")
    )
    bytes_by_day = map_from_entries(collect_list(struct("day_no", "bytes")))
    return (
        holdings.replicas(["dataset_name", "br_node_bytes"])
        .filter("dataset_name IS NOT NULL")
        .groupBy("dataset_name", "day_no")
        .agg(byte_total("br_node_bytes").alias("bytes"))
        .groupBy("dataset_name")
        .agg(F.max("bytes").alias("peak_bytes"), bytes_by_day.alias("by_day"))
        .filter("peak_bytes > 0")
        .select(
            "dataset_name", "peak_bytes", map_values(normalized_by_day).alias("curve")
        )
    )
