"""Prediction and clustering models trained on the snapshot history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stocktake.models.ownership import suggest_owners
from stocktake.models.removal import predict_removal
from stocktake.models.transfer_time import predict_transfer_hours
from stocktake.models.trend_clusters import cluster_datasets
from stocktake.sources.tables import Tables

_WEEK = timedelta(days=7)


def replica_removal_model(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Predict each replica's probability of removal within a week of ``day`` (default: the last snapshot day)."""
    tables = Tables(spark, data_dir)
    return predict_removal(tables.history, tables.lookups, day or tables.span.last)


def transfer_time_model(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Predict the duration of transfers first observed since the given date, by default in the last week."""
    tables = Tables(spark, data_dir)
    return predict_transfer_hours(tables.history, since or tables.span.last - _WEEK)


def owner_group_model(
    spark: SparkSession, data_dir: str, settled_before: date | None = None
) -> DataFrame:
    """Suggest a user group for each current replica that is unowned or recent (default: up to two weeks old)."""
    tables = Tables(spark, data_dir)
    return suggest_owners(
        tables.latest, tables.lookups, settled_before or tables.span.last - 2 * _WEEK
    )


def dataset_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster datasets by occupancy trend, such as steady, growing or shrinking."""
    return cluster_datasets(Tables(spark, data_dir).history)
