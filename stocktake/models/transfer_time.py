"""Predict the transfer time of replicas first seen incomplete, using ridge regression on log hours."""

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit, ln, struct

from stocktake.functions.days import SECONDS_PER_HOUR, day_start
from stocktake.functions.measures import is_complete
from stocktake.models.training import DECIMALS, repartition_deterministically
from stocktake.operators.holdings import drop_null_keys
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize

# Completion is only observed at the next snapshot, about a day later.
_SNAPSHOT_HOURS = 24

# Columns derived from a replica's first observation. Null and out-of-range values are clamped to the bounds.
_FIRST_SEEN_COLUMNS = {
    "done": "least(greatest(try_divide(br_node_files, block_files), 0), 1)",
    "waited": f"least(greatest((now_sec - replica_time_create) / {SECONDS_PER_HOUR}, 0), 1000)",
    "size": "log1p(greatest(block_bytes, 1e9))",
    "idle": "double((br_xfer_files > 0) IS NOT TRUE)",
    "growing": "double(block_is_open <=> 'y')",
    "unmeasured": "double(br_node_files IS NULL OR block_files IS NULL)",
}
_FEATURES = {
    # Log of the number of snapshots until completion at the transfer rate observed so far.
    "at_pace": f"IF(done > 0, ln(least(1 + floor(waited * (1 - done) / done / {_SNAPSHOT_HOURS}), 30)), 0)",
    "unstarted": "double(done = 0)",
    "unstarted_size": "IF(done = 0, size, 0)",
    "unstarted_wait": "IF(done = 0, log1p(waited), 0)",
}


def predict_transfer_hours(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return ``predicted_hours`` for transfers first seen on or after ``cutoff_date``.

    The model is trained on transfers that finished before that date, and each prediction uses only the
    replica's first observation. ``actual_hours`` is null for unfinished transfers.
    """
    transfers_df = materialize(_build_transfer_examples(df), "transfers")
    train_df = transfers_df.filter(col("finish") < day_start(cutoff_date)).withColumn(
        "label", ln("actual_hours")
    )
    inference_df = transfers_df.filter(col("start") >= day_start(cutoff_date))
    hours = greatest(F.round(exp("prediction"), DECIMALS), lit(10**-DECIMALS))
    return _with_predicted_log_hours(inference_df, train_df).select(
        *REPLICA_KEY, "actual_hours", hours.alias("predicted_hours")
    )


def _build_transfer_examples(df: DataFrame) -> DataFrame:
    """Return the features and actual transfer time of replicas that were incomplete when first seen."""
    observation = struct(
        col("now_sec").alias("start"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _FIRST_SEEN_COLUMNS.items()),
    )
    starts_df = (
        drop_null_keys(df)
        .filter(~is_complete())
        .groupBy(*REPLICA_KEY)
        .agg(F.min(observation).alias("first"))
    )
    finishes_df = (
        drop_null_keys(df)
        .filter(is_complete())
        .groupBy(*REPLICA_KEY)
        .agg(F.min("now_sec").alias("finish"))
    )
    return (
        starts_df.select(*REPLICA_KEY, "first.*")
        .join(finishes_df, list(REPLICA_KEY), "left")
        .filter("finish IS NULL OR finish > start")
        .withColumn("actual_hours", F.expr(f"(finish - start) / {SECONDS_PER_HOUR}"))
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
    )


def _with_predicted_log_hours(
    inference_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Fit the model and add a ``prediction`` column, clamped to the range of the training labels."""
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return inference_df.withColumn(
            "prediction", lit(min_label if row_count else math.log(_SNAPSHOT_HOURS))
        )
    estimator = LinearRegression(
        solver="normal", regParam=2 / row_count, standardization=False
    )
    model = estimator.fit(
        _vectorize(repartition_deterministically(train_df, REPLICA_KEY, row_count))
    )
    clamped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(_vectorize(inference_df)).withColumn(
        "prediction", clamped_prediction
    )


def _vectorize(transfers_df: DataFrame) -> DataFrame:
    node_hasher = FeatureHasher(
        inputCols=["node_name"], outputCol="node", numFeatures=2**9
    )
    input_columns = [
        "node",
        "done",
        "size",
        "idle",
        "growing",
        "unmeasured",
        *_FEATURES,
    ]
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        node_hasher.transform(transfers_df)
    )
