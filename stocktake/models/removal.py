"""Predict the probability of replica removal, using logistic regression trained on past removals."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, median

from stocktake.functions.days import SECONDS_PER_DAY
from stocktake.models.training import DECIMALS, repartition_deterministically
from stocktake.operators.enrich import with_derived_keys, with_node_kind
from stocktake.operators.holdings import DailyHoldings, drop_null_keys
from stocktake.plans.period import Period, build_day_filter
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize
from stocktake.sources.lookups import Lookups

# Features per replica and day. All are numeric or boolean, so duplicates can be aggregated without a sort.
_BASE_FEATURES = {
    "node_id": "node_id",
    "tier": "IF(data_tier IS NULL, NULL, hash(data_tier))",
    "age": f"int(2 * log2(1 + greatest(now_sec - replica_time_create, 0) / {SECONDS_PER_DAY}))",
    "custodial": "br_is_custodial <=> 'y'",
    "owned": "br_user_group_id IS NOT NULL",
    "made_here": "(br_src_files > 0) IS TRUE",
    "complete": "(br_node_files >= block_files) IS TRUE",
}

# Tape, buffer and disk nodes have different cleanup policies, so each feature is crossed with the node kind.
_FEATURES = {
    **{
        f"{feature}_by_kind": ("node_kind", feature)
        for feature in _BASE_FEATURES
        if feature != "node_id"
    },
    "kind": ("node_kind",),
    "age_by_origin": ("node_kind", "made_here", "age"),
    "age_by_ownership": ("node_kind", "owned", "age"),
}


def predict_removal(
    df: DataFrame, lookups: Lookups, day: date, horizon_days: int = 7
) -> DataFrame:
    """Return each replica present on ``day`` with its ``probability`` of being absent ``horizon_days`` later.

    The model uses no rows after ``day``. ``removed`` indicates whether the replica is actually absent on
    the later day, and can be used to evaluate the model once that day has a snapshot.

    Mass deletions and broken exports remove replicas indiscriminately. Such days stay in the training
    data, but each day's overall ``severity`` is included as a control so that they do not distort the
    replica-level features. Predictions assume a day of median severity.
    """
    horizon = timedelta(days=horizon_days)
    # Aggregate replicas with identical features and label into one weighted example.
    examples_df = _with_features(build_removal_examples(df, day, horizon), lookups)
    weighted_df = examples_df.groupBy(
        "day", *_FEATURES, col("removed").cast("double").alias("label")
    ).count()

    holdings = DailyHoldings(df.filter(build_day_filter([day, day + horizon])))
    replicas_df = _with_features(_label_removals(holdings, [day], horizon), lookups)
    scored_df = _with_probability(
        replicas_df, materialize(weighted_df, "removal-examples")
    )
    return scored_df.select(
        *REPLICA_KEY, "removed", F.round("probability", DECIMALS).alias("probability")
    )


def build_removal_examples(
    df: DataFrame, end_date: date, horizon: timedelta
) -> DataFrame:
    """Return labeled replicas for each ``day`` where ``day + horizon`` has rows and is not after ``end_date``."""
    history = DailyHoldings(df.filter(Period(date.min, end_date).covers()))
    available_days = set(history.days)
    return _label_removals(
        history,
        [day for day in history.days if day + horizon in available_days],
        horizon,
    )


def _label_removals(
    holdings: DailyHoldings, days: list[date], horizon: timedelta
) -> DataFrame:
    """Return the replicas on ``days`` with their base features, labeled ``removed`` if absent ``horizon`` later."""
    df = drop_null_keys(holdings.closing_rows())
    feature_exprs = (f"{expr} AS {name}" for name, expr in _BASE_FEATURES.items())
    observed_df = with_derived_keys(df, ["data_tier"]).selectExpr(
        *REPLICA_KEY, "day", "true AS seen", *feature_exprs
    )
    retained_df = df.selectExpr(
        *REPLICA_KEY, f"date_sub(day, {horizon.days}) AS day", "true AS kept"
    )
    return (
        observed_df.unionByName(retained_df, allowMissingColumns=True)
        .filter(col("day").isin(days))
        .groupBy(*REPLICA_KEY, "day")
        .agg(*(F.max(name).alias(name) for name in ("seen", "kept", *_BASE_FEATURES)))
        .filter("seen")
        .withColumn("removed", col("kept").isNull())
    )


def _with_features(replicas_df: DataFrame, lookups: Lookups) -> DataFrame:
    features = {name: concat_ws("|", *columns) for name, columns in _FEATURES.items()}
    return with_node_kind(replicas_df, lookups).withColumns(features)


def _with_probability(replicas_df: DataFrame, weighted_df: DataFrame) -> DataFrame:
    row_count, removal_rate = weighted_df.agg(
        count("*"), F.expr("sum(label * count) / sum(count)")
    ).first()
    if removal_rate in (None, 0.0, 1.0):
        return replicas_df.withColumn("probability", lit(removal_rate or 0.0))
    log_odds_df = weighted_df.groupBy("day").agg(
        F.expr("ln((1 + sum(label * count)) / (1 + sum((1 - label) * count))) AS odds")
    )
    severity_df = log_odds_df.select(
        "day",
        (col("odds") - log_odds_df.agg(median("odds")).first()[0]).alias("severity"),
    )
    train_df = repartition_deterministically(
        weighted_df.join(severity_df, "day"), ["day", *_FEATURES, "label"], row_count
    )
    hasher = FeatureHasher(
        inputCols=[*_FEATURES, "severity"], outputCol="features", numFeatures=2**13
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=25
    )
    model = estimator.fit(hasher.transform(train_df))
    scored_df = model.transform(
        hasher.transform(replicas_df.withColumn("severity", lit(0.0)))
    )
    return scored_df.withColumn("probability", vector_to_array("probability")[1])
