"""Suggest a replica's user group from its dataset name and node, using naive Bayes trained on owned replicas."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from stocktake.functions.days import day_start
from stocktake.models.training import DECIMALS
from stocktake.operators.enrich import with_node_kind
from stocktake.operators.holdings import current_replicas
from stocktake.schema import REPLICA_KEY
from stocktake.sinks.workspace import materialize
from stocktake.sources.lookups import Lookups

# The first word of a dataset name identifies its subject. The role captures why the replica exists.
_DATASET_PREFIX = r"regexp_extract(dataset_name, r'\p{L}+', 0)"
_REPLICA_ROLE = (
    "concat_ws('|', node_kind, br_is_custodial <=> 'y', (br_src_files > 0) IS TRUE)"
)
_FEATURES = {
    "role": _REPLICA_ROLE,
    "subject_in_role": f"concat_ws('|', {_DATASET_PREFIX}, {_REPLICA_ROLE})",
    "place": "node_name",
}


def suggest_owners(df: DataFrame, lookups: Lookups, cutoff_date: date) -> DataFrame:
    """Return ``suggested_group_id`` and ``confidence`` for current replicas that are unowned or recent.

    The model is trained on the remaining replicas: those that have an owner and were created before
    ``cutoff_date``. If there are none, the suggestions are null.
    """
    columns = [
        "dataset_name",
        "node_id",
        "br_is_custodial",
        "br_src_files",
        "br_user_group_id",
        "replica_time_create",
    ]
    train_condition = f"br_user_group_id IS NOT NULL AND replica_time_create < {day_start(cutoff_date)}d"
    features_df = with_node_kind(current_replicas(df, columns), lookups).selectExpr(
        *REPLICA_KEY,
        "br_user_group_id",
        f"({train_condition}) IS TRUE AS settled",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    replicas_df = materialize(features_df, "owners")
    owner = col("br_user_group_id").cast("string").alias("owner")
    train_df = replicas_df.filter("settled").select(*_FEATURES, owner)
    suggestions_df = _with_suggestion(replicas_df.filter("NOT settled"), train_df)
    return suggestions_df.select(
        *REPLICA_KEY, "br_user_group_id", "suggested_group_id", "confidence"
    )


def _with_suggestion(replicas_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit the model and score the replicas. Training is count-based, so partitioning does not affect it."""
    if train_df.isEmpty():
        return replicas_df.selectExpr(
            "*", "bigint(NULL) AS suggested_group_id", "double(NULL) AS confidence"
        )
    owner_indexer = StringIndexer(
        inputCol="owner", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=2**13
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="suggestion", labels=owner_indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(owner_indexer.transform(train_df))
    confidence = F.round(array_max(vector_to_array("probability")), DECIMALS)
    return model.transform(replicas_df).withColumns(
        {
            "suggested_group_id": col("suggestion").cast("bigint"),
            "confidence": confidence,
        }
    )
