"""Tests for model accuracy on held-out data, data leakage and reproducibility."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from stocktake import Period, Tables
from stocktake.functions.days import day_start
from stocktake.models.ownership import suggest_owners
from stocktake.models.removal import predict_removal, build_removal_examples
from stocktake.models.transfer_time import predict_transfer_hours
from stocktake.models.trend_clusters import cluster_datasets
from stocktake.queries import predictions, winter_closing
from stocktake.queries.shared_sql import IS_COMPLETE, WITH_HOLDINGS
from tests.builders import make_history_df, january, make_replica
from tests.compare import assert_same_rows, sql_rows, values

REMOVALS_SQL = f"""{WITH_HOLDINGS}
SELECT block_name, node_name, count(*) = 1 FROM daily WHERE day IN ('2025-01-24', '2025-01-31')
GROUP BY ALL HAVING min(day) = '2025-01-24'"""

TRANSFERS_SQL = f"""(
SELECT block_name, node_name, min(now_sec) AS began, min(now_sec) FILTER ({IS_COMPLETE}) AS ended,
    (ended - began) / 3600 AS hours
FROM block_replicas WHERE now_sec IS NOT NULL AND block_name IS NOT NULL AND node_name IS NOT NULL
GROUP BY block_name, node_name HAVING ended IS DISTINCT FROM began)"""

SETTLED_CONDITION_SQL = f"coalesce(br_user_group_id IS NOT NULL AND replica_time_create < {day_start(january(15))}, false)"

DAILY_BYTES_SQL = f"""{WITH_HOLDINGS}
SELECT dataset_name, day_no, sum(coalesce(br_node_bytes, 0)) FROM daily WHERE dataset_name IS NOT NULL GROUP BY ALL"""


def test_removal_model_scores_every_replica_on_prediction_date(spark, any_data):
    scored_rows = winter_closing.replica_removal_model(spark, any_data).collect()
    assert_same_rows([row[:3] for row in scored_rows], sql_rows(REMOVALS_SQL, any_data))
    assert all(0 <= row.probability <= 1 for row in scored_rows)


def test_removal_model_meets_auc_threshold(spark, large_data):
    scored_pdf = winter_closing.replica_removal_model(spark, large_data).toPandas()
    num_removed = scored_pdf.removed.sum()
    num_retained = (~scored_pdf.removed).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.removed].mean() - (num_removed + 1) / 2
    ) / num_retained
    assert auc >= 0.7


def test_removal_labels_include_week_before_mass_deletion(spark):
    block_counts = {1: 10, 2: 10, 3: 10, 8: 10, 9: 1}
    history_df = make_history_df(
        spark,
        *(
            make_replica(day, f"b{i}")
            for day, count in block_counts.items()
            for i in range(count)
        ),
    )
    label_counts_df = (
        build_removal_examples(history_df, january(9), timedelta(days=7))
        .groupBy("day", "removed")
        .count()
    )
    assert_same_rows(
        label_counts_df,
        [(january(1), False, 10), (january(2), False, 1), (january(2), True, 9)],
    )


def test_removal_probabilities_are_independent_of_future_rows_and_partitioning(
    spark, resized_spark, medium_data
):
    tables = Tables(spark, medium_data)
    resized_tables = Tables(resized_spark, medium_data)
    truncated_df = resized_tables.history.where(Period(date.min, january(24)).covers())
    assert_same_rows(
        predict_removal(tables.history, tables.lookups, january(24)).drop("removed"),
        predict_removal(truncated_df, resized_tables.lookups, january(24)).drop(
            "removed"
        ),
    )


def test_transfer_model_predicts_positive_duration_for_every_new_transfer(
    spark, any_data
):
    sql = f"SELECT block_name, node_name, hours FROM {TRANSFERS_SQL} WHERE began >= {day_start(january(20))}"
    predicted_rows = winter_closing.transfer_time_model(spark, any_data).collect()
    assert_same_rows([row[:3] for row in predicted_rows], sql_rows(sql, any_data))
    assert all(0 < row.predicted_hours < math.inf for row in predicted_rows)


def test_transfer_model_outperforms_median_baseline(spark, large_data):
    ((median,),) = sql_rows(
        f"SELECT median(hours) FROM {TRANSFERS_SQL} WHERE ended < {day_start(january(20))}",
        large_data,
    )
    completed_pdf = (
        winter_closing.transfer_time_model(spark, large_data).dropna().toPandas()
    )
    mae, baseline_mae = (
        (completed_pdf.actual_hours - y_pred).abs().mean()
        for y_pred in (completed_pdf.predicted_hours, median)
    )
    assert mae <= 0.8 * baseline_mae


def test_transfer_predictions_are_independent_of_future_rows_and_partitioning(
    spark, resized_spark, medium_data
):
    truncated_df = Tables(resized_spark, medium_data).history.where(
        Period(date.min, january(24)).covers()
    )
    truncated_predictions, full_predictions = (
        set(
            predict_transfer_hours(history_df, january(20))
            .drop("actual_hours")
            .collect()
        )
        for history_df in (truncated_df, Tables(spark, medium_data).history)
    )
    assert truncated_predictions and truncated_predictions < full_predictions


def test_owner_model_suggests_known_group_for_every_unowned_or_recent_replica(
    spark, any_data
):
    sql = f"{WITH_HOLDINGS} SELECT block_name, node_name, br_user_group_id FROM latest WHERE"
    known_groups = {
        group for _, _, group in sql_rows(f"{sql} {SETTLED_CONDITION_SQL}", any_data)
    }
    suggestions = winter_closing.owner_group_model(spark, any_data).collect()
    assert_same_rows(
        [row[:3] for row in suggestions],
        sql_rows(f"{sql} NOT {SETTLED_CONDITION_SQL}", any_data),
    )
    assert all(
        row.suggested_group_id in known_groups and 0 <= row.confidence <= 1
        for row in suggestions
    )


def test_owner_model_outperforms_majority_class_baseline(spark, large_data):
    ((majority_group,),) = sql_rows(
        f"{WITH_HOLDINGS} SELECT mode(br_user_group_id) FROM latest WHERE {SETTLED_CONDITION_SQL}",
        large_data,
    )
    labeled_pdf = (
        winter_closing.owner_group_model(spark, large_data).dropna().toPandas()
    )
    accuracy, baseline = (
        (labeled_pdf.br_user_group_id == y_pred).mean()
        for y_pred in (labeled_pdf.suggested_group_id, majority_group)
    )
    assert accuracy >= baseline + 0.25


def test_owner_suggestions_are_independent_of_recent_labels_and_partitioning(
    spark, resized_spark, medium_data
):
    tables = Tables(spark, medium_data)
    resized_tables = Tables(resized_spark, medium_data)
    owner_expr = expr(
        f"IF(replica_time_create >= {day_start(january(15))}, 77, br_user_group_id)"
    )
    reassigned_df = resized_tables.history.withColumn("br_user_group_id", owner_expr)
    assert_same_rows(
        suggest_owners(tables.history, tables.lookups, january(15)).drop(
            "br_user_group_id"
        ),
        suggest_owners(reassigned_df, resized_tables.lookups, january(15)).drop(
            "br_user_group_id"
        ),
    )


@pytest.mark.parametrize(
    ("settled", "suggestion"),
    [([], (None, None)), ([make_replica(replica_time_create=0.0)], (1, 1))],
)
def test_owner_suggestions_with_zero_or_one_training_example(
    spark, lookups, settled, suggestion
):
    history_df = make_history_df(
        spark,
        *settled,
        make_replica(block="new", br_user_group_id=None, dataset_name=None),
    )
    assert_same_rows(
        suggest_owners(history_df, lookups, january(1)),
        [("new", "disk_a", None, *suggestion)],
    )


def _check_clusters_and_get_sse(spark, data_dir):
    """Validate clusters against the normalized curves and return their SSE and the single-cluster SSE."""
    sizes_pdf = pd.DataFrame(
        sql_rows(DAILY_BYTES_SQL, data_dir), columns=["dataset_name", "day_no", "bytes"]
    )
    pivoted_pdf = sizes_pdf.pivot(
        index="dataset_name", columns="day_no", values="bytes"
    ).fillna(0)
    peaks = pivoted_pdf.max(axis="columns")
    curves_pdf = pivoted_pdf.div(peaks, axis="index")[peaks > 0]
    clusters_pdf = (
        predictions.dataset_trend_clusters(spark, data_dir)
        .toPandas()
        .set_index("dataset_name")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(curves_pdf.index) and set(
        clusters_pdf.cluster
    ) <= set(range(5))
    assert np.allclose(clusters_pdf.peak_bytes, peaks[peaks > 0])
    assert np.allclose(
        clusters_pdf.distance,
        np.linalg.norm(
            curves_pdf - curves_pdf.groupby(clusters_pdf.cluster).transform("mean"),
            axis=1,
        ),
    )
    return (clusters_pdf.distance**2).sum(), (
        (curves_pdf - curves_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_at_least_halves_sse(spark, medium_data):
    sse, baseline_sse = _check_clusters_and_get_sse(spark, medium_data)
    assert sse <= baseline_sse / 2


def test_centroid_distances_are_correct_on_edge_case_data(spark, odd_data):
    sse, baseline_sse = _check_clusters_and_get_sse(spark, odd_data)
    assert sse < baseline_sse


def test_clustering_groups_proportional_curves_and_excludes_empty_datasets(
    spark, empty_data
):
    sizes = {"small": (1, 2), "large": (500, 1000), "empty": (0, None)}
    rows = (
        make_replica(day, name, size=sizes[name][day % 2], dataset_name=name)
        for name in sizes
        for day in range(40)
    )
    assert_same_rows(
        cluster_datasets(make_history_df(spark, *rows)),
        [("small", 2, 0, 0), ("large", 1000, 0, 0)],
    )
    assert (
        values(predictions.dataset_trend_clusters(spark, empty_data), "cluster") == []
    )


def test_extreme_outlier_forms_its_own_cluster(spark):
    single_day_rows = [
        make_replica(day, f"b{day}", dataset_name=f"visit {day}") for day in range(30)
    ]
    outlier_rows = [
        make_replica(day, "absurd", size=size, dataset_name="absurd")
        for day, size in enumerate([1, -1e15])
    ]
    clusters = dict(
        cluster_datasets(make_history_df(spark, *single_day_rows, *outlier_rows))
        .select("dataset_name", "cluster")
        .collect()
    )
    assert clusters.pop("absurd") not in clusters.values() and len(clusters) == 30


def test_clusters_are_independent_of_partitioning(spark, resized_spark, medium_data):
    assert_same_rows(
        *(
            predictions.dataset_trend_clusters(session, medium_data)
            for session in (spark, resized_spark)
        )
    )
