"""Test the training and evaluation jobs, using small hyperparameter grids to keep runs fast."""

import json

import pytest
from holdfast.queries import training
from tests import brute_force

MIN_AUC = 0.72


@pytest.fixture(scope="module")
def customers(small_tables):
    return f"{small_tables}/subscribers.parquet"


def test_tuning_reports_test_auc_only_for_best_grid_point(spark, small_tables):
    grid_points = training.tune_logistic(spark, small_tables).collect()
    (best,) = (row for row in grid_points if row.test_roc_auc is not None)
    assert [row[:2] for row in grid_points] == [(1, 0.01), (2, 0.1), (3, 1), (4, 10)]
    assert best.is_best and best.test_roc_auc > MIN_AUC
    assert best.mean_roc_auc == max(row.mean_roc_auc for row in grid_points)


@pytest.mark.parametrize(
    "query", [training.fit_random_forest, training.fit_boosted_trees]
)
def test_tree_models_exceed_min_auc_and_recall_on_test_split(
    spark, small_tables, query
):
    test_pdf = query(spark, small_tables).where("split = 'test'").toPandas()
    assert brute_force.pairwise_auc(test_pdf.label, test_pdf.probability) > MIN_AUC
    assert test_pdf.prediction[test_pdf.label == 1].mean() > 0.55
