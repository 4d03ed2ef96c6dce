"""Test the training queries on the generated tables by evaluating holdout performance."""

from dataclasses import replace

import pytest
from holdfast.plans import train
from holdfast.queries import training
from tests import brute_force


@pytest.fixture(scope="module")
def run(spark, small_tables):
    return lambda query: query(spark, small_tables).toPandas()


def test_tree_models_rank_tenure_and_contract_among_top_features(run):
    for _, features in run(training.tree_feature_importance).groupby("model"):
        top = features.feature[features.is_top]
        assert (
            features.importance.min() >= 0
            and features.importance.sum() == pytest.approx(1)
        )
        assert (
            len(top) == 15
            and "num__tenure" in set(top)
            and top.str.startswith("cat__contract").any()
        )


def test_retrained_model_scores_every_request(spark, small_tables, run):
    requests = spark.read.parquet(f"{small_tables}/score_requests.parquet").select(
        "request_id", "contract"
    )
    scored = run(training.retrain_and_score_requests).merge(
        requests.distinct().toPandas(), how="outer", validate="1:1"
    )
    assert scored.probability.between(0, 1).all()
    mean_by_contract = scored.groupby("contract").probability.mean()
    assert mean_by_contract["Month-to-month"] > mean_by_contract["Two year"] + 0.2


@pytest.mark.parametrize(
    "query", [training.fit_random_forest, training.fit_boosted_trees]
)
def test_tree_models_exceed_auc_threshold_on_10k_rows(spark, medium_tables, query):
    scored = query(spark, medium_tables).toPandas()
    holdout = scored[scored.split == "test"]
    assert (
        len(scored) > 10_000
        and brute_force.pairwise_auc(holdout.label, holdout.probability) > 0.79
    )


def test_baseline_exceeds_auc_threshold_and_reports_test_metrics(
    spark, medium_tables, tmp_path
):
    scores = train.fit_baseline(
        spark, f"{medium_tables}/subscribers.parquet", str(tmp_path)
    )
    holdout = scores.where("split = 'test'").toPandas()
    precision = holdout.label[holdout.prediction == 1].mean()
    recall = holdout.prediction[holdout.label == 1].mean()
    expected = {
        "model": "baseline_logreg",
        "accuracy": (holdout.label == holdout.prediction).mean(),
        "precision": precision,
        "recall": recall,
        "f1": 2 / (1 / precision + 1 / recall),
        "roc_auc": brute_force.pairwise_auc(holdout.label, holdout.probability),
    }
    assert spark.read.json(
        str(tmp_path / "test_metrics")
    ).first().asDict() == pytest.approx(expected)
    assert expected["roc_auc"] > 0.79
