import numpy as np
import pytest

from holdfast.operators import calibration, metrics
from holdfast.queries import evaluation
from holdfast.runtime import create_small_df
from tests import brute_force


def make_scores_df(spark, score_logs):
    rows = [
        (model, int(label), float(score))
        for model, log in score_logs.items()
        for label, score in zip(*log)
    ]
    return create_small_df(spark, rows, "model string, label int, score double")


def test_auc_gives_ties_half_credit_and_score_at_threshold_predicts_no_churn(spark):
    (row,) = metrics.performance_metrics(
        make_scores_df(spark, {"m": ([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])})
    ).collect()
    assert (row.roc_auc, row.tn, row.fp, row.fn, row.tp) == (0.875, 2, 0, 1, 1)


def test_classification_metrics_for_known_confusion_matrices(spark):
    # Maps (tn, fp, fn, tp) counts to the expected (accuracy, precision, recall, F1).
    expected = {
        (933, 100, 177, 195): (0.8028, 0.6610, 0.5242, 0.5847),
        (747, 286, 81, 291): (0.7388, 0.5043, 0.7823, 0.6133),
        (749, 284, 78, 294): (0.7423, 0.5087, 0.7903, 0.6189),
        (769, 264, 76, 296): (0.7580, 0.5286, 0.7957, 0.6352),
        (3, 0, 0, 0): (1, 0, 0, 0),
    }
    score_logs = {
        str(cells): (np.repeat([0, 0, 1, 1], cells), np.repeat([0, 1, 0, 1], cells))
        for cells in expected
    }
    rows = (
        metrics.classification_metrics(make_scores_df(spark, score_logs))
        .select(*metrics.CELLS, *metrics.RATES)
        .collect()
    )
    assert {
        row[:4]: tuple(round(rate, 4) for rate in row[4:]) for row in rows
    } == expected


def assert_auc_within_bounds(bounds, exact):
    assert bounds[:3] == exact[:3]
    if exact.roc_auc is None:
        assert bounds[3:] == (None, None, None)
    else:
        assert 0 <= bounds.auc_low <= exact.roc_auc <= bounds.auc_high <= 1
        assert (
            bounds.auc_low
            <= bounds.auc_estimate
            <= bounds.auc_high
            < bounds.auc_low + 0.002
        )


def test_approx_auc_bounds_hold_across_score_distributions(spark):
    rng = np.random.default_rng(2)
    risk = rng.random(60_000)
    labels = rng.random(len(risk)) < risk**2
    scores = {
        "smooth": risk,
        "narrow": 0.5 + risk * 1e-9,
        "tied": risk.round(1),
        "mixed": np.maximum(risk, 0.6),
    }
    df = (
        make_scores_df(
            spark, {name: (labels, values) for name, values in scores.items()}
        )
        .repartition(3)
        .cache()
    )
    for bounds, exact in zip(
        sorted(metrics.approx_roc_auc(df).collect()),
        sorted(metrics.roc_auc(df).collect()),
    ):
        assert_auc_within_bounds(bounds, exact)
    df.unpersist()


def test_approx_auc_bounds_hold_on_edge_cases(spark, awkward_tables):
    bounds = sorted(evaluation.approx_roc_auc(spark, awkward_tables).collect())
    exact = sorted(evaluation.roc_auc(spark, awkward_tables).collect())
    for pair in zip(bounds, exact, strict=True):
        assert_auc_within_bounds(*pair)


def assert_calibrated(rows, score_logs):
    assert {row.model for row in rows} == set(score_logs)
    for model, (labels, scores) in score_logs.items():
        labels = np.array(labels)
        scores = np.array(scores)
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        x = (scores - np.median(scores))[:, None]
        platt_params = brute_force.solve_logistic(x, targets, np.ones(len(x)), l2=0)
        expected = dict(zip(scores, brute_force.logistic_probability(x, platt_params)))
        model_rows = [row for row in rows if row.model == model]
        assert {row.score: row.calibrated for row in model_rows} == pytest.approx(
            expected, rel=1e-5
        )
        assert sum(row.n_rows for row in model_rows) == len(labels)


def test_calibration_on_edge_cases(spark, awkward_tables):
    valid_pdf = metrics.filter_valid_scores(
        spark.read.parquet(f"{awkward_tables}/holdout_scores.parquet")
    ).toPandas()
    score_logs = {
        model: (group.label, group.score) for model, group in valid_pdf.groupby("model")
    }
    assert_calibrated(
        evaluation.calibrate_scores(spark, awkward_tables).collect(), score_logs
    )


def test_calibration_of_ill_conditioned_scores_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MODELS_AT_ONCE", 2)
    scores = np.linspace(0, 1, 400)
    score_logs = {
        "separable": (scores > 0.7, scores),
        "rare": (scores == 1, np.where(scores == 1, 1, scores / 100)),
        "narrow": (np.random.default_rng(3).random(400) < scores, 0.5 + scores * 1e-5),
    }
    assert_calibrated(
        calibration.calibrate(make_scores_df(spark, score_logs)).collect(), score_logs
    )


def test_bucketed_auc_equals_full_sort_auc(spark, sliced):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    uniform = rng.random(400)
    scores = {
        "fine": uniform,
        "coarse": uniform.round(1),
        "flat": np.full(400, 0.5),
        "zeros": 0.0 * (uniform - 0.5),
    }
    df = make_scores_df(
        spark,
        {
            **{model: (labels, vals) for model, vals in scores.items()},
            "one class": ([1], [0.3]),
        },
    )
    expected = dict(metrics.roc_auc(df).select("model", "roc_auc").collect())
    assert dict(metrics.bucketed_roc_auc(df.repartition(3)).collect()) == expected
    assert metrics.bucketed_roc_auc(df.limit(0)).collect() == []
