"""Queries that evaluate models from their logged scores. Invalid scores and unknown labels are excluded."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import curves, metrics
from holdfast.operators.calibration import calibrate, compute_reliability_curve
from holdfast.operators.selection import CANDIDATES, rank_grid_points
from holdfast.operators.significance import pairwise_auc_differences
from holdfast.plans import evaluate
from holdfast.queries import sql_parts as sql
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table, table_path

_IS_VALID_SCORE = "label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1"
_HOLDOUT = f"(FROM holdout_scores WHERE {_IS_VALID_SCORE})"
_THRESHOLDS = f"""(
    SELECT model, score, sum(label) AS positives, sum(1 - label) AS negatives,
           (sum(positives) OVER from_top)::BIGINT AS tp, (sum(negatives) OVER from_top)::BIGINT AS fp,
           (sum(positives) OVER (PARTITION BY model))::BIGINT AS all_positives
    FROM {_HOLDOUT} GROUP BY model, score
    WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
)"""


def _load_holdout_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(load_table(spark, sf_dir, "holdout_scores"))


def _performance_sql(scores: str, keys: str) -> str:
    """Build SQL that computes all metrics per group, deriving ROC-AUC from the Mann-Whitney rank sum."""
    return f"""(
        WITH ranked AS (
            SELECT *, (score > 0.5)::INT AS predicted,
                   rank() OVER (PARTITION BY {keys} ORDER BY score)
                   + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
            FROM {scores}
        )
        SELECT {keys}, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, n_rows - n_positive AS n_negative,
               avg((predicted = label)::INT) AS accuracy,
               coalesce(avg(label) FILTER (predicted = 1), 0) AS precision,
               coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
               coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1,
               (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
               AS roc_auc
        FROM ranked GROUP BY {keys}
    )"""


_MODEL_PERFORMANCE = _performance_sql(_HOLDOUT, "model")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return metrics.confusion_matrix(
        metrics.classification_metrics(_load_holdout_scores(spark, sf_dir))
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model, actual, predicted, count(*) FILTER (label = actual AND (score > 0.5)::INT = predicted) AS n_rows
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_HOLDOUT})
GROUP BY model, actual, predicted
"""


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1, with churn as the positive class."""
    return metrics.classification_metrics(_load_holdout_scores(spark, sf_dir)).select(
        "model", "n_rows", *metrics.RATES
    )


CLASSIFICATION_METRICS_SQL = (
    f"SELECT model, n_rows, accuracy, precision, recall, f1 FROM {_MODEL_PERFORMANCE}"
)


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(_load_holdout_scores(spark, sf_dir))


ROC_AUC_SQL = f"SELECT model, n_positive, n_negative, roc_auc FROM {_MODEL_PERFORMANCE}"


def auc_lead_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test each model pair's ROC-AUC difference for statistical significance on the customers scored by both."""
    return pairwise_auc_differences(_load_holdout_scores(spark, sf_dir))


AUC_LEAD_SIGNIFICANCE_SQL = f"""
WITH cases AS (SELECT customer_id, label, model, max(score) AS score FROM {_HOLDOUT} GROUP BY ALL),
sides AS (
    SELECT a.model AS model_a, b.model AS model_b, customer_id, label, unnest([1, -1]) AS side,
           unnest([a.score, b.score]) AS score
    FROM cases AS a JOIN cases AS b USING (customer_id, label) WHERE a.model < b.model
),
ranked AS (
    SELECT *, (rank() OVER both_labels + count(*) OVER both_labels - rank() OVER own_label - count(*) OVER own_label)
              / 2 / nullif(count(*) OVER model - count(*) OVER (PARTITION BY model_a, model_b, side, label), 0) AS below
    FROM sides
    WINDOW model AS (PARTITION BY model_a, model_b, side),
           both_labels AS (PARTITION BY model_a, model_b, side ORDER BY score),
           own_label AS (PARTITION BY model_a, model_b, side, label ORDER BY score)
),
placed AS (
    SELECT model_a, model_b, label, max(below) FILTER (side = 1) AS a, max(below) FILTER (side = -1) AS b
    FROM ranked GROUP BY model_a, model_b, customer_id, label
)
SELECT model_a, model_b, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(a - b) FILTER (label = 1) / n_positive + var_samp(a - b) FILTER (label = 0) / n_negative)
       AS std_error,
       CASE WHEN abs(auc_a - auc_b) > 1.96 * std_error THEN if(auc_a > auc_b, model_a, model_b) END AS better_model
FROM placed GROUP BY model_a, model_b
"""


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC in one scan, with bounds on the exact value that are less than 0.002 apart."""
    return metrics.approx_roc_auc(_load_holdout_scores(spark, sf_dir))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve as thresholds with their true and false positive rates."""
    return curves.roc_curve(_load_holdout_scores(spark, sf_dir))


ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT model, score AS threshold, tp, fp FROM {_THRESHOLDS}
    WINDOW w AS (PARTITION BY model ORDER BY score DESC)
    QUALIFY coalesce(lag(tp) OVER w + lead(tp) OVER w <> 2 * tp OR lag(fp) OVER w + lead(fp) OVER w <> 2 * fp, true)
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM {_HOLDOUT}
)
SELECT model, row_number() OVER (w ORDER BY tp + fp) - 1 AS point_no, threshold, tp, fp,
       tp / nullif(max(tp) OVER w, 0) AS tpr, fp / nullif(max(fp) OVER w, 0) AS fpr
FROM points WINDOW w AS (PARTITION BY model)
"""


def segment_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall and ROC-AUC per contract type, internet service and payment method."""
    metrics_df = metrics.segment_performance(
        _load_holdout_scores(spark, sf_dir), load_table(spark, sf_dir, "subscribers")
    )
    return metrics_df.select(
        "model",
        "field",
        "category",
        "n_rows",
        "n_churned",
        "precision",
        "recall",
        "roc_auc",
    )


_SEGMENT_SCORES = sql.unpivot(
    f"{_HOLDOUT} LEFT JOIN subscribers USING (customer_id)",
    sql.SEGMENTS,
    "category",
    keep="model, label, score",
)
SEGMENT_METRICS_SQL = f"""
SELECT model, field, category, n_rows, n_positive AS n_churned, precision, recall, roc_auc
FROM {_performance_sql(_SEGMENT_SCORES, "model, field, category")}
"""


def cost_optimal_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold when a false negative costs 1, 2, 5 or 10 times a false positive."""
    return curves.cheapest_thresholds(_load_holdout_scores(spark, sf_dir))


COST_OPTIMAL_THRESHOLD_SQL = f"""
WITH candidates AS (
    SELECT model, score AS threshold, tp + fp AS n_flagged, fp, all_positives - tp AS fn FROM {_THRESHOLDS}
    UNION ALL SELECT model, NULL, 0, 0, sum(label)::BIGINT FROM {_HOLDOUT} GROUP BY model
)
SELECT model, miss_cost, threshold, n_flagged, fp, fn, fp + miss_cost * fn AS total_cost
FROM (SELECT *, unnest([1, 2, 5, 10]) AS miss_cost FROM candidates)
QUALIFY row_number() OVER (PARTITION BY model, miss_cost ORDER BY total_cost, n_flagged) = 1
"""


def lift_by_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's lift and cumulative share of churners captured per score decile, highest scores first."""
    return curves.lift_by_decile(_load_holdout_scores(spark, sf_dir))


LIFT_BY_DECILE_SQL = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (w ORDER BY score DESC) - 1) // count(*) OVER w)::INT AS decile,
           nullif(avg(label) OVER w, 0) AS overall_rate, nullif(sum(label) OVER w, 0) AS all_churned
    FROM {_HOLDOUT} WINDOW w AS (PARTITION BY model)
)
SELECT model, decile, count(*) AS n_rows, sum(label)::BIGINT AS n_churned, avg(score) AS mean_score,
       avg(label) / overall_rate AS lift,
       sum(n_churned) OVER (PARTITION BY model ORDER BY decile) / all_churned AS captured_share
FROM placed GROUP BY model, decile, overall_rate, all_churned
"""


def score_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed churn in ten score bins per model to show which models need calibration."""
    return compute_reliability_curve(_load_holdout_scores(spark, sf_dir))


SCORE_RELIABILITY_SQL = f"""
SELECT model, least(floor(score * 10), 9)::INT AS band, count(*) AS n_rows, avg(score) AS mean_score,
       avg(label) AS churn_rate, sum(abs(sum(score - label))) OVER w / sum(n_rows) OVER w AS calibration_error
FROM {_HOLDOUT} GROUP BY model, band WINDOW w AS (PARTITION BY model)
"""


def calibrate_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each model's distinct scores, which class weighting inflates, to calibrated churn probabilities."""
    return calibrate(_load_holdout_scores(spark, sf_dir))


def grid_search_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the grid points of a logged search within each model family by mean cross-validated ROC-AUC."""
    fold_scores_df = metrics.filter_valid_scores(
        load_table(spark, sf_dir, "fold_scores")
    )
    return rank_grid_points(fold_scores_df, load_table(spark, sf_dir, "grid_points"))


GRID_SEARCH_RANKING_SQL = f"""
WITH aucs AS {_performance_sql(f"(FROM fold_scores WHERE fold BETWEEN 0 AND 4 AND {_IS_VALID_SCORE})", "grid_id, fold")},
means AS (
    SELECT grid_id, model, params, count(roc_auc)::INT AS n_folds, if(n_folds = 5, avg(roc_auc), NULL) AS mean_roc_auc
    FROM grid_points LEFT JOIN aucs USING (grid_id) GROUP BY grid_id, model, params
)
SELECT *, if(mean_roc_auc IS NULL, NULL, row_number() OVER best_first)::INT AS point_rank,
       coalesce(point_rank = 1, false) AS is_best
FROM means WINDOW best_first AS (PARTITION BY model ORDER BY round(mean_roc_auc, 9) DESC NULLS LAST, grid_id)
"""


def select_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the tuned model with the highest holdout ROC-AUC, then write and return its metadata record."""
    scores_path = table_path(sf_dir, "holdout_scores")
    return evaluate.select_logged_winner(
        spark, scores_path, new_scratch_path(spark, "selection")
    )


SELECT_BEST_MODEL_SQL = f"""
SELECT model AS best_model, roc_auc, {list(sql.NUMERIC)} AS numeric_features,
       {list(sql.CATEGORICAL)} AS categorical_features
FROM {_MODEL_PERFORMANCE} WHERE model IN {CANDIDATES} AND roc_auc IS NOT NULL
ORDER BY roc_auc DESC, list_position({list(CANDIDATES)}, model) LIMIT 1
"""


def model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's five test metrics, CV score and best hyperparameters, and flag the selected model."""
    log_paths = (
        table_path(sf_dir, name)
        for name in ("holdout_scores", "fold_scores", "grid_points")
    )
    return evaluate.compare_logged_models(
        spark, *log_paths, new_scratch_path(spark, "comparison")
    )


MODEL_COMPARISON_SQL = f"""
SELECT model, accuracy, precision, recall, f1, roc_auc, mean_roc_auc AS cv_roc_auc, params AS best_params,
       model IN (SELECT best_model FROM ({SELECT_BEST_MODEL_SQL})) AS selected
FROM {_MODEL_PERFORMANCE} LEFT JOIN (FROM ({GRID_SEARCH_RANKING_SQL}) WHERE is_best) USING (model)
"""
