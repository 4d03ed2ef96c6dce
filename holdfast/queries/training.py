"""Queries that fit models to the customer table. Hyperparameter searches use their full default grids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.frames import union_all
from holdfast.models import logistic, permutation, search
from holdfast.models.boosting import BoostedTrees
from holdfast.models.comparison import Comparison
from holdfast.models.forest import Forest
from holdfast.models.learner import TrainingSet
from holdfast.models.shapley import with_shapley_values
from holdfast.operators.sampling import TEST, TRAIN, filter_split
from holdfast.plans import evaluate, refresh, study, train
from holdfast.queries.cleaning import clean_subscribers
from holdfast.runtime import checkpointed, map_concurrently, new_scratch_path
from holdfast.sources.tables import table_path
from holdfast.spec import LABEL, ROW_KEY


def baseline_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an untuned, unweighted logistic model on the training split and score all cleaned rows."""
    return train.fit_baseline(
        spark, _subscribers_path(sf_dir), new_scratch_path(spark, "baseline")
    )


def fit_balanced_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class-balanced logistic model (``c`` = 10) on all cleaned rows and score them."""
    clean_df = checkpointed(clean_subscribers(spark, sf_dir))
    return (
        logistic.Logistic()
        .fit(TrainingSet.of(clean_df))
        .score(clean_df)
        .select(ROW_KEY, LABEL, "probability")
    )


def logistic_regularization_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class-balanced model's coefficients and their ranks at decreasing regularization strengths."""
    return logistic.regularization_path(
        TrainingSet.of(checkpointed(clean_subscribers(spark, sf_dir)))
    )


def out_of_fold_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each training row out of fold with a class-balanced logistic model. Test rows get a null score.

    These scores allow threshold tuning without using the test set.
    """
    split_df = train.split_customers(spark, _subscribers_path(sf_dir))
    scored_df = logistic.out_of_fold_scores(
        logistic.Logistic(), search.CrossValidation.of(split_df).folds
    )
    return scored_df.unionByName(
        filter_split(split_df, TEST).select(ROW_KEY, LABEL), allowMissingColumns=True
    )


def next_model_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a new logistic model and return its terms as rows for the next version in ``model_terms``."""
    terms_path = table_path(sf_dir, "model_terms")
    return train.next_logistic_version(
        spark,
        _subscribers_path(sf_dir),
        terms_path,
        new_scratch_path(spark, "next-version"),
    )


def fit_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a random forest (200 trees, depth 6, min leaf size 3) on the training split and score all cleaned rows."""
    return train.fit_and_score(spark, _subscribers_path(sf_dir), Forest())


def fit_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boosted trees (200 trees, depth 3, learning rate 0.05) on the training split and score all cleaned rows."""
    return train.fit_and_score(spark, _subscribers_path(sf_dir), BoostedTrees())


def tree_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature's share of the split gain for a random forest and boosted trees fit on all cleaned rows."""
    training_set = TrainingSet.of(checkpointed(clean_subscribers(spark, sf_dir)))
    models = map_concurrently(
        spark, lambda learner: learner.fit(training_set), [Forest(), BoostedTrees()]
    )
    return union_all(model.feature_importance(spark) for model in models)


def tune_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five-fold ROC-AUC per logistic regularization strength, and the refitted best model's test score."""
    return train.tune(
        spark,
        _subscribers_path(sf_dir),
        new_scratch_path(spark, "model"),
        search.LOGISTIC_GRID,
    )


def tune_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five-fold ROC-AUC per forest depth, leaf size and tree count, and the best model's test score."""
    return train.tune(
        spark,
        _subscribers_path(sf_dir),
        new_scratch_path(spark, "model"),
        search.FOREST_GRID,
    )


def tune_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five-fold ROC-AUC per learning rate, depth and tree count, and the best model's test score."""
    return train.tune(
        spark,
        _subscribers_path(sf_dir),
        new_scratch_path(spark, "model"),
        search.BOOSTING_GRID,
    )


def train_and_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job, and return the test metrics of the baseline and the three tuned models."""
    output_path = new_scratch_path(spark, "training")
    return train.train_and_select(
        spark,
        _subscribers_path(sf_dir),
        f"{output_path}/model",
        f"{output_path}/reports",
    )


def evaluate_tuned_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the evaluation job, and return confusion matrix counts, metrics, the best model and its top 15 features."""
    return evaluate.evaluate_tuned_models(
        spark, _subscribers_path(sf_dir), new_scratch_path(spark, "evaluation")
    )


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the fields by permutation importance (drop in test ROC-AUC) for the training job's best model."""
    split_df = train.split_customers(spark, _subscribers_path(sf_dir))
    best_model = Comparison.run(split_df).winner
    importance_df = permutation.permutation_importance(
        best_model, filter_split(split_df, TEST)
    )
    return importance_df.select(
        "field", lit(best_model.name).alias("model"), *importance_df.columns[1:]
    )


def shapley_explanations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each cleaned row's log-odds under the boosted trees into per-field Shapley values."""
    split_df = train.split_customers(spark, _subscribers_path(sf_dir))
    train_df = filter_split(split_df, TRAIN)
    shapley_df = with_shapley_values(
        BoostedTrees().fit(TrainingSet.of(train_df)), train_df, split_df
    )
    return shapley_df.select(
        ROW_KEY, "split", "probability", "base_value", "contributions"
    )


def refresh_and_promote_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the exports, retrain, and return each cleaned row's old and new scores with the promotion decision."""
    table_paths = (
        table_path(sf_dir, name)
        for name in ("subscribers", "export_lines", "model_terms")
    )
    return refresh.refresh_model(
        spark, *table_paths, new_scratch_path(spark, "refresh")
    )


def retrain_and_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload the boosted trees, then score the deduplicated requests with the reloaded model."""
    output_path = new_scratch_path(spark, "retraining")
    requests_path = table_path(sf_dir, "score_requests")
    return train.retrain_and_score(
        spark,
        _subscribers_path(sf_dir),
        requests_path,
        f"{output_path}/model",
        output_path,
    )


def full_churn_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full study, from profiling to a smoke test of the saved best model, and return each step's metrics."""
    return study.run_study(
        spark, _subscribers_path(sf_dir), new_scratch_path(spark, "study")
    )


def _subscribers_path(sf_dir: str) -> str:
    return table_path(sf_dir, "subscribers")
