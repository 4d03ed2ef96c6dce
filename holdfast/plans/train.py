"""Jobs that train and save models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.functions.decisions import churn_prediction, predicted_class
from holdfast.models.boosting import BoostedTrees
from holdfast.models.comparison import Comparison, search_report
from holdfast.models.learner import Learner, TrainingSet
from holdfast.models.logistic import BASELINE, Logistic
from holdfast.models.search import DEFAULT_GRIDS, CrossValidation, Grid
from holdfast.models.terms import TermModel
from holdfast.models.trained import TrainedModel
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.metrics import METRICS, performance_metrics
from holdfast.operators.sampling import TEST, TRAIN, assign_splits, filter_split
from holdfast.operators.serving import deduplicate_requests
from holdfast.sources.customers import read_customers
from holdfast.sources.sinks import OutputFolder
from holdfast.sources.tables import Source, read_table
from holdfast.spec import LABEL, ROW_KEY, SUBSCRIBERS, FeatureSpec

# Default configuration for retraining without a hyperparameter search.
DEFAULT_LEARNER = BoostedTrees()


def split_customers(
    spark: SparkSession, source: Source, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Return cleaned customers with the ``split`` and ``fold`` columns shared by all training and evaluation jobs."""
    return assign_splits(clean_customers(read_customers(spark, source, spec), spec))


def train_and_select(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    grids: Sequence[Grid] = DEFAULT_GRIDS,
    select_by: str = "roc_auc",
    spec: FeatureSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fit a baseline, tune each model family, compare them on the test set and save the best model.

    ``source`` is the customer table or a CSV of it with a header row. Overwrites the saved model and its metadata
    in the ``model`` folder. Overwrites and returns ``model_comparison`` (JSON) in the ``output`` folder.
    """
    comparison = Comparison.run(
        split_customers(spark, source, spec), grids, [BASELINE], select_by, spec
    )
    comparison.winner.save(spark, model)
    return OutputFolder(spark, output).replace_json(
        "model_comparison", comparison.results
    )


def tune(
    spark: SparkSession,
    source: Source,
    model: str,
    grid: Grid,
    spec: FeatureSpec = SUBSCRIBERS,
) -> DataFrame:
    """Run a grid search, save the refitted best model to the ``model`` folder and return each grid point's scores."""
    split_df = split_customers(spark, source, spec)
    result = CrossValidation.of(split_df, spec=spec).search(grid)
    result.model.save(spark, model)
    return search_report(result, split_df)


def fit_and_score(
    spark: SparkSession,
    source: Source,
    learner: Learner,
    spec: FeatureSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fit ``learner`` on the training set and return the probability and predicted class for every cleaned row."""
    split_df = split_customers(spark, source, spec)
    scored_df = learner.fit(TrainingSet.of(filter_split(split_df, TRAIN), spec)).score(
        split_df
    )
    prediction = predicted_class(col("probability")).alias("prediction")
    return scored_df.select(ROW_KEY, LABEL, "split", "probability", prediction)


def fit_baseline(
    spark: SparkSession, source: Source, output: str, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Fit the logistic regression baseline that tuned models must outperform to justify their cost.

    Overwrites ``scores`` and ``test_metrics`` (JSON) in the ``output`` folder, and returns the scores.
    """
    output_folder = OutputFolder(spark, output)
    scores_df = output_folder.replace_table(
        "scores", fit_and_score(spark, source, BASELINE, spec)
    )
    test_df = filter_split(scores_df, TEST).withColumns(
        {"model": lit(BASELINE.name), "score": col("probability")}
    )
    output_folder.replace_json(
        "test_metrics", performance_metrics(test_df).select("model", *METRICS)
    )
    return scores_df


def retrain(
    spark: SparkSession,
    source: Source,
    model: str,
    learner: Learner = DEFAULT_LEARNER,
    spec: FeatureSpec = SUBSCRIBERS,
) -> None:
    """Fit ``learner`` on the training set without a hyperparameter search and overwrite the saved model."""
    train_df = filter_split(split_customers(spark, source, spec), TRAIN)
    learner.fit(TrainingSet.of(train_df, spec)).save(spark, model)


def next_logistic_version(
    spark: SparkSession,
    source: Source,
    terms: Source,
    output: str,
    spec: FeatureSpec = SUBSCRIBERS,
) -> DataFrame:
    """Fit a class-balanced logistic regression on the training set as the next model version for ``terms``.

    Overwrites and returns ``model_terms`` in the ``output`` folder, which contains only the new version. Appending
    it to ``terms`` deploys it, so compare the two versions first.
    """
    max_values = (
        read_table(spark, terms).agg(F.max("model_version"), F.max("term_id")).first()
    )
    version, first_term_id = ((value or 0) + 1 for value in max_values)
    train_set = TrainingSet.of(
        filter_split(split_customers(spark, source, spec), TRAIN), spec
    )
    classifier = Logistic().fit_classifier(train_set)
    model = TermModel.of(
        version,
        train_set.encoder.encoding,
        classifier.coefficients,
        classifier.intercept,
        spec,
    )
    return OutputFolder(spark, output).replace_table(
        "model_terms", model.table(spark, first_term_id)
    )


def retrain_and_score(
    spark: SparkSession, source: Source, requests: Source, model: str, output: str
) -> DataFrame:
    """Retrain the default learner, reload the saved model and score all stored requests, including invalid ones.

    Scoring with the reloaded model verifies that the saved artifact is complete. Overwrites and returns
    ``predictions`` in the ``output`` folder.
    """
    retrain(spark, source, model)
    scored_df = TrainedModel.load(spark, model).score(read_table(spark, requests))
    prediction = churn_prediction(col("probability")).alias("churn_prediction")
    predictions_df = deduplicate_requests(
        scored_df.select("request_id", "customer_id", "probability", prediction)
    )
    return OutputFolder(spark, output).replace_table("predictions", predictions_df)
