"""Queries that assign train/test splits and class weights to the cleaned customer rows."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.sampling import assign_splits, split_rates, with_class_weights
from holdfast.queries import sql_parts as sql
from holdfast.queries.cleaning import clean_subscribers
from holdfast.spec import LABEL, ROW_KEY


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each cleaned row to a split, and each training row to one of five equal-sized stratified folds."""
    return assign_splits(clean_subscribers(spark, sf_dir).select(ROW_KEY, LABEL))


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 train/test split of the cleaned rows with exact per-class counts."""
    return stratified_folds(spark, sf_dir).drop("fold")


def split_churn_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and churn rate of the training set, test set and full dataset to verify stratification."""
    return split_rates(stratified_split(spark, sf_dir))


SPLIT_CHURN_RATES_SQL = f"""
WITH quotas AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS p, (n + 4) // 5 AS t,
           (2 * t * p + n) // greatest(2 * n, 1) AS tp
    FROM {sql.CLEAN_SUBSCRIBERS}
)
SELECT *, n_churned / nullif(n_rows, 0) AS churn_rate
FROM (SELECT unnest(['train', 'test', 'all']) AS split, unnest([n - t, t, n]) AS n_rows,
             unnest([p - tp, tp, p]) AS n_churned
      FROM quotas)
"""


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute two sample weights for class imbalance: one balanced, and one that scales only the positive class."""
    return with_class_weights(clean_subscribers(spark, sf_dir).select(ROW_KEY, LABEL))


CLASS_WEIGHTS_SQL = f"""
SELECT row_key, label, n / (2 * n_alike) AS balanced_weight,
       if(label = 1, (n - n_alike) / n_alike, 1) AS positive_weight
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY label) AS n_alike FROM {sql.CLEAN_SUBSCRIBERS})
"""
