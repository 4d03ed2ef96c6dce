"""Classification metrics over a score log with ``label``, ``score`` and grouping key columns.

The operators expect valid rows. If a log may contain failed scores, apply :func:`filter_valid_scores` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from holdfast.frames import explode_records, unpivot_categories
from holdfast.functions.constants import constant_array
from holdfast.functions.decisions import predicted_class
from holdfast.functions.numbers import ratio_or_zero
from holdfast.operators.bands import all_tie, band_edges, twice_below, with_band
from holdfast.operators.ordering import OrderedGroups
from holdfast.runtime import checkpointed
from holdfast.skew import join_salted
from holdfast.spec import LABEL, SUBSCRIBERS, FeatureSpec

BY_MODEL = ("model",)
RATES = ("accuracy", "precision", "recall", "f1")
METRICS = (*RATES, "roc_auc")

# The cells of a confusion matrix, as (actual, predicted).
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_SKETCH_QUANTILES = 2000
_SKETCH_ACCURACY = 10_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a score in [0, 1]."""
    return scores.where(col(LABEL).isin(0, 1) & col("score").between(0, 1))


def count_labels_by_score(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score. Ties are partially aggregated before the shuffle."""
    label = col(LABEL)
    return scores.groupBy(*keys, "score").agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )


def thresholds(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> OrderedGroups:
    """Return :func:`count_labels_by_score` by descending score, with the ``tp`` and ``fp`` at or above each score."""
    return thresholds_from_counts(count_labels_by_score(scores, keys), keys)


def thresholds_from_counts(counts: DataFrame, keys: Sequence[str]) -> OrderedGroups:
    """Compute :func:`thresholds` from pre-aggregated label counts."""
    return OrderedGroups.sort(counts, keys, [desc("score")]).with_running_sums(
        tp="positives", fp="negatives"
    )


def classification_metrics(
    scores: DataFrame, keys: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute each group's confusion counts, ``n_rows``, accuracy, and precision, recall and F1 for label 1."""
    label = col(LABEL)
    return _with_derived_metrics(
        scores.groupBy(*keys).agg(*_confusion_counts(1 - label, label))
    )


def performance_metrics(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute :func:`classification_metrics` and the exact ``roc_auc``, which is null if either class is absent."""
    return _aggregate_performance(thresholds(scores, keys))


def confusion_matrix(metrics: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Unpivot the confusion counts into four rows per group, with ``actual``, ``predicted`` and ``n_rows``."""
    cells = [
        {"actual": a, "predicted": p, "n_rows": col(name)}
        for name, (a, p) in CELLS.items()
    ]
    return metrics.select(*keys, explode_records(cells))


def roc_auc(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact ROC-AUC: the probability that a positive ranks above a negative, counting ties as half."""
    grouped = thresholds(scores, keys).rows.groupBy(*keys)
    return grouped.agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        _roc_auc_expr().alias("roc_auc"),
    )


def bucketed_roc_auc(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact ``roc_auc`` with one shuffle of the rows, for scores with too few ties to pre-aggregate."""
    scores = checkpointed(scores.select(*keys, LABEL, "score"))
    binned = with_band(scores, band_edges(scores)).withColumn(
        "_part", when(all_tie("band"), spark_partition_id())
    )
    label = col(LABEL)
    positives = col("positives")
    negatives = col("negatives")
    ranked = binned.withColumn(
        "_won", label * twice_below(1 - label, [*keys, "band", "_part"], "score")
    )
    bins = ranked.groupBy(*keys, "band").agg(
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
        F.sum(
            when(all_tie("band"), 0).otherwise(col("_won")).cast("decimal(18,0)")
        ).alias("inside"),
    )
    offset = twice_below(negatives, keys, "band") - when(all_tie("band"), 0).otherwise(
        negatives
    )
    pairs = bins.withColumn(
        "_won",
        col("inside") + positives.cast("decimal(18,0)") * offset.cast("decimal(18,0)"),
    )
    auc = try_divide(
        F.sum("_won").cast("double"), 2.0 * F.sum(positives) * F.sum(negatives)
    )
    return pairs.groupBy(*keys).agg(auc.alias("roc_auc"))


def approx_roc_auc(scores: DataFrame, keys: Sequence[str] = BY_MODEL) -> DataFrame:
    """Estimate the ROC-AUC to within 0.001, with bounds on the exact value, in one scan without sorting the input.

    Each label's scores are summarised by evenly spaced quantiles, and the estimate is the exact AUC of those.
    Their CDF differs from the true CDF by at most half a quantile step plus the sketch's rank error, regardless
    of clustering or ties. The AUC error is at most the sum of this bound over both labels.
    """
    midpoints = constant_array(
        [(step + 0.5) / _SKETCH_QUANTILES for step in range(_SKETCH_QUANTILES)]
    )
    sketches = scores.groupBy(*keys, LABEL).agg(
        count("*").alias("n"),
        percentile_approx("score", midpoints, _SKETCH_ACCURACY).alias("quantiles"),
    )
    is_positive = col(LABEL) == 1
    counts = (
        sketches.withColumn("score", explode("quantiles"))
        .groupBy(*keys, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("n")).otherwise(0)).alias("n_positive"),
            F.max(when(is_positive, 0).otherwise(col("n"))).alias("n_negative"),
        )
    )
    # Each group now holds only two sets of quantiles, so it is small enough for a regular window.
    ranked = counts.withColumn(
        "tp", F.sum("positives").over(Window.partitionBy(*keys).orderBy(desc("score")))
    )
    estimates = ranked.groupBy(*keys).agg(
        F.max("n_positive").alias("n_positive"),
        F.max("n_negative").alias("n_negative"),
        _roc_auc_expr().alias("auc_estimate"),
    )
    estimate = col("auc_estimate")
    margin = 2 * (0.5 / _SKETCH_QUANTILES + 2 / _SKETCH_ACCURACY)
    return estimates.withColumns(
        {
            "auc_low": estimate - least(lit(margin), estimate),
            "auc_high": estimate + least(lit(margin), 1 - estimate),
        }
    )


def segment_performance(
    scores: DataFrame, customers: DataFrame, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Compute :func:`performance_metrics` per model for each category of the segment fields.

    Unmatched customers fall into the null category, so every field covers all of a model's rows. To limit skew from
    hot customer keys, equal scores are aggregated before the join, and the join is salted by score.
    """
    counts = count_labels_by_score(scores, ["model", spec.key])
    keys = ["model", "field", "category"]
    enriched = join_salted(
        counts, customers.select(spec.key, *spec.segments), [spec.key], "score", "left"
    )
    unpivoted = unpivot_categories(
        enriched, spec.segments, keep=["model", "score", "positives", "negatives"]
    )
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return _aggregate_performance(
        thresholds_from_counts(unpivoted.groupBy(*keys, "score").agg(*totals), keys)
    )


def _aggregate_performance(ranked: OrderedGroups) -> DataFrame:
    cells = _confusion_counts(col("negatives"), col("positives"))
    return _with_derived_metrics(
        ranked.rows.groupBy(*ranked.keys).agg(*cells, _roc_auc_expr().alias("roc_auc"))
    )


def _confusion_counts(negatives: Column, positives: Column) -> list[Column]:
    prediction = predicted_class(col("score"))
    counts_by_label = (negatives, positives)
    return [
        F.sum(
            when(prediction == predicted, counts_by_label[actual]).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CELLS.items()
    ]


def _with_derived_metrics(confusion_counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (col(name) for name in CELLS)
    n_rows = tn + fp + fn + tp
    return confusion_counts.withColumns(
        {
            "n_rows": n_rows,
            "n_churned": fn + tp,
            "accuracy": ratio_or_zero(tp + tn, n_rows),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _roc_auc_expr() -> Column:
    """Return an aggregate expression that computes the ROC-AUC from threshold rows.

    Concordant pair counts are summed as decimals. They overflow a bigint at a few billion rows, and summing
    doubles is order-dependent, which could give two tied models different results.
    """
    twice_positives_above = 2 * col("tp") - col("positives")
    twice_concordant = F.sum(
        col("negatives").cast("decimal(18,0)")
        * twice_positives_above.cast("decimal(18,0)")
    )
    return try_divide(
        twice_concordant.cast("double"), 2.0 * F.sum("positives") * F.sum("negatives")
    )
