"""Statistical significance of ROC-AUC differences between models, using the paired test of DeLong et al. (1988)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from holdfast.operators.bands import all_tie, band_edges, twice_below, with_band
from holdfast.runtime import broadcast_if_small, checkpointed
from holdfast.spec import LABEL, SUBSCRIBERS

CRITICAL_Z = 1.96

_MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def pairwise_auc_differences(
    scores: DataFrame, key: str = SUBSCRIBERS.key, critical_z: float = CRITICAL_Z
) -> DataFrame:
    """For each model pair, compute the AUCs on the cases that both scored and the standard error of the difference.

    A case is a labelled customer, and only its highest score per model is used. ``better_model`` is the model, if any,
    whose AUC is higher by more than ``critical_z`` standard errors. Cases are ranked rather than cross-joined.
    """
    paired_df = _paired_scores(scores, key)
    offsets_df = _placement_offsets_by_bucket(paired_df)
    for side in "ab":
        paired_df = _with_placement_counts(paired_df, offsets_df, side)

    # For label 0, the DeLong placement is the complement of the count used here. The variance is the same.
    label = col(LABEL)
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    placement_a = col("outscored_a")
    placement_b = col("outscored_b")
    stats_df = paired_df.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
        *(
            F.sum((label * placement).cast("decimal(20,0)")).alias(name)
            for name, placement in (("a", placement_a), ("b", placement_b))
        ),
        *(
            var_samp(when(label == label_value, placement_a - placement_b)).alias(
                f"variance_{label_value}"
            )
            for label_value in (0, 1)
        ),
    )

    def compute_auc(placement_sum_col: str) -> Column:
        return try_divide(
            col(placement_sum_col).cast("double"), 2.0 * n_positive * n_negative
        )

    def variance_of_mean(
        label_value: int, n_class: Column, n_other_class: Column
    ) -> Column:
        return try_divide(
            f"variance_{label_value}", 4.0 * n_other_class * n_other_class * n_class
        )

    std_error = sqrt(
        variance_of_mean(1, n_positive, n_negative)
        + variance_of_mean(0, n_negative, n_positive)
    )
    auc_diff = compute_auc("a") - compute_auc("b")
    margin = critical_z * std_error
    better_model = when(auc_diff > margin, col("model_a")).when(
        -auc_diff > margin, col("model_b")
    )
    metrics = {
        "auc_a": compute_auc("a"),
        "auc_b": compute_auc("b"),
        "std_error": std_error,
        "better_model": better_model,
    }
    return stats_df.select(
        *_MODEL_PAIR_COLUMNS,
        n_positive,
        n_negative,
        *(value.alias(name) for name, value in metrics.items()),
    )


def _paired_scores(scores: DataFrame, key: str) -> DataFrame:
    """Return one row per case and pair of models that scored it. Each collected list holds only one score per model."""
    max_scores = with_band(
        scores.groupBy(key, LABEL, "model").agg(F.max("score").alias("score")),
        band_edges(scores),
    )
    fields = ("model", "score", "band")
    n_salts = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cases = max_scores.groupBy(key, LABEL).agg(
        sort_array(collect_list(struct(*fields))).alias("scored")
    )
    cases = checkpointed(
        cases.select(pmod(xxhash64(key), lit(n_salts)).alias("salt"), LABEL, "scored")
    )
    exploded_df = cases.select("*", posexplode("scored").alias("place", "b"))
    paired_df = exploded_df.withColumn("a", explode(F.slice("scored", 1, col("place"))))
    return paired_df.select(
        "salt",
        LABEL,
        *(col(side)[name].alias(f"{name}_{side}") for name in fields for side in "ab"),
    )


def _placement_offsets_by_bucket(paired_df: DataFrame) -> DataFrame:
    """Compute the offsets for :func:`_with_placement_counts` per model pair, side and score bucket, indexed by label."""
    unpivoted_df = paired_df.select(
        *_MODEL_PAIR_COLUMNS,
        LABEL,
        expr("stack(2, 'a', band_a, 'b', band_b) AS (side, band)"),
    )
    bucket_counts = unpivoted_df.groupBy(*_MODEL_PAIR_COLUMNS, "side", "band").agg(
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    )
    offset_cols = (
        twice_below(n_other_class, [*_MODEL_PAIR_COLUMNS, "side"], "band")
        - when(all_tie("band"), 0).otherwise(n_other_class)
        for n_other_class in map(col, ("positives", "negatives"))
    )
    return checkpointed(
        bucket_counts.select(
            "side", *_MODEL_PAIR_COLUMNS, "band", array(*offset_cols).alias("outside")
        )
    )


def _with_placement_counts(
    paired_df: DataFrame, offsets_df: DataFrame, side: str
) -> DataFrame:
    """Add twice the number of opposite-label cases that score lower on the given side, counting ties as half."""
    bucket_col = f"band_{side}"
    score_col = f"score_{side}"
    label = col(LABEL)
    side_offsets = (
        offsets_df.where(col("side") == side)
        .drop("side")
        .withColumnRenamed("band", bucket_col)
    )
    # Spark's size estimates ignore the fan-out from cases to pairs, so without the hint it may broadcast all pairs.
    joined_df = paired_df.hint("merge").join(
        broadcast_if_small(side_offsets), [*_MODEL_PAIR_COLUMNS, bucket_col]
    )
    salted_df = joined_df.withColumn("part", when(all_tie(bucket_col), col("salt")))
    positives, negatives = (
        twice_below(indicator, [*_MODEL_PAIR_COLUMNS, bucket_col, "part"], score_col)
        for indicator in (label, 1 - label)
    )
    in_bucket_count = (
        when(all_tie(bucket_col), 0).when(label == 1, negatives).otherwise(positives)
    )
    return salted_df.withColumn(
        f"outscored_{side}", get("outside", label) + in_bucket_count
    ).drop(bucket_col, score_col, "part", "outside")
