"""Feature drift between the training data and scoring requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from holdfast.frames import unpivot_categories
from holdfast.operators.distributions import stack_numbers
from holdfast.operators.ordering import OrderedGroups
from holdfast.runtime import checkpointed


def compute_category_drift(
    clean: DataFrame, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute each category's count and share in the training data and the requests. Null counts as a category.

    ``unseen`` flags values that the encoder cannot represent. ``field_shift`` is the field's total variation
    distance: 0 for identical distributions, 1 for disjoint ones.
    """
    categories = unpivot_categories(
        _union_with_source_flag(clean, requests, fields), fields, keep=["is_clean"]
    )
    counts = checkpointed(_count_by_source(categories, "category"))

    # Both broadcast tables have one row per field.
    totals = counts.groupBy("field").agg(
        F.sum("n_clean").alias("clean"), F.sum("n_requests").alias("requests")
    )
    shares = counts.join(broadcast(totals), "field").select(
        *counts.columns,
        try_divide("n_clean", "clean").alias("clean_share"),
        try_divide("n_requests", "requests").alias("request_share"),
        (col("n_clean") == 0).alias("unseen"),
    )
    share_diff = F.abs(col("clean_share") - col("request_share"))
    shifts = shares.groupBy("field").agg((F.sum(share_diff) / 2).alias("field_shift"))
    return shares.join(broadcast(shifts), "field")


def compute_numeric_drift(
    clean: DataFrame, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute each field's exact Kolmogorov-Smirnov distance between the finite values of the two datasets.

    ``distance`` is the maximum absolute difference between the empirical CDFs, and ``at_value`` is the
    lowest value at which it occurs. Both are null if either dataset has no values.
    """
    counts = _count_by_source(
        stack_numbers(
            _union_with_source_flag(clean, requests, fields), fields, keep=["is_clean"]
        ),
        "value",
    )
    cumulative = (
        OrderedGroups.sort(counts, ["field"], ["value"])
        .with_running_sums(clean_so_far="n_clean", requests_so_far="n_requests")
        .with_totals(all_clean="n_clean", all_requests="n_requests")
    )
    cdf_diff = F.abs(
        try_divide("clean_so_far", "all_clean")
        - try_divide("requests_so_far", "all_requests")
    )
    return cumulative.rows.groupBy("field").agg(
        F.sum("n_clean").alias("n_clean"),
        F.sum("n_requests").alias("n_requests"),
        F.max(cdf_diff).alias("distance"),
        min_by("value", when(cdf_diff.isNotNull(), struct(-cdf_diff, "value"))).alias(
            "at_value"
        ),
    )


def _union_with_source_flag(
    clean: DataFrame, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    return clean.select(*fields, lit(True).alias("is_clean")).union(
        requests.select(*fields, lit(False))
    )


def _count_by_source(unpivoted: DataFrame, value_col: str) -> DataFrame:
    is_clean = col("is_clean")
    grouped = unpivoted.groupBy("field", value_col)
    return grouped.agg(
        count_if(is_clean).alias("n_clean"), count_if(~is_clean).alias("n_requests")
    )
