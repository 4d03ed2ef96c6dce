"""Customer retention reports built from a saved model's predictions."""

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from holdfast.frames import explode_records, evaluate_once, union_all
from holdfast.functions.decisions import is_flagged, predicted_class, round_probability
from holdfast.models.terms import TermModel
from holdfast.operators.cleaning import has_churned, prepare_model_fields
from holdfast.operators.ordering import OrderedGroups
from holdfast.operators.serving import Scorer
from holdfast.runtime import create_small_df

_VERSION_PAIRS_PER_SCAN = 4
_VERSION_SHIFT_SCHEMA = """
    model_version bigint, previous_version bigint, stayed_no bigint, no_to_yes bigint, yes_to_no bigint,
    stayed_yes bigint, mean_abs_change double, max_abs_change double
"""


def customer_scores(customers: DataFrame, model: Scorer) -> DataFrame:
    """Return each customer's churn probability and predicted class, without deduplicating, validating or filtering."""
    prediction = predicted_class(col("probability")).alias("prediction")
    return model.score(customers).select(model.spec.key, "probability", prediction)


def build_outreach_list(
    customers: DataFrame, model: Scorer, details: Sequence[str], fraction: float = 0.1
) -> DataFrame:
    """Return the top ``fraction`` of active customers ranked by churn risk, with their ``details`` columns.

    Customers are ranked by rounded probability, with ties broken by ascending id. There are at most 10,001 distinct
    probabilities, so a histogram gives the list size and the cutoff, and rows below the cutoff are never sorted.
    """
    key = model.spec.key
    risk = col("churn_probability")
    active_df = _score_active_customers(customers, model).select(
        key, round_probability(col("probability")).alias("churn_probability"), *details
    )
    histogram = sorted(active_df.groupBy(risk).count().collect(), reverse=True)
    cumulative_counts = list(accumulate(count for _, count in histogram))
    top_n = math.ceil(Fraction(str(fraction)) * max(cumulative_counts, default=0))
    cutoff = next(
        (
            score
            for (score, _), count in zip(histogram, cumulative_counts)
            if count >= top_n
        ),
        0.0,
    )

    ranked = OrderedGroups.sort(
        active_df.where(risk >= cutoff), [], [risk.desc(), key]
    ).with_row_number("risk_rank")
    return ranked.rows.where(col("risk_rank") <= top_n).select(
        "risk_rank", *active_df.columns
    )


def revenue_at_risk(customers: DataFrame, model: Scorer, charge_col: str) -> DataFrame:
    """Sum ``charge_col`` per segment, over all active customers and over those predicted to churn."""
    flagged = is_flagged(col("probability"))
    amount = coalesce(charge_col, lit(0.0))
    by_segment = _score_active_customers(customers, model).groupBy(*model.spec.segments)
    return by_segment.agg(
        F.count("*").alias("n_customers"),
        count_if(flagged).alias("n_flagged"),
        avg("probability").alias("mean_probability"),
        F.sum(amount).alias("monthly_revenue"),
        F.sum(when(flagged, amount).otherwise(0.0)).alias("flagged_revenue"),
    )


def offer_effects(
    customers: DataFrame, model: Scorer, field: str, tiers: Sequence[str]
) -> DataFrame:
    """Rescore each flagged active customer with ``field`` set to every value in ``tiers`` after their current one.

    ``clears_flag`` marks the offers under which the customer would no longer be flagged. This reflects an
    association learned by the model and is not evidence of a causal effect.
    """
    key, offers = model.spec.key, lit(list(tiers))
    tier_position = array_position(offers, col(field)).cast("int")
    flagged_df = _score_active_customers(
        customers.where(col(field).isin(*tiers)), model
    ).where(is_flagged(col("probability")))
    scenarios_df = flagged_df.withColumnRenamed(
        "probability", "current_probability"
    ).withColumn("offer", explode(F.slice(offers, tier_position + 1, len(tiers))))
    return model.score(scenarios_df.withColumn(field, col("offer"))).select(
        key,
        "offer",
        "current_probability",
        col("probability").alias("offered_probability"),
        (~is_flagged(col("probability"))).alias("clears_flag"),
    )


def prediction_reasons(
    customers: DataFrame, model: TermModel, top_n: int = 3
) -> DataFrame:
    """Return each flagged customer's largest positive log-odds contributions, with ties broken by field name."""
    contributions = model.contributions()
    negated = array(*(-value for value in contributions.values())).alias("negated")
    top_reasons = F.slice(
        sort_array(arrays_zip(negated, lit(list(contributions)).alias("field"))),
        1,
        top_n,
    )
    flagged_df = model.score(customers).where(is_flagged(col("probability")))
    reasons_df = flagged_df.select(
        model.spec.key, posexplode(top_reasons).alias("position", "reason")
    )
    return reasons_df.where(col("reason.negated") < 0).select(
        model.spec.key,
        (col("position") + 1).alias("reason_no"),
        "reason.field",
        (-col("reason.negated")).alias("contribution"),
    )


def compare_model_versions(
    customers: DataFrame, models_newest_first: Iterable[TermModel]
) -> DataFrame:
    """Summarize the changes in predicted class and probability between consecutive model versions.

    Version pairs are batched to share a scan, with the batch size capped so that the generated code still compiles.
    """
    version_pairs = pairwise(models_newest_first)
    shift_dfs = [create_small_df(customers.sparkSession, [], _VERSION_SHIFT_SCHEMA)]
    while batch := list(islice(version_pairs, _VERSION_PAIRS_PER_SCAN)):
        shift_dfs.append(_compare_version_pairs(customers, batch))
    return union_all(shift_dfs)


def _compare_version_pairs(
    customers: DataFrame, version_pairs: list[tuple[TermModel, TermModel]]
) -> DataFrame:
    models = [version_pairs[0][0], *(old_model for _, old_model in version_pairs)]
    scored_df = prepare_model_fields(customers, models[0].spec)
    for index, model in enumerate(models):
        scored_df = scored_df.withColumn(
            f"_probability_{index}", evaluate_once(model.probability())
        )
    shift_records = (
        {
            "model_version": new_model.version,
            "previous_version": old_model.version,
            **_prediction_shift_aggs(
                col(f"_probability_{index + 1}"), col(f"_probability_{index}")
            ),
        }
        for index, (new_model, old_model) in enumerate(version_pairs)
    )
    return scored_df.agg(explode_records(shift_records))


def _prediction_shift_aggs(old_prob: Column, new_prob: Column) -> dict[str, Column]:
    old_flagged = is_flagged(old_prob)
    new_flagged = is_flagged(new_prob)
    abs_change = F.abs(new_prob - old_prob)
    return {
        "stayed_no": count_if(~old_flagged & ~new_flagged),
        "no_to_yes": count_if(~old_flagged & new_flagged),
        "yes_to_no": count_if(old_flagged & ~new_flagged),
        "stayed_yes": count_if(old_flagged & new_flagged),
        "mean_abs_change": avg(abs_change),
        "max_abs_change": F.max(abs_change),
    }


def _score_active_customers(customers: DataFrame, model: Scorer) -> DataFrame:
    return model.score(customers.where(~has_churned(model.spec)))
