"""Scoring of form requests and JSON messages with a saved model, and monitoring of served predictions."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    struct,
    when,
)

from holdfast.functions.decisions import (
    response_columns,
    is_flagged,
    percent_text,
    verdict,
)
from holdfast.operators.messages import SCORED, message_status, parse_messages
from holdfast.operators.ordering import OrderedGroups
from holdfast.operators.per_key import deduplicate_by_key
from holdfast.operators.validation import filter_valid_rows, with_violations
from holdfast.spec import FeatureSpec

PREDICTION_COLUMNS = ("churn_prediction", "churn_probability")


class Scorer(Protocol):
    """Interface for models that can be served."""

    @property
    def spec(self) -> FeatureSpec:
        """The input features that the model requires."""

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess the features and add the churn ``probability``."""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests. They are exact duplicates, so call this late, after column pruning."""
    return deduplicate_by_key(requests, "request_id")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages."""
    return deduplicate_by_key(messages, "message_id")


def request_time() -> Column:
    """Return the request's event time: the client timestamp, falling back to the arrival time."""
    return coalesce("submitted_at", "received_at")


def score_if_valid(requests: DataFrame, model: Scorer) -> DataFrame:
    """Add ``violations``, ``is_valid`` and a ``probability`` that is null for an invalid request."""
    scored_df = model.score(with_violations(requests, model.spec))
    return scored_df.withColumn(
        "probability", when(col("is_valid"), col("probability"))
    )


def predict_valid_requests(requests: DataFrame, model: Scorer) -> DataFrame:
    """Return the valid requests with their predictions."""
    return model.score(filter_valid_rows(requests, model.spec)).select(
        "*", *response_columns(col("probability"))
    )


def build_request_responses(requests: DataFrame, model: Scorer) -> DataFrame:
    """Return each request's ``violations`` and, if it is valid, the prediction, verdict and percentage for the form.

    Only invalid requests retain the full input row, in the ``refused`` struct, to keep downstream shuffles small.
    """
    probability = col("probability")
    return score_if_valid(requests.withColumn("refused", struct("*")), model).select(
        "request_id",
        model.spec.key,
        "violations",
        *response_columns(probability),
        verdict(probability).alias("verdict"),
        percent_text(probability).alias("percent_text"),
        when(~col("is_valid"), col("refused")).alias("refused"),
    )


def build_message_responses(messages: DataFrame, model: Scorer) -> DataFrame:
    """Add each message's ``status`` and, if it is 'scored', its prediction.

    Validation is looser than for form requests: ranges and allowed values are not checked. Only unscored messages
    retain their payload, to keep downstream shuffles small.
    """
    parsed_df = parse_messages(messages, model.spec).withColumn(
        "status", message_status(model.spec)
    )
    is_scored = col("status") == SCORED
    prediction_cols = response_columns(when(is_scored, col("probability")))
    responses = model.score(parsed_df).select(
        *messages.columns, "status", *prediction_cols
    )
    return responses.withColumn("payload", when(~is_scored, col("payload")))


def select_response_columns(responses: DataFrame) -> DataFrame:
    """Select the client-facing columns from the output of :func:`build_message_responses`."""
    return responses.drop("payload")


def unscored_messages(responses: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their payload and status."""
    return responses.where(col("status") != SCORED).drop(*PREDICTION_COLUMNS)


def served_outcomes(
    requests: DataFrame, customers: DataFrame, model: Scorer
) -> DataFrame:
    """Compute a per-channel confusion matrix of predictions for valid requests against actual customer outcomes.

    The outcome is unknown for prospects, closed accounts and unlabelled customers. Requests are pre-aggregated by
    customer and channel, so a shared account does not skew the join.
    """
    spec, flagged = model.spec, col("flagged")
    predictions = model.score(filter_valid_rows(requests, spec)).select(
        "request_id",
        spec.key,
        "channel",
        is_flagged(col("probability")).alias("flagged"),
    )
    customer_counts = (
        deduplicate_requests(predictions)
        .groupBy(spec.key, "channel")
        .agg(count_if(flagged).alias("n_yes"), count_if(~flagged).alias("n_no"))
    )
    outcomes = customers.select(
        spec.key, (col(spec.target) == spec.positive).alias("has_left")
    )
    churned = col("has_left")
    n_yes = col("n_yes")
    n_no = col("n_no")

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    by_channel = customer_counts.join(outcomes, spec.key, "left").groupBy("channel")
    return by_channel.agg(
        F.sum(n_yes + n_no).alias("n_requests"),
        F.count(spec.key).alias("n_customers"),
        sum_if(n_yes + n_no, churned.isNull()).alias("n_unknown"),
        sum_if(n_no, ~churned).alias("tn"),
        sum_if(n_yes, ~churned).alias("fp"),
        sum_if(n_no, churned).alias("fn"),
        sum_if(n_yes, churned).alias("tp"),
    )


def prediction_changes(requests: DataFrame, model: Scorer) -> DataFrame:
    """Return valid requests whose prediction differs from the customer's previous one, with the changed fields."""
    spec = model.spec
    predictions = predict_valid_requests(
        requests.where(isnotnull(spec.key)), model
    ).select(
        "request_id",
        spec.key,
        request_time().alias("made_at"),
        *PREDICTION_COLUMNS,
        *spec.fields,
    )
    history = OrderedGroups.sort(
        deduplicate_requests(predictions), [spec.key], ["made_at", "request_id"]
    )
    lagged_df = history.with_previous(
        "previous", struct("request_id", *PREDICTION_COLUMNS, *spec.fields)
    ).rows
    previous = col("previous")
    changed_fields = (when(col(name) != previous[name], name) for name in spec.fields)
    return lagged_df.where(
        col("churn_prediction") != previous["churn_prediction"]
    ).select(
        "request_id",
        spec.key,
        *PREDICTION_COLUMNS,
        previous["request_id"].alias("previous_request_id"),
        previous["churn_probability"].alias("previous_probability"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
    )
