"""Convert churn probabilities to predictions. A null probability produces null outputs.

The evaluation and serving rules differ at exactly 0.5. Evaluation predicts no churn. Serving flags the customer,
because an unnecessary retention offer costs less than a lost customer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

THRESHOLD = 0.5
REPORTED_DECIMALS = 4


def predicted_class(probability: Column) -> Column:
    """Apply the evaluation rule: 1 if the probability is above 0.5, otherwise 0."""
    return (probability > THRESHOLD).cast("int")


def is_flagged(probability: Column) -> Column:
    """Apply the serving rule: true if the probability is at least 0.5."""
    return probability >= THRESHOLD


def churn_prediction(probability: Column) -> Column:
    """Return the serving decision as 'Yes' or 'No'."""
    return _decision_label(probability, "Yes", "No")


def verdict(probability: Column) -> Column:
    """Return the serving decision as the label displayed in the form."""
    return _decision_label(probability, "Likely to churn", "Likely to stay")


def round_probability(probability: Column) -> Column:
    """Round the probability for reporting. Decisions use the unrounded value."""
    return F.round(probability, REPORTED_DECIMALS)


def percent_text(probability: Column) -> Column:
    """Format the reported probability as a percentage for the form, e.g. '73.2%'."""
    percent = (round_probability(probability).cast("decimal(5,4)") * 100).cast(
        "decimal(4,1)"
    )
    return concat(percent.cast("string"), lit("%"))


def response_columns(probability: Column) -> list[Column]:
    """Return the prediction and probability columns included in every scoring response."""
    return [
        churn_prediction(probability).alias("churn_prediction"),
        round_probability(probability).alias("churn_probability"),
    ]


def _decision_label(
    probability: Column, positive_label: str, negative_label: str
) -> Column:
    return when(is_flagged(probability), positive_label).when(
        probability.isNotNull(), negative_label
    )
