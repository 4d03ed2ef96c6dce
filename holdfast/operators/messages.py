"""Parse keyed JSON scoring messages into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, exists, isnull, when

from holdfast.frames import evaluate_once
from holdfast.functions import json_fields
from holdfast.functions.numbers import parse_number
from holdfast.spec import SUBSCRIBERS, FeatureSpec

SCORED = "scored"
INCOMPLETE = "incomplete"
MALFORMED = "malformed"


def parse_messages(messages: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Parse the JSON ``payload`` and add ``well_formed`` and the model fields. Supports streaming DataFrames.

    Producers use different JSON types, so numeric fields accept a number or a numeric string, and categorical
    fields accept a string, an integer or a boolean. Any other value becomes null without affecting other fields.
    """
    payload = col("payload")
    raw_values = col("_texts")
    non_strings = col("_non_strings")
    categories = {name: raw_values[name] for name in spec.categorical}
    parsed = messages.withColumn(
        "_texts", evaluate_once(json_fields.parse_object_fields(payload, spec.fields))
    )
    # Reparse only the few payloads with a categorical value whose JSON type matters.
    is_ambiguous = exists(
        array(*categories.values()), json_fields.may_be_compound_or_fraction
    )
    reparsed_fields = when(
        is_ambiguous, json_fields.parse_non_string_fields(payload, spec.categorical)
    )
    parsed = parsed.withColumn("_non_strings", evaluate_once(reparsed_fields))
    return parsed.select(
        *messages.columns,
        raw_values.isNotNull().alias("well_formed"),
        *(parse_number(raw_values[name]).alias(name) for name in spec.numeric),
        *(
            json_fields.parse_category(text, non_strings[name]).alias(name)
            for name, text in categories.items()
        ),
    )


def message_status(spec: FeatureSpec = SUBSCRIBERS) -> Column:
    """Return the scoring status of a parsed message. Only fields that default to zero are optional."""
    required = [name for name in spec.fields if name not in spec.zero_filled]
    has_missing_field = array_contains(
        array(*(isnull(name) for name in required)), True
    )
    return (
        when(~col("well_formed"), MALFORMED)
        .when(has_missing_field, INCOMPLETE)
        .otherwise(SCORED)
    )
