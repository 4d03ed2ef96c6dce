"""Batch scoring jobs. The saved model is either a folder from a training job or a table of logistic regression terms."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.trained import load_model
from holdfast.operators.retention import customer_scores
from holdfast.operators.serving import (
    build_message_responses,
    deduplicate_messages,
    select_response_columns,
    unscored_messages,
)
from holdfast.runtime import checkpointed
from holdfast.sources.customers import read_customers
from holdfast.sources.lines import read_messages
from holdfast.sources.sinks import OutputFolder
from holdfast.sources.tables import Source


def predict_messages(
    spark: SparkSession, source: Source, model: Source, output: str
) -> DataFrame:
    """Produce a predicted class and probability for every JSON record, or the reason it could not be scored.

    ``source`` is a table of messages or a folder of JSON Lines files. Messages not processed by an earlier
    run are appended to ``predictions`` in the ``output`` folder. Those that cannot be scored are also
    appended to ``quarantine``, with their payloads. Returns all predictions.
    """
    scorer = load_model(spark, model)
    folder = OutputFolder(spark, output)
    messages = read_messages(spark, source, ledger=folder.path("line_ids"))
    responses = checkpointed(
        deduplicate_messages(build_message_responses(messages, scorer))
    )
    folder.append_new("quarantine", unscored_messages(responses), "message_id")
    return folder.append_new(
        "predictions", select_response_columns(responses), "message_id"
    )


def score_customers(
    spark: SparkSession, source: Source, model: Source, output: str
) -> DataFrame:
    """Compute a churn probability and predicted class for every customer.

    ``source`` is the customer table or a CSV of it with a header, and needs no target column. Overwrites and
    returns ``scores`` in the ``output`` folder.
    """
    scorer = load_model(spark, model)
    customers = read_customers(spark, source, scorer.spec, labelled=False)
    return OutputFolder(spark, output).replace_table(
        "scores", customer_scores(customers, scorer)
    )
