"""Streaming model scoring. Each request or message gets exactly one response, even if it is redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.trained import TrainedModel, load_model
from holdfast.operators import serving
from holdfast.sources.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from holdfast.sources.tables import Source, read_stream
from holdfast.sources.versioned import KeyedTable, VersionStore
from holdfast.streaming.runner import start_stream


def serve_requests(
    spark: SparkSession,
    source: Source,
    model: Source,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming form requests and score the valid ones with the saved model.

    Appends one row per request to ``verdicts`` under ``output``. Invalid requests are recorded with their violations
    and no prediction, and are also appended in full to ``quarantine``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.where(isnotnull("refused")).select(
            "refused.*", "violations"
        )
        VersionStore(spark, f"{output}/verdicts").write(
            batch_id, batch_df.drop("refused")
        )
        VersionStore(spark, f"{output}/quarantine").write(batch_id, rejected_df)

    responses_df = serving.build_request_responses(
        read_stream(spark, source, REQUEST_SCHEMA), load_model(spark, model)
    )
    return start_stream(
        serving.deduplicate_requests(responses_df), write_batch, output, interval
    )


def served_requests(spark: SparkSession, output: str) -> DataFrame:
    """Return every request processed by :func:`serve_requests`, with its prediction or violations."""
    return VersionStore(spark, f"{output}/verdicts").read_all()


def serve_messages(
    spark: SparkSession,
    source: Source,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming JSON records with a trained model, producing the same responses as the batch job.

    Appends responses to ``answers`` under ``output``; unscored messages also go to ``quarantine``. The first run
    pins the model by copying it to ``output`` and later runs load that copy, so retraining cannot change
    predictions mid-stream.
    """
    pinned_model_path = f"{output}/model"
    if TrainedModel.published(spark, pinned_model_path):
        trained_model = TrainedModel.load(spark, pinned_model_path)
    else:
        trained_model = TrainedModel.load(spark, model)
        trained_model.save(spark, pinned_model_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        VersionStore(spark, f"{output}/answers").write(
            batch_id, serving.select_response_columns(batch_df)
        )
        VersionStore(spark, f"{output}/quarantine").write(
            batch_id, serving.unscored_messages(batch_df)
        )

    responses_df = serving.build_message_responses(
        read_stream(spark, source, MESSAGE_SCHEMA), trained_model
    )
    return start_stream(
        serving.deduplicate_messages(responses_df), write_batch, output, interval
    )


def served_messages(spark: SparkSession, output: str) -> DataFrame:
    """Return every message processed by :func:`serve_messages`, with its status and response."""
    return VersionStore(spark, f"{output}/answers").read_all()


def track_current_risk(
    spark: SparkSession,
    source: Source,
    model: Source,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each customer's latest prediction into the ``current_risk`` table under ``output``.

    The latest request is chosen by event time rather than arrival time. Late and duplicate requests therefore
    cannot overwrite newer results, and the stream is stateless.
    """
    requests_df = read_stream(spark, source, REQUEST_SCHEMA).where(
        isnotnull("customer_id")
    )
    predictions_df = serving.predict_valid_requests(
        requests_df, load_model(spark, model)
    ).select(
        "customer_id",
        "request_id",
        serving.request_time().alias("as_of"),
        *serving.PREDICTION_COLUMNS,
    )
    table = current_risk_table(spark, output)
    return start_stream(
        predictions_df,
        lambda df, batch_id: table.upsert(batch_id, df),
        output,
        interval,
    )


def current_risk_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`track_current_risk`."""
    return KeyedTable(
        spark, f"{output}/current_risk", ["customer_id"], ["as_of", "request_id"]
    )
