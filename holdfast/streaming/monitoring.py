"""Streaming metrics for the scoring service.

No watermark is used, so a request counts toward its event date however late it arrives. Each micro-batch upserts
only the metrics that changed. Counts never decrease, so the row with the highest count is the latest.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.decisions import is_flagged
from holdfast.models.trained import load_model
from holdfast.operators.serving import (
    deduplicate_requests,
    request_time,
    score_if_valid,
)
from holdfast.operators.validation import explode_violations, violations
from holdfast.sources.schemas import REQUEST_SCHEMA
from holdfast.sources.tables import Source, read_stream
from holdfast.sources.versioned import KeyedTable
from holdfast.streaming.runner import start_stream


def track_daily_risk(
    spark: SparkSession,
    source: Source,
    model: Source,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track total, invalid and flagged request counts and mean churn probability per day and channel.

    Metrics are upserted into the ``daily_risk`` table under ``output``.
    """
    table = daily_risk_table(spark, output)
    scored_df = score_if_valid(
        read_stream(spark, source, REQUEST_SCHEMA), load_model(spark, model)
    ).select(
        "request_id",
        request_time().cast("date").alias("request_day"),
        "channel",
        "is_valid",
        "probability",
    )
    grouped = deduplicate_requests(scored_df).groupBy(*table.keys)
    metrics_df = grouped.agg(
        count("*").alias("n_requests"),
        count_if(~col("is_valid")).alias("n_invalid"),
        count_if(is_flagged(col("probability"))).alias("n_flagged"),
        avg("probability").alias("mean_probability"),
    )
    return start_stream(
        metrics_df,
        lambda df, batch_id: table.upsert(batch_id, df),
        output,
        interval,
        "update",
    )


def daily_risk_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`track_daily_risk`."""
    return KeyedTable(
        spark, f"{output}/daily_risk", ["request_day", "channel"], ["n_requests"]
    )


def track_violations(
    spark: SparkSession, source: Source, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track violation counts and first/last seen times per channel, field and problem.

    Metrics are upserted into the ``violations`` table under ``output``. Valid requests are filtered out before
    deduplication, so the state store holds only the IDs of invalid requests.
    """
    table = violations_table(spark, output)
    invalid_df = deduplicate_requests(
        read_stream(spark, source, REQUEST_SCHEMA).where(violations() != "")
    )
    grouped = explode_violations(invalid_df, keep=["channel", "received_at"]).groupBy(
        *table.keys
    )
    metrics_df = grouped.agg(
        count("*").alias("n_requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    return start_stream(
        metrics_df,
        lambda df, batch_id: table.upsert(batch_id, df),
        output,
        interval,
        "update",
    )


def violations_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`track_violations`."""
    return KeyedTable(
        spark, f"{output}/violations", ["channel", "field", "problem"], ["n_requests"]
    )
