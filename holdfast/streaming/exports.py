"""Incremental churn rates over a stream of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    struct,
    timestamp_diff,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators import exports
from holdfast.operators.cleaning import has_churned
from holdfast.operators.rates import category_rates, revised_rates
from holdfast.sources.schemas import EXPORT_LINE_SCHEMA
from holdfast.sources.tables import Source, read_stream
from holdfast.sources.versioned import VersionStore
from holdfast.spec import SUBSCRIBERS
from holdfast.streaming.changes import latest_version_changelog
from holdfast.streaming.runner import start_stream

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def track_export_rates(
    spark: SparkSession, source: Source, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update churn rates by segment as export lines arrive, counting each customer once.

    Each micro-batch writes a version of ``rates`` under ``output`` and sends rejected lines to ``quarantine``. The
    state store holds each customer's latest categories. A batch retracts changed customers' previous rows from the
    rates and adds their latest rows, so unchanged customers are never rescanned.
    """
    segments = SUBSCRIBERS.segments
    rate_store = _rate_versions(spark, output)
    parsed_df = exports.parse_export_lines(
        read_stream(spark, source, EXPORT_LINE_SCHEMA)
    )
    rate_cols = [*segments, SUBSCRIBERS.target]
    rejected_cols = exports.get_rejected_lines(parsed_df).columns
    value_schema = parsed_df.select(*rate_cols, *rejected_cols).schema
    is_accepted = col("accepted")

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        df = changes_df.select(
            "change",
            inline(
                array(from_json("value", value_schema, _MICROSECOND_TIMESTAMP_OPTIONS))
            ),
        )
        VersionStore(spark, f"{output}/quarantine").write(
            batch_id, df.where("change = 0").select(*rejected_cols)
        )
        added_df, removed_df = (
            category_rates(df.where(f"change = {sign}"), segments, has_churned())
            for sign in (1, -1)
        )
        previous_df = rate_store.latest(before=batch_id)
        rate_store.write(
            batch_id,
            (
                added_df
                if previous_df is None
                else revised_rates(previous_df, added_df, removed_df)
            ),
        )

    # Rejected lines pass through the changelog under separate keys, so each line is read and parsed only once.
    accepted_json, rejected_json = (
        to_json(struct(*cols), _MICROSECOND_TIMESTAMP_OPTIONS)
        for cols in (rate_cols, rejected_cols)
    )
    exported_at_micros = timestamp_diff(
        "MICROSECOND", lit("1970").cast("timestamp_ntz"), "exported_at"
    )
    versions_df = parsed_df.select(
        concat_ws(
            " ", is_accepted, coalesce(SUBSCRIBERS.key, col("line_id").cast("string"))
        ).alias("key"),
        when(is_accepted, exported_at_micros).alias("at"),
        col("line_id").alias("serial"),
        when(is_accepted, accepted_json).otherwise(rejected_json).alias("value"),
    )
    return start_stream(
        latest_version_changelog(versions_df), write_batch, output, interval
    )


def export_rates(spark: SparkSession, output: str) -> DataFrame | None:
    """Return the latest rates written by :func:`track_export_rates`, or ``None`` before its first batch."""
    rates_df = _rate_versions(spark, output).latest()
    return (
        None
        if rates_df is None
        else rates_df.withColumnRenamed("n_rows", "n_customers")
    )


def _rate_versions(spark: SparkSession, output: str) -> VersionStore:
    return VersionStore(spark, f"{output}/rates")
