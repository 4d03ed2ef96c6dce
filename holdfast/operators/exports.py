"""Parse raw CSV export lines into typed customer rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from holdfast.frames import evaluate_once
from holdfast.functions.csv_fields import null_if_spelled_missing, split_csv_line
from holdfast.functions.numbers import parse_as, parse_integer, parse_number
from holdfast.operators.cleaning import nullify_non_finite
from holdfast.operators.per_key import latest_per_key
from holdfast.sources.schemas import CUSTOMER_SCHEMA, EXPORT_LINE_SCHEMA
from holdfast.spec import SUBSCRIBERS

# Columns that order a customer's exported rows by recency; greater values are newer.
EXPORT_ORDER = ("exported_at", "line_id")


def parse_export_lines(
    lines: DataFrame, schema: StructType = CUSTOMER_SCHEMA, key: str = SUBSCRIBERS.key
) -> DataFrame:
    """Parse lines against the declared schema, skipping headers and empty lines. Supports streaming DataFrames.

    Adds ``accepted``, the rejection ``reason``, and the schema's columns, which are null for a rejected
    line. A line is rejected if it does not split into the schema's fields, is missing its ``key``, or has
    an unparsable value in a numeric column.
    """
    fields = col("fields")
    raw_values = {
        name: get(fields, position) for position, name in enumerate(schema.names)
    }
    parsed_values = {
        column.name: parse_as(raw_values[column.name], column.dataType)
        for column in schema
    }

    reason = (
        when(fields.isNull(), "misplaced quote")
        .when(size(fields) < len(schema), "too few fields")
        .when(size(fields) > len(schema), "too many fields")
        .when(raw_values[key].isNull(), f"{key} is missing")
    )
    for column in schema:
        if not isinstance(column.dataType, StringType):
            is_unparsable = (
                raw_values[column.name].isNotNull()
                & parsed_values[column.name].isNull()
            )
            reason = reason.when(
                is_unparsable, f"{column.name} is no {column.dataType.simpleString()}"
            )

    is_accepted = col("reason").isNull()
    validated = _add_csv_fields(lines).withColumn("reason", evaluate_once(reason))
    return validated.select(
        *EXPORT_LINE_SCHEMA.names,
        is_accepted.alias("accepted"),
        "reason",
        *(
            when(is_accepted, value).alias(name)
            for name, value in parsed_values.items()
        ),
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows with their source metadata."""
    return parsed.where("accepted").drop("accepted", "reason", "line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source metadata, raw text and rejection reason."""
    return parsed.where(~col("accepted")).select(*EXPORT_LINE_SCHEMA.names, "reason")


def infer_column_types(
    lines: DataFrame, column_names: Sequence[str] = tuple(CUSTOMER_SCHEMA.names)
) -> DataFrame:
    """Infer each file's column types as a CSV reader would without an explicit schema.

    Integer columns with nulls become double, and any non-numeric value, even a single space, makes a column a
    string. Lines with the wrong field count cannot be mapped to columns and are skipped.
    """
    well_formed = _add_csv_fields(lines).where(size("fields") == len(column_names))
    cells = well_formed.select(
        "file_name", posexplode("fields").alias("position", "text")
    )
    text, n_values = col("text"), col("n_values")
    counts = cells.groupBy("file_name", "position").agg(
        count(text).alias("n_values"),
        count_if(text.isNull()).alias("n_missing"),
        count(parse_integer(text)).alias("n_integers"),
        count(parse_number(text)).alias("n_numbers"),
    )
    inferred_type = (
        when((col("n_missing") == 0) & (col("n_integers") == n_values), "bigint")
        .when(col("n_numbers") == n_values, "double")
        .otherwise("string")
    )
    return counts.select(
        "file_name",
        get(lit(list(column_names)), "position").alias("column_name"),
        inferred_type.alias("inferred_type"),
        "n_values",
        "n_missing",
    )


def as_merge_target(snapshot: DataFrame) -> DataFrame:
    """Convert a customer snapshot to a target for :func:`upsert_customers`, treating it as older than any export."""
    null_order_cols = [
        lit(None).cast(EXPORT_LINE_SCHEMA[name].dataType).alias(name)
        for name in EXPORT_ORDER
    ]
    return nullify_non_finite(snapshot).select(
        *CUSTOMER_SCHEMA.names, *null_order_cols, lit("kept").alias("outcome")
    )


def upsert_customers(
    target: DataFrame, updates: DataFrame, key: str = SUBSCRIBERS.key
) -> DataFrame:
    """Upsert each customer's latest row from ``updates`` into ``target``.

    The target tracks which export each row came from, so the upsert is idempotent and handles out-of-order
    exports. ``outcome`` is relative to the original snapshot: 'kept', 'updated' or 'inserted'.
    """
    value_cols = [name for name in target.columns if name not in (key, "outcome")]
    latest_updates = latest_per_key(
        updates.select(key, *value_cols), [key], EXPORT_ORDER
    )
    joined = target.select(key, "outcome", struct(*value_cols).alias("old")).join(
        latest_updates.select(key, struct(*value_cols).alias("new")), key, "full"
    )
    # Nulls sort first inside a struct, so a snapshot row or a missing row compares as older than any export.
    old_version, new_version = (
        struct(*(col(side)[name] for name in EXPORT_ORDER)) for side in ("old", "new")
    )
    is_newer = new_version > old_version
    old_outcome = col("outcome")
    outcome = when(old_outcome.isNull(), "inserted").when(
        is_newer & (old_outcome == "kept"), "updated"
    )
    merged = joined.select(
        key,
        when(is_newer, col("new")).otherwise(col("old")).alias("row"),
        outcome.otherwise(old_outcome).alias("outcome"),
    )
    return merged.select(key, "row.*", "outcome")


def _add_csv_fields(lines: DataFrame) -> DataFrame:
    records = lines.where((col("line_no") != 1) & (col("line") != ""))
    fields = transform(split_csv_line(col("line")), null_if_spelled_missing)
    return records.withColumn("fields", evaluate_once(fields))
