"""Read the customer snapshot from a table or from CSV files with a header."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.frames import require_columns
from holdfast.functions.numbers import parse_as
from holdfast.sources.headed_csv import (
    column_named,
    profile_columns,
    read_csv_text,
    with_inferred_types,
)
from holdfast.sources.schemas import CUSTOMER_SCHEMA
from holdfast.sources.tables import Source, is_table, read_table
from holdfast.spec import SUBSCRIBERS, FeatureSpec


def read_customers(
    spark: SparkSession,
    source: Source,
    spec: FeatureSpec = SUBSCRIBERS,
    labelled: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Read the raw customer table from a DataFrame, a Parquet path or a CSV path.

    Fails if the key column, a model field or, when ``labelled`` is set, the target column is missing.
    """
    df = (
        read_table(spark, source)
        if is_table(spark, source)
        else read_csv_with_header(spark, source, infer=infer)
    )
    return require_columns(
        df, [spec.key, *spec.fields, *([spec.target] if labelled else [])]
    )


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    schema: StructType = CUSTOMER_SCHEMA,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with a header, casting the columns in ``schema`` and leaving any others as strings.

    Header matching ignores case and punctuation, so ``MonthlyCharges`` maps to ``monthly_charges``. A snapshot
    must be complete: a malformed line or a non-numeric value in a numeric column fails the job. For files that may
    contain such lines, use :func:`holdfast.plans.ingest.ingest_exports`, which quarantines them. With ``infer``,
    all types are inferred from the data, so a non-numeric value makes the column a string instead of failing.
    """
    raw_df = read_csv_text(spark, path)
    canonical_names = {_normalize_column_name(name): name for name in schema.names}
    raw_df = raw_df.toDF(
        *(
            canonical_names.get(_normalize_column_name(header), header)
            for header in raw_df.columns
        )
    )
    if infer:
        return with_inferred_types(raw_df, profile_columns(raw_df))
    return raw_df.select(
        *(
            _cast_column(schema[c.name] if c.name in schema.names else c)
            for c in raw_df.schema
        )
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\W_]", "", name).lower()


def _cast_column(field: StructField) -> Column:
    raw_value = column_named(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value.alias(field.name)
    error_message = concat(
        lit(f"{field.name} must be a {field.dataType.simpleString()}, not: "), raw_value
    )
    parsed_value = coalesce(
        parse_as(raw_value, field.dataType), raise_error(error_message)
    )
    return when(raw_value.isNotNull(), parsed_value).alias(field.name)
