"""Validation against the scoring form's allowed values and ranges. Row-level checks also work on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    split,
    struct,
    when,
)

from holdfast.operators.cleaning import cast_fields
from holdfast.runtime import create_small_df
from holdfast.spec import SUBSCRIBERS, FeatureSpec


def violations(spec: FeatureSpec = SUBSCRIBERS) -> Column:
    """Return the comma-separated names of the fields that fail validation, or an empty string for a valid row.

    Strings must match an allowed value exactly. Null and NaN are invalid.
    """
    return concat_ws(
        ",",
        *(when(_is_allowed(name, spec), None).otherwise(name) for name in spec.fields)
    )


def with_violations(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Add ``violations`` and ``is_valid``."""
    return df.withColumn("violations", violations(spec)).withColumn(
        "is_valid", col("violations") == ""
    )


def filter_valid_rows(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Return the rows that pass validation. The predicates are simple enough to be pushed down to a Parquet scan."""
    is_valid = lit(True)
    for name in spec.fields:
        is_valid &= _is_allowed(name, spec)
    return df.where(is_valid)


def explode_violations(
    df: DataFrame, keep: Sequence[str] = (), spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Return one row per invalid value: the ``keep`` columns, ``field``, ``problem`` and the invalid ``category``.

    ``problem`` is 'missing' for nulls and non-finite numbers, otherwise 'out_of_range' or 'not_listed'.
    """
    invalid_field = explode(split(nullif(violations(spec), lit("")), ","))
    value_map = map_from_arrays(
        lit(list(spec.fields)), array(*(col(f).cast("string") for f in spec.fields))
    )
    field, value = col("field"), col("value")
    violations_df = (
        cast_fields(df, spec)
        .withColumn("field", invalid_field)
        .withColumn("value", value_map[field])
    )
    is_numeric = field.isin(*spec.numeric)
    problem = (
        when(value.isNull(), "missing")
        .when(is_numeric, "out_of_range")
        .otherwise("not_listed")
    )
    return violations_df.select(
        *keep,
        field,
        problem.alias("problem"),
        when(~is_numeric, value).alias("category")
    )


def domain_report(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Report each field's allowed, missing and out-of-domain counts, and its most frequent invalid category."""
    violation_counts = (
        explode_violations(df, spec=spec)
        .groupBy("field", "problem", "category")
        .count()
    )
    zero_counts = create_small_df(
        df.sparkSession,
        [(name, "missing", None, 0) for name in spec.fields],
        "field string, problem string, category string, count bigint",
    )
    count = col("count")
    category = col("category")
    is_missing = col("problem") == "missing"
    by_field = violation_counts.unionByName(zero_counts).groupBy("field")
    summary_df = by_field.agg(
        F.sum(when(is_missing, count).otherwise(0)).alias("n_missing"),
        F.sum(when(is_missing, 0).otherwise(count)).alias("n_outside"),
        min_by(category, when(category.isNotNull(), struct(-count, category))).alias(
            "top_outside"
        ),
    )
    n_allowed = df.agg(F.count("*")).scalar() - col("n_missing") - col("n_outside")
    return summary_df.select(
        "field", n_allowed.alias("n_allowed"), "n_missing", "n_outside", "top_outside"
    )


def _is_allowed(name: str, spec: FeatureSpec) -> Column:
    if name in spec.ranges:
        return col(name).between(*spec.ranges[name])
    if name in spec.choices:
        return col(name).isin(*spec.choices[name])
    return col(name).isNotNull()
