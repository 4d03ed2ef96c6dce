"""Cleaning and deduplication of the raw customer table for training, with related data quality audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from holdfast.frames import require_columns
from holdfast.functions.numbers import is_blank, to_finite_number, parse_number
from holdfast.spec import LABEL, ROW_KEY, SUBSCRIBERS, FeatureSpec

_DUPLICATE_SALTS = 1024


def has_churned(spec: FeatureSpec = SUBSCRIBERS) -> Column:
    """Return whether the target exactly matches the positive label. A null target evaluates to false."""
    return col(spec.target).eqNullSafe(spec.positive)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        c.name for c in df.schema if isinstance(c.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({name: to_finite_number(df, name) for name in float_cols})


def cast_fields(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Cast numeric fields to finite numbers or null, and categorical fields to strings."""
    require_columns(df, spec.fields)
    numeric_casts = {name: to_finite_number(df, name) for name in spec.numeric}
    dtypes = dict(df.dtypes)
    string_casts = {
        name: col(name).cast("string")
        for name in spec.categorical
        if dtypes[name] != "string"
    }
    return df.withColumns(numeric_casts | string_casts)


def prepare_model_fields(df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Apply the preprocessing shared by all models in training and serving: cast, then zero-fill."""
    fill_exprs = {name: coalesce(name, lit(0)) for name in spec.zero_filled}
    return cast_fields(df, spec).withColumns(fill_exprs)


def clean_customers(raw: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> DataFrame:
    """Deduplicate customer records and return ``row_key``, the model fields and a 0/1 ``label``.

    Records are compared after the zero fill but before the target is encoded, so a blank charge matches '0'
    while the targets 'No' and null remain distinct. ``row_key`` is the smallest ID among the duplicates.
    """
    require_columns(raw, (spec.key, *spec.fields, spec.target))
    grouped = prepare_model_fields(raw, spec).groupBy(
        *_grouping_order(spec), spec.target
    )
    deduplicated = grouped.agg(F.min(spec.key).alias(ROW_KEY))
    return deduplicated.select(
        ROW_KEY, *spec.fields, has_churned(spec).cast("int").alias(LABEL)
    )


def find_duplicate_groups(
    raw: DataFrame, charge_col: str, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Return every customer whose record is duplicated under other IDs, with the ID that deduplication keeps.

    ``same_raw_charge`` is false where the raw ``charge_col`` string differs from the retained row's, meaning the
    two match only after cleaning. Rows are joined to their group on the record plus a salt derived from their ID,
    which spreads large groups across tasks to avoid skew. Each group is replicated only for the salts it contains.
    """
    group_cols = [*_grouping_order(spec), spec.target]
    salt = pmod(xxhash64(spec.key), lit(_DUPLICATE_SALTS))
    salted = prepare_model_fields(
        raw.withColumns({"raw_charge": col(charge_col), "salt": salt}), spec
    )
    groups = salted.groupBy(*group_cols).agg(
        F.min(spec.key).alias("kept_id"),
        min_by("raw_charge", spec.key).alias("kept_charge"),
        count("*").alias("group_size"),
        collect_set("salt").alias("salts"),
    )
    record = struct(*group_cols).alias("record")
    duplicate_groups = groups.where(col("group_size") > 1).select(
        record, explode("salts").alias("salt"), "kept_id", "kept_charge", "group_size"
    )
    matched = salted.select(record, "salt", spec.key, "raw_charge").join(
        duplicate_groups, ["record", "salt"]
    )
    same_charge = col("raw_charge").eqNullSafe(col("kept_charge"))
    return matched.select(
        spec.key, "kept_id", "group_size", same_charge.alias("same_raw_charge")
    )


def find_conflicting_labels(
    raw: DataFrame, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Return groups of customers with identical features but conflicting churn labels.

    Cleaning keeps one row per label, and no model can predict both correctly. Each group is keyed by its smallest ID.
    """
    target = col(spec.target)
    labelled = prepare_model_fields(
        raw.where(target.isin(spec.positive, spec.negative)), spec
    )
    groups = labelled.groupBy(*_grouping_order(spec)).agg(
        F.min(spec.key).alias("first_id"),
        count_if(target == spec.positive).alias("n_left"),
        count_if(target == spec.negative).alias("n_stayed"),
    )
    return groups.where(least("n_left", "n_stayed") > 0).select(
        "first_id", "n_left", "n_stayed", *spec.fields
    )


def parse_charges(
    raw: DataFrame, charge_col: str, spec: FeatureSpec = SUBSCRIBERS
) -> DataFrame:
    """Parse each customer's ``charge_col`` into a nullable number (``parsed``) and a zero-filled one (``filled``)."""
    parsed = raw.select(spec.key, parse_number(col(charge_col)).alias("parsed"))
    return parsed.withColumn("filled", coalesce("parsed", lit(0.0)))


def audit_zero_fill(raw: DataFrame, charge_col: str, tenure_col: str) -> DataFrame:
    """Count customers by the parse status of their charge and by zero, nonzero or missing tenure.

    The zero fill assumes that only customers who were never billed lack a charge. ``fill_unexplained`` flags
    the combinations that violate this assumption.
    """
    raw_charge = col(charge_col)
    tenure = col(tenure_col)
    charge_kind = (
        when(parse_number(raw_charge).isNotNull(), "number")
        .when(raw_charge.isNull(), "missing")
        .when(is_blank(raw_charge), "blank")
        .otherwise("unparsable")
    )
    tenure_kind = (
        when(tenure == 0, "zero").when(tenure.isNull(), "missing").otherwise("nonzero")
    )
    grouped = raw.groupBy(
        charge_kind.alias("charge_kind"), tenure_kind.alias("tenure_kind")
    )
    is_unexplained = (col("charge_kind") != "number") & (col("tenure_kind") != "zero")
    return grouped.agg(count("*").alias("n_rows")).withColumn(
        "fill_unexplained", is_unexplained
    )


def _grouping_order(spec: FeatureSpec) -> list[str]:
    # min() on a string ID forces a sort aggregate on these keys. The amounts come first because they rarely tie.
    return [*reversed(spec.numeric), *spec.categorical]
