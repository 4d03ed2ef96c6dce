"""Numeric parsing for dirty columns. These expressions never fail on bad input, with or without ANSI mode."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

# Spark's cast also accepts 'NaN', 'inf', '1d' and hexadecimal floats, so the format is validated first.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_BLANK_PATTERN = r"\A\s*+\z"

# Sums of squares may overflow above this magnitude. An exact power-of-two scale factor prevents that for any double.
_OVERFLOW_THRESHOLD = 1e70
OVERFLOW_SCALE_FACTOR = 2.0**-600


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(_BLANK_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a decimal with optional padding, sign and exponent as a finite double. Return null for anything else."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse digits with optional padding and sign as a 64-bit integer. Return null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the declared string, integer or floating-point type. Return null if it is invalid."""
    if isinstance(data_type, StringType):
        return text
    return (
        parse_integer(text)
        if isinstance(data_type, IntegralType)
        else parse_number(text)
    )


def to_finite_number(df: DataFrame, column_name: str) -> Column:
    """Convert a string, integer or floating-point column to a finite number, or null if that is not possible."""
    data_type = df.schema[column_name].dataType
    column = col(column_name)
    if isinstance(data_type, StringType):
        return parse_number(column)
    if isinstance(data_type, IntegralType):
        return column
    return when(is_finite(column), column.cast("double"))


def overflow_safe_agg(
    agg_fn: Callable[[Column, float], Column], value: Column
) -> Column:
    """Apply an aggregate that squares ``value`` without overflow. ``agg_fn`` takes the scaled values and the factor."""
    is_large = F.max(F.abs(value)) > _OVERFLOW_THRESHOLD
    return when(
        is_large, agg_fn(value * OVERFLOW_SCALE_FACTOR, OVERFLOW_SCALE_FACTOR)
    ).otherwise(agg_fn(value, 1.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor. The result stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow. For log-odds against the true class, this is the log loss."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
