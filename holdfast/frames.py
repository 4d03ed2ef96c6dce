"""Small DataFrame helpers shared by all layers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, transform


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing every missing column."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}.")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unpivot_categories(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot to one ``(field, category)`` row per input row and field, so one aggregation covers all fields."""
    return df.unpivot(
        list(keep),
        [col(f).cast("string").alias(f) for f in fields],
        "field",
        "category",
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference in
    the filter. It does not inline generator expressions.
    """
    return explode(array(expr))


def codegen_barrier(expr: Column) -> Column:
    """Wrap a cheap expression in a no-op that excludes a large projection from whole-stage code generation.

    Whole-stage codegen would fuse the projection and adjacent operators into one method, and the JVM does not JIT
    methods over 8,000 bytes. A projection with a lambda is not fused, and is split into many small methods.
    """
    return transform(array(expr), lambda x: x)[0]
