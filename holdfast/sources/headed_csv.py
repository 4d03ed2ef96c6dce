"""Read arbitrary CSV files with a header as strings, profile their columns and infer their schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode
from pyspark.sql.types import DataType

from holdfast.functions.csv_fields import null_if_spelled_missing
from holdfast.functions.numbers import parse_as, parse_integer, parse_number
from holdfast.sources.csv_pieces import read_csv_in_chunks

PROFILE_SCHEMA = (
    "column_name string, column_no int, inferred_type string, n_rows bigint, n_missing bigint, n_not_number bigint, "
    "n_multiline bigint, text_length bigint"
)


class ColumnProfile(NamedTuple):
    """A column's statistics and inferred type: string if any value is non-numeric, double for integers with nulls."""

    column_name: str
    column_no: int
    inferred_type: str
    n_rows: int
    n_missing: int
    n_not_number: int
    n_multiline: int
    text_length: int | None


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read all fields as strings, converting missing-value markers to null and preserving whitespace and backslashes.

    Quoted values may contain line breaks, so large files are first copied into record-aligned chunks for parallel
    reads. Pass ``multi_line=False`` to skip this for files with no multiline values. A record with the wrong number
    of fields fails the job.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    raw_df = (
        read_csv_in_chunks(spark, path, **options)
        if multi_line
        else spark.read.csv(path, **options)
    )
    return raw_df.select(
        *(
            null_if_spelled_missing(column_named(name)).alias(name)
            for name in raw_df.columns
        )
    )


def profile_columns(raw_df: DataFrame) -> list[ColumnProfile]:
    """Profile each column of a DataFrame from :func:`read_csv_text` in a single full scan."""
    cells_df = raw_df.select(
        posexplode(array(*map(column_named, raw_df.columns))).alias("position", "text")
    )
    value = col("text")
    stats = array(
        count("*"),
        count(value),
        count(parse_integer(value)),
        count(parse_number(value)),
        count_if(value.contains("\n") | value.contains("\r")),
        coalesce(F.sum(F.length(value)), lit(0)),
    )
    stats_by_position = dict(cells_df.groupBy("position").agg(stats).collect())
    profiles = []
    for position, name in enumerate(raw_df.columns):
        n_rows, n_non_null, n_integer, n_numeric, n_multiline, length = (
            stats_by_position.get(position, [0] * 6)
        )
        dtype = (
            "bigint"
            if n_integer == n_rows
            else "double" if n_numeric == n_non_null else "string"
        )
        counts = (
            n_rows,
            n_rows - n_non_null,
            n_non_null - n_numeric,
            n_multiline,
            length if dtype == "string" else None,
        )
        profiles.append(ColumnProfile(name, position + 1, dtype, *counts))
    return profiles


def with_inferred_types(
    raw_df: DataFrame, profiles: Sequence[ColumnProfile]
) -> DataFrame:
    """Cast each column to the inferred type in its profile."""
    dtypes = {
        profile.column_name: DataType.fromDDL(profile.inferred_type)
        for profile in profiles
    }
    return raw_df.select(
        *(
            parse_as(column_named(name), dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )


def column_named(header: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col(f"`{header.replace('`', '``')}`")
