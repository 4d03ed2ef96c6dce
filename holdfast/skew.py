"""Salted joins and group aggregations for tables with skewed keys.

The salt is a hash of another column, so a task that processes a whole key sees at most one row per salt. Rows are
replicated only for the salts that actually occur for a key, so the many rare keys cost no more than they would unsalted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql.functions import lit, pmod, xxhash64

_SALT_COLUMN = "_salt"

# An aggregate function and its input column. The function must also merge its own partial results, like min, max or sum.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def join_salted(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``df`` on column ``salt_by`` to spread each join key across tasks."""
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(*keys, _SALT_COLUMN).distinct().join(other_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add the named group aggregates to each row, like a window aggregation. Rows with a null key are dropped."""
    salted_df = _with_salt(df, salt_by)
    partials_df = salted_df.groupBy(*keys, _SALT_COLUMN).agg(
        *(fn(col).alias(name) for name, (fn, col) in aggs.items())
    )
    totals_df = partials_df.withColumns(
        {name: fn(name).over(W.partitionBy(*keys)) for name, (fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(salt_by), lit(n_salts)))
