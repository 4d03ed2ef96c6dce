"""Deduplication by key, with map-side reduction of hot keys before the shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Null keys are grouped like any other.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null ``key``, assuming that rows with the same key are exact duplicates.

    Spark drops duplicates before the shuffle in batch queries but not in streaming ones, where a producer stuck
    in a retry loop would overload one task. Streams are therefore deduplicated within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    reduced_df = df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    return reduced_df.dropDuplicates([key])
