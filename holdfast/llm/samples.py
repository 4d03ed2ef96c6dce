"""Size-limited sampling for fitting indexes and classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from holdfast.spec import SEED

_HASH_RANGE = 2**48


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows, ordered by a hash of ``key_col``. Scans the input twice."""
    key_hash = pmod(xxhash64(key_col, lit(SEED)), lit(_HASH_RANGE))
    # Pre-filter to keep the final sort small, no matter how many partitions contribute their top rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, key_col)
        .limit(max_rows)
    )
