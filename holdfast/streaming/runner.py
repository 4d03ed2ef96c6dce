"""Start streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.runtime import cached

_ROWS_PER_FILE = 100_000

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps that state on disk
# rather than on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``output``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes all
    available data and terminates. After a failure, Spark replays the last micro-batch with the same batch ID, so
    ``write_batch`` must be idempotent.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is fully consumed, which would not happen when a replayed batch
        # skips its already committed output. Caching also avoids recomputing the batch for multiple writes.
        with cached(batch_df):
            n_files = 1 + batch_df.count() // _ROWS_PER_FILE
            write_batch(batch_df.coalesce(n_files), batch_id)

    writer = stream_df.writeStream.foreachBatch(write_cached_batch).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(stream_df.sparkSession, _STATE_STORE_CONF):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
