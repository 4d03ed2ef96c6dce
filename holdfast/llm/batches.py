"""Pass whole texts to vectorized code in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.ragged import bounded_ranges

# Vectorized code needs about 20 times the size of its input text as working memory.
MAX_SLICE_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches just below :data:`MAX_SLICE_BYTES`, unless the user has already configured a size.

    Spark's default is 64 MB, and a task holds several copies of a batch off-heap. The setting is read when the
    plan executes, after the operator has returned, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, MAX_SLICE_BYTES * 7 // 8)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, so other columns cannot collide with an operator's."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Parsing needs the session, so call this on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Batches, column: str = "text", max_rows: int = 30_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most :data:`MAX_SLICE_BYTES` of text. A longer text gets its own slice."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column])
            .fill_null(0)
            .to_numpy()
            .clip(min=-(-MAX_SLICE_BYTES // max_rows))
        )
        for start, end in bounded_ranges(sizes, MAX_SLICE_BYTES):
            yield batch.slice(start, end - start)
            # Arrow's pool retains freed memory, which would count against the executor while the worker is idle.
            pa.default_memory_pool().release_unused()


def map_texts(
    documents: DataFrame, batch_fn: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to arrays of texts, returning ``doc_id`` and the ``output_ddl`` columns per document."""
    output_ddl = f"doc_id long, {output_ddl}"
    schema = parse_arrow_schema(output_ddl)

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *batch_fn(batch["text"])], schema=schema
            )

    return select_texts(documents).mapInArrow(process_batches, output_ddl)


def apply_text_udf(
    text: Column | str, batch_fn: Callable[[pa.Array], Sequence], output_ddl: str
) -> Column:
    """Apply ``batch_fn`` like :func:`map_texts`, but as an Arrow UDF returning a struct of ``output_ddl`` fields."""
    schema = parse_arrow_schema(output_ddl)

    def process_texts(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        chunks = [
            pa.record_batch(
                list(batch_fn(batch["text"])), schema=schema
            ).to_struct_array()
            for batch in slices
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    return arrow_udf(process_texts, StructType.fromDDL(output_ddl))(sanitize_text(text))
