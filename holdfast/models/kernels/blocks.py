"""Blocks of rows as NumPy arrays, serialized in a DataFrame as an integer key and a binary column."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BLOCK_SCHEMA = "key bigint, block binary"

# Large enough to amortise NumPy call overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 30_000
_BLOCK_BYTES = 16 * 2**20


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive Arrow batches until they reach the target block size in rows or bytes."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= _BLOCK_ROWS
            or sum(buffered.nbytes for buffered in buffer) >= _BLOCK_BYTES
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def serialize_blocks(blocks: Iterable[tuple[int, object]]) -> Iterator[pa.RecordBatch]:
    for key, block in blocks:
        yield pa.record_batch({"key": [key], "block": [cloudpickle.dumps(block)]})


def deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, object]]:
    for batch in batches:
        for key, block in zip(*batch.columns):
            yield key.as_py(), pickle.loads(block.as_buffer())


def sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for key, values in pairs:
        totals[key] = totals[key] + values if key in totals else values
    return totals


def to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert encoded rows to a matrix indexed by (field, row)."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def downcast_codes(codes: np.ndarray) -> np.ndarray:
    """Downcast non-negative integer codes to the smallest dtype that holds them."""
    return codes.astype(np.min_scalar_type(int(codes.max(initial=0))))
