"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash covers the last seven bytes. A chunk ends where the hash is in the lowest ``1 / block size`` of its
range, and each chunk contributes one character to a signature. Boundaries depend only on nearby bytes, so an edit
changes only the characters of the affected chunks. The block size is a power of two derived from the text length, and a
fingerprint, ``size:signature:signature``, holds signatures at that size and at twice that size. Two fingerprints are
compared by the edit distance of their signatures at a common block size.

Fingerprinting and comparison are both column expressions and need no shuffle.
"""

import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from holdfast.llm.batches import apply_text_udf, select_texts
from holdfast.llm.ragged import ranges

_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_SIZE = 7

# The block size targets a chunk count between half this value and this value.
_TARGET_CHUNKS = 96

# Repetitive text triggers boundaries everywhere or nowhere, so keep chunks within this factor of the block size.
_CHUNK_TOLERANCE_FACTOR = 4

# Signatures with no common substring of this length are treated as unrelated.
_MIN_COMMON_SUBSTRING = 4


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text. Equal texts have equal fingerprints, and null is treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> list[list[str]]:
        return [
            [
                _compute_fingerprint(data)
                for data in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            ]
        ]

    return apply_text_udf(text, fingerprint_batch, "fingerprint string")["fingerprint"]


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, approximating the fraction of text they share.

    Returns 1 for equal fingerprints, 0 if block sizes differ by more than a factor of two, and null if either is null.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [
                None if None in pair else _fingerprint_similarity(*pair)
                for pair in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the full-text ``fingerprint`` for each document.

    Produces one row per input row, so duplicate rows and null ids are preserved and empty input returns an
    empty result. Other columns are ignored.
    """
    columns = F.length("text").cast("long").alias("n_chars"), fingerprint("text").alias(
        "fingerprint"
    )
    return select_texts(documents).select("doc_id", *columns)


def compare_fingerprints(fingerprints: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each document's fingerprint and its similarity (``likeness``) to the stored fingerprint for its id.

    Only fingerprints are shuffled, and the previous texts are not needed. New ids get a null ``likeness``. If an id
    has several stored fingerprints, the maximum is used.
    """
    previous = fingerprints.groupBy("doc_id").agg(F.max("fingerprint").alias("earlier"))
    joined = fingerprint_documents(documents).join(previous, "doc_id", "left")
    return joined.withColumn("likeness", likeness("fingerprint", "earlier")).drop(
        "earlier"
    )


def _compute_fingerprint(data: bytes) -> str:
    windows = np.ndarray(
        len(data), "<u8", b"\xff" * 8 + data, offset=1, strides=1
    ) >> np.uint64(64 - 8 * _WINDOW_SIZE)
    hashes = _mix_hashes(windows)
    block_size = 1 << (max(len(data) - 1, 0) // _TARGET_CHUNKS).bit_length()
    return f"{block_size}:{_compute_signature(hashes, block_size)}:{_compute_signature(hashes, 2 * block_size)}"


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def _compute_signature(hashes: np.ndarray, block_size: int) -> str:
    boundaries = np.flatnonzero(hashes < 2**64 // block_size) + 1
    boundaries = np.append(
        0,
        boundaries[
            np.diff(boundaries, prepend=0) * _CHUNK_TOLERANCE_FACTOR >= block_size
        ],
    )
    max_chunk_size = block_size * _CHUNK_TOLERANCE_FACTOR
    chunk_counts = -(-np.diff(boundaries, append=len(hashes)) // max_chunk_size)
    starts = (
        np.repeat(boundaries, chunk_counts) + ranges(0, chunk_counts) * max_chunk_size
    )
    return (
        _ALPHABET[_mix_hashes(np.add.reduceat(hashes, starts)) >> np.uint64(58)]
        .tobytes()
        .decode()
    )


def _fingerprint_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    block_size = min(left_sigs.keys() & right_sigs.keys(), default=None)
    if block_size is None or not _has_common_substring(
        left_sigs[block_size], right_sigs[block_size]
    ):
        return 0.0
    return 1 - edit_distance(left_sigs[block_size], right_sigs[block_size]) / (
        len(left_sigs[block_size]) + len(right_sigs[block_size])
    )


def _parse_fingerprint(serialised: str) -> dict[int, str]:
    block_size, fine_sig, coarse_sig = serialised.split(":")
    return {int(block_size): fine_sig, 2 * int(block_size): coarse_sig}


def _has_common_substring(left: str, right: str) -> bool:
    length = min(_MIN_COMMON_SUBSTRING, (min(len(left), len(right)) + 1) // 2)
    return length > 0 and any(
        left[start : start + length] in right for start in range(len(left) - length + 1)
    )


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, computing one DP row per bit-parallel step (Hyyrö)."""
    char_masks = defaultdict(int)
    full_mask = (1 << len(left)) - 1
    for position, character in enumerate(left):
        char_masks[character] |= 1 << position
    row = full_mask
    for character in right:
        matches = row & char_masks[character]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(right) - len(left) + 2 * row.bit_count()
