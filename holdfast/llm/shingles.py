"""Build the document-by-n-gram incidence matrix and select each row's rarest n-grams for prefix filtering.

Given a global n-gram ordering, two sets with a Jaccard similarity of at least ``t`` must share one of the first
``size - ceil(t * size) + 1`` elements of each, their *prefixes* (Chaudhuri, Ganti and Kaushik, 2006). Ordering by
ascending frequency keeps common phrases out of the prefixes, and a document in which a quarter of the text is
unique has no shared n-grams in its prefix.

Frequencies are counted over all documents. Each row batch sends one message to each column block, using six bytes
per distinct n-gram, so frequent n-grams do not cause skew. Only shared n-grams are sent back.
"""

import math
import pickle
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from holdfast.llm.batches import Batches, parse_arrow_schema, slice_batches
from holdfast.llm.incidence import IncidenceMatrix
from holdfast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    run_offsets,
)
from holdfast.llm.segments import to_binary_array, flatten_bytes, split_on_whitespace

# Target bytes of input text per column block, roughly one to two million n-grams.
BLOCK_TEXT_BYTES = 8 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MESSAGE_SCHEMA = "block long, batch long, is_roster boolean, payload binary"

# "column" is the column ID within its block. "holder" is the row index if exactly one row in the batch
# contains the column, otherwise the negated count of rows that do.
_POSTING_DTYPE = np.dtype([("column", "<u4"), ("holder", "<i2")])
_REPLY_DTYPE = np.dtype([("posting", _POSTING_DTYPE), ("frequency", "<f4")])


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> IncidenceMatrix:
    """Return each text's distinct n-grams as sorted 64-bit hashes.

    A text with at least one but fewer than ``ngram_size`` words produces a single n-gram.
    """
    words = split_on_whitespace(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    n_words = np.diff(words.offsets)
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], ngram_size), 0
    )
    window_hashes = np.zeros(max(len(padded) - ngram_size, 0), np.uint64)
    for position in range(ngram_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[position : position + len(window_hashes)]

    counts = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
    hashes = window_hashes[
        ranges(lengths_to_offsets(n_words + ngram_size)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first)
    return IncidenceMatrix(
        hashes[first_indices[:-1]], np.diff(np.searchsorted(first_indices, offsets))
    )


def compute_shared_prefixes(
    texts_df: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and ``digest``, and ``prefix`` columns shared with other rows.

    A column ID combines an n-gram's block with 32 bits of its hash. Collisions can add false-positive candidates
    but never cause false negatives.
    """
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, math.ceil(n_bytes / BLOCK_TEXT_BYTES))
    schema = parse_arrow_schema(_MESSAGE_SCHEMA)

    def emit_messages(batches: Batches) -> Batches:
        for batch_id, batch in enumerate(
            slice_batches(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _emit_postings(
                batch,
                batch_id,
                build_shingle_sets(batch["text"], ngram_size),
                n_blocks,
                schema,
            )

    def build_batch_prefixes(messages: pa.Table) -> pa.Table:
        return _build_prefixes(messages, threshold)

    # Sort so that a retried task produces the same batches regardless of input row order.
    messages_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_messages, _MESSAGE_SCHEMA
    )
    replies_df = messages_df.groupBy("block").applyInArrow(
        _count_shared_postings, _MESSAGE_SCHEMA
    )
    return replies_df.groupBy("batch").applyInArrow(
        build_batch_prefixes,
        "doc_id long, size long, digest binary, prefix array<long>",
    )


def _emit_postings(
    batch: pa.RecordBatch,
    batch_id: int,
    shingles: IncidenceMatrix,
    n_blocks: int,
    schema: pa.Schema,
) -> Batches:
    """Yield a batch's postings for each block, plus its row metadata (``is_roster``), which one block forwards as is."""
    block_ids = ((shingles.columns >> 32) * n_blocks) >> 32
    columns = ((block_ids << 32) | (shingles.columns & 0xFFFFFFFF)).view(np.int64)
    order = np.argsort(columns)
    columns = columns[order]
    rows = lengths_to_row_indices(shingles.sizes).astype(np.int16)[order]
    column_offsets = run_offsets(columns)
    columns = columns[column_offsets[:-1]]
    counts = np.diff(column_offsets)

    postings = np.empty(len(columns), _POSTING_DTYPE)
    postings["column"] = columns
    postings["holder"] = np.where(
        counts == 1, rows[column_offsets[:-1]], -counts.clip(max=2**15)
    )
    block_offsets = run_offsets(columns >> 32)
    blocks = columns[block_offsets[:-1]] >> 32
    payloads = to_binary_array(postings, block_offsets)
    yield pa.record_batch(
        [blocks, np.full(len(blocks), batch_id), np.zeros(len(blocks), bool), payloads],
        schema=schema,
    )

    digests = [
        xxhash.xxh3_128_digest(shingles.columns[start:end])
        for start, end in pairwise(lengths_to_offsets(shingles.sizes))
    ]
    is_multi_row = counts > 1
    posting_lists = (
        columns[is_multi_row],
        counts[is_multi_row].astype(np.int32),
        rows[np.repeat(is_multi_row, counts)],
    )
    metadata = pickle.dumps(
        (batch["doc_id"].to_pylist(), shingles.sizes, digests, posting_lists)
    )
    metadata_block = xxhash.xxh3_64_intdigest(batch_id.to_bytes(8)) % n_blocks
    yield pa.record_batch(
        [[metadata_block], [batch_id], [True], [metadata]], schema=schema
    )


def _count_shared_postings(messages: pa.Table) -> pa.Table:
    """Aggregate one block's messages and return each batch's postings for shared columns, with document frequencies."""
    metadata = messages.filter(messages["is_roster"])
    posting_messages = messages.filter(pc.invert(messages["is_roster"]))
    postings, message_indices = _unpack_messages(posting_messages, _POSTING_DTYPE)
    _, codes = np.unique(postings["column"], return_inverse=True)
    frequencies = np.bincount(
        codes, np.maximum(-postings["holder"].astype(np.int32), 1)
    )[codes]
    is_shared = frequencies > 1
    replies = np.empty(is_shared.sum(), _REPLY_DTYPE)
    replies["posting"], replies["frequency"] = (
        postings[is_shared],
        frequencies[is_shared],
    )
    reply_offsets = run_offsets(message_indices[is_shared])
    reply_headers = posting_messages.drop_columns("payload").take(
        message_indices[is_shared][reply_offsets[:-1]]
    )
    payloads = to_binary_array(replies, reply_offsets).cast(messages["payload"].type)
    return pa.concat_tables(
        [metadata, reply_headers.append_column("payload", payloads)]
    )


def _build_prefixes(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build the shared part of each row's prefix from one batch's metadata and replies."""
    (metadata,) = messages.filter(messages["is_roster"])["payload"].to_pylist()
    doc_ids, sizes, digests, (posting_columns, posting_counts, posting_rows) = (
        pickle.loads(metadata)
    )
    reply_messages = messages.filter(pc.invert(messages["is_roster"])).sort_by("block")
    replies, message_indices = _unpack_messages(reply_messages, _REPLY_DTYPE)
    columns = (reply_messages["block"].to_numpy()[message_indices] << 32) | replies[
        "posting"
    ]["column"]
    row_or_count = replies["posting"]["holder"]

    single_row_entries = np.flatnonzero(row_or_count >= 0)
    rows = np.concatenate([row_or_count[single_row_entries], posting_rows])
    entries = np.concatenate(
        [
            single_row_entries,
            np.repeat(np.searchsorted(columns, posting_columns), posting_counts),
        ]
    )
    sorted_entries = entries[np.lexsort((entries, replies["frequency"][entries], rows))]
    n_shared = np.bincount(rows, minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (n_shared - min_overlap + 1).clip(0, n_shared)
    prefixes = columns[
        sorted_entries[ranges(lengths_to_offsets(n_shared)[:-1], prefix_lengths)]
    ]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "size": sizes,
            "digest": digests,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize message payloads and return the records with the index of each one's source message."""
    data, offsets = flatten_bytes(messages["payload"].combine_chunks())
    return data.view(record_dtype), lengths_to_row_indices(
        np.diff(offsets) // record_dtype.itemsize
    )
