"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece lengths). Pieces
are assigned in descending order of length, each to the sequence that satisfies all three limits with the least
remaining capacity across them (Panigrahy et al., 2011). A document is split only if it is too long for any sequence
(Ding et al., 2024).

Pieces are hash-partitioned into bounded-size shards that are packed independently. Every shard has the length
distribution of the corpus, so the overhead is less than one sequence per shard, regardless of sources or duplicates.
The job needs one shuffle, and each task streams its pieces, keeping only the remaining capacity of one shard's
sequences in memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.llm.batches import (
    Batches,
    parse_arrow_schema,
    slice_batches,
    select_texts,
    configure_arrow_batch_size,
)
from holdfast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    run_offsets,
)
from holdfast.llm.segments import to_binary_array

DOCUMENTS_PER_SHARD = 16_384

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

EncodeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the heuristic used to choose the best fit for a piece.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of pieces, which bounds the boundary list passed to an attention kernel.
        attention: Maximum sum of squared piece lengths. Defaults to the cost of one full-length piece.
        weights: Weights of the remaining token, document and attention capacity, each normalised by its limit.
        rule: ``"norm"`` minimises the weighted squared norm of the remaining capacity. ``"dot"`` minimises the
            weighted dot product of the remaining capacity and the piece's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "dot"

    def __post_init__(self) -> None:
        if (
            min(self.limits) < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                f"Capacities must be positive, weights not negative, and the rule norm or dot: {self}"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


class _OpenSequences:
    """Tracks the remaining capacity of one shard's open sequences."""

    def __init__(self, capacity: SequenceCapacity) -> None:
        self._capacity = capacity
        self._limits = np.array(capacity.limits, np.int64)
        self._scales = np.array(capacity.weights) / self._limits.astype(float) ** 2
        self._room = np.empty((0, len(self._limits)), np.int64)
        self._numbers = np.empty(0, np.int64)
        self._n_opened = 0

    def place(self, length: int, count: int) -> Iterator[tuple[int, int]]:
        """Yield a sequence number and offset for each of ``count`` equal-length pieces. Ties go to the older sequence.

        Adding a piece only lowers a sequence's cost, so the best fit stays the same until no more pieces fit in it.
        """
        demand = np.array([length, 1, length**2])
        costs = self._costs(self._room, demand)
        while count and len(costs) and costs[best := costs.argmin()] < np.inf:
            n_assigned = min(count, (self._room[best] // demand).min())
            used_tokens = self._capacity.tokens - self._room[best, 0]
            yield from (
                (self._numbers[best], used_tokens + slot * length)
                for slot in range(n_assigned)
            )
            self._room[best] -= n_assigned * demand
            costs[best], count = np.inf, count - n_assigned
        if count:
            yield from self._open(demand, count)

    def _open(self, demand: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
        """Assign equal-length pieces to new sequences, and stop tracking all full sequences."""
        sequence_idx, slots = np.divmod(
            np.arange(count), (self._limits // demand).min()
        )
        piece_counts = np.bincount(sequence_idx)
        seq_numbers = self._n_opened + np.arange(len(piece_counts))
        available = np.concatenate(
            [self._room, self._limits - np.outer(piece_counts, demand)]
        )
        has_capacity = (available > 0).all(axis=1)
        self._room, self._numbers = (
            available[has_capacity],
            np.concatenate([self._numbers, seq_numbers])[has_capacity],
        )
        self._n_opened += len(piece_counts)
        return zip(seq_numbers[sequence_idx].tolist(), (slots * demand[0]).tolist())

    def _costs(self, available: np.ndarray, demand: np.ndarray) -> np.ndarray:
        residual = available - demand
        costs = (
            residual
            * (residual if self._capacity.rule == "norm" else demand).astype(float)
        ) @ self._scales
        return np.where((residual >= 0).all(axis=-1), costs, np.inf)


def split_documents(
    documents: DataFrame, encode: EncodeFunction, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``max_length`` tokens.

    Only the first piece may be shorter. Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32). ``encode`` takes an array of texts and returns their
    concatenated token ids and offsets.
    """
    schema = parse_arrow_schema(_PIECE_SCHEMA)

    def encode_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx = lengths_to_row_indices(piece_counts)
            piece = ranges(0, piece_counts)
            end = (
                doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece) * max_length
            )
            start = np.maximum(end - max_length, 0)
            piece_ids = to_binary_array(ids, lengths_to_offsets(end - start))
            yield pa.record_batch(
                [batch["doc_id"].take(doc_idx), piece, start, end - start, piece_ids],
                schema=schema,
            )

    return select_texts(documents).mapInArrow(encode_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: SequenceCapacity, shards: int
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Other columns pass through. Equal-length pieces are ordered by ``doc_id`` and ``piece``, so the result does not
    depend on input order or partitioning. A length that is null or outside the allowed range raises an error.
    """
    configure_arrow_batch_size(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    is_valid_length = col("length").between(1, capacity.longest_piece)
    shard = when(
        is_valid_length, pmod(xxhash64("doc_id", "piece"), lit(shards)).cast("int")
    ).otherwise(
        raise_error(f"Pieces must be 1 to {capacity.longest_piece} tokens long.")
    )
    partitioned = pieces.select(
        shard.alias("shard"), struct("*").alias("row")
    ).repartitionById(shards, "shard")
    sorted_pieces = partitioned.sortWithinPartitions(
        "shard", desc("row.length"), "row.doc_id", "row.piece"
    )

    def assign_sequences(batches: Batches) -> Batches:
        current_shard = sequences = None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            shard_id = batch["shard"].to_numpy().astype(np.int64)
            lengths = rows["length"].to_numpy()
            assignments = []
            for start, end in pairwise(
                run_offsets(shard_id * (capacity.tokens + 1) + lengths)
            ):
                if shard_id[start] != current_shard:
                    current_shard = shard_id[start]
                    sequences = _OpenSequences(capacity)
                assignments += sequences.place(int(lengths[start]), end - start)
            seq_numbers, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            rows = rows.append_column(
                "sequence_id", pa.array(seq_numbers * shards + shard_id)
            )
            yield rows.append_column("offset", pa.array(offsets))

    return sorted_pieces.mapInArrow(assign_sequences, schema)


def compute_shard_count(
    documents: DataFrame, shard_documents: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards based on the document count, as each document has at most one partial piece."""
    return max(1, math.ceil(documents.count() / shard_documents))


def pack_documents(
    documents: DataFrame,
    encode: EncodeFunction,
    capacity: SequenceCapacity = SequenceCapacity(),
    end_id: int = 0,
    shard_documents: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Return the rows of :func:`split_documents` with a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    A null or empty text produces only ``end_id``. Duplicate rows are each packed, null ids are preserved, and empty
    input returns an empty result. Other columns are ignored.
    """
    pieces = split_documents(documents, encode, capacity.longest_piece, end_id)
    return pack_pieces(
        pieces, capacity, compute_shard_count(documents, shard_documents)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
