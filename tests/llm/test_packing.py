import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from holdfast.sources.tables import load_table
from tests.llm import corpus

CHUNK_SCHEMA = "doc_id long, piece int, length long"


def reference_chunks(doc_id, ids, max_length=2048):
    ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
    spans = [(max(end - max_length, 0), end) for end in ends]
    id_array = np.array(ids, "<u4")
    return [
        (doc_id, n, start, end - start, id_array[start:end].tobytes())
        for n, (start, end) in enumerate(spans)
    ]


def reference_best_fit(lengths, capacity):
    """Return each chunk's (sequence ID, offset) using brute-force best-fit decreasing."""
    sequences, placements = [], {}
    for doc_id, length in sorted(enumerate(lengths), key=lambda chunk: -chunk[1]):
        demand = np.array([length, 1, length**2]) / capacity.limits
        costs = {}
        for sequence_id, chunk_lengths in enumerate(sequences):
            used = np.array(
                [
                    sum(chunk_lengths) + length,
                    len(chunk_lengths) + 1,
                    sum(n**2 for n in chunk_lengths) + length**2,
                ]
            )
            remaining = (capacity.limits - used) / capacity.limits
            if min(remaining) >= 0:
                costs[sequence_id] = round(
                    capacity.weights
                    @ (remaining * (remaining if capacity.rule == "norm" else demand)),
                    12,
                )
        best_id = min(costs, key=costs.get, default=len(sequences))
        sequences += [[]] * (best_id == len(sequences))
        placements[doc_id] = best_id, sum(sequences[best_id])
        sequences[best_id].append(length)
    return placements


def validate_sequences(chunks, capacity=SequenceCapacity()):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        lengths = [chunk.length for chunk in sequence]
        assert [chunk.offset for chunk in sequence] == list(
            accumulate(lengths[:-1], initial=0)
        )
        assert all(
            np.array([sum(lengths), len(lengths), np.square(lengths).sum()])
            <= capacity.limits
        )
    return sequences


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_placement_matches_brute_force_with_all_three_constraints_active(
    spark, set_conf, rule
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    lengths = random.Random(1).choices(range(1, 61), k=300)
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=4000, weights=(1, 0.5, 0.7), rule=rule
    )
    chunks_df = corpus.table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        CHUNK_SCHEMA,
    )
    packed_rows = pack_pieces(
        corpus.with_conflicting_columns(chunks_df, "shard", "row", "offset"),
        capacity,
        shards=1,
    ).collect()
    validate_sequences(packed_rows, capacity)
    assert {
        row.doc_id: (row.sequence_id, row.offset) for row in packed_rows
    } == reference_best_fit(lengths, capacity)


def test_many_equal_length_chunks_fill_sequences_exactly(spark):
    length_expr = "CASE WHEN id < 200000 THEN 2048 WHEN id < 201000 THEN 2000 ELSE 16 END AS length"
    packed_df = pack_pieces(
        spark.range(204_000).selectExpr("id AS doc_id", "0 AS piece", length_expr),
        SequenceCapacity(),
        shards=1,
    )
    length_counts_df = (
        packed_df.groupBy("sequence_id").sum("length").groupBy("sum(length)").count()
    )
    assert length_counts_df.collect() == [(2048, 201_000)]


def test_edge_case_rows_are_chunked_and_packed_across_shards(
    spark, merger, library_ids
):
    rows = corpus.edge_case_rows() + [
        (200 + extra, " the" * (2046 + extra)) for extra in range(3)
    ]
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "piece", "length", "sequence_id"
    )
    packed_df = pack_documents(documents, merger.encode, shard_documents=6)
    chunks = packed_df.collect()
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in reference_chunks(doc_id, [*library_ids(text), 0])
    ]
    assert corpus.sorted_tuples(chunk[:5] for chunk in chunks) == corpus.sorted_tuples(
        expected
    )
    expected_sequences = {
        sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence_id, sequence in validate_sequences(chunks).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_table(spark, merger):
    assert pack_documents(corpus.documents(spark, []), merger.encode).collect() == []


def test_rejects_chunk_exceeding_sequence_capacity(spark):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_pieces(
            corpus.table(spark, [(1, 0, 11)], CHUNK_SCHEMA),
            SequenceCapacity(attention=100),
            shards=1,
        ).collect()


def test_query_sequence_count_is_within_one_of_optimal(
    spark, small_tables, library_ids
):
    chunks = queries.packed_pieces(spark, small_tables).collect()
    documents = load_table(spark, small_tables, "documents").collect()
    expected = [
        chunk
        for row in documents
        for chunk in reference_chunks(row.doc_id, [*library_ids(row.text), 0])
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        len(validate_sequences(chunks))
        <= sum(chunk.length for chunk in chunks) // 2048 + 2
    )
