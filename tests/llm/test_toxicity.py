import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.block_max import BlockMaxIndex, SparseRows
from holdfast.llm.ragged import lengths_to_offsets
from holdfast.llm.terms import Vocabulary, tf_idf
from holdfast.llm.toxicity import KnnToxicityEstimator
from holdfast.sources.tables import load_table
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(matrix):
    return SparseRows(
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
        lengths_to_offsets((matrix > 0).sum(axis=1)),
    )


@pytest.fixture(scope="module")
def rows():
    lengths = [random.Random(n).randint(20, 200) for n in range(800)]
    return [
        (n, corpus.make_text(length, n) if n % 8 else corpus.make_toxic_text(n))
        for n, length in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    """Fit a model on a sample of the first 600 rows, with null, duplicate and orphaned labels in the input."""
    labels = [
        *((n, int(n % 8 == 0)) for n in range(600)),
        (0, 1),
        (601, None),
        (None, 1),
        (5000, 1),
    ]
    documents = corpus.documents(spark, rows + rows[:3] + [(None, None)])
    documents = corpus.with_conflicting_columns(documents, "label", "toxic")
    return KnnToxicityEstimator(max_examples=500).fit(
        documents, corpus.table(spark, labels, LABEL_SCHEMA)
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_search_matches_brute_force_with_ties(block_size):
    rng = np.random.default_rng(block_size)
    density = np.geomspace(0.005, 0.5, 30)
    index_vectors, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < density) / 4
        for n in (400, 150)
    )
    nearest_ids, scores = BlockMaxIndex(
        to_sparse_rows(index_vectors), block_size
    ).nearest(to_sparse_rows(query_vectors), 10)
    dot_products = query_vectors @ index_vectors.T
    expected_ids = np.argsort(-dot_products, kind="stable")[:, :10]
    assert np.array_equal(scores, np.take_along_axis(dot_products, expected_ids, 1))
    assert np.array_equal(nearest_ids, np.where(scores > 0, expected_ids, -1))


def test_tf_idf_matches_manual_calculation(spark):
    vocabulary = Vocabulary(["grub", "ölk"])
    texts = ["GRUB, grub! and Ölk", "grub", "", "plain words"]
    idf = vocabulary.inverse_frequencies(corpus.documents(spark, enumerate(texts)))
    assert idf == pytest.approx(1 + np.log([5 / 3, 5 / 2, 5 / 3]))
    vectors = tf_idf(vocabulary.counts(pa.array(texts)), idf)
    first_doc_weights = idf * [1 + np.log(2), 1, 1]
    assert (vectors.terms.tolist(), vectors.sizes.tolist()) == (
        [0, 1, 2, 0, 2],
        [3, 1, 0, 1],
    )
    assert vectors.weights == pytest.approx(
        [*first_doc_weights / np.linalg.norm(first_doc_weights), 1, 1]
    )


def test_classifies_held_out_rows_correctly_with_toxic_examples_as_evidence(
    spark, model, rows
):
    for row in model.score(corpus.documents(spark, rows[600:])).collect():
        assert (
            row.predicted == (row.doc_id % 8 == 0)
            and abs(row.score - row.predicted) < 0.2
        )
        if row.predicted:
            assert set(row.words) & set(corpus.INSULTS)
            assert all(
                neighbour.example < 600
                and neighbour.example % 8 == 0
                and neighbour.toxic == 1
                for neighbour in row.evidence
            )


def test_edge_case_rows(spark, model):
    rows = [
        *corpus.edge_case_rows(),
        (200, corpus.make_text(20_000, seed=3) + f" {corpus.make_toxic_text(1)}" * 100),
    ]
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "score", "words"
    )
    actual = model.score(documents).collect()
    expected = [(doc_id, int(doc_id == 200)) for doc_id, _ in rows]
    assert corpus.sorted_tuples(
        (row.doc_id, row.predicted) for row in actual
    ) == corpus.sorted_tuples(expected)
    assert all(0 <= row.score <= 1 for row in actual)
    assert [row.doc_id for row in documents.where(model.rejects()).collect()] == [200]


def test_scores_are_zero_without_toxic_examples(spark, rows):
    documents = corpus.documents(spark, rows[:20])
    model = KnnToxicityEstimator().fit(
        documents, corpus.table(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert {row.score for row in model.score(documents).collect()} == {0}


def test_empty_tables(spark, rows):
    empty_df = corpus.documents(spark, [])
    model = KnnToxicityEstimator().fit(empty_df, corpus.table(spark, [], LABEL_SCHEMA))
    assert model.score(empty_df).collect() == []
    assert {
        row.score for row in model.score(corpus.documents(spark, rows[:9])).collect()
    } == {0}


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, large_tables):
    labels = load_table(spark, large_tables, "labels")
    scored_rows = (
        queries.toxicity_scores(spark, large_tables).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    score, predicted, toxic = np.array(
        [(row.score, row.predicted, row.toxic) for row in scored_rows if row.held_out]
    ).T
    assert toxic[predicted == 1].mean() > 0.97 and predicted[toxic == 1].mean() > 0.88
    assert (
        np.mean((score - toxic) ** 2) < 0.015
        and abs(score.mean() - toxic.mean()) < 0.015
    )
