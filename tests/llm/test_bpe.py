import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings

from holdfast.llm import queries
from holdfast.llm.bpe import BacktrackingEncoder, decoded, encode_documents
from holdfast.llm.segments import SPLIT_PATTERN
from holdfast.llm.vocabularies import read_ranks, vocabulary_path
from holdfast.sources.tables import load_table
from tests.llm import corpus


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected(ranks):
    return reference_encoder(ranks)


@pytest.fixture(scope="module")
def encoder(ranks):
    return BacktrackingEncoder(ranks)


@settings(deadline=None, max_examples=300)
@given(corpus.tricky_texts)
def test_token_ids_match_tiktoken(encoder, expected, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(expected, texts)
    )


def test_handles_arbitrary_rank_order_and_unreachable_tokens():
    rng = random.Random(1)
    candidates = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    for _ in range(60):
        tokens = [
            *(bytes([byte]) for byte in range(256)),
            *rng.sample(candidates, rng.randint(3, 50)),
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        texts = ["".join(rng.choices("ab", k=length)) for length in range(40)]
        actual = BacktrackingEncoder(ranks).encode(pa.array(texts)).to_pylist()
        assert actual == list(map(reference_encoder(ranks), texts))


def test_encodes_very_long_pre_tokens(encoder, expected):
    texts = ["".join(corpus.words(4000, seed=1)), "a" * 20_001, "." * 20_001]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_edge_case_rows_round_trip(spark, ranks, expected):
    rows = corpus.edge_case_rows()
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "ids", "decoded"
    )
    actual = (
        encode_documents(documents, ranks)
        .withColumn("text", decoded("ids", ranks))
        .collect()
    )
    assert corpus.sorted_tuples(actual) == corpus.sorted_tuples(
        (doc_id, expected(text), (text or "").encode()) for doc_id, text in rows
    )


def test_invalid_token_ids_decode_to_null(spark, ranks, expected):
    rows = list(enumerate([None, b"\x01", b"\xff" * 4, expected("fine")]))
    decoded_df = corpus.table(spark, rows, "n int, ids binary", partitions=1).select(
        "n", decoded("ids", ranks)
    )
    assert sorted(decoded_df.collect()) == [
        (0, None),
        (1, None),
        (2, None),
        (3, b"fine"),
    ]


def test_empty_table(spark, ranks):
    assert (
        encode_documents(
            corpus.documents(spark, []), ranks, decode_again=True
        ).collect()
        == []
    )


def test_query_returns_digests_for_every_document(spark, small_tables, expected):
    def build_expected_row(doc_id, text):
        ids = expected(text)
        return (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = (
        load_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert sorted(queries.bpe_round_trip(spark, small_tables).collect()) == sorted(
        build_expected_row(*row) for row in documents
    )
