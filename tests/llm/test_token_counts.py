import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings

from holdfast.llm import queries
from holdfast.llm.batches import MAX_SLICE_BYTES, slice_batches
from holdfast.llm.token_counts import BatchBpeTokenizer, count_tokens
from holdfast.llm.vocabularies import vocabulary_path
from holdfast.sources.tables import load_table
from tests.llm import corpus


@settings(deadline=None, max_examples=300)
@given(corpus.tricky_texts)
def test_token_ids_match_reference_tokenizer(merger, library_ids, texts):
    ids, offsets = merger.encode(pa.array(texts, pa.string()))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
        map(library_ids, texts)
    )


def test_unicode_character_classes_match_reference_tokenizer(merger, library_ids):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    )
    assert merger.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_edge_case_rows(spark, merger, library_ids):
    rows = corpus.edge_case_rows() + [(200, " the" * 1024), (201, " the" * 1025)]
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "n_tokens", "over_limit"
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    actual = count_tokens(documents, merger).collect()
    assert corpus.sorted_tuples(actual) == corpus.sorted_tuples(
        (*row, row[2] > 1024) for row in expected_counts
    )


def test_empty_table(spark, merger):
    assert count_tokens(corpus.documents(spark, []), merger).collect() == []


def test_query_counts_tokens_for_every_document(spark, small_tables, library_ids):
    documents = load_table(spark, small_tables, "documents").collect()
    expected = {row.doc_id: len(library_ids(row.text)) for row in documents}
    assert {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, small_tables).collect()
    } == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BatchBpeTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def test_text_exceeding_max_slice_size_is_not_split():
    texts = ["a", "b" * (MAX_SLICE_BYTES + 1), "c", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [texts[:1], texts[1:2], texts[2:]]
