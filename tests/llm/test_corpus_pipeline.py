import numpy as np
import pytest

import corpus_pipeline
from tests.llm import corpus

pytestmark = pytest.mark.filterwarnings("ignore:.*surrogate.secret")


def write_tables(spark, data_dir, rows, labels):
    document_rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    documents = corpus.table(
        spark,
        document_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    conflicting_df = corpus.with_conflicting_columns(
        documents, "score", "component_id", "replacements", "rest", "length"
    )
    conflicting_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus.table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rows = [
        (n, corpus.make_toxic_text(n) if n % 5 == 0 else corpus.make_text(80, n))
        for n in range(300)
    ]
    # The email address is synthetic. Row 304 is a near-duplicate of a toxic row with the insults removed.
    rows += [
        (300, rows[1][1]),
        (301, rows[2][1] + " more"),
        (302, "ask made.up@example.com"),
        (303, None),
    ]
    rows += [
        (304, corpus.make_text(200, 999)),
        (-1, corpus.make_text(200, 999) + " grub dolt snark"),
    ]
    rows += [
        (305, ""),
        (305, ""),
        (None, "no id"),
        (306, corpus.make_text(20_000, 1000)),
    ]
    write_tables(spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(250)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    non_toxic, deduplicated, pseudonymized, chunks = results

    expected = [row for row in rows if row[0] not in (-1, *range(0, 300, 5))]
    assert corpus.sorted_tuples(row[:2] for row in non_toxic) == corpus.sorted_tuples(
        expected
    )
    assert corpus.sorted_tuples(deduplicated) == corpus.sorted_tuples(
        row for row in non_toxic if row.doc_id not in (300, 301)
    )
    (changed_row,) = set(pseudonymized) - set(deduplicated)
    assert (
        len(pseudonymized) == len(deduplicated)
        and changed_row.doc_id == 302
        and changed_row.n_chars == len(changed_row.text)
    )
    assert "made.up" not in changed_row.text
    assert sum(chunk.length for chunk in chunks) == sum(
        len(library_ids(row.text)) + 1 for row in pseudonymized
    )
    (packed_ids,) = (chunk.ids for chunk in chunks if chunk.doc_id == 302)
    assert np.frombuffer(packed_ids, "<u4").tolist() == [
        *library_ids(changed_row.text),
        0,
    ]


def test_empty_tables_produce_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
