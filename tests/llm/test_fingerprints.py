from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.fingerprints import (
    compare_fingerprints,
    edit_distance,
    fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.llm import corpus


def compute_similarities(spark, pairs):
    pairs_df = corpus.table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    similarity_columns = (
        likeness(fingerprint(a), fingerprint(b))
        for a, b in (("one", "other"), ("other", "one"))
    )
    _, forward_scores, reverse_scores = zip(
        *sorted(pairs_df.select("n", *similarity_columns).collect())
    )
    assert forward_scores == reverse_scores
    return forward_scores


@given(st.text("abc", max_size=20), st.text("abc", max_size=20))
def test_edit_distance_matches_recursive_definition(left, right):
    @cache
    def distance(i, j):
        if not i or not j:
            return i + j
        return (
            distance(i - 1, j - 1)
            if left[i - 1] == right[j - 1]
            else 1 + min(distance(i - 1, j), distance(i, j - 1))
        )

    assert edit_distance(left, right) == distance(len(left), len(right))


def test_similarity_approximates_text_overlap_ratio(spark):
    overlap_ratios = (0, 0.25, 0.5, 0.75, 1)
    pairs = []
    for seed in range(20):
        base_words, other_words = corpus.words(300 * (1 + seed), seed), corpus.words(
            300 * (1 + seed), seed + 100
        )
        split_points = (round(ratio * len(base_words)) for ratio in overlap_ratios)
        pairs += [
            (" ".join(base_words), " ".join(other_words[split:] + base_words[:split]))
            for split in split_points
        ]
    scores = compute_similarities(spark, pairs)
    assert set(scores[0::5]) == {0} and set(scores[4::5]) == {1}
    assert all(
        abs(sum(scores[i::5]) / 20 - ratio) < 0.08
        for i, ratio in enumerate(overlap_ratios)
    )


def test_similarity_for_small_edits_repetitive_texts_and_incompatible_sizes(spark):
    long_text = corpus.make_text(60_000, seed=1)
    repetitive_text = "the same line again\n" * 500
    half_repetitive_text = repetitive_text[:5000] + corpus.make_text(800, seed=2)
    small_edit_score, repetitive_score, size_mismatch_score, short_text_score = (
        compute_similarities(
            spark,
            [
                (long_text, long_text[:-2] + "!!"),
                (repetitive_text, half_repetitive_text),
                (long_text, long_text[:2000]),
                ("", "a"),
            ],
        )
    )
    assert (
        0.9 < small_edit_score < 1
        and 0.2 < repetitive_score < 0.9
        and size_mismatch_score == short_text_score == 0
    )


def test_edge_case_rows(spark):
    rows = corpus.edge_case_rows()
    documents = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "fingerprint", "n_chars"
    )
    actual = fingerprint_documents(documents).collect()
    assert corpus.sorted_tuples(row[:2] for row in actual) == corpus.sorted_tuples(
        (doc_id, len(text or "")) for doc_id, text in rows
    )
    assert {row.fingerprint for row in actual if not row.n_chars} == {"1::"}
    assert len({row.fingerprint for row in actual if row.doc_id == 101}) == 1
    assert max(len(row.fingerprint) for row in actual) < 600


def test_detects_changes_against_stored_fingerprints(spark):
    text = corpus.make_text(500, seed=1)
    stored_df = fingerprint_documents(
        corpus.documents(spark, [(1, text), (2, text), (2, text)])
    )
    current_df = corpus.documents(
        spark, [(1, text), (2, corpus.make_text(500, seed=2)), (3, text)]
    )
    assert sorted(
        compare_fingerprints(stored_df, current_df)
        .select("doc_id", "likeness")
        .collect()
    ) == [(1, 1), (2, 0), (3, None)]


def test_empty_table(spark):
    assert fingerprint_documents(corpus.documents(spark, [])).collect() == []
