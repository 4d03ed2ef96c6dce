import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.license_templates import LicenseTemplate, standard_templates
from holdfast.llm.licenses import LicenseMatcher, scan_licenses
from holdfast.sources.tables import load_table
from tests.llm import corpus


@pytest.fixture(scope="module")
def matches():
    matcher = LicenseMatcher(standard_templates())
    return lambda text: matcher.matches(pa.array([text]))[0]


def dice(left, right):
    return (
        2
        * (Counter(pairwise(left)) & Counter(pairwise(right))).total()
        / (len(left) + len(right) - 2)
    )


def test_length_filter_keeps_all_brute_force_matches():
    rng, n_matched = random.Random(1), 0
    for _ in range(40):
        template = rng.choices("abcd", k=rng.randint(2, 12))
        texts = [rng.choices("abcde", k=rng.randint(0, 30)) for _ in range(15)]
        matcher = LicenseMatcher(
            [LicenseTemplate("made up", "test", " ".join(template))], threshold=0.65
        )
        for words, text_matches in zip(
            texts, matcher.matches(pa.array(map(" ".join, texts)))
        ):
            passages = (
                words[first : last + 1]
                for first, last in combinations(range(len(words)), 2)
            )
            assert bool(text_matches) == any(
                dice(passage, template) >= 0.65 for passage in passages
            )
            for *_, coefficient, start, end in text_matches:
                assert (
                    coefficient
                    == dice(" ".join(words)[start:end].split(), template)
                    >= 0.65
                )
            n_matched += bool(text_matches)
    assert 50 < n_matched < 550


def test_identifies_each_template_embedded_in_prose():
    templates = standard_templates()
    texts = [
        f"{corpus.make_text(20, seed=1)}. {template.text} {corpus.make_text(20, seed=2)}"
        for template in templates
    ]
    actual = LicenseMatcher(templates).matches(pa.array(texts))
    assert [[match[:3] for match in text_matches] for text_matches in actual] == [
        [(*template[:2], 1.0)] for template in templates
    ]


def test_edited_license_in_code_comment_takes_precedence_over_nested_notices(matches):
    license_text = max(
        (
            template.text
            for template in standard_templates()
            if template.license == "BSD-3-Clause"
        ),
        key=len,
    )
    edited_text = (
        license_text.replace("the copyright holder", "Made Up Widgets Ltd")
        .replace("\n", "\n * ")
        .upper()
    )
    ((name, _, coefficient, *_),) = matches(f"/* {edited_text} */ int main() {{}}")
    assert name == "BSD-3-Clause" and 0.9 < coefficient < 1


def test_spans_use_code_point_offsets_and_variants_are_normalized(matches):
    text = "日本語 😀 Released under the ＭＩＴ licence. Photos: all rights reserved"
    actual = {name: text[start:end] for name, _, _, start, end in matches(text)}
    assert actual == {
        "MIT": "Released under the ＭＩＴ licence",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }


def test_license_keywords_in_prose_do_not_match(matches):
    assert (
        matches(
            "She studied at MIT, where all rights are licensed under the terms of the faculty handbook."
        )
        == []
    )


def test_edge_case_rows(spark):
    rows = [
        *corpus.edge_case_rows(),
        (200, "all rights"),
        (201, "reserved"),
        (202, "All rights reserved. " * 3000),
    ]
    rows.append(
        (203, f"{corpus.make_text(60_000, seed=1)} SPDX-License-Identifier: MPL-2.0")
    )
    actual = scan_licenses(
        corpus.with_conflicting_columns(
            corpus.documents(spark, rows), "license", "matches"
        )
    ).collect()
    expected_licenses = {
        202: ("LicenseRef-All-Rights-Reserved", 3000),
        203: ("MPL-2.0", 1),
    }
    expected = [
        (doc_id, *expected_licenses.get(doc_id, (None, 0))) for doc_id, _ in rows
    ]
    assert corpus.sorted_tuples(
        (row.doc_id, row.license, len(row.matches)) for row in actual
    ) == corpus.sorted_tuples(expected)


def test_empty_table(spark):
    assert scan_licenses(corpus.documents(spark, [])).collect() == []


def test_query_flags_exactly_the_documents_with_license_notices(spark, small_tables):
    documents = load_table(spark, small_tables, "documents").collect()
    expected = {
        row.doc_id
        for row in documents
        if re.search("(?i)license|rights reserved", row.text)
    }
    actual = queries.license_matches(spark, small_tables).collect()
    assert (
        len(actual) == len(documents)
        and {row.doc_id for row in actual if row.license} == expected != set()
    )
