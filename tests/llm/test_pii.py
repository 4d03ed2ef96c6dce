import ipaddress
import re

import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.entities import EntityFinder, iban_remainder, luhn_remainder
from holdfast.llm.names import GIVEN_NAMES
from holdfast.llm.pii import assign_surrogates, replace_pii
from holdfast.sources.tables import load_table
from tests.llm import corpus

# All names, numbers, addresses, keys and credentials in this file are synthetic test data.
KEY = "made-up key"
PII_CASES = {
    "to <Jo.Doe+news@mail.example.org>": (
        "email",
        r"to <[A-Z][a-z]\.[A-Z][a-z]{2}\+[a-z]{4}@[a-z.]{12}\.org>",
    ),
    "почта@пример.рф": ("email", r"[а-я]{5}@[а-я]{6}\.рф"),
    "+1 (202) 555-0143.": ("phone", r"\+1 \(\d{3}\) \d{3}-\d{4}\."),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "DE89 3704 0044 0532 0130 00": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    "078-05-1120": ("ssn", r"\d{3}-\d\d-\d{4}"),
    "203.0.113.77": ("ipv4", r"\d{3}\.\d\.\d{3}\.\d\d"),
    "2001:db8::8a2e:370": ("ipv6", "[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}"),
    "00:1A:2B:3C:4D:5E": ("mac", "[0-9A-F]{2}(:[0-9A-F]{2}){5}"),
    "AA-BB-CC-DD-EE-FF": ("mac", "[A-F]{2}(-[A-F]{2}){5}"),
    "+4915112345678": ("phone", r"\+49\d{11}"),
    "İsmail@example.com": ("email", r"[A-Z][a-z]{5}@[a-z]{7}\.com"),
    'TOKEN = "0123456789ABCDEF0123"!!': ("secret", 'TOKEN = "[0-9A-F]{20}"!!'),
    "password: madeUp12345678": ("secret", r"password: [a-z]{4}[A-Z][a-z]\d{8}"),
    "db://admin:madeUp1@localhost:5432": (
        "secret",
        r"db://[a-z]{5}:[a-z]{4}[A-Z][a-z]\d@localhost:5432",
    ),
    "eyJmadeupaa.madeupbb.madeupcc.": ("secret", r"eyJ([a-z]{8}\.){3}"),
    f"-----BEGIN PRIVATE KEY-----\n{'Made' * 16}\nUp==\n-----END PRIVATE KEY-----": (
        "secret",
        r"-----BEGIN PRIVATE KEY-----\n([A-Z][a-z]{3}){16}\n[A-Z][a-z]==\n-----END PRIVATE KEY-----",
    ),
    "at 221B Old Quill Street.": (
        "street",
        r"at [1-9]\d\d[A-D] [A-Z][a-z]{2} [A-Z][a-z]{4} Street\.",
    ),
    "12, rue de la Plume": ("street", r"[1-9]\d, rue de la [A-Z][a-z]{4}"),
    "in der Federstraße 7a": ("street", r"in der [A-Z][a-z]{4}straße [1-9][a-d]"),
    "Calle del Tintero, 40": ("street", r"Calle del [A-Z][a-z]{6}, [1-9]\d"),
}
NON_PII_TEXTS = (
    "Order 4111111111111112 of 2024-01-15 at 12:30:45 cost 1,234.50, see version 1.2.3.4.5 or 999.1.1.1 and std::cout.",
    "Anna went to Paris with Will. Meet @noon on 127.0.0.1, pi is 3.4111111111111111 and the token: expired.",
    "Quill Street is 3 miles down the road, at 2.5 Quill Road a mile. See ftp://guest@files or http://localhost:8080",
)


def run_replace_pii(spark, texts, key=KEY):
    return sorted(replace_pii(corpus.documents(spark, enumerate(texts)), key).collect())


def test_surrogates_preserve_entity_type_script_format_and_checksum_validity(spark):
    surrogates = {}
    for row, (original, (kind, pattern)) in zip(
        run_replace_pii(spark, PII_CASES), PII_CASES.items(), strict=True
    ):
        ((actual_kind, start, end, surrogate),) = row.replacements
        assert (
            actual_kind == kind
            and re.fullmatch(pattern, row.text)
            and original[start:end] not in row.text
        )
        assert row.text == original[:start] + surrogate + original[end:]
        surrogates[kind] = surrogate.replace(" ", "")
    assert (
        luhn_remainder(surrogates["card"]) == 0
        and iban_remainder(surrogates["iban"]) == 1
    )
    assert ipaddress.IPv4Address(surrogates["ipv4"]) and ipaddress.IPv6Address(
        surrogates["ipv6"]
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met John Quill . QUILL thanked Mary",
        "Dear Mrs. Quill",
        "Ольга Перова и Иван Перов",
    ]
    english, salutation, russian = (
        row.text.split() for row in run_replace_pii(spark, texts)
    )
    female_name, surname, _, male_name, *_ = english
    assert english == [
        female_name,
        surname,
        "met",
        male_name,
        surname,
        ".",
        surname.upper(),
        "thanked",
        female_name,
    ]
    assert salutation == ["Dear", "Mrs.", surname] and surname.istitle()
    assert (
        female_name.lower() in GIVEN_NAMES["LATIN", "female_name"]
        and male_name.lower() in GIVEN_NAMES["LATIN", "male_name"]
    )
    assert (
        russian[0].lower() in GIVEN_NAMES["CYRILLIC", "female_name"]
        and russian[1] == russian[4] + "а"
    )
    assert russian[3].lower() in GIVEN_NAMES["CYRILLIC", "male_name"] and re.fullmatch(
        "[А-Я][а-я]+ов", russian[4]
    )
    assert not {"Mary", "John", "Quill", "Ольга", "Иван", "Перов"} & {
        *english,
        *russian,
    }


def test_surrogates_are_consistent_across_formats_and_differ_by_key(spark):
    texts = [
        "+1 (202) 555-0143 Al@Example.com",
        "202.555.0143 al@example.com",
        "202-555-0144 al@example.org",
    ]

    def get_normalized_surrogates(key):
        rows = run_replace_pii(spark, texts, key)
        return [
            {
                re.sub(r"\W", "", replacement.surrogate).lower()
                for replacement in row.replacements
            }
            for row in rows
        ]

    baseline, reformatted, different = get_normalized_surrogates(KEY)
    assert (
        baseline == reformatted
        and len(
            baseline | different | get_normalized_surrogates("another made-up key")[0]
        )
        == 6
    )


def test_resolves_surrogate_collisions_in_small_value_spaces(spark):
    entities = [
        ("ipv4", f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}") for n in range(729)
    ]
    entities += [("female_name", name) for name in GIVEN_NAMES["GREEK", "female_name"]]
    entities += [("street", f"{number} avenue road") for number in range(1, 10)]
    assignments = assign_surrogates(
        corpus.table(spark, entities * 2, "kind string, identity string"), KEY
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(entities)
    assert len({value for row in assignments for value in row[1:]}) == 2 * len(entities)


def test_detects_adjacent_entities_separately():
    text = "+1 (202) 555-0143 203.0.113.77 4111111111111111 +44 20 7946 0958 198.51.100.1 a@example.com"
    (mentions,) = EntityFinder().mentions(pa.array([text])).values()
    assert [mention.kind for mention in mentions] == [
        "phone",
        "ipv4",
        "card",
        "phone",
        "ipv4",
        "email",
    ]


def test_edge_case_rows_and_non_pii_texts_are_unchanged(spark):
    rows = [
        *corpus.edge_case_rows(),
        *enumerate(NON_PII_TEXTS, 200),
        (299, "a." * 100_000 + " @ " + "1" * 100_000),
    ]
    long_text = corpus.make_text(60_000, seed=1)
    pii_rows = [
        (300, f"{long_text} a@example.com"),
        (300, f"{long_text} a@example.com"),
        (None, "😀 a@example.com"),
    ]
    documents = corpus.documents(spark, rows + pii_rows)
    documents = corpus.with_conflicting_columns(
        documents, "row", "edits", "replacements", "id_hash", "a.b"
    )
    result_df = replace_pii(documents, KEY)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "edits",
        "id_hash",
        "a.b",
        "replacements",
    ]
    actual = result_df.collect()
    (surrogate,) = {
        replacement.surrogate for row in actual for replacement in row.replacements
    }
    expected = rows + [
        (doc_id, text.replace("a@example.com", surrogate)) for doc_id, text in pii_rows
    ]
    assert corpus.sorted_tuples(row[:2] for row in actual) == corpus.sorted_tuples(
        expected
    )


def test_empty_table_and_missing_key(spark):
    assert run_replace_pii(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        run_replace_pii(spark, ["text"], key="")


def test_query_replaces_all_emails_phones_ips_and_tokens(spark, small_tables):
    pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    before = {
        row.doc_id: row.text
        for row in load_table(spark, small_tables, "documents").collect()
    }
    with pytest.warns(UserWarning, match="not set"):
        after = {
            row.doc_id: row.text
            for row in queries.pii_surrogates(spark, small_tables).collect()
        }
    originals, surrogates = (
        set(pattern.findall("\n".join(texts.values()))) for texts in (before, after)
    )
    assert (
        before.keys() == after.keys()
        and len(originals) == len(surrogates) > 0
        and not originals & surrogates
    )
