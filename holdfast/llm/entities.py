"""Detection of personal data (PII) and secrets in text.

A mention has a *kind* and an *identity*: its value normalised for case and formatting, so that all variants of an
entity compare equal. Numbers with a check digit must pass validation, to avoid false positives such as order numbers.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from holdfast.llm.names import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    NAME,
    STREET_PARTICLES,
    STREET_WORDS,
    TITLES,
)

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
IPV4 = "ipv4"
IPV6 = "ipv6"
MAC = "mac"
SECRET = "secret"
STREET = "street"

# Issuer prefixes of the major card networks.
_CARD_PREFIX_PATTERN = "2[2-7]|3[04-9]|4|5[0-8]|6[0-7]"


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    identity: str


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _lower(value: str) -> str:
    """Lowercase a string, preserving its length. Only the dotted capital I would expand to two characters."""
    return value.replace("İ", "i").lower()


def _normalise_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value)).lower()


def _normalise_card(value: str) -> str | None:
    digits = _normalise_alphanumeric(value)
    return (
        digits
        if re.match(_CARD_PREFIX_PATTERN, digits) and not luhn_remainder(digits)
        else None
    )


def _normalise_iban(value: str) -> str | None:
    return (
        _normalise_alphanumeric(value)
        if iban_remainder(_normalise_alphanumeric(value)) == 1
        else None
    )


def _normalise_phone(value: str) -> str | None:
    return (
        _normalise_alphanumeric(value)
        if len(_normalise_alphanumeric(value)) >= 7
        else None
    )


def _normalise_ip_address(value: str) -> str | None:
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        return None
    return (
        None
        if str(address) in ("0.0.0.0", "127.0.0.1", "255.255.255.0")
        else str(address)
    )


def _normalise_secret(value: str) -> str:
    return value.lower() if re.fullmatch("[0-9A-Fa-f]+", value) else value


def _remove_whitespace(value: str) -> str:
    return "".join(value.split())


def _normalise_street(value: str) -> str:
    return _lower(value).replace(",", "")


class _DetectionRule(NamedTuple):
    """A regex rule that matches ``context`` followed by ``value``. Only the value is captured for replacement.

    ``not_after`` and ``not_before`` are negative lookbehind and lookahead patterns. A text is searched only if it
    matches the ``hint`` prefilter, which defaults to the context followed by the value.
    """

    kind: str
    identity: Callable[[str], str | None]
    context: str
    value: str
    not_after: str = r"\w"
    not_before: str = r"\w"
    hint: str | None = None


_SECRET_NAME_PATTERN = (
    "(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"
)
_SECRET_LABEL_PATTERN = _SECRET_NAME_PATTERN + r"""["']?[ \t]{0,3}[=:][ \t]{0,3}"""
_COUNTRY_CODE_PATTERN = r"\+(?:[17]|[0-9]{3}\b|[0-9]{2})[ .-]?"
_NAME_WORD_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+){0,3}"


def _build_street_rule() -> _DetectionRule:
    """Build the street address rule, in each language's word order.

    A house number is required, because a street name alone is not a personal address.
    """
    street_types = {
        language: "|".join(words) for language, words in STREET_WORDS.items()
    }
    english_types = street_types["english"].title()
    name = f"{_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN}){{0,2}}"
    name_with_particles = f"(?:(?:{'|'.join(STREET_PARTICLES)}) ){{0,2}}{name}"
    number = "[1-9][0-9]{0,4}[A-Da-d]?"
    prefilter_by_pattern = {
        f"{number} {name} (?:{english_types})": rf"[0-9][A-Da-d]? [^0-9\n.]+ (?:{english_types})\b",
        f"{number},? (?i:{street_types['french']}) {name_with_particles}": f"[0-9][A-Da-d]?,? (?i:{street_types['french']}) ",
        f"{_NAME_WORD_PATTERN}(?:{street_types['german']}) {number}": f"(?:{street_types['german']}) [1-9]",
        f"(?i:{street_types['spanish']}) {name_with_particles},? {number}": rf"(?i:{street_types['spanish']}) [^0-9\n.]+ [1-9]",
    }
    pattern = "|".join(prefilter_by_pattern)
    prefilter = "|".join(prefilter_by_pattern.values())
    return _DetectionRule(
        STREET, _normalise_street, "", pattern, r"\w|\d[.,]", r"\w|[.,]\d", prefilter
    )


# When mentions overlap, the one that starts first is kept. Ties are broken by rule order.
_RULES = (
    _DetectionRule(
        EMAIL,
        _lower,
        "",
        r"\w[\w.+%-]{0,127}+@[\w.-]{1,253}\.\p{L}{2,}",
        not_before="@",
        hint="@",
    ),
    _DetectionRule(
        SECRET,
        _normalise_secret,
        _SECRET_LABEL_PATTERN + "[\"']",
        r"""[^\s"']{6,}""",
        "@",
        "[^\"']",
    ),
    _DetectionRule(
        SECRET,
        _normalise_secret,
        _SECRET_LABEL_PATTERN,
        r"[A-Za-z_+/-]{0,40}[0-9][A-Za-z0-9_+/-]{7,}",
        "@",
    ),
    _DetectionRule(SECRET, _normalise_secret, "AKIA|ASIA", "[A-Z0-9]{16}"),
    _DetectionRule(
        SECRET,
        _normalise_secret,
        "gh[pousr]_|sk-|sk_live_|xox[abprs]-|AIza|Bearer ",
        r"[A-Za-z0-9_.-]{19,}[A-Za-z0-9]",
    ),
    _DetectionRule(SECRET, _normalise_secret, '"', "[0-9A-Fa-f]{32,}", "@", '[^"]'),
    _DetectionRule(
        SECRET,
        _normalise_secret,
        "eyJ",
        r"[A-Za-z0-9_-]{8,512}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
        hint="eyJ",
    ),
    _DetectionRule(
        SECRET,
        _normalise_secret,
        "://",
        r"[^\s:/@]{0,64}:[^\s/@]{1,256}",
        "@",
        r"[^@]|\Z",
        r"://[^\s/@]+@",
    ),
    _DetectionRule(
        SECRET,
        _remove_whitespace,
        r"PRIVATE KEY-----\s+",
        r"[A-Za-z0-9+/]{32,}(?:\r?\n[A-Za-z0-9+/]+)*",
        "@",
    ),
    _DetectionRule(
        CARD,
        _normalise_card,
        "",
        r"[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        r"[\w+]|\d\.",
    ),
    _DetectionRule(
        IBAN,
        _normalise_iban,
        "",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ),
    _DetectionRule(
        SSN,
        _normalise_alphanumeric,
        "",
        "[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}",
        r"\w|\d-",
        r"\w|-\d",
    ),
    _DetectionRule(
        PHONE,
        _normalise_phone,
        r"(?:\+?1[ .-]?)?",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}",
        r"\w|\d[.-]",
    ),
    _DetectionRule(
        PHONE,
        _normalise_phone,
        _COUNTRY_CODE_PATTERN,
        r"\(?[0-9]{1,12}\)?(?:[ .-][0-9]{2,8}){0,4}",
        not_before=r"\w|[.-]\d",
    ),
    _DetectionRule(
        IPV4,
        _normalise_ip_address,
        "",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        r"\w|\d\.",
        r"\w|\.\d",
    ),
    _DetectionRule(
        MAC,
        _normalise_alphanumeric,
        "",
        "[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}",
        r"\w|\w[:-]",
        r"[:-]?\w",
    ),
    _DetectionRule(
        IPV6,
        _normalise_ip_address,
        "",
        "[0-9A-Fa-f]{3,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
        r"\w|\w:",
        r":?\w",
    ),
    _build_street_rule(),
)


class EntityFinder:
    """Finds entity mentions. A fast regex prefilter selects candidate texts for each rule; only those are searched."""

    def __init__(self) -> None:
        self._patterns = [
            regex.compile(
                f"(?<!{rule.not_after})(?:{rule.context})({rule.value})(?!{rule.not_before})"
            )
            for rule in _RULES
        ]
        self._given = {
            name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
        }
        self._titles = {
            title: kind for kind, titles in TITLES.items() for title in titles
        }
        given_pattern, title_pattern = (
            "|".join(map(str.title, words)) for words in (self._given, self._titles)
        )
        self._name_hint = rf"(?:{given_pattern}|(?:{title_pattern})\.?) \p{{Lu}}"
        self._person = regex.compile(
            rf"\b(?:(?:(?P<title>{title_pattern})\.? )+|(?=(?:{given_pattern}) (?:\p{{Lu}}\. )?{_NAME_WORD_PATTERN}))"
            rf"(?P<word>{_NAME_WORD_PATTERN})(?: (?:\p{{Lu}}\. )?(?P<word>{_NAME_WORD_PATTERN})){{0,2}}"
        )
        self._capitalised = regex.compile(
            rf"\b(?:{_NAME_WORD_PATTERN}|\p{{Lu}}{{2,}})\b"
        )

    def mentions(self, texts: pa.Array) -> dict[int, list[Mention]]:
        """Return sorted, non-overlapping mentions keyed by row index, omitting rows that have none."""
        mentions_by_row = {}
        for rule, pattern in zip(_RULES, self._patterns):
            for row, text in _iter_matching_texts(
                texts, rule.hint or f"(?:{rule.context})(?:{rule.value})"
            ):
                for match in pattern.finditer(text):
                    if (identity := rule.identity(match[1])) and any(
                        map(str.isalnum, identity)
                    ):
                        mentions_by_row.setdefault(row, []).append(
                            Mention(*match.span(1), rule.kind, identity)
                        )
        for row, text in _iter_matching_texts(texts, self._name_hint):
            mentions_by_row.setdefault(row, []).extend(self._names(text))
        return {
            row: list(_drop_overlapping_mentions(mentions))
            for row, mentions in mentions_by_row.items()
            if mentions
        }

    def _names(self, text: str) -> Iterator[Mention]:
        """Yield person names that have a title or a known given name, and their other occurrences in the text."""
        kind_by_name = {}
        for person in self._person.finditer(text):
            *given_names, surname = map(_lower, person.captures("word"))
            title_kind = min(
                (self._titles[title.lower()] for title in person.captures("title")),
                default=NAME,
            )
            kind_by_name |= {
                name: self._given.get(name, title_kind) for name in given_names
            }
            kind_by_name.setdefault(_stem(surname), self._given.get(surname, NAME))
        for word in self._capitalised.finditer(text):
            lowered = _lower(word[0])
            name = lowered if lowered in kind_by_name else _stem(lowered)
            if name in kind_by_name:
                end = word.end() - (len(lowered) - len(name))
                yield Mention(
                    word.start(),
                    end,
                    kind_by_name[name] if name == lowered else NAME,
                    name,
                )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    rows = np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()
    return ((row, texts[row].as_py()) for row in rows)


def _stem(name: str) -> str:
    suffixes = (
        suffix
        for suffix in GENDERED_ENDINGS
        if name.endswith(suffix) and len(name) > len(suffix) + 1
    )
    return name.removesuffix(next(suffixes, ""))


def _drop_overlapping_mentions(mentions: list[Mention]) -> Iterator[Mention]:
    previous_end = 0
    for mention in sorted(mentions, key=lambda m: m.start):
        if mention.start >= previous_end:
            previous_end = mention.end
            yield mention
