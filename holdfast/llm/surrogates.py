"""Generate PII surrogates deterministically from a secret key, preserving entity type, gender, script and format."""

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Sequence

from holdfast.llm.entities import (
    CARD,
    EMAIL,
    IBAN,
    IPV4,
    IPV6,
    MAC,
    PHONE,
    SECRET,
    SSN,
    STREET,
    iban_remainder,
    luhn_remainder,
)
from holdfast.llm.names import (
    FEMALE_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    NAME,
    CONSONANTS_AND_VOWELS,
    STREET_PARTICLES,
    STREET_WORDS,
)

# Widen the format each time this many collisions occur, since its value space may be nearly exhausted.
_ATTEMPTS_PER_WIDTH = 4

_NAME_KINDS = (FEMALE_NAME, MALE_NAME, NAME)
_OCTETS_BY_DIGITS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output cannot be predicted or linked to the entity without the key."""

    def __init__(self, key: bytes, *seed_parts: object) -> None:
        self._seed = hmac.digest(
            key, "\0".join(map(str, seed_parts)).encode(), "sha256"
        )
        self._count = 0

    def pick(self, options: Sequence) -> object:
        self._count += 1
        return options[
            int.from_bytes(hmac.digest(self._seed, self._count.to_bytes(8), "sha256"))
            % len(options)
        ]

    def alike(self, text: str, alphabet: str | None = None) -> str:
        """Randomize digits and letters. Letters come from ``alphabet`` if given, or else keep their script and case."""
        return "".join(
            self.pick(
                alphabet
                if alphabet and char.isalpha()
                else _substitute_characters(char)
            )
            for char in text
        )


def surrogate(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """Generate a surrogate identity for an entity. Increment ``attempt`` to get another candidate."""
    rng = _KeyedRandom(key, kind, identity, attempt)
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    if kind in _NAME_KINDS:
        return _generate_name(rng, kind, identity, extra_width)
    if kind == EMAIL:
        address, _, tld = identity.rpartition(".")
        return f"{rng.alike(address.replace('@', '0' * extra_width + '@'))}.{tld}"
    if kind == IPV4:
        octet_ranges = (
            range(1, 255) if extra_width else _OCTETS_BY_DIGITS[len(octet)]
            for octet in identity.split(".")
        )
        return ".".join(str(rng.pick(options)) for options in octet_ranges)
    if kind == IPV6:
        randomized = re.sub(
            "[^:]+",
            lambda match: rng.pick("123456789") + rng.alike(match[0][1:], "abcdef"),
            identity,
        )
        return str(ipaddress.ip_address(randomized))
    if kind == STREET:
        return " ".join(
            _generate_street_word(rng, word, extra_width) for word in identity.split()
        )
    if kind == CARD:
        payload = identity[:2] + rng.alike(identity[2:-1])
        return payload + str(-luhn_remainder(payload + "0") % 10)
    if kind == IBAN:
        country = identity[:2]
        account = rng.alike(identity[4:])
        return f"{country}{98 - iban_remainder(country + '00' + account):02}{account}"
    if kind in (PHONE, SSN):
        return rng.pick("234578") + rng.alike(identity[1:] + "0" * extra_width)
    is_hex = kind == MAC or kind == SECRET and re.fullmatch("[0-9a-f]+", identity)
    return rng.alike(identity + "0" * extra_width, "abcdef" if is_hex else None)


def written_like(mention: str, kind: str, identity: str) -> str:
    """Format a surrogate identity to match the case and layout of the mention it replaces."""
    if kind == STREET:
        words = iter(identity.split())
        return re.sub(
            "[^ ,]+", lambda match: _match_case(match[0], next(words)), mention
        )
    alnum_chars = [char for char in identity if char.isalnum()]
    if kind in (*_NAME_KINDS, IPV4, IPV6) or len(alnum_chars) != sum(
        map(str.isalnum, mention)
    ):
        return (
            identity.upper()
            if mention.isupper()
            else identity.title() if kind in _NAME_KINDS else identity
        )
    replacements = iter(alnum_chars)
    formatted = (next(replacements) if char.isalnum() else char for char in mention)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(mention, formatted)
    )


def _match_case(original: str, word: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(word)), word)
    )


def _generate_street_word(rng: _KeyedRandom, word: str, extra_width: int) -> str:
    """Generate a surrogate house number or street name, preserving street types and particles."""
    if word in STREET_PARTICLES or any(
        word in words for words in STREET_WORDS.values()
    ):
        return word
    if word[0].isdigit():
        return rng.pick("123456789") + rng.alike("0" * extra_width + word[1:], "abcd")
    suffix = next(filter(word.endswith, STREET_WORDS["german"]), "")
    return rng.alike(word.removesuffix(suffix)) + suffix


def _generate_name(rng: _KeyedRandom, kind: str, name: str, extra_width: int) -> str:
    script = _unicode_script(name[0])
    if (script, kind) in GIVEN_NAMES:
        return "-".join(
            rng.pick(GIVEN_NAMES[script, kind]) for _ in range(1 + extra_width)
        )
    if script not in CONSONANTS_AND_VOWELS:
        return rng.alike(name + name[0] * extra_width)
    return "".join(
        rng.pick(CONSONANTS_AND_VOWELS[script][i % 2])
        for i in range((max(len(name), 5) | 1) + 2 * extra_width)
    )


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _substitute_characters(char: str) -> Sequence[str]:
    """Return the valid replacements for a character. Vowels map to vowels to keep words pronounceable."""
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if char.isalpha() and _unicode_script(char) in CONSONANTS_AND_VOWELS:
        consonants, vowels = CONSONANTS_AND_VOWELS[_unicode_script(char)]
        options = (
            vowels
            if unicodedata.normalize("NFD", char.lower())[0] in vowels
            else consonants
        )
        return options.upper() if char.isupper() else options
    char_class = _unicode_script(char), unicodedata.category(char)
    candidates = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return [
        other
        for other in candidates
        if (_unicode_script(other), unicodedata.category(other)) == char_class
    ]
