"""Vectorized splitting of text batches into words or pre-tokens by character class.

Segments repeat often, so they are dictionary-encoded and expensive work runs once per distinct segment.
"""

import re
import sys
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from holdfast.llm.ragged import lengths_to_offsets

# The byte-level BPE pre-tokenization pattern, and the contraction suffixes it keeps attached to an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)

# Use a plain dict because a function wrapped by functools.cache cannot be pickled by value for the executors.
_class_table_cache: dict[tuple[str, ...], np.ndarray] = {}


class Segments(NamedTuple):
    """Dictionary-encoded segments of a batch of texts, in their original order.

    Attributes:
        distinct: The distinct segments, as bytes.
        codes: Each segment's index into ``distinct``.
        starts: Each segment's starting byte offset in the concatenated texts.
        offsets: Text ``i`` has the segments from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def strings(self) -> list[str]:
        return (
            self.distinct.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged numeric array to an Arrow binary array with one value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_class_table(*char_classes: str) -> np.ndarray:
    """Return a lookup table from code point to the 1-based index of its regex character class, or 0 if none matches.

    Uses the ``tokenizers`` regex engine because Python's tables follow a different Unicode version.
    """
    if char_classes in _class_table_cache:
        return _class_table_cache[char_classes]
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    chunks = [
        all_chars[start : start + 2**16] for start in range(0, len(all_chars), 2**16)
    ]
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, char_class in enumerate(char_classes, 1):
        matched_chars = "".join(
            map(
                normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str,
                chunks,
            )
        )
        class_table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = class_id
    return _class_table_cache.setdefault(char_classes, class_table)


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _build_segments(
    values: pa.Array, starts: np.ndarray, text_offsets: np.ndarray
) -> Segments:
    encoded = values.dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_offsets),
    )


def _find_runs(
    data: np.ndarray, text_offsets: np.ndarray, mask: np.ndarray
) -> Segments:
    """Find the maximal runs of bytes selected by ``mask`` within each text."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return _build_segments(
        to_binary_array(data[mask], lengths_to_offsets(ends - starts)),
        starts,
        text_offsets,
    )


def split_on_whitespace(texts: pa.Array) -> Segments:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return _find_runs(
        lowercased, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


class WordSplitter:
    """Splits texts into runs of Unicode letters, marks and numbers in any script."""

    def __init__(self) -> None:
        self._table = _get_class_table(r"\p{L}\p{M}\p{N}")

    def split(self, texts: pa.Array) -> Segments:
        data, offsets = flatten_bytes(texts)
        return _find_runs(data, offsets, _classify_bytes(data, self._table) != _OTHER)


class PreTokenizer:
    """Splits texts into matches of :data:`SPLIT_PATTERN`, after isolating special tokens."""

    def __init__(self, special_tokens: tuple[bytes, ...] = ()) -> None:
        self._table = _get_class_table(r"\p{L}", r"\p{N}", r"\s")
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, texts: pa.Array) -> Segments:
        data, offsets = flatten_bytes(texts)
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, int).ravel()
        ] = True

        classes = _classify_bytes(data, self._table)
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        _detach_last_whitespace(
            data, classes == _WHITE_SPACE, is_hard_boundary, is_split
        )
        _attach_contractions(data, is_hard_boundary, is_split)
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        split_offsets = np.flatnonzero(is_split)
        return _build_segments(
            to_binary_array(data, split_offsets), split_offsets[:-1], offsets
        )

    def _special_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if self._special is None:
            return []
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data.data, start, end)
        ]


def _detach_last_whitespace(
    data: np.ndarray,
    is_space: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_split: np.ndarray,
) -> None:
    """Split the last character off each whitespace run that precedes text. If it is U+0020, attach it to that text."""
    last_positions = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    last_bytes = data[last_positions]
    is_split[last_positions[last_bytes == 0x20] + 1] = False
    continuations = np.flatnonzero(last_bytes >= 0x80)
    while len(continuations):
        last_positions[continuations] -= 1
        continuations = continuations[data[last_positions[continuations]] < 0xC0]
    is_split[last_positions] = True


def _attach_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Where a pre-token starts with an apostrophe and a contraction suffix follows, move the split after the suffix."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
