"""Detect licences anywhere in a text using the Dice coefficient of word bigrams.

Texts and templates get the same normalisation, which ignores case, punctuation, layout and spelling variants. A passage
of ``p`` bigrams that shares ``o`` with a template of ``t`` bigrams scores ``2o / (p + t)``. Meeting a threshold ``d``
requires ``o >= t * d / (2 - d)`` and ``p <= t * (2 - d) / d``. The first bound prunes nearly all templates using
document-level counts, and the second limits which passages are scored against the remaining ones. Neither bound
discards a passage that meets the threshold.

The templates are serialised with the tasks, so the job is a single scan with no shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, get

from holdfast.llm.batches import map_texts
from holdfast.llm.license_templates import LicenseTemplate, standard_templates
from holdfast.llm.ragged import lengths_to_offsets, lengths_to_row_indices, ranges
from holdfast.llm.segments import Segments, WordSplitter, flatten_bytes

THRESHOLD = 0.9

# Maps each canonical word to the variants used interchangeably with it in licence texts.
_WORD_VARIANTS = {
    "license": ("licence",),
    "licensed": ("licenced", "released", "distributed", "published", "available"),
    "sublicense": ("sublicence",),
    "version": ("v", "ver"),
    "holder": ("owner",),
    "http": ("https",),
}

_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "matches array<struct<license: string, category: string, dice: double, start: long, end: long>>"


class _Passage(NamedTuple):
    """A match spanning words ``first`` to ``last``. ``merit`` is the count of shared minus unshared bigrams."""

    merit: int
    dice: float
    template: int
    first: int
    last: int


class LicenseMatcher:
    """Matches arrays of texts against a fixed list of licence templates."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], threshold: float = THRESHOLD
    ) -> None:
        self._templates = list(templates)
        self._threshold = threshold
        self._splitter = WordSplitter()
        words = self._splitter.split(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = np.diff(words.offsets) - 1
        if not 0 < threshold <= 1 or not templates or self._sizes.min() < 1:
            raise ValueError(
                "A scan needs a threshold above 0 and at most 1, and templates of two words or more."
            )
        self._words = _normalise_words(words).unique()
        self._bigrams, codes = np.unique(
            self._known_bigrams(words)[1], return_inverse=True
        )
        self._counts = [
            Counter(codes[start:end].tolist())
            for start, end in pairwise(lengths_to_offsets(self._sizes))
        ]
        self._holders = lengths_to_row_indices(self._sizes)[np.argsort(codes)]
        self._holder_offsets = lengths_to_offsets(np.bincount(codes))
        self._least_overlaps = np.ceil(
            self._sizes * threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        ).astype(int)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches, best first, with licence, category, Dice coefficient and code-point span."""
        words = self._splitter.split(texts)
        positions, keys = self._known_bigrams(words)
        codes = np.searchsorted(self._bigrams, keys).clip(max=len(self._bigrams) - 1)
        in_templates = self._bigrams[codes] == keys
        positions, codes = positions[in_templates], codes[in_templates]
        offsets = np.searchsorted(positions, words.offsets)
        text_starts = flatten_bytes(texts)[1]

        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets)):
            idx = slice(offsets[row], offsets[row + 1])
            passages = [
                p
                for t in self._candidates(codes[idx])
                for p in self._passages(t, positions[idx], codes[idx])
            ]
            if selected := _select_non_overlapping(passages):
                spans = _to_char_spans(texts[row], words, selected, text_starts[row])
                results[row] = [
                    (*self._templates[p.template][:2], p.dice, *span)
                    for p, span in zip(selected, spans)
                ]
        return results

    def _known_bigrams(self, words: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key of each bigram within a text whose words are both in the template vocabulary."""
        word_ids = (
            pc.index_in(_normalise_words(words), self._words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_bigram_end = np.zeros(len(word_ids) + 1, bool)
        is_bigram_end[1:-1] = (word_ids[:-1] >= 0) & (word_ids[1:] >= 0)
        is_bigram_end[words.offsets] = False
        positions = np.flatnonzero(is_bigram_end) - 1
        return (
            positions,
            word_ids[positions].astype(np.int64) * len(self._words)
            + word_ids[positions + 1],
        )

    def _candidates(self, codes: np.ndarray) -> list[int]:
        """Return the indices of templates whose minimum overlap these bigrams could meet."""
        codes = np.unique(codes)
        starts = self._holder_offsets[codes]
        postings = self._holders[
            ranges(starts, self._holder_offsets[codes + 1] - starts)
        ]
        return np.flatnonzero(
            np.bincount(postings, minlength=len(self._sizes)) >= self._least_overlaps
        ).tolist()

    def _passages(
        self, template: int, positions: np.ndarray, codes: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best-scoring passage starting at each shared bigram, if it meets the threshold."""
        counts = self._counts[template]
        size = self._sizes[template]
        min_overlap = self._least_overlaps[template]
        is_shared = np.isin(codes, list(counts))
        positions = positions[is_shared]
        codes = codes[is_shared]
        stops = np.searchsorted(
            positions,
            positions
            + math.floor(
                size * (2 - self._threshold) / self._threshold + _ROUNDING_TOLERANCE
            ),
        )
        starts = np.flatnonzero(stops - np.arange(len(positions)) >= min_overlap)
        surplus_starts = _last_surplus_starts(codes, counts) if len(starts) else None
        for start in starts:
            overlaps = np.cumsum(surplus_starts[start : stops[start]] < start)
            lengths = positions[start : stops[start]] - positions[start] + 1
            dice_scores = 2 * overlaps / (lengths + size)
            best = dice_scores.argmax()
            if dice_scores[best] >= self._threshold:
                rank_score = 3 * overlaps[best] - lengths[best] - size
                yield _Passage(
                    rank_score,
                    dice_scores[best],
                    template,
                    positions[start],
                    positions[start + best] + 1,
                )


def _normalise_words(words: Segments) -> pa.Array:
    lowercased = pc.utf8_lower(
        pc.utf8_normalize(words.distinct.cast(pa.string()), "NFKC")
    )
    variants, canonical = zip(
        *(
            (variant, word)
            for word, aliases in _WORD_VARIANTS.items()
            for variant in aliases
        )
    )
    return pc.coalesce(
        pa.array(canonical).take(pc.index_in(lowercased, pa.array(variants))),
        lowercased,
    )


def _last_surplus_starts(codes: np.ndarray, counts: Counter) -> np.ndarray:
    """For each bigram occurrence, return the last passage start for which it exceeds the template's count, or -1."""
    seen, starts = defaultdict(list), []
    for position, code in enumerate(codes.tolist()):
        starts.append(
            seen[code][-counts[code]] if len(seen[code]) >= counts[code] else -1
        )
        seen[code].append(position)
    return np.array(starts)


def _select_non_overlapping(passages: list[_Passage]) -> list[_Passage]:
    """Greedily select non-overlapping passages by ``merit``, so a full licence text outranks a notice inside it."""
    selected, covered = [], set()
    for passage in sorted(
        passages, key=lambda p: (-p.merit, -p.dice, p.template, p.first)
    ):
        if covered.isdisjoint(span := range(passage.first, passage.last + 1)):
            covered.update(span)
            selected.append(passage)
    return selected


def _to_char_spans(
    text: pa.Scalar, words: Segments, passages: list[_Passage], text_start: int
) -> list[list[int]]:
    first_words, last_words = np.array(
        [(passage.first, passage.last) for passage in passages]
    ).T
    byte_ends = (
        words.starts[last_words]
        + pc.binary_length(words.distinct.take(words.codes[last_words])).to_numpy()
    )
    byte_to_char = lengths_to_offsets(
        np.frombuffer(text.as_buffer(), np.uint8) & 0xC0 != 0x80
    )
    return byte_to_char[
        np.stack([words.starts[first_words], byte_ends], axis=1) - text_start
    ].tolist()


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each document's best match (``license``, ``category``, ``dice``), plus all ``licenses`` and ``matches``.

    Match spans are in code points. Overlapping matches are ranked by shared minus unshared bigrams, with ties going to
    the earlier template. Texts that are null, empty or contain no licence have no matches and a null ``license``.
    Each input row produces one output row, so duplicate rows and null ids are preserved and empty input returns an
    empty result. Other columns are ignored.
    """
    matcher = LicenseMatcher(
        standard_templates() if templates is None else templates, threshold
    )
    scanned = map_texts(
        documents, lambda texts: [matcher.matches(texts)], _MATCHES_SCHEMA
    )
    best_match_cols = (
        get("matches", 0)[name].alias(name) for name in ("license", "category", "dice")
    )
    return scanned.select(
        "doc_id",
        *best_match_cols,
        array_distinct("matches.license").alias("licenses"),
        "matches",
    )
