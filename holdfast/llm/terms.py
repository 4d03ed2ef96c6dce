"""TF-IDF features for comparing documents with respect to a label: feature selection, term counts and weighting.

With the full vocabulary, nearest neighbors are documents on the same topic in the same language, since a few abusive
words barely affect cosine similarity. Only words that predict the label therefore get their own dimension. All other
words share an out-of-vocabulary (OOV) dimension, which distinguishes an isolated match in a long text from a text
with a high density of matches.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from holdfast.llm.batches import Batches, slice_batches
from holdfast.llm.block_max import SparseRows
from holdfast.llm.ragged import lengths_to_offsets, lengths_to_row_indices
from holdfast.llm.segments import Segments, WordSplitter

# A word is predictive if, at the lower confidence bound for this z-score, it raises the label's odds over the
# base odds by at least this ratio.
_Z_SCORE = 3.0
_MIN_ODDS_RATIO = 2.0

# A positive example containing this many selected words is explained and no longer counts as evidence for others.
_N_EXPLANATORY_WORDS = 8


class Vocabulary:
    """Maps lowercase words to term IDs. The last term is the OOV bucket."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = pa.array(words, pa.large_string())
        self._splitter = WordSplitter()

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the term counts for each text."""
        words = self._splitter.split(texts)
        term_ids = (
            pc.index_in(_lower_case(words), self.words)
            .fill_null(len(self.words))
            .to_numpy()[words.codes]
        )
        in_vocab_indices = np.flatnonzero(term_ids < len(self.words))
        rows = np.searchsorted(words.offsets, in_vocab_indices, side="right") - 1
        oov_counts = np.diff(words.offsets) - np.bincount(rows, minlength=len(texts))
        return self._summed(
            np.concatenate([rows, np.arange(len(texts))]),
            np.concatenate(
                [term_ids[in_vocab_indices], np.full(len(texts), len(self.words))]
            ),
            np.concatenate([np.ones(len(in_vocab_indices)), oov_counts]),
            len(texts),
        )

    def recount(
        self, counts: SparseRows, source_vocabulary: "Vocabulary"
    ) -> SparseRows:
        """Remap term counts from a larger vocabulary to this one."""
        term_ids = np.append(
            pc.index_in(source_vocabulary.words, self.words).fill_null(len(self.words)),
            len(self.words),
        )
        return self._summed(
            lengths_to_row_indices(counts.sizes),
            term_ids[counts.terms],
            counts.weights,
            len(counts.sizes),
        )

    def inverse_frequencies(self, texts_df: DataFrame) -> np.ndarray:
        """Compute the smoothed IDF of each term over all texts."""

        def count_doc_frequencies(batches: Batches) -> Batches:
            doc_counts = np.zeros(len(self.words) + 1, np.int64)
            for batch in slice_batches(batches):
                doc_counts += np.bincount(
                    self.counts(batch["text"]).terms, minlength=len(doc_counts)
                )
            yield pa.record_batch(
                {
                    "term": np.flatnonzero(doc_counts),
                    "holders": doc_counts[doc_counts > 0],
                }
            )

        partial_counts_df = texts_df.select("text").mapInArrow(
            count_doc_frequencies, "term long, holders long"
        )
        counts_by_term = dict(
            partial_counts_df.groupBy("term").agg(F.sum("holders")).collect()
        )
        doc_frequencies = np.array(
            [counts_by_term.get(term_id, 0) for term_id in range(len(self.words) + 1)]
        )
        return 1 + np.log((1 + texts_df.count()) / (1 + doc_frequencies))

    def _summed(
        self, rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, n_rows: int
    ) -> SparseRows:
        n_terms = len(self.words) + 1
        is_nonzero = counts > 0
        flat_indices, inverse = np.unique(
            (rows * n_terms + term_ids)[is_nonzero], return_inverse=True
        )
        sizes = np.bincount(flat_indices // n_terms, minlength=n_rows)
        return SparseRows(
            flat_indices % n_terms,
            np.bincount(inverse, counts[is_nonzero]).astype(float),
            lengths_to_offsets(sizes),
        )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with sublinear term frequency, ``(1 + log(count)) * idf``."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = lengths_to_row_indices(counts.sizes)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def select_predictive_words(
    examples_df: DataFrame, base_rate: float, max_words: int
) -> Vocabulary:
    """Select words that predict label 1 from ``text`` and ``label`` rows, highest Wilson lower bound first."""
    splitter = WordSplitter()

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = splitter.split(batch["text"])
            lowercased = _lower_case(words).dictionary_encode()
            codes = lowercased.indices.to_numpy().astype(np.int64)[words.codes]
            flat_indices = np.sort(
                codes * len(batch) + lengths_to_row_indices(np.diff(words.offsets))
            )
            word_ids, rows = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(batch)
            )
            positives = np.bincount(word_ids, batch["label"].to_numpy()[rows]).astype(
                np.int64
            )
            distinct_words = lowercased.dictionary.cast(pa.string())
            yield pa.record_batch(
                {
                    "word": distinct_words,
                    "positives": positives,
                    "holders": np.bincount(word_ids),
                }
            )

    partial_counts_df = examples_df.mapInArrow(
        count_doc_frequencies, "word string, positives long, holders long"
    )
    scored_df = partial_counts_df.groupBy("word").agg(
        _wilson_lower_bound(F.sum("positives"), F.sum("holders")).alias("rate")
    )
    selected_df = (
        scored_df.where(col("rate") > _min_positive_rate(base_rate))
        .orderBy(desc("rate"), "word")
        .limit(max_words)
    )
    return Vocabulary([row.word for row in selected_df.collect()])


def drop_redundant_words(
    vocabulary: Vocabulary, counts: SparseRows, labels: np.ndarray, base_rate: float
) -> Vocabulary:
    """Keep the words that remain predictive after excluding positive examples explained by higher-ranked words.

    Otherwise, a heavily duplicated example would add every rare word it contains to the vocabulary.
    """
    rows_by_term = lengths_to_row_indices(counts.sizes)[np.argsort(counts.terms)]
    offsets = lengths_to_offsets(
        np.bincount(counts.terms, minlength=len(vocabulary.words))
    )
    selected_words = []
    n_selected = np.zeros(len(labels), int)
    for word, (start, end) in zip(vocabulary.words.to_pylist(), pairwise(offsets)):
        rows = rows_by_term[start:end]
        remaining_labels = labels[rows][
            (labels[rows] == 0) | (n_selected[rows] < _N_EXPLANATORY_WORDS)
        ]
        if len(remaining_labels) and _wilson_lower_bound(
            remaining_labels.sum(), len(remaining_labels)
        ) > _min_positive_rate(base_rate):
            selected_words.append(word)
            n_selected[rows] += 1
    return Vocabulary(selected_words)


def _lower_case(words: Segments) -> pa.Array:
    return pc.utf8_lower(words.distinct.cast(pa.large_string()))


def _wilson_lower_bound(
    positives: Column | float, total: Column | float
) -> Column | float:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _Z_SCORE
    return (
        positives
        + z**2 / 2
        - z * (positives * (1 - positives / total) + z**2 / 4) ** 0.5
    ) / (total + z**2)


def _min_positive_rate(base_rate: float) -> float:
    return _MIN_ODDS_RATIO * base_rate / (1 + (_MIN_ODDS_RATIO - 1) * base_rate)
