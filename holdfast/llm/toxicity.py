"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Neighbours are found by exact TF-IDF cosine search (:mod:`holdfast.llm.terms`) over a block-max inverted index
(:mod:`holdfast.llm.block_max`). Their distance-weighted vote is calibrated to a probability by Platt scaling
(Platt, 1999), fitted on the leave-one-out votes of the examples.

The examples are a bounded sample of the labelled documents, so the index fits in the task closure and scoring takes
one scan with no shuffle. Document frequencies are computed over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, size, xxhash64

from holdfast.llm.batches import Batches, apply_text_udf, map_texts, select_texts
from holdfast.llm.block_max import BlockMaxIndex, SparseRows
from holdfast.llm.ragged import lengths_to_offsets
from holdfast.llm.samples import bounded_sample
from holdfast.llm.terms import (
    Vocabulary,
    select_predictive_words,
    tf_idf,
    drop_redundant_words,
)
from holdfast.runtime import checkpointed

THRESHOLD = 0.5

_MAX_EVIDENCE_EXAMPLES = 3
_DISTANCE_FLOOR = 0.1
_CALIBRATION_STEPS = 100
_ASSESSMENT_SCHEMA = "score double, words array<string>, evidence array<struct<example: long, cosine: double, toxic: double>>"


@dataclass(frozen=True)
class KnnToxicityEstimator:
    """Estimator that fits a :class:`ToxicityModel`.

    Attributes:
        neighbours: Number of nearest examples that vote.
        max_examples: Maximum number of labelled documents to sample.
        max_postings: Approximate limit on total postings in the index, enforced by hash-based downsampling.
        max_words: Maximum number of words with a dedicated term in the vocabulary.
    """

    neighbours: int = 15
    max_examples: int = 200_000
    max_postings: int = 4_000_000
    max_words: int = 20_000

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Other label values and labels with no matching document are ignored. A document with conflicting labels is
        treated as toxic. If there are no toxic examples, every score is 0.
        """
        texts = select_texts(documents)
        label = F.max("toxic").cast("int").alias("label")
        doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(label)
        matched_labels = checkpointed(doc_labels.join(texts, "doc_id", "left_semi"))
        sample = checkpointed(
            bounded_sample(matched_labels, "doc_id", self.max_examples)
        )
        toxic_rate = sample.agg(avg("label")).first()[0] or 0.0
        labelled_df = texts.join(broadcast(sample), "doc_id")

        candidates = select_predictive_words(labelled_df, toxic_rate, self.max_words)
        term_counts_df = self._counted(labelled_df, candidates)
        table = term_counts_df.toArrow()
        counts = _to_sparse_counts(table)
        is_toxic = table["label"].to_numpy()
        vocabulary = drop_redundant_words(candidates, counts, is_toxic, toxic_rate)
        idf = vocabulary.inverse_frequencies(texts)
        vectors = tf_idf(vocabulary.recount(counts, candidates), idf)
        examples = _ExampleIndex(
            vectors, is_toxic, table["doc_id"].to_numpy(), self.neighbours
        )

        def compute_leave_one_out_votes(batches: Batches) -> Batches:
            for batch in batches:
                batch_vectors = tf_idf(
                    vocabulary.recount(_to_sparse_counts(batch), candidates), idf
                )
                votes = examples.vote(
                    *examples.nearest(batch_vectors),
                    own_labels=batch["label"].to_numpy(),
                )
                yield pa.record_batch({"vote": votes, "label": batch["label"]})

        calibration_data = term_counts_df.mapInArrow(
            compute_leave_one_out_votes, "vote double, label int"
        ).toArrow()
        calibration_data = calibration_data.sort_by(
            [("vote", "ascending"), ("label", "ascending")]
        )
        coefficients = _fit_platt_scaling(
            calibration_data["vote"].to_numpy(), calibration_data["label"].to_numpy()
        )
        return ToxicityModel(vocabulary, idf, examples, *coefficients)

    def _counted(self, labelled_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return one row per example with its ``terms`` and ``counts``, downsampled to about ``max_postings``."""

        def count_terms(texts: pa.Array) -> list[pa.Array]:
            terms, counts, offsets = vocabulary.counts(texts)
            return [
                pa.ListArray.from_arrays(offsets, values) for values in (terms, counts)
            ]

        term_counts = apply_text_udf(
            "text", count_terms, "terms array<long>, counts array<double>"
        )
        deduped = (
            labelled_df.withColumn("held", term_counts)
            .groupBy("doc_id", "label")
            .agg(F.min("held").alias("held"))
        )
        term_counts_df = checkpointed(deduped.select("doc_id", "label", "held.*"))
        n_postings = term_counts_df.agg(F.sum(size("terms"))).first()[0] or 1
        return term_counts_df.where(
            pmod(xxhash64("doc_id"), lit(n_postings)) < self.max_postings
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. Scores depend only on the text, so identical texts get identical scores."""

    vocabulary: Vocabulary
    inverse_frequencies: np.ndarray
    examples: _ExampleIndex
    slope: float
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each document, returning ``doc_id``, ``score``, ``predicted`` and an explanation.

        ``words`` lists the text's in-vocabulary words. ``evidence`` lists the nearest examples, grouped by identical
        vector, with each group's smallest id, cosine similarity and toxic fraction. Ties are broken by the sort
        order of the vectors.

        A text that is null or has no words has no neighbours and is scored as a vote of 0. Each input row produces
        one output row, so duplicates and null ids are preserved and empty input gives an empty result. Other
        columns are ignored.
        """
        scored = map_texts(documents, self._assess, _ASSESSMENT_SCHEMA)
        predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "words", "evidence")

    def rejects(self, text: Column | str = "text") -> Column:
        """Return a filter predicate that is true when the text is predicted toxic."""
        return (
            apply_text_udf(text, lambda texts: self._assess(texts)[:1], "score double")[
                "score"
            ]
            >= THRESHOLD
        )

    def _assess(self, texts: pa.Array) -> list:
        counts = self.vocabulary.counts(texts)
        nearest, cosines = self.examples.nearest(
            tf_idf(counts, self.inverse_frequencies)
        )
        scores = _sigmoid(
            self.slope * self.examples.vote(nearest, cosines) + self.intercept
        )
        is_word = counts.terms < len(self.vocabulary.words)
        words = self.vocabulary.words.take(counts.terms[is_word])
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_word)[counts.offsets], words
        )
        return [
            scores,
            word_lists,
            self.examples.evidence(
                nearest[:, :_MAX_EVIDENCE_EXAMPLES], cosines[:, :_MAX_EVIDENCE_EXAMPLES]
            ),
        ]


class _ExampleIndex:
    """Index of labelled examples. Identical vectors share one entry, which votes with their toxic fraction."""

    def __init__(
        self,
        vectors: SparseRows,
        labels: np.ndarray,
        doc_ids: np.ndarray,
        neighbours: int,
    ) -> None:
        entries, entry_ids = vectors.distinct()
        self._index = BlockMaxIndex(entries)
        self._neighbours = neighbours
        # Append an empty sentinel entry for missing neighbours, which have index -1.
        self._sizes = np.bincount(entry_ids, minlength=len(entries.sizes) + 1)
        self._toxic = np.bincount(entry_ids[labels == 1], minlength=len(self._sizes))
        self._doc_ids = np.full(len(self._sizes), np.iinfo(np.int64).max)
        np.minimum.at(self._doc_ids, entry_ids, doc_ids)

    def nearest(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the k + 1 nearest entries and their cosines. The extra entry allows leave-one-out voting."""
        unique_vectors, inverse_indices = vectors.distinct()
        nearest, cosines = self._index.nearest(unique_vectors, self._neighbours + 1)
        return nearest[inverse_indices], cosines[inverse_indices].clip(max=1)

    def vote(
        self,
        nearest: np.ndarray,
        cosines: np.ndarray,
        own_labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the distance-weighted fraction of toxic neighbours.

        For leave-one-out voting on indexed examples, pass ``own_labels`` to exclude each from its nearest entry.
        """
        sizes = self._sizes[nearest]
        toxic_counts = self._toxic[nearest]
        if own_labels is not None:
            has_neighbour = nearest[:, 0] >= 0
            sizes[has_neighbour, 0] -= 1
            toxic_counts[has_neighbour, 0] -= own_labels[has_neighbour]
        vote_counts = np.clip(
            self._neighbours - (sizes.cumsum(axis=1) - sizes), 0, sizes
        )
        weights = vote_counts / (np.sqrt(2 - 2 * cosines) + _DISTANCE_FLOOR)
        totals = weights.sum(axis=1)
        return (weights * toxic_counts / sizes.clip(min=1)).sum(axis=1) / np.where(
            totals > 0, totals, 1
        )

    def evidence(self, nearest: np.ndarray, cosines: np.ndarray) -> pa.Array:
        is_valid = nearest >= 0
        entry_ids = nearest[is_valid]
        fields = [
            self._doc_ids[entry_ids],
            cosines[is_valid],
            self._toxic[entry_ids] / self._sizes[entry_ids],
        ]
        records = pa.StructArray.from_arrays(fields, ["example", "cosine", "toxic"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid.sum(axis=1)), records
        )


def _to_sparse_counts(table: pa.Table | pa.RecordBatch) -> SparseRows:
    terms, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return SparseRows(
        terms,
        counts,
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the logistic slope and intercept that map votes to labels. Label smoothing keeps the fit finite."""
    n_positives = labels.sum()
    if not n_positives:
        return 0.0, -np.inf
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        fitted = _sigmoid(coefficients @ design)
        step = np.linalg.lstsq(
            design * fitted * (1 - fitted) @ design.T, design @ (targets - fitted)
        )[0]
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
