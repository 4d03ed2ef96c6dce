"""Encoded training sets, cross-validation folds and the learner interface shared by all model families."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple, Self

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, reverse

from holdfast.frames import codegen_barrier, evaluate_once, union_all
from holdfast.models.encoding import Encoding, nominal
from holdfast.models.stages import FEATURES_COLUMN, FeatureEncoder
from holdfast.models.trained import TrainedModel, classify
from holdfast.operators.sampling import ClassCounts
from holdfast.runtime import checkpointed, map_concurrently, run_concurrently
from holdfast.spec import LABEL, ROW_KEY, SUBSCRIBERS, FeatureSpec

WEIGHT_COLUMN = "weight"

# Training scans the data hundreds of times, so partitions must amortise task overhead but still fit in memory.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000

# MLlib has a large per-row memory overhead, so its partitions are also capped by estimated size in bytes.
MAX_MLLIB_BYTES_PER_TASK = 256 * 2**20
_MLLIB_ROW_OVERHEAD = 128


def compute_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` training rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``row_key``, ``label`` and ``features``, with an encoder and class counts based only on those rows.

    Features are computed lazily, so all folds of a search share one checkpoint of the cleaned data.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    counts: ClassCounts

    @classmethod
    def of(cls, clean_df: DataFrame, spec: FeatureSpec = SUBSCRIBERS) -> TrainingSet:
        """Encode cleaned rows. The input is scanned several times, so checkpoint it if expensive to compute."""
        return _build_training_sets(clean_df, [lit(True)], spec)[0][0]

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def encoding(self) -> Encoding:
        return self.encoder.encoding

    @property
    def n_features(self) -> int:
        return len(self.encoding.features)

    def for_mllib(self, integers_per_row: int = 0) -> DataFrame:
        """Return the rows with a sparse feature vector and a class-balancing ``weight`` column.

        MLlib's bootstrap sampling depends on row order within partitions, so a deterministic order makes a seeded
        fit independent of input partitioning. Sorting rows with the same categories together also improves CPU
        cache locality, as they visit the same tree nodes. ``integers_per_row`` is the number of integers the
        estimator stores per row during fitting.
        """
        n_bytes = self.counts.total * (_MLLIB_ROW_OVERHEAD + 4 * integers_per_row)
        n_partitions = max(
            compute_partition_count(self.spark, self.counts.total),
            math.ceil(n_bytes / MAX_MLLIB_BYTES_PER_TASK),
        )
        partitioned_df = self.rows.repartition(n_partitions, ROW_KEY)
        sorted_df = partitioned_df.drop(ROW_KEY).sortWithinPartitions(
            reverse(FEATURES_COLUMN), LABEL
        )
        weighted_df = sorted_df.withColumn(
            WEIGHT_COLUMN, self.counts.balanced_weights.column()
        )
        # Without label metadata, every fit needs an extra scan to infer the number of classes.
        return checkpointed(
            self.encoding.with_vectors(weighted_df, FEATURES_COLUMN).withMetadata(
                LABEL, nominal(2)
            )
        )


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: a training set built from the other folds, and held-out rows using its encoding."""

    number: int
    training: TrainingSet
    held_out: DataFrame


def encode_folds(
    df: DataFrame, n_folds: int, spec: FeatureSpec = SUBSCRIBERS
) -> tuple[TrainingSet, list[Fold]]:
    """Encode cleaned rows with a ``fold`` column into a full training set and ``n_folds`` folds."""
    conditions = [
        lit(True),
        *(col("fold") != fold_index for fold_index in range(n_folds)),
    ]
    (full_set, _), *splits = _build_training_sets(df, conditions, spec)
    return full_set, [
        Fold(fold_index, *split) for fold_index, split in enumerate(splits)
    ]


def _build_training_sets(
    clean_df: DataFrame, conditions: Sequence[Column], spec: FeatureSpec
) -> list[tuple[TrainingSet, DataFrame]]:
    """For each condition, return a training set of the matching rows and the remaining rows in the same encoding.

    The first condition must match every row. The data is checkpointed once, with categories as ordinal codes.
    """
    spark = clean_df.sparkSession
    counts, encodings = run_concurrently(
        spark,
        lambda: ClassCounts.of_each(clean_df, conditions),
        lambda: Encoding.learn_each(clean_df, conditions, spec),
    )
    for class_counts in counts:
        if not all(class_counts):
            raise ValueError(
                f"Training needs both classes, but {class_counts.positives} of {class_counts.total} rows have label 1."
            )

    label = codegen_barrier(col(LABEL)).alias(LABEL)
    membership = array(*conditions).alias("_is_member")
    indexed_df = clean_df.select(ROW_KEY, label, *spec.fields, membership).withColumns(
        encodings[0].level_numbers()
    )
    indexed_df = checkpointed(indexed_df)

    def encode_split(index: int) -> tuple[TrainingSet, DataFrame]:
        features = evaluate_once(
            encodings[index].encoded_from_numbers(encodings[0])
        ).alias(FEATURES_COLUMN)
        is_member = col("_is_member")[index]
        train_df, held_out_df = (
            indexed_df.where(mask).select(ROW_KEY, LABEL, features)
            for mask in (is_member, ~is_member)
        )
        return (
            TrainingSet(
                train_df, FeatureEncoder.of(encodings[index], spec), counts[index]
            ),
            held_out_df,
        )

    return list(map(encode_split, range(len(conditions))))


class CrossValidationResult(NamedTuple):
    """The result of cross-validating a hyperparameter grid.

    Attributes:
        scores: Held-out ``(label, fold, point, score)`` rows, where ``point`` is the index of the grid point.
        refit: Takes a grid point index and returns its classifier, fitted on the full training set.
    """

    scores: DataFrame
    refit: Callable[[int], Transformer]


class Learner(ABC):
    """A model family with fixed hyperparameters. Subclasses are frozen dataclasses of those hyperparameters."""

    name: str

    @abstractmethod
    def fit_classifier(self, data: TrainingSet) -> Transformer:
        """Fit a classifier to encoded rows."""

    def fit(self, data: TrainingSet) -> TrainedModel:
        """Fit a classifier and bundle it with the training set's encoder."""
        return TrainedModel(self.name, data.encoder, self.fit_classifier(data))

    def with_settings(self, **params: object) -> Self:
        return replace(self, **params)

    @classmethod
    def try_all(
        cls, grid: Sequence[Self], data: TrainingSet, folds: Sequence[Fold]
    ) -> CrossValidationResult:
        """Fit and score each grid point on each fold. Subclasses override this to share work across fits."""

        def score_held_out(trial: tuple[int, Fold]) -> DataFrame:
            grid_index, fold = trial
            scored = classify(
                grid[grid_index].fit_classifier(fold.training),
                fold.held_out,
                fold.training.encoding,
            )
            predictions = scored.select(
                LABEL, lit(fold.number), lit(grid_index), "probability"
            )
            return checkpointed(predictions.toDF(LABEL, "fold", "point", "score"))

        scores = map_concurrently(
            data.spark, score_held_out, product(range(len(grid)), folds)
        )
        return CrossValidationResult(
            union_all(scores), lambda grid_index: grid[grid_index].fit_classifier(data)
        )


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Adapter for any probabilistic ``pyspark.ml`` classifier. Set ``weightCol="weight"`` to balance the classes."""

    name: str
    estimator: Estimator

    def fit_classifier(self, data: TrainingSet) -> Transformer:
        return self.estimator.copy().fit(data.for_mllib())

    def with_settings(self, **params: object) -> MllibLearner:
        return replace(self, estimator=self.estimator.copy().setParams(**params))
