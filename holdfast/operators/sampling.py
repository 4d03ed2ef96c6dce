"""Stratified training, test and cross-validation splits of exact size, and class weights.

Each class is ordered by a seeded hash of the row key and divided into consecutive ranges: the test set, then
the folds. This needs no global sort. Row counts per hash prefix identify the prefix that contains each boundary,
only those few prefixes are ranked, and every row is then assigned to a range by comparison with the boundaries.
The result depends only on the keys and the seed, not on row order or partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from holdfast.frames import explode_records
from holdfast.runtime import checkpointed, create_small_df
from holdfast.spec import LABEL, ROW_KEY, SEED

TEST_FRACTION = 0.2
FOLDS = 5
TRAIN, TEST = "train", "test"


class ClassWeights(NamedTuple):
    """Sample weights for label 0 and label 1."""

    negative: float = 1.0
    positive: float = 1.0

    def column(self) -> Column:
        return when(col(LABEL) == 1, self.positive).otherwise(self.negative)


class ClassCounts(NamedTuple):
    """Row counts for label 0 and label 1, indexable by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        return cls.of_each(df, [lit(True)])[0]

    @classmethod
    def of_each(cls, df: DataFrame, conditions: Sequence[Column]) -> list[ClassCounts]:
        """Return the class counts of the rows matching each condition, in a single scan."""
        is_negative = col(LABEL) == 0
        is_positive = col(LABEL) == 1
        count_aggs = (
            array(count_if(cond & is_negative), count_if(cond & is_positive))
            for cond in conditions
        )
        return [cls(*pair) for pair in df.agg(*count_aggs).first()]

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    @property
    def balanced_weights(self) -> ClassWeights:
        """Sample weights that give both classes equal total weight and sum to the row count."""
        return ClassWeights(*(self.total / (2 * max(count, 1)) for count in self))

    @property
    def positive_weights(self) -> ClassWeights:
        """Sample weights that keep label 0 at 1 and scale label 1 to the same total weight."""
        return ClassWeights(1.0, self.negatives / max(self.positives, 1))


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add ``balanced_weight`` and ``positive_weight``, both computed from the class counts of ``df``."""
    df = checkpointed(df)
    counts = ClassCounts.of(df)
    return df.withColumns(
        {
            "balanced_weight": counts.balanced_weights.column(),
            "positive_weight": counts.positive_weights.column(),
        }
    )


def compute_split_sizes(
    counts: ClassCounts, test_fraction: float, folds: int
) -> list[list[int]]:
    """Return, for each label, the test set size followed by the size of each fold.

    The test set is ``test_fraction`` of all rows, rounded up, and label 1 gets a proportional part, rounded half up.
    The rest are allocated round-robin, one label after the other, so folds are balanced overall and per label.
    """
    test_size = math.ceil(Fraction(str(test_fraction)) * counts.total)
    test_positives = math.floor(
        Fraction(test_size * counts.positives, counts.total or 1) + Fraction(1, 2)
    )
    sizes, offset = [], 0
    for count, test_count in zip(counts, (test_size - test_positives, test_positives)):
        base_size, remainder = divmod(count - test_count, folds)
        sizes.append(
            [
                test_count,
                *(
                    base_size + ((fold - offset) % folds < remainder)
                    for fold in range(folds)
                ),
            ]
        )
        offset += remainder
    return sizes


def assign_splits(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (null for test rows) to rows with a unique ``row_key``.

    The input is checkpointed, so the result can be read many times without recomputing its lineage.
    """
    if not 0 <= test_fraction <= 1 or folds < 1:
        raise ValueError(
            f"Need a test share from 0 to 1 and at least one fold, not {test_fraction} and {folds}."
        )
    df = checkpointed(
        df.withColumn("_draw", xxhash64(lit(seed).cast("bigint"), ROW_KEY))
    )
    row_hash = col("_draw")

    # Every read compares each row with the boundaries, so the hash is materialized and the key only breaks ties.
    range_index = lit(0)
    for boundary in _find_fold_boundaries(
        df.select(LABEL, row_hash.alias("draw"), ROW_KEY), test_fraction, folds
    ):
        passes_tiebreak = coalesce(
            col(ROW_KEY) >= boundary[ROW_KEY], lit(boundary[ROW_KEY] is None)
        )
        is_at_or_after = (row_hash > boundary.draw) | (
            (row_hash == boundary.draw) & passes_tiebreak
        )
        range_index += ((col(LABEL) == boundary[LABEL]) & is_at_or_after).cast("int")
    indexed_df = df.withColumn("_stretch", range_index).drop("_draw")
    is_test = col("_stretch") == 0
    return indexed_df.withColumns(
        {
            "split": when(is_test, TEST).otherwise(TRAIN),
            "fold": when(~is_test, col("_stretch") - 1),
        }
    ).drop("_stretch")


def filter_split(split_df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to ``split``."""
    return split_df.where(col("split") == split)


def split_rates(split_df: DataFrame) -> DataFrame:
    """Return the row count and churn rate for the training set, test set and all rows. Empty sets have a null rate."""
    split_filters = {
        TRAIN: col("split") == TRAIN,
        TEST: col("split") == TEST,
        "all": lit(True),
    }
    split_stats = [
        {
            "split": name,
            "n_rows": count_if(in_split),
            "n_churned": count_if(in_split & (col(LABEL) == 1)),
        }
        for name, in_split in split_filters.items()
    ]
    return split_df.agg(explode_records(split_stats)).withColumn(
        "churn_rate", try_divide("n_churned", "n_rows")
    )


def _find_fold_boundaries(
    hashed_df: DataFrame, test_fraction: float, folds: int
) -> list[Row]:
    """Return the first row of each fold for each label. An empty fold shares its boundary with the next one."""
    # Size the prefix so that the collected counts and the rows ranked per task both number about sqrt(row count).
    prefix_bits = max(1, hashed_df.count().bit_length() // 2 - 1)
    hashed_df = hashed_df.withColumn("prefix", shiftright("draw", 64 - prefix_bits))
    prefix_counts = sorted(hashed_df.groupBy(LABEL, "prefix").count().collect())
    positions = list(_fold_boundary_positions(prefix_counts, test_fraction, folds))

    positions_df = create_small_df(
        hashed_df.sparkSession, positions, f"{LABEL} int, prefix bigint, rank int"
    )
    prefix_window = Window.partitionBy(LABEL, "prefix").orderBy("draw", ROW_KEY)
    candidates_df = hashed_df.where(
        col("prefix").isin([prefix for _, prefix, _ in positions])
    )
    ranked_df = candidates_df.withColumn("rank", row_number().over(prefix_window))
    return ranked_df.join(broadcast(positions_df), positions_df.columns).collect()


def _fold_boundary_positions(
    prefix_counts: list[Row], test_fraction: float, folds: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each boundary's label, hash prefix and rank within that label and prefix."""
    by_label = [
        [row for row in prefix_counts if row[LABEL] == label] for label in (0, 1)
    ]
    counts = ClassCounts(
        *(sum(row["count"] for row in label_rows) for label_rows in by_label)
    )
    for label, sizes in enumerate(compute_split_sizes(counts, test_fraction, folds)):
        prefix_offsets = [0, *accumulate(row["count"] for row in by_label[label])]
        for boundary_offset in accumulate(sizes):
            if boundary_offset < counts[label]:
                index = bisect_right(prefix_offsets, boundary_offset) - 1
                yield label, by_label[label][
                    index
                ].prefix, boundary_offset - prefix_offsets[index] + 1
