"""Exact per-field Shapley values for boosted trees (TreeSHAP; Lundberg, Erion and Lee, 2018).

A leaf's contribution to the value of a coalition of fields is a product with one factor per field on its path. For
a field in the coalition, the factor indicates whether the row satisfies its splits. Otherwise it is the fraction of
training rows that do. The leaf's Shapley values therefore depend only on which of those few fields' splits a row
satisfies, and can be precomputed in one lookup table for all rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from holdfast.models.boosting import BoostedClassifier
from holdfast.models.kernels.blocks import to_feature_matrix
from holdfast.models.kernels.boosting import descend
from holdfast.models.scans import Batches
from holdfast.models.stages import FEATURES_COLUMN
from holdfast.models.trained import TrainedModel

# A field index and its splits on the path to a leaf, each as (threshold, whether the path goes right).
Tests = tuple[int, tuple[tuple[float, bool], ...]]

# Paths share most of their splits, so cache up to this many results per batch.
_MAX_CACHED_SPLITS = 1024


def with_shapley_values(
    model: TrainedModel, train_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Add ``probability``, ``base_value`` and per-field ``contributions``. The last two sum to the log-odds.

    Splits on fields outside a coalition are weighted by row counts from ``train_df``, which must be the data the
    model was fitted on. Counting takes one scan of ``train_df``. Explaining ``df`` takes one scan with no shuffle.
    """
    if not isinstance(model.classifier, BoostedClassifier):
        raise ValueError(f"Shapley values need boosted trees, not {model.name}.")
    state = model.classifier.state
    n_fields = len(model.spec.fields)
    n_numeric = len(model.spec.numeric)

    def goes_right(features: np.ndarray, field: int, threshold: float) -> np.ndarray:
        return (
            features[field] > threshold
            if field < n_numeric
            else features[field] == threshold
        ) & (field >= 0)

    counts = _leaf_counts(state, model.encoder.transform(train_df), goes_right)
    tables = defaultdict(float)
    for tree_index, leaf_counts in enumerate(counts):
        for leaf_value, cover_fractions in _paths(state, tree_index, leaf_counts):
            tables[tuple(cover_fractions)] += leaf_value * _shapley_table(
                list(cover_fractions.values())
            )

    def explain(encoded: pa.Array) -> pa.Array:
        features = to_feature_matrix(encoded)
        contributions = np.zeros(features.shape)

        @lru_cache(_MAX_CACHED_SPLITS)
        def satisfies_splits(field: int, splits: tuple) -> np.ndarray:
            return np.all(
                [
                    goes_right(features, field, threshold) == is_right
                    for threshold, is_right in splits
                ],
                axis=0,
            ).view(np.uint8)

        for path, table in tables.items():
            bitmask = np.zeros(len(encoded), np.min_scalar_type(len(table) - 1))
            for field_splits in path:
                bitmask += bitmask + satisfies_splits(*field_splits)
            bitmask = bitmask.astype(np.intp)
            for (field, _), values in zip(path, table.T):
                contributions[field] += values.take(bitmask)
        return pa.ListArray.from_arrays(
            np.arange(len(encoded) + 1) * n_fields, contributions.T.ravel()
        )

    scored = model.classifier.transform(model.encoder.transform(df))
    base_value = lit(float(np.sum(counts * state["leaves"]) / counts[0].sum()))
    shapley_cols = {
        "base_value": base_value,
        "contributions": arrow_udf(explain, "array<double>")(FEATURES_COLUMN),
    }
    return scored.withColumns(shapley_cols).drop(FEATURES_COLUMN)


def _leaf_counts(
    state: dict, encoded_df: DataFrame, goes_right: Callable
) -> np.ndarray:
    """Count the rows that reach each leaf of each tree."""
    counts = np.zeros(np.shape(state["leaves"]), np.int64)
    trees = [list(zip(*tree)) for tree in zip(state["fields"], state["thresholds"])]
    n_leaves = counts.shape[1]

    def count_by_leaf(batches: Batches) -> Batches:
        for batch in batches:
            features = to_feature_matrix(batch[FEATURES_COLUMN])
            decisions = (
                np.packbits([goes_right(features, *node) for node in tree], axis=1)
                for tree in trees
            )
            leaves_by_tree = (
                descend(tree_decisions, len(batch)) for tree_decisions in decisions
            )
            batch_counts = np.concatenate(
                [np.bincount(leaves, minlength=n_leaves) for leaves in leaves_by_tree]
            )
            yield pa.record_batch(
                {"leaf": np.arange(len(batch_counts)), "n": batch_counts}
            )

    for leaf, n in (
        encoded_df.select(FEATURES_COLUMN)
        .mapInArrow(count_by_leaf, "leaf long, n long")
        .groupBy("leaf")
        .sum("n")
        .collect()
    ):
        counts.flat[leaf] = n
    return counts


def _paths(
    state: dict, tree_index: int, leaf_counts: np.ndarray
) -> Iterator[tuple[float, dict[Tests, float]]]:
    """Yield each non-empty leaf's value, with each path field's splits and the fraction of training rows they keep."""
    fields, thresholds, leaves = (
        state[key][tree_index] for key in ("fields", "thresholds", "leaves")
    )
    node_counts = [0] * len(fields) + leaf_counts.tolist()
    for node in reversed(range(len(fields))):
        node_counts[node] = node_counts[2 * node + 1] + node_counts[2 * node + 2]
    for leaf in np.flatnonzero(leaf_counts):
        splits, cover_fractions, node = (
            defaultdict(list),
            defaultdict(lambda: 1.0),
            len(fields) + leaf,
        )
        while node:
            parent, is_right = divmod(node - 1, 2)
            if fields[parent] >= 0:
                splits[fields[parent]].append((thresholds[parent], bool(is_right)))
                cover_fractions[fields[parent]] *= (
                    node_counts[node] / node_counts[parent]
                )
            node = parent
        yield leaves[leaf], {
            (field, tuple(splits[field])): cover_fractions[field]
            for field in sorted(splits)
        }


def _shapley_table(cover_fractions: list[float]) -> np.ndarray:
    """Compute the Shapley values of a path's fields for every pass/fail pattern, assuming a leaf value of 1."""
    n = len(cover_fractions)
    weights = [1 / (n * math.comb(n - 1, size)) for size in range(n)]
    table = np.zeros((2**n, n))
    for (bitmask, satisfied), field in product(
        enumerate(product((0, 1), repeat=n)), range(n)
    ):
        by_coalition_size = [1.0]
        for other in set(range(n)) - {field}:
            by_coalition_size = np.convolve(
                by_coalition_size, [cover_fractions[other], satisfied[other]]
            )
        table[bitmask, field] = (satisfied[field] - cover_fractions[field]) * np.dot(
            weights, by_coalition_size
        )
    return table
