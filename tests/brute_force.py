"""Single-node reference implementations of the statistics under test."""

import numpy as np
from pyspark.sql import DataFrame

from holdfast.models.learner import TrainingSet


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def solve_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2: float = 1.0
) -> np.ndarray:
    """Minimise L2-regularised weighted log loss and return the coefficients followed by the intercept."""
    design_matrix = np.column_stack([features, np.ones(len(targets))])
    penalty = np.diag([l2] * features.shape[1] + [0.0])
    parameters = np.zeros(design_matrix.shape[1])
    for _ in range(300):
        probabilities = sigmoid(design_matrix @ parameters)
        gradient = (
            design_matrix.T @ (weights * (probabilities - targets))
            + penalty @ parameters
        )
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
            + penalty
        )
        parameters -= 0.3 * np.linalg.lstsq(hessian, gradient, rcond=1e-15)[0]
    return parameters


def logistic_probability(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    return sigmoid(features @ parameters[:-1] + parameters[-1])


def as_arrays(
    data: TrainingSet, other_df: DataFrame | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Collect dense features and labels in row key order from ``data``, or from ``other_df`` with the same encoding."""
    rows = sorted(
        (other_df or data.rows).select("row_key", "features", "label").collect()
    )
    numeric, categorical = np.split(
        np.array([row.features for row in rows]), [len(data.encoding.scales)], axis=1
    )
    one_hot = [
        np.equal.outer(indices, np.arange(width))
        for indices, width in zip(categorical.T, data.encoding.widths)
    ]
    return np.hstack([numeric, *one_hot]), np.array([row.label for row in rows])
