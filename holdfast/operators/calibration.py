"""Probability calibration: reliability curves and Platt scaling.

Platt scaling fits a logistic curve per model. The curves are fitted together by Newton's method. Each iteration
runs one aggregation over the distinct scores and collects six sums per model to the driver.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, fields, replace
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, floor, least, lit

from holdfast.frames import union_all
from holdfast.functions.numbers import ratio_or_zero, sigmoid, softplus
from holdfast.operators.metrics import count_labels_by_score
from holdfast.runtime import checkpointed, create_small_df
from holdfast.spec import LABEL

MODELS_AT_ONCE = 10_000

_MAX_STEPS = 200

# Newton's method converges quadratically, so stop once a step changes all log-odds by less than this.
_STEP_TOLERANCE = 1e-3


def compute_reliability_curve(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the predicted and observed churn rates per model and equal-width score bin.

    ``calibration_error`` is the model's mean absolute difference between the two, weighted by bin size.
    """
    bin_index = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    bins = scores.groupBy("model", bin_index.alias("band")).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg(LABEL).alias("churn_rate"),
    )
    w = Window.partitionBy("model")
    abs_error = F.abs(col("mean_score") - col("churn_rate"))
    return bins.withColumn(
        "calibration_error",
        F.sum(abs_error * col("n_rows")).over(w) / F.sum("n_rows").over(w),
    )


def calibrate(scores: DataFrame) -> DataFrame:
    """Return each model's distinct scores with their ``n_rows`` and ``calibrated`` probability.

    Labels are smoothed following Platt (1999), which keeps the fit finite even if the classes are perfectly
    separable or only one class is present.
    """
    counts = checkpointed(
        count_labels_by_score(scores).withColumn(
            "n_rows", col("positives") + col("negatives")
        )
    )
    model_stats = counts.groupBy("model").agg(
        F.sum("positives"), F.sum("negatives"), F.min("score"), F.max("score")
    )
    initial_curves = (_PlattCurve.flat(*row) for row in model_stats.toLocalIterator())
    fitted = [_evaluate_curves(counts, [])]
    while batch := list(islice(initial_curves, MODELS_AT_ONCE)):
        fitted.append(_evaluate_curves(counts, _fit_curves(counts, batch)))
    return union_all(fitted).select(
        "model", "score", "n_rows", sigmoid(col("z")).alias("calibrated")
    )


@dataclass(frozen=True)
class _PlattCurve:
    """One model's log-odds curve, ``offset + slope * (score - center) / extent``, and its smoothed targets."""

    model: str
    positive_target: float
    negative_target: float
    extent: float
    center: float
    offset: float
    slope: float = 0.0
    offset_step: float = math.inf
    slope_step: float = math.inf
    loss_before_step: float = math.inf

    @classmethod
    def flat(
        cls,
        model: str,
        positives: int,
        negatives: int,
        min_score: float,
        max_score: float,
    ) -> _PlattCurve:
        targets = (positives + 1) / (positives + 2), 1 / (negatives + 2)
        prior = math.log((positives + 1) / (negatives + 1))
        return cls(
            model,
            *targets,
            extent=max_score - min_score,
            center=(min_score + max_score) / 2,
            offset=prior,
        )

    @property
    def is_settled(self) -> bool:
        return abs(self.offset_step) + abs(self.slope_step) < _STEP_TOLERANCE

    def stepped(self, sums: Row) -> _PlattCurve:
        """Take a Newton step, or backtrack by half of the previous step if it increased the loss.

        A step also recenters the curve on the curvature-weighted mean score. This decorrelates slope and
        offset, which keeps the equations well conditioned even if most scores fall in a narrow range.
        """
        if sums.loss > self.loss_before_step * (1 + 1e-9):
            offset_step = self.offset_step / 2
            slope_step = self.slope_step / 2
            updated = replace(
                self, offset=self.offset - offset_step, slope=self.slope - slope_step
            )
        else:
            shift = sums.curvature_x / sums.curvature
            slope_curvature = sums.curvature_xx - shift * sums.curvature_x
            offset_step = sums.residual / sums.curvature
            slope_step = (
                (sums.residual_x - shift * sums.residual) / slope_curvature
                if slope_curvature > 0
                else 0.0
            )
            updated = replace(
                self,
                center=self.center + shift * self.extent,
                offset=self.offset + shift * self.slope + offset_step,
                slope=self.slope + slope_step,
                loss_before_step=sums.loss,
            )
        return replace(updated, offset_step=offset_step, slope_step=slope_step)


def _fit_curves(counts: DataFrame, curves: list[_PlattCurve]) -> list[_PlattCurve]:
    by_model = {curve.model: curve for curve in curves}
    aggregates = _newton_aggregates()
    for _ in range(_MAX_STEPS):
        unconverged = [curve for curve in by_model.values() if not curve.is_settled]
        if not unconverged:
            return list(by_model.values())
        for sums in (
            _evaluate_curves(counts, unconverged)
            .groupBy("model")
            .agg(*aggregates)
            .collect()
        ):
            by_model[sums.model] = by_model[sums.model].stepped(sums)
    raise RuntimeError(
        f"The calibration of {unconverged[0].model} did not converge in {_MAX_STEPS} steps."
    )


def _evaluate_curves(counts: DataFrame, curves: list[_PlattCurve]) -> DataFrame:
    """Inner join the score counts to ``curves`` on model and add the scaled score ``x`` and log-odds ``z``."""
    schema = ", ".join(
        ["model string", *(f"{field.name} double" for field in fields(_PlattCurve)[1:])]
    )
    joined = counts.join(
        broadcast(create_small_df(counts.sparkSession, map(astuple, curves), schema)),
        "model",
    )
    scaled = joined.withColumn(
        "x", ratio_or_zero(F.expr("score - center"), col("extent"))
    )
    return scaled.withColumn("z", F.expr("offset + slope * x"))


def _newton_aggregates() -> list[Column]:
    x = col("x")
    z = col("z")
    n_rows = col("n_rows")
    targets = F.expr("positives * positive_target + negatives * negative_target")
    residual = targets - n_rows * sigmoid(z)
    curvature = n_rows * sigmoid(z) * sigmoid(-z)
    exprs = {
        "loss": n_rows * softplus(z) - targets * z,
        "residual": residual,
        "residual_x": residual * x,
        "curvature": curvature,
        "curvature_x": curvature * x,
        "curvature_xx": curvature * x * x,
    }
    return [F.sum(expr).alias(name) for name, expr in exprs.items()]
