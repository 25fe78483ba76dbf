"""Logistic regression on a small number of standardised features using Newton's method.

Each iteration is one aggregation that returns the gradient and the Hessian. With few features this
converges in about six passes, compared with dozens for a quasi-Newton solver. It also detects when
no finite solution exists instead of returning the last iterate.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwheel.models.scaling import linear_predictor

MAX_PASSES = 60
# Convergence is quadratic, so the remaining error is roughly the square of the final step size.
_CONVERGENCE_TOLERANCE = 1e-5
# The Hessian is treated as singular if its smallest eigenvalue per row is below this threshold.
_SINGULARITY_TOLERANCE = 1e-12


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    rows: DataFrame,
    label: str,
    positive_rate: float,
    features: Sequence[Column],
    l2_penalty: float = 0.0,
) -> np.ndarray | None:
    """Fit a logistic regression to a 0/1 ``label`` and return the intercept and feature weights.

    Returns ``None`` if there is no unique finite solution: one class is absent, the features are
    collinear, or the classes are separable. ``l2_penalty`` applies to the weights but not the
    intercept. Raises ``ArithmeticError`` if the fit does not converge within ``MAX_PASSES``.
    """
    if not 0 < positive_rate < 1:
        return None
    likelihood = _LikelihoodAggregator(rows, label, features)
    penalty = np.diag([0.0] + [l2_penalty] * len(features))
    coefficients = np.array(
        [math.log(positive_rate / (1 - positive_rate))] + [0.0] * len(features)
    )
    current_loss = math.inf
    step = np.zeros_like(coefficients)

    for _ in range(MAX_PASSES):
        candidate = coefficients + step
        count, loss, gradient, hessian = likelihood.at(candidate)
        loss += candidate @ penalty @ candidate / 2
        if loss > current_loss * (1 + 1e-9):
            step /= 2
            continue
        if (
            not l2_penalty
            and np.linalg.eigvalsh(hessian)[0] < _SINGULARITY_TOLERANCE * count
        ):
            return None
        coefficients, current_loss = candidate, loss
        step = np.linalg.solve(hessian + penalty, gradient - penalty @ candidate)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
    raise ArithmeticError(
        f"the fit of {label} has not converged after {MAX_PASSES} passes"
    )


class _LikelihoodAggregator:
    """Computes the aggregates needed for a Newton step at given coefficients."""

    def __init__(self, rows: DataFrame, label: str, features: Sequence[Column]):
        feature_columns = {f"x{i}": feature for i, feature in enumerate(features)}
        self._rows = rows.withColumns(
            {**feature_columns, "sign": F.col(label) * 2.0 - 1}
        )
        self._figures = [F.col(name) for name in feature_columns]

        terms = [F.lit(1.0), *self._figures]
        upper_triangle = combinations_with_replacement(terms, 2)
        margin = F.col("margin")
        error_probability = F.col("miss")
        residual = F.col("sign") * error_probability
        curvature = error_probability * (1 - error_probability)
        self._sums = [
            F.count("*"),
            F.sum(F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))),
            F.array(*(F.sum(residual * term) for term in terms)),
            F.array(*(F.sum(curvature * a * b) for a, b in upper_triangle)),
        ]

    def at(self, coefficients: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
        """Return the row count, log loss, gradient of the log-likelihood and Hessian of the loss."""
        log_odds = linear_predictor(coefficients[0], coefficients[1:], self._figures)
        count, loss, gradient, upper_triangle = (
            self._rows.withColumn("margin", F.col("sign") * log_odds)
            .withColumn("miss", sigmoid(-F.col("margin")))
            .agg(*self._sums)
            .first()
        )
        hessian = np.zeros((len(coefficients), len(coefficients)))
        hessian[np.triu_indices_from(hessian)] = upper_triangle
        return count, loss, np.array(gradient), hessian + np.triu(hessian, 1).T
