"""Logistic regression on a bounded sample of sparse rows."""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _newton_step(
    matrix: SparseMatrix, variances: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` using the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    norm_sq = initial_norm_sq = np.square(residual).sum()
    for _ in range(_MAX_STEPS):
        hessian_product = (
            matrix.transposed_times(variances * matrix.times(direction))
            + penalty * direction
        )
        step_size = norm_sq / (direction * hessian_product).sum()
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        norm_sq, prev_norm_sq = np.square(residual).sum(), norm_sq
        if norm_sq <= initial_norm_sq / 100:
            break
        direction = residual + norm_sq / prev_norm_sq * direction
    return step


def fit_logistic(
    matrix: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights by Newton's method, minimising the total log loss plus ``penalty / 2`` times their squared L2 norm."""
    if penalty <= 0:
        raise ValueError("The penalty must be positive")

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = matrix.times(weights)
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty / 2 * np.square(weights).sum()

    weights = np.zeros(matrix.shape[1])
    for _ in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(matrix.times(weights) / 2)) / 2
        gradient = matrix.transposed_times(probabilities - labels) + penalty * weights
        if np.abs(gradient).max() <= _TOLERANCE:
            break
        step = _newton_step(
            matrix, probabilities * (1 - probabilities), penalty, gradient
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
