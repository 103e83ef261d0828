"""Logistic regression on sparse rows and the calibration of its scores, for use inside a task."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from wordloom.errors import NotConvergedError
from wordloom.llm.buffers import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 10
_MAX_STEPS = 1000
# The fit ends when the gradient has shrunk to this share of its first length.
_TOLERANCE = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """The rows of a sparse matrix, laid end to end."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The product of each row with ``weights``."""
        sums = np.zeros(len(self.lengths))
        is_filled = self.lengths > 0
        terms = weights.take(self.slots) * self.values
        sums[is_filled] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths)[:-1][is_filled]
        )
        return sums

    def combined(self, factors: np.ndarray, n_slots: int) -> np.ndarray:
        """The sum of the rows, each times its factor."""
        return np.bincount(
            self.slots, np.repeat(factors, self.lengths) * self.values, n_slots
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probabilities that have these log odds."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    blocks: Sequence[tuple[SparseRows, np.ndarray]], n_slots: int, ridge: float
) -> np.ndarray:
    """The weights, and then the bias, for blocks of rows and their labels of 0 or 1."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        total = ridge * parameters @ parameters / 2
        gradient = ridge * parameters
        for rows, labels in blocks:
            loss, errors = _log_loss(rows.times(parameters) + parameters[-1], labels)
            total += loss
            gradient[:-1] += rows.combined(errors, n_slots)
            gradient[-1] += errors.sum()
        return total, gradient

    return minimize(objective, np.zeros(n_slots + 1))


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The slope and intercept that make unseen ``logits`` true log odds (Platt, 1999).

    The targets stay short of 0 and 1, and a light pull keeps few rows from changing much.
    """
    n_ones, n_zeros = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_ones + 1) / (n_ones + 2), 1 / (n_zeros + 2))
    unchanged = np.array([1.0, 0.0])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(parameters[0] * logits + parameters[1], targets)
        change = parameters - unchanged
        return loss + change @ change / 2, change + [errors @ logits, errors.sum()]

    return minimize(objective, unchanged)


def minimize(objective: Objective, point: np.ndarray) -> np.ndarray:
    """The minimum of a strongly convex function, by L-BFGS with a backtracking line search."""
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    enough = _TOLERANCE * max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_STEPS):
        if np.linalg.norm(gradient) <= enough:
            return point
        step = _compute_lbfgs_step(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    raise NotConvergedError(
        f"the regression has not converged after {_MAX_STEPS} steps"
    )


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """The step that the curvature seen in earlier ``(step, change of gradient)`` suggests."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, shares = -gradient, []
    for step, change in reversed(history):
        shares.append(step @ direction / (step @ change))
        direction -= shares[-1] * change
    step, change = history[-1]
    direction *= step @ change / (change @ change)
    for step, change in history:
        direction += (shares.pop() - change @ direction / (step @ change)) * step
    return direction


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, logits) - targets * logits).sum(), sigmoid(logits) - targets
