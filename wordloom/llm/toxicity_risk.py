"""Numerical routines for the toxicity model: window scoring and non-negative risk minimization.

See :mod:`wordloom.llm.toxicity` for the method. Here a text is represented by its pattern: the
ordered list of its cue occurrences, each packed as ``lookback << 32 | cue``. A window starts at
every occurrence, and an occurrence counts in its own window and the ``lookback`` preceding ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordloom.errors import NotConvergedError
from wordloom.llm.buffers import lengths_to_row_indices
from wordloom.llm.logistic import sigmoid

WINDOW_WORDS = 256

_INITIAL_LEARNING_RATE = 0.1
_FINAL_LEARNING_RATE = 0.005
# Halve the learning rate after this many steps without a risk drop of _MIN_IMPROVEMENT * prior.
_EARLY_STOPPING_PATIENCE = 10
_MIN_IMPROVEMENT = 1e-4
_MAX_STEPS = 5000
# L2 penalty on a weight's distance from its initial value, relative to one toxic example's loss.
_REGULARIZATION_STRENGTH = 0.005


class OccurrencePatterns(NamedTuple):
    """Cue occurrences in a batch of texts: the cue index, first window and text index of each."""

    cue: np.ndarray
    first_window: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, patterns: pa.Array) -> OccurrencePatterns:
        """Unpack a column of patterns."""
        entries = patterns.flatten().to_numpy()
        row_indices = lengths_to_row_indices(patterns.value_lengths().to_numpy())
        first_window = np.arange(len(entries)) - (entries >> 32)
        return cls(entries & 0xFFFFFFFF, first_window, row_indices, len(patterns))

    def worst_windows(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window sum of weights, and each occurrence's share in it.

        The share is the fraction of the text's top-scoring windows that the occurrence counts in.
        """
        entry_weights = _quantize(weights)[self.cue]
        sums = (
            np.cumsum(
                np.bincount(self.first_window, entry_weights, len(entry_weights))
                - entry_weights
            )
            + entry_weights
        )
        max_sums = np.zeros(self.n_texts)
        np.maximum.at(max_sums, self.text, sums)
        is_max = sums == max_sums[self.text]
        prefix_counts = np.append(0, np.cumsum(is_max))
        n_max = np.bincount(self.text, is_max, self.n_texts)
        return (
            max_sums,
            (prefix_counts[1:] - prefix_counts[self.first_window]) / n_max[self.text],
        )

    def score_sums(self, counts: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        """For each row of ``counts``, return the weighted score sum's gradient, then the sum."""
        max_sums, shares = self.worst_windows(parameters[:-1])
        scores = sigmoid(max_sums + parameters[-1])
        slopes = scores * (1 - scores)
        entry_grads = _quantize(slopes[self.text] * shares)
        n_cues = len(parameters) - 1
        cue_grads = [
            np.bincount(self.cue, entry_grads * row[self.text], n_cues)
            for row in counts
        ]
        return np.column_stack(
            [cue_grads, counts @ _quantize(slopes), counts @ _quantize(scores)]
        )


def pack_occurrences(cues: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack cues at these word positions into a pattern. A cue counts at most twice per window."""
    order = np.lexsort((cues, positions))
    cues, positions = cues[order], positions[order]
    first_window = np.searchsorted(positions, positions - WINDOW_WORDS, side="right")
    cue_order = np.argsort(cues, kind="stable")
    is_third = cues[cue_order[2:]] == cues[cue_order[:-2]]
    np.maximum.at(first_window, cue_order[2:][is_third], cue_order[:-2][is_third] + 1)
    return (np.arange(len(cues)) - first_window) << 32 | cues


def minimize_risk(
    mean_scores: Callable[[np.ndarray], np.ndarray],
    prior: float,
    initial_weights: np.ndarray,
    n_toxic: int,
) -> np.ndarray:
    """Run Adam until the risk converges; return the non-negative cue weights, then the bias.

    ``mean_scores`` returns :meth:`OccurrencePatterns.score_sums` averaged over the toxic texts and
    over the unlabelled texts. A mean score is the sigmoid loss of classifying them all as clean.
    """
    parameters = initial = np.append(initial_weights, math.log(prior / (1 - prior)))
    l2_penalty = np.append(
        np.full(len(initial_weights), _REGULARIZATION_STRENGTH * prior / n_toxic), 0
    )
    momentum = second_moment = np.zeros(len(initial))
    learning_rate = _INITIAL_LEARNING_RATE
    best_risk = math.inf
    plateau_start = 0
    for step in range(1, _MAX_STEPS + 1):
        toxic, unlabelled = mean_scores(parameters)
        clean = unlabelled - prior * toxic
        risk = (
            prior * (1 - toxic[-1])
            + abs(clean[-1])
            + l2_penalty @ (parameters - initial) ** 2 / 2
        )
        if risk < best_risk - _MIN_IMPROVEMENT * prior:
            best_risk, plateau_start = risk, step
        elif step - plateau_start >= _EARLY_STOPPING_PATIENCE:
            learning_rate = learning_rate / 2
            plateau_start = step
        if learning_rate < _FINAL_LEARNING_RATE:
            return parameters
        # True risk is never negative, so a negative estimate means overfitting: ascend that term.
        gradient = (clean - prior * toxic if clean[-1] >= 0 else -clean)[:-1]
        gradient = gradient + l2_penalty * (parameters - initial)
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters = parameters - learning_rate * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    raise NotConvergedError(f"the risk is still falling after {_MAX_STEPS} steps")


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-32 so sums are exact and independent of batching and sharding."""
    return np.rint(values * 2.0**32) / 2.0**32
