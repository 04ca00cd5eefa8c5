"""Ordinal regression on sparse features with a cumulative-link model (McCullagh, 1980).

All grades share one weight vector. The probability that an example has at least grade k is the
logistic function of its score minus the k-th threshold, with thresholds in increasing order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Feature selection cutoff: the G statistic per degree of freedom above which a feature is
# considered dependent on the grade.
MIN_EVIDENCE = 5.0


class SparseFeatures(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return P(grade >= k) for each example and each grade k from 1."""
        return _logistic(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseFeatures,
    grades: np.ndarray,
    n_grades: int,
    n_columns: int,
    penalty: float,
) -> OrdinalModel:
    """Fit zero-based grades by maximum likelihood with an L2 coefficient of `penalty` / 2.

    Features whose frequency varies more across grades are regularized less, so a few informative
    words are not outweighed by the many that each fit a single example. One featureless
    pseudo-example per grade keeps the thresholds finite and distinct when a grade is missing. With
    no training examples, all grades are therefore equally likely.
    """
    scales = _feature_relevance(features, grades, n_grades, n_columns)
    active_entries = np.flatnonzero(scales[features.columns])
    active_cols, columns = np.unique(
        features.columns[active_entries], return_inverse=True
    )
    values = features.values[active_entries] * scales[active_cols][columns]
    features = SparseFeatures(
        features.n_rows + n_grades, features.rows[active_entries], columns, values
    )
    grades = np.append(grades, np.arange(n_grades))
    inner_counts = np.bincount(grades)[1:-1]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The first threshold is unconstrained. The rest are parameterized by their log gaps.
        weights, first_threshold, log_gaps = np.split(
            params, [len(active_cols), len(active_cols) + 1]
        )
        gaps = np.exp(log_gaps)
        return weights, np.cumsum(np.append(first_threshold, gaps)), gaps

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        logit_below = cutpoints[grades] - scores
        logit_above = scores - cutpoints[grades + 1]
        loss = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        loss += penalty / 2 * weights @ weights - inner_counts @ np.log(
            -np.expm1(-gaps)
        )

        p_below = _logistic(logit_below)
        p_above = _logistic(logit_above)
        grad_terms = (p_above - p_below)[features.rows] * features.values
        grad_weights = (
            np.bincount(columns, grad_terms, len(active_cols)) + penalty * weights
        )
        grad_thresholds = (
            np.bincount(grades, p_below)[1:] - np.bincount(grades, p_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_log_gaps = gaps * (
            grad_suffix_sums[1:] - inner_counts * np.exp(-gaps) / -np.expm1(-gaps)
        )
        return loss, np.concatenate([grad_weights, grad_suffix_sums[:1], grad_log_gaps])

    fitted_weights, thresholds, _ = unpack_params(
        _minimize(loss_and_gradient, len(active_cols) + n_grades - 1)
    )
    weights = np.zeros(n_columns, np.float32)
    weights[active_cols] = fitted_weights * scales[active_cols]
    return OrdinalModel(weights, thresholds)


def _feature_relevance(
    features: SparseFeatures, grades: np.ndarray, n_grades: int, n_columns: int
) -> np.ndarray:
    """Return each feature's log ratio of highest to lowest per-grade rate, or 0 if not significant."""
    flat_indices = features.columns * n_grades + grades[features.rows]
    observed = np.bincount(flat_indices, minlength=n_columns * n_grades).reshape(
        -1, n_grades
    )
    observed_cols = np.flatnonzero(observed.any(axis=1))
    observed = observed[observed_cols]
    expected = np.outer(
        observed.sum(axis=1), observed.sum(axis=0) / max(len(flat_indices), 1)
    )
    g_per_dof = (
        2
        * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=1)
        / (n_grades - 1)
    )
    log_rate_ratio = np.ptp(np.log((observed + 1) / (expected + 1)), axis=1)
    relevance = np.zeros(n_columns)
    relevance[observed_cols] = log_rate_ratio * (g_per_dof > MIN_EVIDENCE)
    return relevance


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize `objective` from the origin using L-BFGS with a backtracking (Armijo) line search."""
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not new_loss < loss * (1 - 1e-6):
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
