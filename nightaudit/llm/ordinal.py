"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(x . weights - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The penalty on a weight is roughly quadratic (L2) below this magnitude and linear (L1) above it.
_SMOOTHING = 0.05
# Weights of featureless pseudo-observations for the lower grades and the best grade. They keep the
# thresholds finite and distinct when a grade has no examples, and favor the best grade when there
# is no training data.
_PRIOR_LOWER, _PRIOR_BEST = 0.25, 1.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit(
    x: SparseRows,
    labels: np.ndarray,
    columns: int,
    grades: int,
    penalty: float,
    max_iter: int = 300,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood with a smoothed L1 penalty."""
    sample_weight = np.r_[
        np.ones(len(labels)), [_PRIOR_LOWER / (grades - 1)] * (grades - 1), _PRIOR_BEST
    ]
    labels = np.r_[labels, np.arange(grades)].astype(np.int64)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and gaps. Thresholds after the first use log gaps to stay ordered."""
        return (
            params[:columns],
            np.r_[params[columns], np.exp(params[columns + 1 :].clip(-30, 30))],
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack(params)
        thresholds = np.r_[-np.inf, np.cumsum(gaps), np.inf]
        score = np.bincount(x.row, x.value * weights[x.column], len(labels))
        lower = thresholds[labels] - score
        upper = thresholds[labels + 1] - score
        gap_factor = -np.expm1(thresholds[labels] - thresholds[labels + 1])
        log_loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        grad_lower = sample_weight * (sigmoid(lower) + 1 / gap_factor - 1)
        grad_upper = sample_weight * (sigmoid(upper) - 1 / gap_factor)
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        smoothed_abs = np.hypot(weights, _SMOOTHING)
        grad_weights = -np.bincount(
            x.column, x.value * (grad_lower + grad_upper)[x.row], columns
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, gaps[1:]]
        gradient = np.r_[grad_weights + penalty * weights / smoothed_abs, grad_gaps]
        return sample_weight @ log_loss + penalty * smoothed_abs.sum(), gradient

    # Precondition by each parameter's maximum curvature so rare and common features converge alike.
    curvature = np.bincount(x.column, x.value**2, columns) / 4 + penalty / _SMOOTHING
    preconditioner = 1 / np.r_[curvature, [sample_weight.sum() / 4] * (grades - 1)]
    weights, gaps = unpack(_minimize(loss_and_gradient, preconditioner, max_iter))
    return weights, np.cumsum(gaps)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with backtracking line search, starting from zero."""
    params = np.zeros(len(preconditioner))
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        direction *= preconditioner
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (slope := gradient @ direction) < -1e-7:
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * slope:
                break
            direction /= 2
        else:
            break
        if direction @ (new_gradient - gradient) > 1e-12:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
