"""Gradient descent utilities for fitting classifiers on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimize(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with learning rate decay and ``lowest`` as a lower bound."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params = np.maximum(
            params - rate * min(1, 2 - 2 * step / steps) * update, lowest
        )
    return params
