"""Gradient descent for small models trained on a bounded sample."""

import warnings
from collections.abc import Callable

import numpy as np

_EARLY_STOPPING_PATIENCE = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 5000,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) on an ``objective`` that returns its loss and gradient.

    Stops early once the loss has not improved by ``tolerance`` for more than
    ``_EARLY_STOPPING_PATIENCE`` steps. Warns if ``max_steps`` is reached first.
    """
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    best_loss, best_step = np.inf, 0
    for step in range(1, max_steps + 1):
        loss, gradient = objective(weights)
        if loss < best_loss - tolerance:
            best_loss, best_step = loss, step
        elif step - best_step > _EARLY_STOPPING_PATIENCE:
            return weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    warnings.warn(f"the fit was still improving after {max_steps} steps", stacklevel=2)
    return weights
