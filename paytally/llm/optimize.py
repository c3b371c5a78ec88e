"""L-BFGS optimisation of smooth losses, for models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product to avoid BLAS thread contention on a busy machine."""
    return (a * b).sum()


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    l2_penalty: float,
    max_iterations: int = 100,
) -> np.ndarray:
    """Minimise ``loss + l2_penalty * ||weights||^2 / 2`` with L-BFGS, starting from zero weights.

    Args:
        loss_fn: Returns the loss and its gradient for a vector of ``num_weights`` weights.
    """

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return (
            loss + l2_penalty * dot(weights, weights) / 2,
            gradient + l2_penalty * weights,
        )

    weights, history = np.zeros(num_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = evaluate_objective(weights)
    for _ in range(max_iterations):
        step = -_newton_step(gradient, history)
        while (trial := evaluate_objective(weights + step))[0] > loss + 1e-4 * dot(
            gradient, step
        ) and step.any():
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        if dot(grad_delta, step) > 0:
            history.append((step, grad_delta))
        weights, (loss, gradient) = weights + step, trial
        if improvement <= 1e-6 * abs(loss):
            break
    return weights


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= dot(step, grad_delta) / dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - dot(grad_delta, direction) / dot(step, grad_delta))
    return direction
