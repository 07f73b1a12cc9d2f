"""L-BFGS optimiser for models fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth ``objective(params) -> (loss, gradient)`` by L-BFGS and return ``params``."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = -_newton_step(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))
