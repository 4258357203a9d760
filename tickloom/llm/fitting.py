"""L-BFGS optimiser shared by the small models that are fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `objective`, which returns (loss, gradient), with L-BFGS. Stop early if the loss stops improving."""
    params, (loss, gradient), history = start, objective(start), deque(maxlen=6)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.3 ** np.arange(8):
            step = step_size * direction
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= 1e-5 * abs(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion over `history`."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (alpha - grad_diff @ gradient / (step @ grad_diff))
    return gradient
