"""Minimise a smooth function in few evaluations, for objectives that run a Spark job per call.

This is limited-memory BFGS (Nocedal and Wright, "Numerical Optimization", chapter 7). Each step is
preconditioned with the objective's estimate of its Hessian diagonal, so parameters converge at a
similar rate whether they are supported by one example or by a million.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 6
_MAX_STEP_SIZE = 2.0
_SUFFICIENT_DECREASE = 1e-4


class Evaluation(NamedTuple):
    """An objective's ``value``, gradient (``slope``) and Hessian diagonal estimate (``curvature``).

    Both ``value`` and ``curvature`` must be positive.
    """

    value: float
    slope: np.ndarray
    curvature: np.ndarray


def minimize(
    evaluate: Callable[[np.ndarray], Evaluation],
    point: np.ndarray,
    tolerance: float = 1e-3,
    max_evaluations: int = 60,
) -> np.ndarray:
    """Run L-BFGS from ``point`` until the predicted relative decrease is below ``tolerance``."""
    current = evaluate(point)
    history = deque(maxlen=_HISTORY_SIZE)
    step = _compute_search_direction(current, history)
    for _ in range(max_evaluations - 1):
        predicted_decrease = -step @ current.slope
        if predicted_decrease < tolerance * current.value:
            break
        candidate = evaluate(point + step)
        if (
            not current.value - candidate.value
            >= _SUFFICIENT_DECREASE * predicted_decrease
        ):
            step /= 3
            continue
        if step @ (grad_delta := candidate.slope - current.slope) > 0:
            history.append((step, grad_delta))
        point, current = point + step, candidate
        step = _compute_search_direction(current, history)
    return point


def _compute_search_direction(
    current: Evaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the (step, gradient change) pairs in ``history``."""
    direction, alphas = -current.slope, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= current.curvature
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / current.curvature))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction / max(1.0, np.abs(direction).max() / _MAX_STEP_SIZE)
