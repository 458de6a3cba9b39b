"""Quasi-Newton optimization for models whose loss and gradient are aggregated in Spark."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Collection, Generator, Sequence

import numpy as np

Step = tuple[np.ndarray, np.ndarray]
Evaluation = tuple[float, np.ndarray]

# These settings match the solver in MLlib's ``LinearSVC``.
LBFGS_HISTORY_SIZE = 10
OBJECTIVE_HISTORY_SIZE = 20
TOLERANCE = 1e-6
MAX_LINE_SEARCH_TRIALS = 19
WOLFE_C1 = 1e-4
WOLFE_C2 = 0.9
FIRST_SHRINKING, SHRINKING, GROWTH = 0.1, 0.5, 2.1
MIN_LENGTH, MAX_LENGTH = 1e-10, 1e10


def dot(left: np.ndarray, right: np.ndarray) -> np.floating:
    """Compute a dot product whose floating-point rounding is independent of the thread count."""
    return np.einsum("i,i", left, right)


def lbfgs_direction(
    gradient: np.ndarray, history: Sequence[Step], dot_fn: Callable = np.matmul
) -> np.ndarray:
    """Compute the L-BFGS direction (Nocedal, 1980) from a history of (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(dot_fn(step, direction) / dot_fn(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * dot_fn(step, grad_diff) / dot_fn(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - dot_fn(grad_diff, direction) / dot_fn(step, grad_diff)) * step
        )
    return direction


def _line_search(
    point: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    history: Sequence[Step],
    first: bool,
) -> Generator[np.ndarray, Evaluation, tuple[np.ndarray, float, np.ndarray] | None]:
    """Search for a step that meets the Wolfe conditions without any weight crossing zero. Return None on failure."""
    if history and not dot(*history[-1]) > 0:
        return None
    direction = lbfgs_direction(gradient, history, dot)
    direction = np.where(direction * gradient < 0, direction, 0.0)
    orthant = np.sign(np.where(point != 0, point, -gradient))
    slope = dot(gradient, direction)
    shrink_factor = FIRST_SHRINKING if first else SHRINKING
    step_size = shrink_factor * (
        0.5 / math.sqrt(dot(gradient, gradient)) if first else 1.0
    )
    for _ in range(MAX_LINE_SEARCH_TRIALS):
        if not MIN_LENGTH <= step_size <= MAX_LENGTH:
            return None
        trial = point + step_size * direction
        trial = np.where(np.sign(trial) == orthant, trial, 0.0)
        trial_loss, trial_gradient = yield trial
        trial_slope = dot(trial_gradient, direction)
        if (
            trial_loss > loss + step_size * slope * WOLFE_C1
            or trial_slope > -WOLFE_C2 * slope
        ):
            step_size *= shrink_factor
        elif trial_slope < WOLFE_C2 * slope:
            step_size *= GROWTH
        else:
            break
    return trial, trial_loss, trial_gradient


def minimize(
    dim: int, iter_limits: Collection[int]
) -> Generator[np.ndarray, Evaluation, dict[int, np.ndarray]]:
    """Minimize from zero with OWL-QN (Andrew and Gao, 2007) and return the solution for each iteration limit.

    The generator yields each point to evaluate and receives its loss and gradient through ``send``.
    This lets the caller evaluate several optimization runs in a single pass over the data.
    """
    point, history, losses = (
        np.zeros(dim),
        deque(maxlen=LBFGS_HISTORY_SIZE),
        deque([math.inf], OBJECTIVE_HISTORY_SIZE),
    )
    loss, gradient = yield point
    solutions, iteration = dict.fromkeys(iter_limits, point), 0
    while (
        iteration < max(iter_limits)
        and min(abs(max(losses) - loss), math.sqrt(dot(gradient, gradient))) > TOLERANCE
    ):
        if result := (
            yield from _line_search(point, loss, gradient, history, first=not iteration)
        ):
            history.append((result[0] - point, result[2] - gradient))
            (point, loss, gradient), iteration = result, iteration + 1
            losses.append(loss)
            solutions |= {limit: point for limit in iter_limits if limit >= iteration}
        elif history:
            history.clear()
        else:
            break
    return solutions
