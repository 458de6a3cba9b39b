"""An L2-regularized linear SVM with a duality-gap stopping criterion.

MLlib's solver stalls at the non-differentiable points of the hinge loss without detecting it, ending
several percent above the minimum on small corpora. This solver runs L-BFGS on a smoothed hinge loss
and reduces the smoothing as training progresses. Each pass over the documents also evaluates the dual
objective, a lower bound on the minimum, and training stops when the duality gap is within tolerance.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, sqrt, unwrap_udt, when

from bugsift.models.hinge_sums import BLOCK_SCHEMA, SUM_SCHEMA, TOTALS, pack, sum_losses
from bugsift.models.quasi_newton import lbfgs_direction
from bugsift.models.study import Fit, Study
from bugsift.operators.relational import sum_per_key
from bugsift.runtime import broadcast_value
from bugsift.sources.workspace import cached, checkpoint

MIN_ROWS_PER_TASK = 100_000

# Collect partial sums directly for up to this many tasks. Above that, aggregate them in Spark first.
MAX_UNMERGED_TASKS = 8

# Training stops when the duality gap is within either the relative or the absolute tolerance.
RELATIVE_GAP = 0.008
ABSOLUTE_GAP = 0.0008

FIRST_WIDTH = 0.3
NARROWING = 10
REMEMBERED_STEPS = 20
STEP_LENGTHS = 0.25 ** np.arange(20)

# Training has stalled if more than this fraction of the duality gap remains after this many iterations.
STALL_ITERATIONS = 500
STALL_SHARE = 0.99


class ConvergenceError(ArithmeticError):
    """Raised when training cannot bring the duality gap within tolerance."""


class SvmState(NamedTuple):
    """The model with the lowest objective so far. ``weights`` is ordered by term index."""

    iterations: int
    weights: np.ndarray
    intercept: float
    objective: float
    hinge_loss: float


class _PointEvaluation(NamedTuple):
    """The result of one pass at ``point``, which holds the standardized weights followed by the intercept."""

    point: np.ndarray
    objective: float
    hinge_loss: float
    smooth_objective: float
    gradient: np.ndarray
    slack: float
    lower_bound: float


@dataclass(frozen=True)
class _SvmProblem:
    """Packed training data, with the mean and inverse standard deviation used to standardize each term."""

    blocks: DataFrame
    tasks: int
    documents: int
    means: np.ndarray
    scales: np.ndarray
    penalty: float

    def model(self, point: np.ndarray) -> tuple[np.ndarray, float]:
        weights = point[:-1] * self.scales
        return weights, float(point[-1] - weights @ self.means)

    def _mean_sums(self, point: np.ndarray, smoothing: float) -> np.ndarray:
        with broadcast_value(self.blocks.sparkSession, self.model(point)) as model_bc:
            partial = self.blocks.mapInArrow(
                lambda batches: sum_losses(*model_bc.value, smoothing, batches),
                SUM_SCHEMA,
            )
            rows = (
                partial
                if self.tasks <= MAX_UNMERGED_TASKS
                else sum_per_key(partial, ["label", "slot"])
            ).toArrow()
        sums = np.zeros((2, len(self.means) + len(TOTALS)))
        np.add.at(
            sums,
            (rows["label"].to_numpy(), rows["slot"].to_numpy()),
            rows["amount"].to_numpy(),
        )
        return sums / self.documents

    def _dual_value(self, alphas: np.ndarray, feature_sums: np.ndarray) -> float:
        """Evaluate the dual objective, scaling the dual variables down so both classes have the same total."""
        if not alphas.all():
            return 0.0
        curvature = (
            np.sum((feature_sums[1] / alphas[1] - feature_sums[0] / alphas[0]) ** 2)
            / self.penalty
        )
        alpha = min(alphas.min(), 2 / curvature) if curvature else alphas.min()
        return 2 * alpha - curvature * alpha**2 / 2

    def probe(self, point: np.ndarray, smoothing: float) -> _PointEvaluation:
        sums = self._mean_sums(point, smoothing)
        alphas, hinge_losses, smooth_losses, smoothing_gaps = sums[
            :, len(self.means) :
        ].T
        feature_sums = (
            sums[:, : len(self.means)] - np.outer(alphas, self.means)
        ) * self.scales
        l2_penalty = self.penalty / 2 * point[:-1] @ point[:-1]
        return _PointEvaluation(
            point=point,
            objective=float(hinge_losses.sum() + l2_penalty),
            hinge_loss=float(hinge_losses.sum()),
            smooth_objective=smooth_losses.sum() + l2_penalty,
            gradient=np.append(
                self.penalty * point[:-1] + feature_sums[0] - feature_sums[1],
                alphas[0] - alphas[1],
            ),
            slack=smoothing_gaps.sum(),
            lower_bound=self._dual_value(alphas, feature_sums),
        )


def _compute_scaling_stats(
    vectors: DataFrame, documents: int, terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's mean and inverse sample standard deviation over all documents. Constant terms get scale 0."""
    value, copies = col("value"), col("copies")
    values = vectors.select(
        copies, inline(arrays_zip("indices", "values")).alias("term", "value")
    )
    mean = F.sum(value * copies) / documents
    sum_sq_dev = F.sum(value * value * copies) - documents * mean * mean
    has_variance = (F.sum(copies) < documents) | (F.min(value) < F.max(value))
    scale = when(
        has_variance & (sum_sq_dev > 0), sqrt((documents - 1) / sum_sq_dev)
    ).otherwise(0.0)
    stats = (
        values.groupBy("term").agg(mean.alias("mean"), scale.alias("scale")).toArrow()
    )
    moments = np.zeros((2, terms))
    moments[:, stats["term"].to_numpy()] = (
        stats["mean"].to_numpy(),
        stats["scale"].to_numpy(),
    )
    return moments[0], moments[1]


def _line_search(
    problem: _SvmProblem,
    start: _PointEvaluation,
    direction: np.ndarray,
    smoothing: float,
) -> _PointEvaluation | None:
    """Backtrack through ``STEP_LENGTHS`` until the Armijo condition holds (usually at the first), or return None."""
    for step_size in STEP_LENGTHS:
        trial = problem.probe(start.point + step_size * direction, smoothing)
        if (
            trial.smooth_objective
            <= start.smooth_objective + 1e-4 * step_size * direction @ start.gradient
        ):
            return trial
    return None


def _run_optimizer(problem: _SvmProblem, max_iter: int) -> Iterator[SvmState]:
    smoothing, history, gaps = (
        FIRST_WIDTH,
        deque(maxlen=REMEMBERED_STEPS),
        deque(maxlen=STALL_ITERATIONS),
    )
    best = current = problem.probe(np.zeros(len(problem.means) + 1), smoothing)
    lower_bound = current.lower_bound
    for iteration in count(1):
        gap = best.objective - lower_bound
        if gap <= max(RELATIVE_GAP * lower_bound, ABSOLUTE_GAP):
            return
        if iteration > max_iter or (
            len(gaps) == STALL_ITERATIONS and gap > STALL_SHARE * gaps[0]
        ):
            raise ConvergenceError(
                f"after {iteration - 1} iterations the objective may still be {gap:.3g} too high"
            )
        gaps.append(gap)
        if gap < 2 * current.slack:
            # Smoothing now accounts for most of the gap. Reducing it increases the curvature by the same factor.
            smoothing /= NARROWING
            history = deque(
                [(step, grad_diff * NARROWING) for step, grad_diff in history][-1:],
                REMEMBERED_STEPS,
            )
            current = problem.probe(current.point, smoothing)
        previous = current
        current = _line_search(
            problem, current, lbfgs_direction(current.gradient, history), smoothing
        )
        if current is None:
            history.clear()
            if (
                current := _line_search(
                    problem, previous, -previous.gradient, smoothing
                )
            ) is None:
                raise ConvergenceError(
                    f"no step lowers the objective, which may still be {gap:.3g} too high"
                )
        step, grad_diff = (
            current.point - previous.point,
            current.gradient - previous.gradient,
        )
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        best = min(best, current, key=lambda evaluation: evaluation.objective)
        lower_bound = max(lower_bound, current.lower_bound)
        yield SvmState(
            iteration, *problem.model(best.point), best.objective, best.hinge_loss
        )


def train_to_convergence(study: Study, spec: Fit) -> Iterator[SvmState]:
    """Yield the initial model, then the best model after each iteration until convergence.

    The iterator raises ``ConvergenceError`` if training stalls or needs more than ``max_iter`` iterations.
    """
    if spec.learner.reg_param <= 0:
        raise ValueError(
            f"convergence can be proven only with a positive penalty: {spec.learner}"
        )
    size = study.size(spec.rows)
    num_terms = len(study.terms(spec.rows.corpus))
    yield SvmState(0, np.zeros(num_terms), 0.0, 1.0, 1.0)
    if size.documents:
        vector = unwrap_udt(spec.features).alias("vector")
        train_df = study.vectors.filter(spec.rows.condition()).select(
            "label", "copies", vector
        )
        vectors = train_df.select("label", "copies", "vector.*")
        num_tasks = 1 + size.rows // MIN_ROWS_PER_TASK
        means, scales = _compute_scaling_stats(vectors, size.documents, num_terms)
        with cached(
            checkpoint(vectors.mapInArrow(pack, BLOCK_SCHEMA)).coalesce(num_tasks)
        ) as blocks:
            problem = _SvmProblem(
                blocks, num_tasks, size.documents, means, scales, spec.learner.reg_param
            )
            yield from _run_optimizer(problem, spec.learner.max_iter)
