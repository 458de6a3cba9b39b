"""Linear SVMs for large vocabularies, using MLlib's ``LinearSVC`` algorithm with far less network traffic.

MLlib sends a full gradient to the driver twice per iteration and model. Here, all regularization strengths
share each pass over the documents, models that differ only in their iteration limit share one optimizer
run, and only the sums that changed since the previous pass are sent, with lossless compression.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from operator import itemgetter

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from bugsift.models import term_sums
from bugsift.models.quasi_newton import Evaluation, dot, minimize
from bugsift.models.study import SubsetSize
from bugsift.models.term_sums import merge_sums, sum_blocks
from bugsift.runtime import broadcast_value

Model = tuple[np.ndarray, float]

# A standard deviation below this fraction of the mean is treated as rounding error in a constant term.
MIN_VARIATION = 1e-9


def _aggregate_block_sums(
    spark: SparkSession,
    blocks: RDD,
    sum_fn: Callable,
    requests: Sequence[tuple],
    prev_sums: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Sum over all blocks for each request. Partitions are merged in a fixed order for reproducible rounding."""
    with broadcast_value(spark, requests) as requests_bc, broadcast_value(
        spark, prev_sums
    ) as prev_sums_bc:
        partials = blocks.mapPartitionsWithIndex(
            lambda i, part: sum_blocks(sum_fn, requests_bc.value, i, part)
        )
        ordered = partials.repartitionAndSortWithinPartitions(
            min(len(requests), blocks.getNumPartitions()), itemgetter(0)
        )
        deltas = dict(
            ordered.mapPartitions(
                lambda part: merge_sums(prev_sums_bc.value, part)
            ).collect()
        )
    return [term_sums.apply_deltas(sums, deltas[i]) for i, sums in enumerate(prev_sums)]


def _compute_scaling_stats(
    spark: SparkSession, blocks: RDD, size: SubsetSize, term_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's mean and inverse standard deviation (0 if constant), using MLlib's weighted variance."""
    (sums,) = _aggregate_block_sums(
        spark, blocks, term_sums.value_sums, [(term_count,)], [np.zeros(2 * term_count)]
    )
    means = sums[:term_count] / size.documents
    zero_counts = size.documents - sums[term_count:]
    (sum_squares,) = _aggregate_block_sums(
        spark, blocks, term_sums.squared_deviations, [(means,)], [np.zeros(term_count)]
    )
    sum_squares = sum_squares + zero_counts * means**2
    has_variance = sum_squares > size.documents * (MIN_VARIATION * means) ** 2
    denominator = size.documents - size.squared_copies / size.documents
    return means, np.sqrt(
        np.divide(
            denominator, sum_squares, out=np.zeros(term_count), where=has_variance
        )
    )


def train(
    spark: SparkSession,
    blocks: RDD,
    size: SubsetSize,
    term_count: int,
    max_iters: Mapping[float, Collection[int]],
) -> dict[tuple[float, int], Model]:
    """Fit weights and an intercept on packed documents for each penalty and iteration limit in ``max_iters``."""
    means, scales = _compute_scaling_stats(spark, blocks, size, term_count)

    def to_model(coefs: np.ndarray) -> Model:
        weights = coefs[:-1] * scales
        return weights, float(coefs[-1] - dot(weights, means))

    def evaluate_objective(
        coefs: np.ndarray, penalty: float, sums: np.ndarray
    ) -> Evaluation:
        term_grad, (bias_grad, loss), weights = (
            sums[:-2] / size.documents,
            sums[-2:] / size.documents,
            coefs[:-1],
        )
        gradient = np.append(
            (term_grad - bias_grad * means) * scales + penalty * weights, bias_grad
        )
        return loss + penalty / 2 * dot(weights, weights), gradient

    optimizers = {
        penalty: minimize(term_count + 1, limits)
        for penalty, limits in max_iters.items()
    }
    iterates = {penalty: next(optimizer) for penalty, optimizer in optimizers.items()}
    latest_sums, models = dict.fromkeys(max_iters, np.zeros(term_count + 2)), {}
    while iterates:
        requests = list(map(to_model, iterates.values()))
        prev_sums = [latest_sums[penalty] for penalty in iterates]
        latest_sums = dict(
            zip(
                iterates,
                _aggregate_block_sums(
                    spark, blocks, term_sums.hinge_slopes, requests, prev_sums
                ),
            )
        )
        for penalty, sums in latest_sums.items():
            try:
                iterates[penalty] = optimizers[penalty].send(
                    evaluate_objective(iterates.pop(penalty), penalty, sums)
                )
            except StopIteration as stop:
                models |= {
                    (penalty, max_iter): to_model(coefs)
                    for max_iter, coefs in stop.value.items()
                }
    return models
