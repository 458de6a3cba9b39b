"""SetSketch (Ertl, 2021): compact, mergeable sketches whose register match rate approximates Jaccard similarity."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from bugsift.llm.support.ragged import RaggedArray, split_ranges_by_size

REGISTER_DTYPE = np.dtype("<u2")

# Logarithm base, exponential hash rate and maximum register value, using the published
# configuration for two-byte registers.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 65535

CACHE_BATCH_ELEMENTS = 1 << 15
GRID = np.linspace(0, 1, 17)


def merge(*sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into the sketch of the union of their sets."""
    return np.maximum.reduce(sketches)


def sketch(sets: RaggedArray, num_registers: int, seed: int = 0) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    A register is ``floor(1 - log(h) / log(BASE))``, clipped to two bytes, where ``h`` is the set's minimum
    exponential hash. This decreases monotonically in ``h``, so only the minimum uniform hash is transformed.
    """
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, num_registers, np.uint32) | 1
    )
    nonempty_idx = np.flatnonzero(sets.lengths)
    bounds = np.append(sets.offsets[nonempty_idx], sets.offsets[-1])
    min_hashes = np.empty((num_registers, len(nonempty_idx)), np.uint32)
    for start, end in split_ranges_by_size(np.diff(bounds), CACHE_BATCH_ELEMENTS):
        elements = (sets.values[bounds[start] : bounds[end]] >> 32).astype(
            np.uint32
        ) | 1
        set_offsets = bounds[start:end] - bounds[start]
        for register, multiplier in enumerate(multipliers):
            min_hashes[register, start:end] = np.minimum.reduceat(
                elements * multiplier, set_offsets
            )
    exp_hashes = -np.log1p(-(min_hashes.T / 2.0**32)) / RATE
    sketches = np.zeros((len(sets.lengths), num_registers), REGISTER_DTYPE)
    sketches[nonempty_idx] = np.clip(
        np.floor(1 - np.log(exp_hashes) / math.log(BASE)), 0, MAX_REGISTER_VALUE
    )
    return sketches


class SketchComparison(NamedTuple):
    """Register comparison counts for pairs of sketches.

    ``above``, ``below`` and ``equal`` count the registers where the left sketch is greater than, less than
    or equal to the right. ``share`` is the left set's cardinality divided by the sum of both cardinalities.
    """

    above: np.ndarray
    below: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        left_sizes: np.ndarray | int,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> SketchComparison:
        """Compare sketches row by row, or one sketch against many, given their set cardinalities."""
        above = (left > right).sum(axis=1)
        equal = (left == right).sum(axis=1)
        return cls(
            above,
            right.shape[1] - above - equal,
            equal,
            left_sizes / (left_sizes + right_sizes),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given the three register counts."""

        def compute_probability(diff_fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -np.maximum(diff_fraction, 1e-12) * (BASE - 1) / BASE
            ) / math.log(BASE)

        p_above = compute_probability(self.share - (1 - self.share) * similarity)
        p_below = compute_probability(1 - self.share - self.share * similarity)
        p_equal = np.maximum(1 - p_above - p_below, 1e-12)
        return (
            self.above * np.log(p_above)
            + self.below * np.log(p_below)
            + self.equal * np.log(p_equal)
        )

    def similarity(self) -> np.ndarray:
        """Return the joint maximum-likelihood estimate of the Jaccard similarity.

        The log-likelihood is concave, so a coarse-to-fine grid search finds its maximum.
        """
        ratio = self.share / (1 - self.share)
        low = np.zeros_like(ratio)
        high = np.minimum(ratio, 1 / ratio)
        for _ in range(3):
            width = high - low
            best = (
                low
                + width
                * GRID[self.log_likelihood(low + width * GRID[:, None]).argmax(axis=0)]
            )
            low = np.maximum(low, best - width * GRID[1])
            high = np.minimum(high, best + width * GRID[1])
        return best

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Run a likelihood-ratio test of whether each pair's similarity could reach ``threshold``.

        A pair at or above the threshold is rejected with probability less than ``false_negative_rate``.
        """
        estimate = self.similarity()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (
            log_likelihood_ratio <= -math.log(false_negative_rate)
        )
