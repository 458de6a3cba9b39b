"""Executor-side loss and gradient aggregation over document blocks for the converging SVM."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bugsift.models.blocks import to_coo_arrays, rebatch_by_key
from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "label int, block binary"
SUM_SCHEMA = "label bigint, slot bigint, amount double"

# Scalar totals, stored in the slots after the per-term sums.
TOTALS = ("pull", "hinge_loss", "smooth_loss", "slack")


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize vectors into blocks of COO arrays, each containing a single class."""
    for label, table in rebatch_by_key(batches, "label"):
        block = pickle.dumps((table["copies"].to_numpy(), *to_coo_arrays(table)))
        yield pa.record_batch(
            {"label": pa.array([label], pa.int32()), "block": [block]}
        )


def sum_losses(
    weights: np.ndarray,
    intercept: float,
    smoothing: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each class's alpha-weighted term sums followed by its ``TOTALS``, omitting zeros.

    A document's dual variable alpha (``pull``) is the slope of the smoothed hinge loss: 0 with no
    margin violation, rising to 1 for a violation of ``smoothing`` or more. ``slack`` is the part of
    the duality gap caused by smoothing.
    """
    sums = np.zeros((2, len(weights) + len(TOTALS)))
    for batch in batches:
        for label, block in zip(batch["label"].to_pylist(), batch["block"]):
            copies, row_indices, terms, values = pickle.loads(block.as_buffer())
            margins = (
                np.bincount(row_indices, values * weights[terms], len(copies))
                + intercept
            )
            hinge_loss = np.maximum(1 - (2 * label - 1) * margins, 0)
            alpha = np.minimum(hinge_loss / smoothing, 1)
            totals = (
                alpha,
                hinge_loss,
                alpha * (hinge_loss - smoothing * alpha / 2),
                smoothing * alpha * (1 - alpha),
            )
            sums[label, : len(weights)] += np.bincount(
                terms, values * (alpha * copies)[row_indices], len(weights)
            )
            sums[label, len(weights) :] += [
                np.sum(amounts * copies) for amounts in totals
            ]
    labels, slots = np.nonzero(sums)
    yield pa.record_batch(
        {"label": labels, "slot": slots, "amount": sums[labels, slots]}
    )
