"""Executor-side aggregation for wide SVMs: compute per-term sums for each request and merge them across tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bugsift.models.blocks import to_coo_arrays, rebatch_by_key
from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "block binary"
CODEC = "zstd"

# One task's partial sums for one request, keyed by (request index, task index).
TaskSums = tuple[tuple[int, int], np.ndarray]


class Block(NamedTuple):
    """Documents of a single class. ``sign`` is 1 for bugs and -1 for non-bugs.

    Non-zero features are dictionary-encoded: each has a document index and a pair index into ``terms`` and ``values``.
    """

    sign: int
    copies: np.ndarray
    documents: np.ndarray
    pairs: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def per_pair(self, doc_values: np.ndarray) -> np.ndarray:
        """Sum ``doc_values`` over the documents that contain each (term, value) pair."""
        return np.bincount(self.pairs, doc_values.take(self.documents), len(self.terms))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize vectors into blocks, kept as compact as possible because every pass reads them."""
    for label, table in rebatch_by_key(batches, "label"):
        documents, terms, values = to_coo_arrays(table)
        unique_values, value_idx = np.unique(values, return_inverse=True)
        pair_keys = terms.astype("i8") * len(unique_values) + value_idx
        _, first_idx, pairs = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        int_arrays = (
            table["copies"].to_numpy(),
            np.bincount(documents, minlength=len(table)),
            pairs,
            terms[first_idx],
        )
        downcast_arrays = (
            array.astype(np.min_scalar_type(array.max(initial=0)))
            for array in int_arrays
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps((2 * label - 1, *downcast_arrays, values[first_idx]))
                ]
            }
        )


def _unpack_block(packed: bytes) -> Block:
    sign, copies, lengths, pairs, terms, values = pickle.loads(packed)
    documents = np.repeat(np.arange(len(lengths)), lengths)
    return Block(
        sign,
        copies.astype("f8"),
        documents,
        pairs.astype("i8"),
        terms.astype("i8"),
        values,
    )


def value_sums(block: Block, term_count: int) -> np.ndarray:
    """Return the per-term value sums followed by the per-term document counts."""
    copies = block.per_pair(block.copies)
    return np.concatenate(
        [
            np.bincount(block.terms, stat, term_count)
            for stat in (block.values * copies, copies)
        ]
    )


def squared_deviations(block: Block, means: np.ndarray) -> np.ndarray:
    """Sum each term's squared deviations from its mean over the documents that contain it."""
    squares = (block.values - means.take(block.terms)) ** 2
    return np.bincount(block.terms, squares * block.per_pair(block.copies), len(means))


def hinge_slopes(block: Block, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Return the gradient of the total hinge loss with respect to the weights and intercept, followed by the loss."""
    products = block.values * weights.take(block.terms)
    margins = (
        np.bincount(block.documents, products.take(block.pairs), len(block.copies))
        + intercept
    )
    losses = np.maximum(1 - block.sign * margins, 0)
    margin_gradients = (losses > 0) * (-block.sign * block.copies)
    weight_gradients = np.bincount(
        block.terms, block.values * block.per_pair(margin_gradients), len(weights)
    )
    return np.append(
        weight_gradients, [margin_gradients.sum(), np.sum(losses * block.copies)]
    )


def sum_blocks(
    aggregate_fn: Callable[..., np.ndarray],
    requests: Sequence[tuple],
    task_idx: int,
    blocks: Iterable[bytes],
) -> Iterable[TaskSums]:
    """Sum ``aggregate_fn`` over a task's blocks, once for each argument tuple in ``requests``."""
    totals = {}
    for block in map(_unpack_block, blocks):
        for request_idx, args in enumerate(requests):
            totals[request_idx, task_idx] = totals.get(
                (request_idx, task_idx), 0.0
            ) + aggregate_fn(block, *args)
    return totals.items()


def _encode_deltas(baseline: np.ndarray, sums: np.ndarray) -> bytes:
    """Delta-encode ``sums`` against ``baseline`` as a change bitmap, deltas and XOR corrections for rounding errors.

    A sum takes more distinct values as its term's document count grows. Its delta comes from the few
    documents that crossed the margin since the last pass, so deltas repeat and compress well.
    """
    changed = sums != baseline
    deltas = sums[changed] - baseline[changed]
    corrections = (baseline[changed] + deltas).view("u8") ^ sums[changed].view("u8")
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, CODEC) as stream:
        for array in (np.packbits(changed), deltas, corrections):
            stream.write(array.tobytes())
            stream.flush()
    return sink.getvalue().to_pybytes()


def merge_sums(
    baselines: Sequence[np.ndarray], partial_sums: Iterable[TaskSums]
) -> Iterator[tuple[int, bytes]]:
    """Merge each request's partial sums in input order and yield the result delta-encoded against its baseline."""
    for request_idx, group in groupby(partial_sums, lambda item: item[0][0]):
        yield request_idx, _encode_deltas(
            baselines[request_idx], sum(partial for _, partial in group)
        )


def apply_deltas(baseline: np.ndarray, encoded: bytes) -> np.ndarray:
    """Reconstruct the bit-exact sums from ``baseline`` and the deltas encoded by ``merge_sums``."""
    with pa.CompressedInputStream(pa.BufferReader(encoded), CODEC) as stream:
        changed = np.flatnonzero(
            np.unpackbits(np.frombuffer(stream.read((len(baseline) + 7) // 8), "u1"))
        )
        deltas, corrections = (
            np.frombuffer(stream.read(8 * len(changed)), dtype)
            for dtype in ("f8", "u8")
        )
    sums = baseline.copy()
    sums[changed] = ((baseline[changed] + deltas).view("u8") ^ corrections).view("f8")
    return sums
