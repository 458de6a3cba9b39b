"""Executor-side conversion of sparse document vectors to NumPy arrays for iterative training."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bugsift.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_ROWS = 131_072


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Combine batches into blocks of bounded size, then partition each block by ``key``."""
    batches = iter(batches)
    while True:
        buffered, row_count = [], 0
        while row_count < BLOCK_ROWS and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            row_count += len(batch)
        if not buffered:
            return
        table = pa.Table.from_batches(buffered)
        for value in pc.unique(table[key]).to_pylist():
            yield value, table.filter(pc.equal(table[key], value))


def to_coo_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the ``indices`` and ``values`` columns to COO arrays of row indices, term indices and values."""
    row_indices = np.repeat(
        np.arange(len(table), dtype="i4"),
        pc.list_value_length(table["indices"]).to_numpy(),
    )
    return (
        row_indices,
        pc.list_flatten(table["indices"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
    )
