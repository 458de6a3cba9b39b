"""Ragged arrays backed by a flat buffer, and size-bounded slicing of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build a ragged array from the bytes of each string. Nulls are treated as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets[:-1], other.offsets + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges with a total size of at most ``max_size``. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of ``text`` to bound per-task memory. Individual texts are never split."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)
