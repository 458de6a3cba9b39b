"""Block-based Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids, with escapes for large ids.

The top four bits of a 64-bit word select how many values are packed into the other 60. Every block of
``IDS_PER_BLOCK`` ids starts a new word, so blocks can be decoded independently or in batches.

One large id would widen every slot in its word, so a slot stores ``id + 1``, or the escape code 0 for ids
at or above ``ESCAPE_THRESHOLD``. Escaped ids are stored after the block's slots as ``id - ESCAPE_THRESHOLD``.
"""

from __future__ import annotations

import numpy as np

from bugsift.llm.support.ragged import RaggedArray, lengths_to_offsets, expand_ranges

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_VALUE = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

WORD_DTYPE = np.dtype("<u8")
SELECTOR_SHIFT = 60
IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = (1 << 15) - 1


def _choose_selectors(blocks: RaggedArray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values without crossing a block boundary."""
    size = len(blocks.values)
    remaining = np.repeat(
        blocks.offsets[1:].astype(np.int32), blocks.lengths
    ) - np.arange(size, dtype=np.int32)
    selectors = np.full(size, 15, np.uint8)
    window_max = blocks.values
    for selector in range(14, -1, -1):
        step = int(VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1])
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max < 1 << int(BITS_PER_VALUE[selector])) & (
            remaining[: len(window_max)] >= int(VALUES_PER_WORD[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def pack(blocks: RaggedArray) -> RaggedArray:
    """Pack blocks of unsigned values into 64-bit words. Vectorized across blocks, advancing one word per iteration."""
    selectors = _choose_selectors(blocks)
    is_word_start = np.zeros(len(selectors), bool)
    cursors = blocks.offsets[:-1]
    ends = blocks.offsets[1:]
    while (active := cursors < ends).any():
        cursors, ends = cursors[active], ends[active]
        is_word_start[cursors] = True
        cursors = cursors + VALUES_PER_WORD[selectors[cursors]]
    starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[starts]
    words = word_selectors.astype(WORD_DTYPE) << SELECTOR_SHIFT
    for selector in np.flatnonzero(
        np.bincount(word_selectors, minlength=16) * BITS_PER_VALUE
    ):
        word_idx = np.flatnonzero(word_selectors == selector)
        slots = np.arange(VALUES_PER_WORD[selector])[:, None]
        shifted = blocks.values[starts[word_idx] + slots] << (
            slots * BITS_PER_VALUE[selector]
        ).astype(WORD_DTYPE)
        words[word_idx] |= np.bitwise_or.reduce(shifted, axis=0)
    return RaggedArray(words, np.searchsorted(starts, blocks.offsets))


def unpack(words: RaggedArray) -> RaggedArray:
    """Unpack blocks of words into 32-bit values, using one vectorized operation per selector."""
    word_selectors = (words.values >> SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(VALUES_PER_WORD[word_selectors])
    values = np.zeros(starts[-1], "<u4")
    for selector in np.flatnonzero(
        np.bincount(word_selectors, minlength=16) * BITS_PER_VALUE
    ):
        word_idx = np.flatnonzero(word_selectors == selector)
        slots = np.arange(VALUES_PER_WORD[selector])[:, None]
        mask = (1 << int(BITS_PER_VALUE[selector])) - 1
        values[starts[word_idx] + slots] = (
            words.values[word_idx]
            >> (slots * BITS_PER_VALUE[selector]).astype(WORD_DTYPE)
        ) & mask
    return RaggedArray(values, starts[words.offsets])


def _block_bounds(num_ids: int) -> np.ndarray:
    return np.append(np.arange(0, num_ids, IDS_PER_BLOCK), num_ids)


def encode(ids: np.ndarray) -> RaggedArray:
    """Encode unsigned 32-bit ids as blocks of packed words. Only the last block may be partial."""
    bounds = _block_bounds(len(ids))
    escaped_idx = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    slots = ids + 1
    slots[escaped_idx] = 0
    values = np.insert(
        slots,
        bounds[escaped_idx // IDS_PER_BLOCK + 1],
        ids[escaped_idx] - ESCAPE_THRESHOLD,
    )
    return pack(RaggedArray(values, bounds + np.searchsorted(escaped_idx, bounds)))


def decode(words: RaggedArray, num_ids: int) -> np.ndarray:
    """Decode consecutive blocks that hold ``num_ids`` ids in total."""
    blocks = unpack(words)
    slot_counts = np.diff(_block_bounds(num_ids))
    overflow_idx = expand_ranges(
        blocks.offsets[:-1] + slot_counts, blocks.lengths - slot_counts
    )
    slots = np.delete(blocks.values, overflow_idx)
    ids = slots - 1
    ids[slots == 0] = blocks.values[overflow_idx] + ESCAPE_THRESHOLD
    return ids
