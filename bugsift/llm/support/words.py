"""Vectorized word splitting and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bugsift.llm.support.ragged import RaggedArray, lengths_to_offsets, expand_ranges

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text directly from its bytes. Null texts have zero words."""
    data = RaggedArray.of_bytes(texts)
    is_whitespace = (data.values == 0x20) | (
        (data.values >= 0x09) & (data.values <= 0x0D)
    )
    can_start_word = np.append(True, is_whitespace)
    can_start_word[data.offsets] = True
    return np.diff(
        np.searchsorted(
            np.flatnonzero(can_start_word[:-1] & ~is_whitespace), data.offsets
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    dict_array = pc.dictionary_encode(strings)
    distinct = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[dict_array.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive values. The result is indexed by start position."""
    num_ngrams = max(0, len(hashes) - ngram_size + 1)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes += hashes[shift : shift + num_ngrams]
        ngram_hashes *= MULTIPLIER
    return ngram_hashes


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` consists of ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace. A null or blank text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            lengths_to_offsets(
                pc.list_value_length(word_lists).fill_null(0).to_numpy()
            ),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def run_starts(self, ngram_size: int) -> RaggedArray:
        """Return each text's n-gram start positions in ``words``. N-grams never cross text boundaries."""
        counts = np.maximum(self.lengths - ngram_size + 1, 0)
        return RaggedArray(
            expand_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> WordBatch:
        """Return a new batch with one text for each given range of ``words``."""
        return WordBatch(
            self.words.take(expand_ranges(starts, lengths)), lengths_to_offsets(lengths)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.offsets, self.words.cast(pa.string())), " "
        )
