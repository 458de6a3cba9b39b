"""An Aho-Corasick automaton over whole words."""

from __future__ import annotations

from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bugsift.llm.support.words import WordBatch

DIGIT_BITS = 6


class PhraseAutomaton:
    """Finds all occurrences of distinct phrases, including overlapping ones, in one pass over a text.

    Each word is encoded as the fixed-width digits of its index in the phrase vocabulary. This needs fewer
    states than matching characters. The first digit is flagged so that a match cannot start inside a word.
    """

    def __init__(self, phrases: pa.Array):
        words = WordBatch.of(phrases)
        self.lengths = words.lengths
        self._vocabulary = pc.unique(words.words)
        self._digits = -(-len(self._vocabulary).bit_length() // DIGIT_BITS)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_idx, encoded in enumerate(self._spell(words)):
            self._automaton.add_word(encoded, phrase_idx)
        self._automaton.make_automaton()

    def _spell(self, words: WordBatch) -> list[str]:
        word_ids = (
            pc.index_in(words.words, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        shifts = DIGIT_BITS * np.arange(self._digits, dtype=np.int32)
        digits = ((word_ids[:, None] >> shifts) % (1 << DIGIT_BITS) + 1).astype(
            np.uint8
        )
        digits[:, 0] += 1 << DIGIT_BITS
        encoded = digits.tobytes().decode("latin-1")
        return [
            encoded[start:end]
            for start, end in pairwise((words.offsets * self._digits).tolist())
        ]

    def locate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, phrase index and starting word offset of every match."""
        matches_per_text = [
            np.fromiter(chain.from_iterable(self._automaton.iter(encoded)), np.int64)
            for encoded in self._spell(WordBatch.of(texts))
        ]
        end_positions, phrase_indices = (
            np.concatenate(matches_per_text).reshape(-1, 2).T
        )
        text_indices = np.repeat(
            np.arange(len(matches_per_text)),
            [len(matches) // 2 for matches in matches_per_text],
        )
        return (
            text_indices,
            phrase_indices,
            (end_positions + 1) // self._digits - self.lengths[phrase_indices],
        )
