"""Tokenize full texts using a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bugsift.llm.support.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_text_batches,
)

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN = np.dtype("<u4")
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 256
BATCH_BYTES = 4 << 20

# UTF-8 leading bytes that never start a whitespace character. Unicode spaces start with C2, E1, E2 or E3.
SOLID_FIRST_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def _encode_each(tokenizer: Tokenizer, texts: RaggedArray) -> RaggedArray:
    rows = [
        np.array(
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
            TOKEN,
        )
        for text in texts.to_binary().to_pylist()
    ]
    return RaggedArray(
        np.concatenate([np.empty(0, TOKEN), *rows]),
        lengths_to_offsets([len(row) for row in rows]),
    )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a space before a word always starts a token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in tok["content"] or tok["lstrip"] or tok["rstrip"]
            for tok in definition["added_tokens"]
        )
    )


class _CachingWordEncoder:
    """Caches token ids per word and tokenizes only cache misses. Output matches the wrapped tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.binary())
        self.ids = RaggedArray(np.empty(0, TOKEN), lengths_to_offsets([]))
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.starts_word = np.isin(np.arange(256), SOLID_FIRST_BYTES)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
            self.starts_word[added_token.content.encode()[0]] = False

    def _encode_new(self, words: RaggedArray) -> RaggedArray:
        """Encode uncached words in batches, then split the ids by word using each token's byte length."""
        data, starts = words.values, words.offsets[:-1]
        joinable = (
            (words.lengths > 1)
            & (data[starts] == 0x20)
            & self.starts_word[data.take(starts + 1, mode="clip")]
        )
        joinable[::WORDS_PER_CALL] = False
        ids = _encode_each(
            self.tokenizer, RaggedArray(data, np.append(starts[~joinable], len(data)))
        ).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), words.offsets),
        )

    def _look_up(self, unique_words: pa.Array) -> RaggedArray:
        positions = (
            pc.index_in(self.words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(positions >= 0)
        cache_rows = np.full(len(unique_words), -1)
        cache_rows[positions[cache_hits]] = cache_hits
        uncached_words = unique_words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self.words) + np.arange(len(uncached_words))
        ids = self.ids.followed_by(
            self._encode_new(RaggedArray.of_bytes(uncached_words))
        )
        if (
            len(self.words) < REMEMBERED_WORDS
            and self.words.nbytes < 20 * REMEMBERED_WORDS
        ):
            self.words, self.ids = pa.concat_arrays([self.words, uncached_words]), ids
        return ids.take(cache_rows)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        data = texts.values
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self.starts_word[data[spaces + 1]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = pc.dictionary_encode(RaggedArray(data, boundaries).to_binary())
        word_tokens = self._look_up(dict_array.dictionary).take(
            dict_array.indices.to_numpy()
        )
        return RaggedArray(
            word_tokens.values,
            word_tokens.offsets[np.searchsorted(boundaries, texts.offsets)],
        )


class TokenEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each text. Null texts are treated as empty.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. The file is read on construction,
    so executors do not need a copy.
    """

    def __init__(self, path: str | None = None, end_id: int = 2):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self.end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self._memory: _CachingWordEncoder | None = None

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if _supports_wordwise_encoding(json.loads(self.definition)):
            self._memory = _CachingWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian uint32 values."""
        if self._tokenizer is None:
            self._load()
        data = RaggedArray.of_bytes(texts)
        ids = (
            self._memory.encode(data)
            if self._memory
            else _encode_each(self._tokenizer, data)
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids.offsets)),
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield the ``doc_id`` column and the tokenized ``text`` column in batches of a few megabytes."""
        return (
            (batch["doc_id"], self.encode(batch["text"]))
            for batch in slice_text_batches(batches, BATCH_BYTES)
        )
