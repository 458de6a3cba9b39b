"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's embedding is the sum of the embeddings of its hashed forms (the full word and a few prefixes),
so inflections share parameters. Filters of several widths are convolved over the full text, k-max
pooling keeps the top activations of each filter, and a logistic output layer produces the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bugsift.llm.support.ragged import (
    RaggedArray,
    split_ranges_by_size,
    lengths_to_offsets,
)
from bugsift.llm.support.words import WordBatch, hash_ngrams, hash_strings

PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s]+"
POSITIONS_PER_BATCH = 1 << 14
TRAINING_BATCH_BYTES = 1 << 18
NEAR_DUPLICATE_WORDS = 16

# A word form is initialized as discriminative if it is over twice as frequent in class 1, after add-two smoothing.
TELLING_RATIO, PRIOR_TEXTS = 2.0, 2

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class CnnConfig:
    """Model architecture and training hyperparameters.

    Word forms are hashed to 32 bits. The vocabulary holds at most ``embeddings`` hashes, each occurring
    in at least ``least_texts`` training texts. Out-of-vocabulary hashes map to the zero vector, so they
    cannot be mistaken for a learned word. Pooling keeps the top ``peaks`` activations per filter, which
    distinguishes a single ambiguous word from repeated abuse.
    """

    prefixes: tuple[int, ...] = (4, 5, 6)
    embeddings: int = 1 << 18
    least_texts: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    peaks: int = 3
    steps: int = 500
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    dropout: float = 0.1
    seed: int = 0


def hash_word_forms(
    texts: pa.Array, prefix_lengths: tuple[int, ...]
) -> tuple[np.ndarray, RaggedArray]:
    """Return a row of form hashes per distinct word, and each text as row indices. Ignores case and punctuation."""
    words = WordBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), PUNCTUATION, " ")
    )
    dict_array = pc.dictionary_encode(words.words)
    forms = [
        dict_array.dictionary,
        *(pc.utf8_slice_codeunits(dict_array.dictionary, 0, n) for n in prefix_lengths),
    ]
    hashes = np.stack(
        [hash_strings(form) + form_index for form_index, form in enumerate(forms)],
        axis=1,
    )
    return hashes.astype(np.uint32), RaggedArray(
        dict_array.indices.to_numpy(), words.offsets
    )


class LayerWeights(NamedTuple):
    """Convolution and output layer weights. Narrower filters are zero-padded at the end to the maximum width.

    ``filters`` is indexed by (word offset, filter, dimension) and ``output`` by (filter, ascending rank).
    """

    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray


class TextCnn(NamedTuple):
    """A trained model. Row ``i`` of ``embeddings`` corresponds to ``hashes[i]``; the extra last row is zero padding."""

    prefixes: tuple[int, ...]
    hashes: np.ndarray
    embeddings: np.ndarray
    layers: LayerWeights

    def embedding_rows(self, hashes: np.ndarray) -> np.ndarray:
        rows = pc.index_in(hashes.ravel(), value_set=pa.array(self.hashes)).fill_null(
            len(self.hashes)
        )
        return rows.to_numpy().reshape(hashes.shape)

    def padded(self, texts: RaggedArray, pad_index: int) -> RaggedArray:
        """Right-pad each text so that no filter mixes words from two texts and empty texts can be pooled."""
        pad_width = max(len(self.layers.filters), self.layers.output.shape[1])
        values = np.insert(
            texts.values, np.repeat(texts.offsets[1:], pad_width), pad_index, axis=0
        )
        return RaggedArray(values, lengths_to_offsets(texts.lengths + pad_width))

    def pool(
        self, embedded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply convolution, k-max pooling and ReLU. Return positions and values indexed by (text, filter, rank)."""
        activations = self.layers.filters[0] @ embedded.T + self.layers.biases[:, None]
        for shift, weights in enumerate(self.layers.filters[1:], 1):
            activations[:, :-shift] += weights @ embedded[shift:].T
        kth = -self.layers.output.shape[1]
        spans = pairwise(offsets)
        top_positions = np.stack(
            [
                start + activations[:, start:end].argpartition(kth)[:, kth:]
                for start, end in spans
            ]
        )
        top_values = activations[np.arange(len(activations))[:, None], top_positions]
        return np.take_along_axis(
            top_positions, top_values.argsort(), axis=2
        ), np.maximum(np.sort(top_values), 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.layers.output).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.layers.intercept
        return 1 / (1 + np.exp(-np.clip(logits, -700, 700)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text. Higher scores mean label 1 is more likely."""
        hashes, word_ids = hash_word_forms(texts, self.prefixes)
        word_embeddings = np.vstack(
            [
                self.embeddings[self.embedding_rows(hashes)].sum(axis=1),
                self.embeddings[-1],
            ]
        )
        word_ids = self.padded(word_ids, len(hashes))
        scores = np.empty(len(texts))
        for start, end in split_ranges_by_size(word_ids.lengths, POSITIONS_PER_BATCH):
            offsets = word_ids.offsets[start : end + 1]
            embedded = word_embeddings.take(
                word_ids.values[offsets[0] : offsets[-1]], axis=0
            )
            scores[start:end] = self.probabilities(
                self.pool(embedded, offsets - offsets[0])[1]
            )
        return scores


def _deduplicate_examples(
    texts: pa.Array, labels: np.ndarray, prefix_lengths: tuple[int, ...]
) -> list[list[np.ndarray]]:
    """Return the hashed texts of each class, deduplicated by MinHash.

    Near-duplicates would otherwise make all of their words look discriminative.
    """
    examples_by_class: list[dict[int, np.ndarray]] = [{}, {}]
    for start, end in split_ranges_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), TRAINING_BATCH_BYTES
    ):
        hashes, word_ids = hash_word_forms(texts[start:end], prefix_lengths)
        for row, label in enumerate(labels[start:end]):
            example = hashes[word_ids.row(row)]
            min_hash = hash_ngrams(
                example[:, 0], min(len(example), NEAR_DUPLICATE_WORDS)
            ).min()
            examples_by_class[label].setdefault(int(min_hash), example)
    return [list(examples.values()) for examples in examples_by_class]


def _count_document_frequencies(
    examples: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(
        bytearray().join(np.unique(text).tobytes() for text in examples), np.uint32
    )
    hashes.sort()
    run_starts = np.flatnonzero(
        np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    )
    return hashes[run_starts], np.diff(run_starts, append=len(hashes))


def _select_frequent_forms(
    examples_by_class: list[list[np.ndarray]], config: CnnConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary hashes and their smoothed likelihood ratios of class 1 to class 0."""
    doc_frequencies = list(map(_count_document_frequencies, examples_by_class))
    hashes = np.union1d(*(class_hashes for class_hashes, _ in doc_frequencies))
    counts_by_class = np.zeros((2, len(hashes)), np.int64)
    for label, (class_hashes, doc_counts) in enumerate(doc_frequencies):
        counts_by_class[label, np.searchsorted(hashes, class_hashes)] = doc_counts
    counts = counts_by_class.sum(axis=0)
    most_frequent = np.argsort(-counts, kind="stable")[: config.embeddings]
    selected = np.sort(most_frequent[counts[most_frequent] >= config.least_texts])
    hashes = hashes[selected]
    positive_counts = counts_by_class[1, selected]
    expected = (
        (counts[selected] - positive_counts)
        * len(examples_by_class[1])
        / max(len(examples_by_class[0]), 1)
    )
    return hashes, (positive_counts + PRIOR_TEXTS) / (expected + PRIOR_TEXTS)


def _initialize_network(
    examples_by_class: list[list[np.ndarray]],
    config: CnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize embedding dimension 0 to mark discriminative word forms, and the filters to respond to it.

    Max pooling backpropagates to only a few positions per filter, so a randomly initialized model would
    be slow to find the few discriminative words in long texts.
    """
    hashes, ratios = _select_frequent_forms(examples_by_class, config)
    embeddings = np.zeros((len(hashes) + 1, config.dimensions), np.float32)
    embeddings[:-1] = rng.normal(0, 0.02, embeddings[:-1].shape)
    embeddings[:-1, 0] = np.tanh(np.log(np.maximum(ratios / TELLING_RATIO, 1)))
    widths = np.repeat(config.widths, config.filters)
    filters = rng.normal(0, 0.3, (max(widths), len(widths), config.dimensions))
    filters[:, :, 0] = 0
    filters[0, :, 0] = 1
    filters *= _filter_mask(config)
    output = np.full((len(widths), config.peaks), 2 / len(widths) / config.peaks)
    layers = (filters, np.zeros(len(widths)), output, np.array([-2.0]))
    return TextCnn(
        config.prefixes,
        hashes,
        embeddings,
        LayerWeights(*(layer.astype(np.float32) for layer in layers)),
    )


def _filter_mask(config: CnnConfig) -> np.ndarray:
    widths = np.repeat(config.widths, config.filters)
    return (np.arange(max(widths))[:, None] < widths)[:, :, None]


def compute_gradients(
    model: TextCnn, texts: RaggedArray, labels: np.ndarray
) -> tuple[LayerWeights, np.ndarray, np.ndarray]:
    """Compute gradients of the mean logistic loss for texts encoded as embedding row indices.

    Return the layer gradients, the embedding rows in the pooled windows, and the gradients of those rows.
    """
    layers, texts = model.layers, model.padded(texts, len(model.hashes))
    embedded = sum(model.embeddings.take(rows, axis=0) for rows in texts.values.T)
    top_positions, pooled = model.pool(embedded, texts.offsets)
    logit_grads = (model.probabilities(pooled) - labels) / len(labels)
    conv_grads = logit_grads[:, None, None] * layers.output * (pooled > 0)
    window_positions = np.minimum(
        np.add.outer(np.arange(len(layers.filters)), top_positions), len(embedded) - 1
    )
    filter_grads = np.einsum("tfp,stfpd->sfd", conv_grads, embedded[window_positions])
    word_grads = np.einsum("tfp,sfd->stfpd", conv_grads, layers.filters)
    output_grads = np.einsum("t,tfp->fp", logit_grads, pooled)
    layer_grads = LayerWeights(
        filter_grads,
        conv_grads.sum(axis=(0, 2)),
        output_grads,
        logit_grads.sum(keepdims=True),
    )
    return (
        layer_grads,
        texts.values[window_positions],
        word_grads[..., None, :].astype(embedded.dtype),
    )


def _concat_to_ragged(texts: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )


def _index_examples_in_place(examples: list[np.ndarray], model: TextCnn) -> None:
    """Replace hashes with embedding row indices, in batches to avoid a second copy of the sample in memory."""
    for start, end in split_ranges_by_size(
        np.array([text.size for text in examples]), len(model.embeddings)
    ):
        batch = _concat_to_ragged(examples[start:end])
        for text, rows in zip(
            examples[start:end],
            np.split(model.embedding_rows(batch.values), batch.offsets[1:-1]),
        ):
            text[:] = rows


def train(texts: pa.Array, labels: np.ndarray, config: CnnConfig) -> TextCnn:
    """Train on class-balanced mini-batches, using Adam for the layers and SGD for the embeddings.

    If only one class is present, the model always predicts that class. With no texts, it predicts class 0.
    """
    rng = np.random.default_rng(config.seed)
    examples_by_class = _deduplicate_examples(texts, labels, config.prefixes)
    model = _initialize_network(examples_by_class, config, rng)
    if not all(examples_by_class):
        model.layers.output[:], model.layers.intercept[:] = 0, (
            10 if examples_by_class[1] else -10
        )
        return model

    examples = examples_by_class[0] + examples_by_class[1]
    _index_examples_in_place(examples, model)
    class_sizes = [len(class_examples) for class_examples in examples_by_class]
    half_batch = config.batch_texts // 2
    batch_labels = np.repeat([0, 1], half_batch)
    mask = _filter_mask(config)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in model.layers] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_indices = (
            rng.integers(np.take(class_sizes, batch_labels))
            + batch_labels * class_sizes[0]
        )
        batch = _concat_to_ragged([examples[index] for index in batch_indices])
        batch.values[rng.random(batch.values.shape, np.float32) < config.dropout] = len(
            model.hashes
        )
        layer_grads, embedding_rows, embedding_grads = compute_gradients(
            model, batch, batch_labels
        )
        lr_scale = min(1.0, 2 * (1 - step / config.steps))
        step_size = (
            lr_scale
            * config.learning_rate
            * math.sqrt(1 - SQUARE_DECAY**step)
            / (1 - MEAN_DECAY**step)
        )
        for layer, grad, first_moment, second_moment in zip(
            model.layers, layer_grads, first_moments, second_moments
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        model.layers.filters[:] *= mask
        np.subtract.at(
            model.embeddings,
            embedding_rows,
            lr_scale * config.embedding_rate * embedding_grads,
        )
        model.embeddings[-1] = 0
    return model
