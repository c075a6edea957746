"""A convolutional text classifier in NumPy, small enough to broadcast to every task.

Words are hashed into a fixed-size embedding table. Convolution filters of several widths are followed
by global max pooling and a logistic output layer (Kim, "Convolutional neural networks for sentence
classification", 2014). A single passage can therefore determine the score regardless of text length.
"""

from __future__ import annotations

from io import BytesIO
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.learning import Adam, sigmoid
from tillhouse.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
)

_PARAMETER_NAMES = ("embeddings", "filters", "filter_bias", "weights", "bias")
_PADDING = 0
_WINDOWS_PER_BATCH = 4096
_GRID = 256
# With a few hundred thousand words, one is expected to reach this z-score by chance alone.
_NOISE_Z_THRESHOLD = 4.5
_MAX_INITIAL_WEIGHT = 4
_COMMON_WORD_TEXTS, _START_NOISE = 10, 0.03


class Architecture(NamedTuple):
    """Network architecture and training hyperparameters."""

    #: Number of hash buckets. Each word sums two embeddings to limit the impact of a collision.
    buckets: int = 2**19
    dimension: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    #: Minimum number of training steps. Small datasets train for extra epochs to reach it.
    least_steps: int = 300
    batch_size: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.3
    word_dropout: float = 0.1
    seed: int = 0


class HashedTexts(NamedTuple):
    """Texts encoded as two rows of embedding indices. Text ``i`` spans columns ``bounds[i]:bounds[i + 1]``."""

    words: np.ndarray
    bounds: np.ndarray

    def only(self, indices: np.ndarray) -> HashedTexts:
        """Return the texts at ``indices``, in that order."""
        lengths = np.diff(self.bounds)[indices]
        return HashedTexts(
            self.words.take(concat_ranges(self.bounds[indices], lengths), axis=1),
            lengths_to_offsets(lengths),
        )


class TextCnn:
    """Binary text classifier with scores from 0 to 1. All scores are close to 0 before fitting."""

    def __init__(self, shape: Architecture = Architecture()) -> None:
        self._shape = shape
        self._reach = max(shape.widths)
        self._chance = np.random.default_rng(shape.seed)
        self.embeddings = np.zeros((shape.buckets + 1, shape.dimension), np.float32)
        # Store all filters as columns of one matrix, zero-padding the narrower ones.
        widths = np.repeat(shape.widths, shape.filters_per_width)
        self._in_width = (
            np.arange(self._reach * shape.dimension)[:, None] < widths * shape.dimension
        )
        self.filters = (
            self._chance.normal(0, 0.3, self._in_width.shape).astype(np.float32)
            * self._in_width
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 1 / len(widths), np.float32)
        self.bias = np.float32([-3])

    def to_bytes(self) -> bytes:
        """Serialize the learned parameters to compressed bytes."""
        buffer = BytesIO()
        np.savez_compressed(
            buffer, **{name: getattr(self, name) for name in _PARAMETER_NAMES}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, shape: Architecture = Architecture()) -> TextCnn:
        """Load a model with the given architecture from the output of ``to_bytes``."""
        model = cls(shape)
        vars(model).update(np.load(BytesIO(data)))
        return model

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Predict the probability of label 1 for each text. Texts without words use only the bias."""
        hashed = self.hashed(texts)
        padded, starts = self._padded(hashed)
        text_indices = get_parent_indices(hashed.bounds)
        max_activations = np.full((texts.size, len(self.weights)), -np.inf, np.float32)
        for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
            chunk = slice(offset, offset + _WINDOWS_PER_BATCH)
            activations = self.filters.T @ self._windows(padded, starts[chunk]).T
            run_starts = get_run_offsets(text_indices[chunk])[:-1]
            rows = text_indices[chunk][run_starts]
            max_activations[rows] = np.maximum(
                max_activations[rows],
                np.maximum.reduceat(activations, run_starts, axis=1).T,
            )
        pooled = np.maximum(max_activations + self.filter_bias, 0).astype(float)
        return sigmoid((pooled * self.weights).sum(axis=1) + self.bias)

    def hashed(self, texts: TextBatch) -> HashedTexts:
        """Tokenize the texts and hash the lowercased words to embedding indices."""
        indices, lengths = [], []
        for batch in texts.batches():
            words = batch.words(ALPHANUMERIC)
            hashes = words.hashes(lambda word: word.decode(errors="replace").lower())
            indices.append(
                (hashes % np.uint64(self._shape.buckets)).astype(np.int32) + 1
            )
            lengths.append(np.diff(words.bounds))
        return HashedTexts(
            np.concatenate(indices, axis=1), lengths_to_offsets(np.concatenate(lengths))
        )

    def fit(self, examples: HashedTexts, labels: np.ndarray) -> None:
        """Minimize the log loss on texts labeled 0 or 1 using mini-batch gradient descent."""
        config = self._shape
        if not len(labels):
            return
        self._start_from_word_counts(examples, labels)
        optimizer = Adam(self.filters, self.filter_bias, self.weights, self.bias)
        num_steps = max(
            config.least_steps, config.epochs * len(labels) // config.batch_size
        )
        for step in range(num_steps):
            batch_indices = self._chance.integers(
                len(labels), size=min(config.batch_size, len(labels))
            )
            batch = examples.only(batch_indices)
            decay = 1 - step / num_steps
            batch.words[
                :, self._chance.random(batch.words.shape[1]) < config.word_dropout
            ] = _PADDING
            (embedding_indices, embedding_grads), *dense_grads = self.gradients(
                batch, labels[batch_indices]
            )
            optimizer.step(config.rate * decay, *dense_grads)
            np.subtract.at(
                self.embeddings,
                embedding_indices,
                config.embedding_rate * decay * embedding_grads,
            )
            self.embeddings[_PADDING] = 0
        # Quantize so that filter sums are exact in any order, making scores independent of batching.
        for values in (self.embeddings, self.filters):
            values[:] = np.round(values * _GRID) / _GRID

    def gradients(self, batch: HashedTexts, labels: np.ndarray) -> tuple:
        """Return mean log loss gradients for embeddings (indices, values), filters, filter bias, weights and bias."""
        padded, starts = self._padded(batch)
        activations = self.filters.T @ self._windows(padded, starts).T
        has_words = np.diff(batch.bounds) > 0
        argmax_starts = np.zeros((len(labels), len(self.weights)), np.int64)
        for text_index, (start, end) in enumerate(pairwise(batch.bounds)):
            if has_words[text_index]:
                argmax_starts[text_index] = starts[
                    start + activations[:, start:end].argmax(axis=1)
                ]

        # With max pooling, only the window with the highest activation contributes to a filter's gradient.
        embedding_indices = padded[
            :, argmax_starts[:, :, None] + np.arange(self._reach)
        ]
        inputs = (
            self.embeddings[embedding_indices]
            .sum(axis=0)
            .reshape(*argmax_starts.shape, -1)
        )
        pooled = (
            np.maximum((inputs * self.filters.T).sum(axis=2) + self.filter_bias, 0)
            * has_words[:, None]
        )
        logit_grads = (
            (sigmoid(pooled @ self.weights + self.bias) - labels) / len(labels)
        ).astype(np.float32)
        activation_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        input_grads = (activation_grads[:, :, None] * self.filters.T).reshape(
            -1, self._shape.dimension
        )
        return (
            (
                embedding_indices.ravel(),
                np.tile(input_grads, (len(embedding_indices), 1)),
            ),
            np.einsum("tf,tfi->if", activation_grads, inputs) * self._in_width,
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        )

    def _start_from_word_counts(
        self, examples: HashedTexts, labels: np.ndarray
    ) -> None:
        """Initialize one embedding dimension to each word's association with label 1, with filter weight 1.

        Max pooling backpropagates to only a few windows of a long text. With random initialization
        these would rarely be the informative ones, and the model would overfit instead.
        """
        doc_counts = np.zeros((2, len(self.embeddings)), np.float32)
        for label, (start, end) in zip(labels, pairwise(examples.bounds)):
            doc_counts[label, examples.words[:, start:end].ravel()] += 1
        positive_rate = labels.mean()
        doc_freq = doc_counts.sum(axis=0)
        excess = (
            doc_counts[1]
            - positive_rate * doc_freq
            - _NOISE_Z_THRESHOLD
            * np.sqrt(doc_freq * positive_rate * (1 - positive_rate))
        )
        # Random noise lets the wider filters distinguish words that are uninformative on their own.
        is_common = doc_freq >= _COMMON_WORD_TEXTS
        self.embeddings[is_common] = self._chance.normal(
            0, _START_NOISE, (is_common.sum(), self._shape.dimension)
        )
        self.embeddings[:, 0] = (
            _MAX_INITIAL_WEIGHT * np.maximum(excess, 0) / (doc_freq + 1)
        )
        self.filters[0] = 1

    def _padded(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so that no window overlaps the next. Return the padded indices and word positions."""
        starts = (
            np.arange(texts.words.shape[1])
            + get_parent_indices(texts.bounds) * self._reach
        )
        padded = np.full(
            (2, len(starts) + len(texts.bounds) * self._reach), _PADDING, np.int32
        )
        padded[0, starts], padded[1, starts] = texts.words
        return padded, starts

    def _windows(self, padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of concatenated word embeddings per window. ``starts`` must be ascending."""
        first, last = (starts[0], starts[-1]) if len(starts) else (0, 0)
        vectors = sum(
            self.embeddings.take(indices, axis=0)
            for indices in padded[:, first : last + self._reach]
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), len(self.filters)
        )
        return windows[:: self._shape.dimension][starts - first]
