"""A byte-level convolutional network for classifying whole texts, with backpropagation.

Each text is split into overlapping chunks that cover all of it. A chunk's bytes are embedded, convolved with learned
filters, max-pooled and fed to a hidden layer. The hidden units are then mean- and max-pooled over all chunks to give
one logit, so a feature counts whether it is spread throughout a text or occurs only locally.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    sigmoid,
)
from shelfline.llm.texts import Texts

CHUNK_BYTES = 128
# Consecutive chunks overlap by this many bytes, so every filter window is fully contained in some chunk.
OVERLAP_BYTES = 16
# Texts are padded with OVERLAP_BYTES of this token at both ends, so that the first and last bytes are also seen at
# every kernel position. It also pads a short text to a full chunk.
PADDING_TOKEN = 256
_CHUNKS_PER_BATCH = 64
# Approximate max-pooled activation of a newly initialized filter. Subtracting it centres the hidden layer's input.
TYPICAL_MAX_ACTIVATION = 2.0
# Slope for negative inputs, which prevents dead hidden units.
LEAKY_RELU_SLOPE = 0.1


class Network(NamedTuple):
    """The weights, or same-shaped values such as gradients. `filters` has shape (filter, kernel position, channel)."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        rng: np.random.Generator,
        channels: int,
        kernel_size: int,
        num_filters: int,
        hidden_size: int,
    ) -> "Network":
        """Initialize random weights that keep activations near unit scale and give every text a logit of 0."""
        if not 1 <= kernel_size <= OVERLAP_BYTES + 1:
            raise ValueError(f"a filter must be 1 to {OVERLAP_BYTES + 1} bytes wide")
        weights = (
            rng.standard_normal((PADDING_TOKEN + 1, channels)),
            rng.standard_normal((num_filters, kernel_size, channels))
            / np.sqrt(kernel_size * channels),
            rng.standard_normal((num_filters, hidden_size)) / np.sqrt(num_filters),
            np.zeros(hidden_size),
            np.zeros(2 * hidden_size),
            np.zeros(1),
        )
        return cls(*(layer.astype(np.float32) for layer in weights))

    def logits(self, texts: Texts) -> np.ndarray:
        """Return the log odds of each text."""
        chunks, offsets = split_into_chunks(texts)
        pooled = (
            np.concatenate(
                [
                    self._responses(batch).max(axis=0).T
                    for batch in _split_into_batches(chunks)
                ]
            )
            - TYPICAL_MAX_ACTIVATION
        )
        return (
            _mean_max_pool(self._units(pooled), offsets) @ self.output
            + self.output_bias
        )

    def gradient(self, texts: Texts, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy. It flows to a filter only at its argmax in each chunk."""
        chunks, offsets = split_into_chunks(texts)
        pooled, max_positions = map(
            np.concatenate, zip(*map(self._strongest, _split_into_batches(chunks)))
        )
        activations = self._units(pooled)
        chunk_counts = np.diff(offsets)
        features = _mean_max_pool(activations, offsets)
        rows = lengths_to_row_indices(chunk_counts)

        grad_logits = (
            sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)
        grad_mean, grad_max = np.hsplit(np.outer(grad_logits, self.output), 2)
        is_max = activations == np.hsplit(features, 2)[1][rows]
        tie_counts = np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)
        grad_hidden = (grad_mean / chunk_counts[:, None])[rows] + (
            grad_max / tie_counts
        )[rows] * is_max
        grad_hidden[activations < 0] *= LEAKY_RELU_SLOPE

        # A filter's output is a sum of one term per kernel position, each depending only on the token at that position.
        num_filters, kernel_size, _ = self.filters.shape
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        filter_offsets = np.arange(num_filters) * (PADDING_TOKEN + 1)
        token_bins = (
            np.take_along_axis(chunks, max_positions + shift, axis=1) + filter_offsets
            for shift in range(kernel_size)
        )
        grad_terms = np.stack(
            [
                np.bincount(
                    bins.ravel(), grad_pooled, num_filters * (PADDING_TOKEN + 1)
                )
                for bins in token_bins
            ]
        )
        grad_terms = grad_terms.reshape(kernel_size, num_filters, -1).swapaxes(0, 1)
        return Network(
            np.tensordot(grad_terms, self.filters, ((0, 1), (0, 1))),
            grad_terms @ self.embedding,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve to shape (position, filter, chunk). With chunks on the last axis, each window is a matrix view."""
        num_filters, kernel_size, channels = self.filters.shape
        embedded = (
            self.embedding.take(chunks.T, axis=0)
            .swapaxes(1, 2)
            .reshape(-1, len(chunks))
        )
        windows = sliding_window_view(embedded, kernel_size * channels, axis=0)[
            ::channels
        ].swapaxes(1, 2)
        return self.filters.reshape(num_filters, -1) @ windows

    def _strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        feature_maps = self._responses(chunks)
        maxima = feature_maps.max(axis=0)
        positions = np.arange(len(feature_maps), dtype=np.uint8)[:, None, None]
        return (
            maxima.T - TYPICAL_MAX_ACTIVATION,
            ((feature_maps == maxima).view(np.uint8) * positions).max(axis=0).T,
        )

    def _units(self, pooled: np.ndarray) -> np.ndarray:
        pre_activations = pooled.astype(np.float64) @ self.hidden + self.hidden_bias
        return np.maximum(pre_activations, LEAKY_RELU_SLOPE * pre_activations)


def split_into_chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks as rows of tokens, and each text's row offset. A text's last chunk is aligned to its end."""
    lengths = np.diff(texts.offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_starts = np.maximum(lengths + 2 * OVERLAP_BYTES - CHUNK_BYTES, 0)
    chunk_counts = -(-last_starts // stride) + 1
    rows = lengths_to_row_indices(chunk_counts)
    positions = np.arange(CHUNK_BYTES) - OVERLAP_BYTES
    starts = np.minimum(concat_ranges(0, chunk_counts) * stride, last_starts[rows])
    windows = sliding_window_view(
        np.pad(texts.data, (OVERLAP_BYTES, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = windows[texts.offsets[rows] + starts].astype(np.int16)
    chunks[
        (positions < -starts[:, None])
        | (positions >= (lengths[rows] - starts)[:, None])
    ] = PADDING_TOKEN
    return chunks, lengths_to_offsets(chunk_counts)


def _split_into_batches(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))


def _mean_max_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = np.add.reduceat(activations, offsets[:-1]) / np.diff(offsets)[:, None]
    return np.hstack((means, np.maximum.reduceat(activations, offsets[:-1])))
