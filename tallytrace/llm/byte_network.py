"""A small convolutional network over the UTF-8 bytes of a text.

The text is split into overlapping chunks. Each chunk passes through a convolution, max pooling and a
hidden layer, and the activations are averaged over all chunks to produce one probability. Pooling per
chunk lets the network detect the local absence of features, such as variety, as well as their presence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallytrace.llm.arrays import sizes_to_offsets, concat_ranges, flatten_utf8

CHUNK_BYTES = 96
FILTER_BYTES = 4

# Chunks overlap just enough for every window of FILTER_BYTES bytes to fit within one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = 0xFF

# Sized so that the filter activations of one block fit in the CPU cache.
_CHUNKS_PER_BLOCK = 24


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the chunk count of each text (at least one)."""
    data, offsets = flatten_utf8(texts)
    sizes = np.diff(offsets)
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = 1 - (-last_start // _STRIDE)
    text_idx = np.repeat(np.arange(len(sizes)), counts)
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * _STRIDE, last_start[text_idx]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_idx = np.flatnonzero(sizes[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < sizes[text_idx[short_idx], None],
        chunks[short_idx],
        _PADDING,
    )
    return chunks, counts


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, byte]`` is the contribution of a byte at kernel position k to each filter."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_filters: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Initialize a network with random features and a zero output layer, so every text scores 0.5.

        Filter weights have a negative mean so that the max-pooled activations start near zero. Each hidden
        unit starts with a random multiple of their mean, a measure of variety that is hard to learn from few examples.
        """
        weights = (
            rng.normal(-0.1, 0.1, (FILTER_BYTES, 256, num_filters)),
            rng.normal(0, 3 / num_filters**0.5, (num_filters, hidden_size))
            + rng.normal(0, 10 / num_filters, hidden_size),
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            np.zeros(1),
        )
        return cls(*(tensor.astype(np.float32) for tensor in weights))

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict one probability per text from the output of ``chunk_texts``."""
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._head(pooled, counts)[-1]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        max_positions = np.concatenate(
            [activations.argmax(axis=0) for activations in self._responses(chunks)]
        )
        filter_idx = np.arange(max_positions.shape[1])
        argmax_bytes = [
            np.take_along_axis(chunks, max_positions + k, axis=1)
            for k in range(FILTER_BYTES)
        ]
        pooled = sum(
            table[byte_values, filter_idx]
            for table, byte_values in zip(self.filters, argmax_bytes)
        )
        hidden, mean_hidden, probabilities = self._head(pooled, counts)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.repeat(
            np.outer(grad_logits / counts, self.output_weights), counts, axis=0
        ) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden_weights.T
        grad_filters = np.zeros(self.filters.shape)
        for table, byte_values in zip(grad_filters, argmax_bytes):
            np.add.at(table, (byte_values, filter_idx), grad_pooled)
        return ByteNetwork(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ mean_hidden,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the filter activations for each block of chunks, with shape (position, chunk, filter)."""
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            block = np.ascontiguousarray(
                chunks[start : start + _CHUNKS_PER_BLOCK].T, np.intp
            )
            activations = self.filters[0].take(block[:_STRIDE], axis=0)
            for k in range(1, FILTER_BYTES):
                activations += self.filters[k].take(block[k : k + _STRIDE], axis=0)
            yield activations

    def _head(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = np.tanh(
            pooled.astype(np.float64) @ self.hidden_weights + self.hidden_bias
        )
        mean_hidden = (
            np.add.reduceat(hidden, sizes_to_offsets(counts)[:-1]) / counts[:, None]
        )
        logits = mean_hidden @ self.output_weights + self.output_bias
        return hidden, mean_hidden, (1 + np.tanh(logits / 2)) / 2


def train_with_adam(
    network: ByteNetwork,
    batches: Iterable[tuple[np.ndarray, ...]],
    learning_rates: Iterable[float],
) -> None:
    """Update the network in place with one Adam step (Kingma and Ba, 2015) per ``(chunks, counts, labels)`` batch."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        for weights, m, v, gradient in zip(
            network, first_moments, second_moments, network.gradients(*batch)
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            )
