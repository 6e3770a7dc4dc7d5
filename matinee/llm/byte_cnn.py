"""A small byte-level convolutional neural network implemented in NumPy.

    bytes -> overlapping chunks -> embedding -> convolution -> max pooling per chunk -> hidden layer
          -> mean pooling per document -> probability

Per-chunk pooling also captures repetition: a chunk that repeats one word activates only a few filters.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from matinee.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from matinee.llm.texts import as_bytes

CHUNK_BYTES = 256
OVERLAP_BYTES = 16

_FILTER_BYTES = 4
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_CHUNKS_PER_BATCH = 16
_DOCUMENTS_PER_STEP = 32
_CHUNKS_PER_EXAMPLE = 6
_LEARNING_RATE = 0.02


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping byte chunks and return the chunk matrix and the chunk count per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are padded.
    """
    data, offsets = as_bytes(texts)
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_starts // stride)
    doc_indices = parent_indices(chunk_counts)
    starts = offsets[doc_indices] + np.minimum(
        stride * concat_ranges(0, chunk_counts), last_starts[doc_indices]
    )
    matrix = sliding_window_view(
        np.append(data, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
    )[starts]
    to_pad = np.flatnonzero(sizes[doc_indices] < CHUNK_BYTES)
    matrix[to_pad] = np.where(
        np.arange(CHUNK_BYTES) < sizes[doc_indices[to_pad], None],
        matrix[to_pad],
        _PADDING_BYTE,
    )
    return matrix, chunk_counts


@dataclass(frozen=True, eq=False)
class Network:
    """Layer weights of the byte-level CNN, with its forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize a network that predicts a probability of 0.5 for every text."""

        def init_weights(fan_in: int, fan_out: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (fan_in, fan_out)).astype(np.float32)

        filter_dim = _FILTER_BYTES * _EMBEDDING_SIZE
        return cls(
            init_weights(256, _EMBEDDING_SIZE, 0.3),
            init_weights(filter_dim, _FILTERS, filter_dim**-0.5),
            init_weights(_FILTERS + 1, _HIDDEN_UNITS, _FILTERS**-0.5),
            *(np.zeros(size, np.float32) for size in (_HIDDEN_UNITS, _HIDDEN_UNITS, 1)),
        )

    def probabilities(self, matrix: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each document, given the chunk matrix and per-document counts."""
        batches = (
            matrix[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(matrix), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._head(matrix, pooled, chunk_counts)[-1]

    def gradients(
        self, matrix: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute gradients of the mean cross-entropy, backpropagating only through each filter's argmax window."""
        responses = self._responses(matrix)
        pooled = responses.max(axis=0)
        positions = np.arange(len(responses), dtype=np.uint8)[:, None, None]
        argmax = ((responses == pooled) * positions).max(axis=0)
        features, activations, means, probabilities = self._head(
            matrix, pooled, chunk_counts
        )

        grad_output = ((probabilities - labels) / len(labels)).astype(self.output.dtype)
        grad_hidden = np.outer(
            np.repeat(grad_output / chunk_counts, chunk_counts), self.output
        ).astype(activations.dtype) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:-1].T
        windows = sliding_window_view(matrix, _FILTER_BYTES, axis=1)[
            np.arange(len(matrix))[:, None], argmax
        ]
        embedded = self.embedding.take(windows, axis=0).reshape(*pooled.shape, -1)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return Network(
            np.column_stack(
                [
                    np.bincount(windows.ravel(), column, 256)
                    for column in grad_embedded.T
                ]
            ),
            np.einsum("cfw,cf->wf", embedded, grad_pooled),
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ means,
            grad_output.sum(keepdims=True),
        )

    def _responses(self, matrix: np.ndarray) -> np.ndarray:
        """Apply the convolution and return filter responses with shape (position, chunk, filter)."""
        windows = sliding_window_view(matrix.T, _FILTER_BYTES, axis=0)
        embedded = self.embedding.take(windows, axis=0, mode="wrap").reshape(
            -1, len(self.filters)
        )
        return (embedded @ self.filters).reshape(len(windows), len(matrix), -1)

    def _head(
        self, matrix: np.ndarray, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # The padding fraction distinguishes short texts from repetitive ones.
        features = np.column_stack(
            [pooled, (matrix == _PADDING_BYTE).mean(axis=1, dtype=pooled.dtype)]
        )
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        means = (
            np.add.reduceat(
                activations, sizes_to_offsets(chunk_counts)[:-1], dtype=np.float64
            )
            / chunk_counts[:, None]
        )
        return (
            features,
            activations,
            means,
            0.5 + 0.5 * np.tanh((means @ self.output + self.output_bias) / 2),
        )


def train(
    matrix: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
    seed: int = 0,
) -> Network:
    """Train a network with Adam. Each step samples a minibatch of documents by ``weights`` and a few chunks of each."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    if not len(labels):
        return network
    params = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    offsets = sizes_to_offsets(chunk_counts)
    batches = rng.choice(
        len(labels), (steps, _DOCUMENTS_PER_STEP), p=weights / weights.sum()
    )
    for step, batch in enumerate(batches, 1):
        n_sampled = np.minimum(chunk_counts[batch], _CHUNKS_PER_EXAMPLE)
        doc_indices = batch[parent_indices(n_sampled)]
        relative_positions = (
            concat_ranges(0, n_sampled) + np.repeat(rng.random(len(batch)), n_sampled)
        ) / np.repeat(n_sampled, n_sampled)
        chunk_indices = offsets[doc_indices] + (
            relative_positions * chunk_counts[doc_indices]
        ).astype(np.int64)
        gradients = astuple(
            network.gradients(matrix[chunk_indices], n_sampled, labels[batch])
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
