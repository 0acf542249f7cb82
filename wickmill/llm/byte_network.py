"""A small byte-level CNN classifier: embedding, convolution, global max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BATCH_SIZE = 64
_WINDOWS_PER_CHUNK = 32


class ByteNetwork(NamedTuple):
    """Model weights. Narrow filters are zero-padded so all widths share one matrix multiply."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Return byte patches for the widest filter, by position and window, right-padded with 0."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.zeros((windows.shape[1] + width - 1, len(windows)), np.intp)
        padded[: windows.shape[1]] = windows.T
        return sliding_window_view(padded, width, axis=0)

    def responses(self, patches: np.ndarray) -> np.ndarray:
        """Return the convolution output of every filter, indexed by position and window."""
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and class probabilities for max-pooled filter responses."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, softmax(features @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row of bytes."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            pooled[chunk] = self.responses(self.patches(windows[chunk])).max(axis=0)
        return self.classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Backpropagate the mean cross-entropy loss through each filter's argmax position."""
        patches = self.patches(windows)
        responses = self.responses(patches)
        features, grad_logits = self.classify(responses.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        max_patches = patches[responses.argmax(axis=0), rows[:, None]]
        embedded = self.embedding[max_patches].reshape(*grad_pooled.shape, -1)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            max_patches.size, -1
        )
        grad_embedding = [
            np.bincount(max_patches.ravel(), column, 256) for column in grad_embedded.T
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("wfk,wf->kf", embedded, grad_pooled),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
    embedding_dim: int = 8,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam, linear learning rate decay and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    fan_in = np.repeat(widths, filters_per_width) * embedding_dim
    filter_mask = np.arange(fan_in.max())[:, None] < fan_in
    initial_weights = (
        rng.normal(size=(256, embedding_dim)) / 2,
        rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(size=(len(fan_in), len(class_counts))) / len(fan_in),
        np.zeros(len(class_counts)),
    )
    network = ByteNetwork(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sample_weights = 1 / class_counts[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )

    for step, batch in enumerate(batches, start=1):
        gradients = network.gradients(windows[batch], labels[batch])
        gradients.filters[~filter_mask] = 0
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
