"""A small convolutional network over UTF-8 bytes (based on Kim, 2014), implemented in NumPy.

Each fixed-length window of bytes is embedded, convolved with filters of several widths and max-pooled. A softmax layer
converts the pooled features to class probabilities.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# Consecutive windows overlap so that filters don't miss byte sequences that cross a window boundary.
_MAX_WIDTH = max(WIDTHS)
_STORED_BYTES = WINDOW_BYTES + _MAX_WIDTH - 1
# Pads the last window of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF
# Inference batch size, small enough for the activations to fit in the CPU cache.
_BATCH_WINDOWS = 32
# Noise windows per training batch, sampled from lowercase letters, printable ASCII or non-ASCII bytes.
_NOISE_WINDOWS = 8
_NOISE_RANGES = [(ord("a"), ord("z")), (ord("!"), ord("~")), (0x80, 0xF4)]
# All filters are zero-padded to the maximum width.
_FILTER_MASK = (
    np.arange(_MAX_WIDTH * EMBEDDING_SIZE)[:, None]
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
)


def split_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split one or more texts into padded windows.

    Return the windows, their source text indices and their byte lengths (at least 1), excluding overlap and padding.
    """
    sizes = np.array([len(text) for text in texts])
    window_counts = np.maximum(-(-sizes // WINDOW_BYTES), 1)
    padded_sizes = window_counts * WINDOW_BYTES + _MAX_WIDTH - 1
    data = b"".join(
        text.ljust(size, bytes([_PADDING]))
        for text, size in zip(texts, padded_sizes.tolist())
    )
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_idx)) - (np.cumsum(window_counts) - window_counts)[text_idx]
    ) * WINDOW_BYTES
    starts = (np.cumsum(padded_sizes) - padded_sizes)[text_idx] + offsets
    windows = sliding_window_view(np.frombuffer(data, np.uint8), _STORED_BYTES)[starts]
    return windows, text_idx, np.clip(sizes[text_idx] - offsets, 1, WINDOW_BYTES)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteNetwork(NamedTuple):
    """Network weights, about 16 KB plus 200 bytes per class."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_filters = _FILTER_MASK.shape[1]
        weights = [
            rng.normal(size=(256, EMBEDDING_SIZE)) * 0.3,
            rng.normal(size=_FILTER_MASK.shape)
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(n_filters),
            rng.normal(size=(n_filters, n_classes)) / np.sqrt(n_filters),
            np.zeros(n_classes),
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    def text_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict class probabilities for each text by averaging over its windows, weighted by byte length."""
        windows, text_idx, sizes = split_windows(texts)
        totals = np.zeros((len(texts), len(self.output_bias)))
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        pooled = np.concatenate(
            [self._convolve(batch)[1].max(axis=0) for batch in batches]
        )
        np.add.at(totals, text_idx, self._classify(pooled)[1] * sizes[:, None])
        return totals / totals.sum(axis=1, keepdims=True)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Compute the mean cross-entropy loss on labelled windows and its gradient with respect to every weight."""
        rows = np.arange(len(windows))
        patches, feature_maps = self._convolve(windows)
        hidden, probabilities = self._classify(feature_maps.max(axis=0))
        d_logits = probabilities.copy()
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax position in a window.
        max_idx = feature_maps.argmax(axis=0)
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_idx, rows[:, None]], d_pooled)
            * _FILTER_MASK
        )
        patch_bytes = windows[
            rows[:, None, None], max_idx[:, :, None] + np.arange(_MAX_WIDTH)
        ].ravel()
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.column_stack(
            [np.bincount(patch_bytes, column, 256) for column in d_patches.T]
        )
        gradients = [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]
        return -np.log(probabilities[rows, labels] + 1e-12).mean(), ByteNetwork(
            *gradients
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ].swapaxes(0, 1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, _softmax(hidden @ self.output + self.output_bias)


def _randomize_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Replace all non-space bytes with random ones, sampled from one of the `_NOISE_RANGES` per window."""
    low, high = np.hsplit(rng.choice(_NOISE_RANGES, len(windows)), 2)
    return np.where(
        windows == ord(" "),
        windows,
        rng.integers(low, high + 1, windows.shape).astype(np.uint8),
    )


def train_network(
    texts: Sequence[bytes],
    text_labels: np.ndarray,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on texts labelled 0, 1, ..., using class-balanced sampling and a fixed seed.

    An extra, final class is trained on noise to capture windows that don't resemble any real class.
    """
    rng = np.random.default_rng(0)
    windows, text_idx, sizes = split_windows(texts)
    labels = text_labels[text_idx]
    sample_weights = sizes / np.bincount(labels, sizes)[labels]
    batches = rng.choice(
        len(windows), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )

    noise_class = text_labels.max() + 1
    network = ByteNetwork.random(noise_class + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        full_windows = np.concatenate(
            [windows[batch], _randomize_windows(windows[batch[:_NOISE_WINDOWS]], rng)]
        )
        # Randomly truncate some windows so that the model also learns to classify short texts.
        cutoffs = rng.integers(
            WINDOW_BYTES // 8, 3 * WINDOW_BYTES, (len(full_windows), 1)
        )
        inputs = np.where(np.arange(_STORED_BYTES) < cutoffs, full_windows, _PADDING)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        _, gradients = network.loss_and_gradient(
            inputs, np.append(labels[batch], [noise_class] * _NOISE_WINDOWS)
        )
        for weight, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
