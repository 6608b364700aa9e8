"""Neural network that predicts a symbol from a bidirectional context window.

Each window position has its own symbol embeddings. Their sum passes through tanh into a two-level hierarchical softmax,
which predicts a class and then a symbol within it, so a prediction takes 2 * sqrt(num_symbols) logits.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt, prod

import numpy as np

from tallyhall.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, run_offsets

_PREDICT_BATCH_SIZE = 1024


class WindowNetwork:
    """Network whose weights are views into the flat ``parameters`` array. One extra symbol pads text boundaries."""

    def __init__(
        self,
        num_symbols: int,
        window_radius: int,
        hidden_size: int,
        parameters: np.ndarray | None = None,
    ):
        self.shape = num_symbols, window_radius, hidden_size
        self.symbols = num_symbols
        self.reach = window_radius
        self.width = isqrt(num_symbols)
        # Output head 0 predicts the class, and head 1 + c predicts the symbol within class c.
        output_shape = self.width + 1, self.width
        shapes = (
            (2 * window_radius * (num_symbols + 1), hidden_size),
            (*output_shape, hidden_size),
            (*output_shape, 1),
        )
        offsets = sizes_to_offsets([prod(shape) for shape in shapes])
        self.parameters = (
            np.zeros(offsets[-1], np.float32) if parameters is None else parameters
        )
        views = (
            flat.reshape(shape)
            for flat, shape in zip(np.split(self.parameters, offsets[1:-1]), shapes)
        )
        self.embeddings, self.outputs, self.biases = views

    def __reduce__(self) -> tuple:
        return WindowNetwork, (*self.shape, self.parameters)

    @classmethod
    def from_frequencies(
        cls, frequency: np.ndarray, window_radius: int, hidden_size: int
    ) -> "WindowNetwork":
        """Initialize a network to predict the unigram distribution. The number of symbols must be a perfect square."""
        network = cls(len(frequency), window_radius, hidden_size)
        network.outputs[:] = np.random.default_rng(0).normal(
            0, hidden_size**-0.5, network.outputs.shape
        )
        counts_by_class = frequency.reshape(network.width, -1) + 1e-3
        network.biases[..., 0] = np.log(
            np.vstack([counts_by_class.sum(axis=1), counts_by_class])
        )
        return network

    def windows(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the embedding index for each window position and token. A token is excluded from its own context."""
        positions = np.arange(len(symbols)) + self.reach * (
            offsets_to_segment_ids(offsets) + 1
        )
        padded = np.full(
            len(symbols) + self.reach * len(offsets), self.symbols, np.int32
        )
        padded[positions] = symbols
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.array(
            [
                padded[positions + shift] + slot * (self.symbols + 1)
                for slot, shift in enumerate(shifts)
            ]
        )

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target given its context window."""
        order = np.argsort(targets, kind="stable")
        result = np.empty(len(targets))
        for class_id, span in self._classes(targets[order]):
            for start in range(span.start, span.stop, _PREDICT_BATCH_SIZE):
                token_indices = order[
                    start : min(start + _PREDICT_BATCH_SIZE, span.stop)
                ]
                hidden = self._hidden(windows[:, token_indices])
                member_indices = targets[token_indices] % self.width, np.arange(
                    len(token_indices)
                )
                class_logits, member_logits = (
                    self._logits(head, hidden) for head in (0, 1 + class_id)
                )
                target_logits = class_logits[class_id] + member_logits[member_indices]
                result[token_indices] = (
                    target_logits
                    - _log_sum_exp(class_logits)
                    - _log_sum_exp(member_logits)
                )
        return result

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embedding rows used, and the summed loss's gradients w.r.t. those rows, outputs and biases."""
        order = np.argsort(targets, kind="stable")
        windows, targets = windows[:, order], targets[order]
        hidden = self._hidden(windows)
        grad_hidden, grad_output, grad_bias = map(
            np.zeros_like, (hidden, self.outputs, self.biases)
        )
        member_heads = (
            (1 + class_id, span, targets[span] % self.width)
            for class_id, span in self._classes(targets)
        )
        for head, span, labels in (
            (0, slice(None), targets // self.width),
            *member_heads,
        ):
            logits = self._logits(head, hidden[span])
            error = np.exp(logits - logits.max(axis=0))
            error /= error.sum(axis=0)
            error[labels, np.arange(len(labels))] -= 1
            grad_output[head], grad_bias[head] = error @ hidden[span], error.sum(
                axis=1, keepdims=True
            )
            grad_hidden[span] += error.T @ self.outputs[head]
        grad_hidden *= 1 - hidden**2
        embedding_rows, inverse = np.unique(windows, return_inverse=True)
        grads_per_unit = (
            np.bincount(inverse.ravel(), np.tile(grad_unit, len(windows)))
            for grad_unit in grad_hidden.T
        )
        return (
            embedding_rows,
            np.array(list(grads_per_unit), np.float32).T,
            grad_output,
            grad_bias,
        )

    def _hidden(self, windows: np.ndarray) -> np.ndarray:
        return np.tanh(self.embeddings.take(windows, axis=0).sum(axis=0))

    def _logits(self, head: int, hidden: np.ndarray) -> np.ndarray:
        return self.outputs[head] @ hidden.T + self.biases[head]

    def _classes(self, sorted_targets: np.ndarray) -> Iterator[tuple[int, slice]]:
        class_ids = sorted_targets // self.width
        return (
            (int(class_ids[start]), slice(start, end))
            for start, end in pairwise(run_offsets(class_ids).tolist())
        )


class Adagrad:
    """Optimizer that trains a copy of a network, shrinking each weight's step as its squared gradients accumulate."""

    def __init__(self, start: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(*start.shape, start.parameters.copy())
        self._squares = WindowNetwork(*start.shape, np.ones_like(start.parameters))
        self._rate = learning_rate

    def step(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Apply one gradient update for a mini-batch."""
        embedding_rows, grad_embedding, grad_output, grad_bias = self.network.gradients(
            windows, targets
        )
        self._move(
            self.network.embeddings,
            self._squares.embeddings,
            embedding_rows,
            grad_embedding,
        )
        self._move(
            self.network.outputs, self._squares.outputs, slice(None), grad_output
        )
        self._move(self.network.biases, self._squares.biases, slice(None), grad_bias)

    def _move(
        self,
        weights: np.ndarray,
        accumulator: np.ndarray,
        rows: np.ndarray | slice,
        gradient: np.ndarray,
    ) -> None:
        accumulator[rows] = sum_squares = accumulator[rows] + gradient**2
        weights[rows] -= self._rate * gradient / np.sqrt(sum_squares)


def _log_sum_exp(logits: np.ndarray) -> np.ndarray:
    max_logits = logits.max(axis=0)
    return max_logits + np.log(np.exp(logits - max_logits).sum(axis=0))
