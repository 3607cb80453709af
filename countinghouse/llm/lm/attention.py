"""A causal self-attention language model in NumPy, small enough to train on a whole corpus.

Token embeddings go through one masked attention layer with a learned relative position bias and a
residual connection, and then through a class-factored softmax (see ``classes``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from countinghouse.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from countinghouse.llm.lm.classes import TokenClasses

WINDOW_BATCH_SIZE = 384
IGNORE_INDEX = -1
# Adding this to the bit pattern of a float32 multiplies its value by approximately e.
LOG_UNIT = 2**23 / math.log(2)


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters. Sliding windows of ``window`` tokens start every ``stride`` tokens.

    Each window scores its last ``stride`` positions, so every token is scored exactly once, with
    more than ``window - stride`` tokens of context.
    """

    dimension: int = 8
    window: int = 16
    stride: int = 12
    n_embeddings: int = 2048
    n_classes: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and no longer than the window"
            )

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        dim = self.dimension
        return {
            "embedding": (self.n_embeddings, dim),
            "query_key": (dim, dim),
            "value": (dim, dim),
            "distance": (self.window,),
            "output": (dim, self.n_classes),
        }

    def named(self, parameters: np.ndarray) -> SimpleNamespace:
        """Return named, reshaped views into the flat ``parameters`` array."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = parameters[
                start : (start := start + math.prod(shape))
            ].reshape(shape)
        return SimpleNamespace(**views)

    def initial_parameters(self) -> np.ndarray:
        """Return small random weights, with a position bias that favours nearby tokens."""
        n_parameters = sum(map(math.prod, self.shapes.values()))
        parameters = (
            np.random.RandomState(0).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        self.named(parameters).distance[:] = -np.log1p(
            np.abs(np.arange(self.window) - 1)
        )
        return parameters


class _Activations(NamedTuple):
    context: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model config, output classes and flat parameters. The highest token id is end-of-text."""

    shape: AttentionConfig
    classes: TokenClasses
    parameters: np.ndarray

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs and target classes for concatenated texts, one row per sliding window.

        Each text is left-padded with end-of-text tokens, so no window crosses a text boundary.
        """
        window = self.shape.window
        stride = self.shape.stride
        slots = self.classes.slot_of.take(ids)
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(n_windows * stride + window - stride + 1)
        inputs = np.full(padded_offsets[-1], self.classes.slot_of[-1])
        inputs[concat_ranges(padded_offsets[:-1] + window - stride + 1, lengths)] = (
            slots
        )
        starts = (
            np.repeat(padded_offsets[:-1], n_windows)
            + concat_ranges(0, n_windows) * stride
        )
        targets = np.full(len(starts) * stride, IGNORE_INDEX, np.int32)
        targets[concat_ranges(lengths_to_offsets(n_windows)[:-1] * stride, lengths)] = (
            self.classes.class_of[slots]
        )
        return sliding_window_view(inputs, window)[starts], targets.reshape(-1, stride)

    def probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of each token given the preceding tokens in its text."""
        inputs, targets = self.windows(ids, offsets)
        weights = self.shape.named(self.parameters)
        class_probs = np.empty(targets.shape, np.float32)
        for start in range(0, len(inputs), WINDOW_BATCH_SIZE):
            batch = slice(start, start + WINDOW_BATCH_SIZE)
            exp_logits = self._forward(weights, inputs[batch]).odds
            class_probs[batch].ravel()[:] = exp_logits.take(
                _flat_target_indices(targets[batch], exp_logits)
            ) / _row_sums(exp_logits)
        is_token = targets != IGNORE_INDEX
        previous_slots = inputs[:, -self.shape.stride :][is_token]
        return class_probs[is_token] * self.classes.share_of_class(previous_slots, ids)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        return segment_sums(
            np.log(self.probabilities(ids, offsets)), offsets
        ) / math.log(10)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over the windows."""
        gradient = np.zeros_like(self.parameters)
        weights = self.shape.named(self.parameters)
        grads = self.shape.named(gradient)
        context, residual, queries, attention, attended, hidden, d_logits = (
            self._forward(weights, inputs)
        )

        is_token = (targets != IGNORE_INDEX).ravel()
        d_logits *= (is_token / _row_sums(d_logits))[:, None]
        target_indices = _flat_target_indices(targets, d_logits)[is_token]
        d_logits.put(target_indices, d_logits.take(target_indices) - 1)
        grads.output[:] = hidden.T @ d_logits
        d_residual = d_logits @ weights.output.T
        grads.value[:] = attended.T @ d_residual
        d_attended = (d_residual @ weights.value.T).reshape(queries.shape)

        d_scores = d_attended @ context.transpose(0, 2, 1)
        d_scores -= _row_sums(d_attended.reshape(residual.shape) * attended).reshape(
            *targets.shape, 1
        )
        d_scores *= attention
        distances = self._distances().ravel() % self.shape.window
        grads.distance[:] = np.bincount(distances, d_scores.sum(axis=0).ravel())
        d_queries = (d_scores @ context).reshape(residual.shape)
        grads.query_key[:] = residual.T @ d_queries
        d_residual += d_queries @ weights.query_key.T

        d_context = attention.transpose(0, 2, 1) @ d_attended
        d_context += d_scores.transpose(0, 2, 1) @ (queries * (1 / LOG_UNIT))
        d_context[:, -self.shape.stride :] += d_residual.reshape(queries.shape)
        slots = inputs.ravel().astype(np.intp)
        for grad_column, values in zip(
            grads.embedding.T, d_context.reshape(len(slots), -1).T
        ):
            grad_column[:] = np.bincount(slots, values, len(grad_column))
        return gradient

    def _distances(self) -> np.ndarray:
        """Return query position minus key position for a window; negative for future tokens."""
        positions = np.arange(self.shape.window)
        return positions[-self.shape.stride :, None] - positions

    def _forward(self, weights: SimpleNamespace, inputs: np.ndarray) -> _Activations:
        stride = self.shape.stride
        distances = self._distances()
        context = weights.embedding.take(inputs, axis=0)
        residual = context[:, -stride:].reshape(-1, self.shape.dimension)
        queries = (residual @ (weights.query_key * LOG_UNIT)).reshape(
            len(inputs), stride, -1
        )
        scores = queries @ context.transpose(0, 2, 1)
        scores += weights.distance[distances] * LOG_UNIT
        attention = exponential(scores)
        attention *= (distances >= 0).astype(attention.dtype)
        attention_rows = attention.reshape(-1, self.shape.window)
        attention_rows *= (1 / _row_sums(attention_rows))[:, None]
        attended = (attention @ context).reshape(residual.shape)
        hidden = attended @ weights.value
        hidden += residual
        exp_logits = exponential(hidden @ (weights.output * LOG_UNIT))
        exp_logits *= self.classes.class_priors.take(
            inputs[:, -stride:].ravel(), axis=0
        )
        return _Activations(
            context, residual, queries, attention, attended, hidden, exp_logits
        )


def exponential(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph, 1999).

    This is several times faster than ``np.exp``, and softmax outputs still sum to one because they
    are normalised by their own sums. ``values`` may be clipped in place and must be pre-scaled by
    ``LOG_UNIT``, which is effectively free when folded into the weights that produce them.
    """
    limit = 18 * LOG_UNIT
    if values.max() > limit or values.min() < -limit:
        np.clip(values, -limit, limit, out=values)
    bits = values.astype(np.int32)
    bits += 127 << 23
    return bits.view(np.float32)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    # For short rows, a matrix-vector product is several times faster than a reduction.
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _flat_target_indices(targets: np.ndarray, class_scores: np.ndarray) -> np.ndarray:
    """Return the index of each target in the flattened ``class_scores``."""
    return np.arange(0, class_scores.size, class_scores.shape[1]) + targets.ravel()
