"""A small neural network that predicts a masked symbol from its context window.

The concatenated context embeddings feed one tanh layer. The output is a two-level hierarchical
softmax (Goodman, 2001) over ``groups`` groups of ``groups`` members each, so a prediction costs
twice the square root of the vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_ROWS_PER_STEP = 8_192


class Layers(NamedTuple):
    """Per-layer views into a flat weight array."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    group: np.ndarray
    member: np.ndarray


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    hidden: np.ndarray
    group_odds: np.ndarray
    member_odds: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture with a context window of ``reach`` symbols on each side.

    An example is a row of ``2 * reach`` context symbols followed by the target symbol. The id
    equal to ``symbols`` is the padding id for positions outside the text.
    """

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 48
    groups: int = 64

    def __post_init__(self) -> None:
        if not 2 <= self.groups < 256:
            raise ValueError(
                "Symbols have 16 bits, so there can be from 2 to 255 groups."
            )

    @property
    def symbols(self) -> int:
        return self.groups**2

    def initial_weights(self, symbol_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = symbol_counts.reshape(self.groups, self.groups) + 0.5
        layers.group[-1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.member[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each example's target symbol."""
        layers = self._layers(weights)
        log_probs = np.empty(len(examples))
        order = np.argsort(examples[:, -1], kind="stable")
        for start in range(0, len(order), _ROWS_PER_STEP):
            rows = order[start : start + _ROWS_PER_STEP]
            batch = examples.take(rows, axis=0)
            activations, (groups, members) = self._forward(
                layers, batch
            ), self._targets(batch)
            group_log_probs = _log_probabilities(activations.group_odds, groups)
            log_probs[rows] = group_log_probs + _log_probabilities(
                activations.member_odds, members
            )
        return log_probs

    def gradient(self, weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of ``examples``."""
        examples = examples.take(np.argsort(examples[:, -1], kind="stable"), axis=0)
        layers, (groups, members) = self._layers(weights), self._targets(examples)
        activations = self._forward(layers, examples)
        gradient = np.zeros_like(weights)
        layer_grads = self._layers(gradient)

        group_errors = _softmax_errors(activations.group_odds, groups)
        member_errors = _softmax_errors(activations.member_odds, members)
        layer_grads.group[:] = activations.hidden.T @ group_errors
        hidden_errors = group_errors @ layers.group.T
        for group, rows in _iter_group_slices(groups):
            layer_grads.member[group] = activations.hidden[rows].T @ member_errors[rows]
            hidden_errors[rows] += member_errors[rows] @ layers.member[group].T
        hidden_errors *= 1 - activations.hidden**2
        layer_grads.hidden[:] = activations.inputs.T @ hidden_errors
        layer_grads.hidden_bias[:] = hidden_errors.sum(axis=0)

        rows = examples[:, :-1, None].astype(np.intp)
        flat_indices = rows * self.embedding_size + np.arange(self.embedding_size)
        input_errors = hidden_errors @ layers.hidden.T
        np.add.at(
            layer_grads.embeddings.reshape(-1),
            flat_indices.ravel(),
            input_errors.ravel(),
        )
        return gradient / len(examples)

    def train(
        self,
        weights: np.ndarray,
        examples: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ) -> np.ndarray:
        """Return the weights after one RMSprop epoch over ``examples``, without shuffling."""
        weights, mean_square = weights.copy(), np.zeros_like(weights)
        for step, start in enumerate(range(0, len(examples), batch_size), 1):
            gradient = self.gradient(weights, examples[start : start + batch_size])
            mean_square += max(1 / step, 0.01) * (gradient * gradient - mean_square)
            # The epsilon term damps updates to weights that few examples affect.
            weights -= (
                learning_rate * gradient / (np.sqrt(mean_square) + 0.03 / batch_size)
            )
        return weights

    def _forward(self, layers: Layers, examples: np.ndarray) -> _ForwardPass:
        """Run the forward pass. ``examples`` must be sorted by target symbol."""
        inputs = layers.embeddings.take(examples[:, :-1], axis=0).reshape(
            len(examples), -1
        )
        hidden = inputs @ layers.hidden
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        # The last unit is constant, so its outgoing weights act as the output biases.
        hidden[:, -1] = 1
        member_logits = np.empty((len(examples), self.groups), hidden.dtype)
        for group, rows in _iter_group_slices(self._targets(examples)[0]):
            np.matmul(hidden[rows], layers.member[group], out=member_logits[rows])
        return _ForwardPass(
            inputs,
            hidden,
            _clipped_exp(hidden @ layers.group),
            _clipped_exp(member_logits),
        )

    def _targets(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(examples[:, -1].astype(np.intp), self.groups)

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.hidden_size, self.groups),
            (self.groups, self.hidden_size, self.groups),
        ]

    def _layers(self, weights: np.ndarray) -> Layers:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def _iter_group_slices(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
    return (
        (groups[start], slice(start, end))
        for start, end in pairwise([*starts, len(groups)])
    )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -60, 60, out=logits), out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _log_probabilities(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(exp_logits[np.arange(len(exp_logits)), targets]) - np.log(
        _row_sums(exp_logits)
    )


def _softmax_errors(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    errors = exp_logits / _row_sums(exp_logits)[:, None]
    errors[np.arange(len(exp_logits)), targets] -= 1
    return errors
