"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax, over
classes and then over the tokens in a class (Goodman 2001), so prediction cost scales with the
square root of the vocabulary size and probabilities are still exactly normalised.
"""

from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from macroloom.llm.arrays import offsets

_LEARNING_RATE = 0.1
_MAX_LOGIT = 40


class NetworkShape(NamedTuple):
    """Network dimensions.

    ``reach`` is the number of context tokens on each side. ``embedding`` and ``hidden`` are even
    layer sizes. ``classes`` is both the number of classes and the number of tokens per class.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding token id at text boundaries."""
        return self.classes**2

    def layers(self) -> list[tuple[int, ...]]:
        """Return the embedding shape, then the hidden, class and token weight and bias shapes."""
        return [
            (self.tokens + 1, self.embedding),
            *((2 * self.reach * self.embedding, self.hidden), (self.hidden,)),
            *((self.hidden, self.classes), (self.classes,)),
            *((self.classes, self.hidden, self.classes), (self.classes, self.classes)),
        ]

    def views(self, params: np.ndarray) -> list[np.ndarray]:
        """Return per-layer views into a flat parameter array."""
        bounds = pairwise(offsets([prod(layer) for layer in self.layers()]))
        return [
            params[a:b].reshape(layer) for (a, b), layer in zip(bounds, self.layers())
        ]

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return initial weights that predict unigram frequencies regardless of context."""
        params = np.zeros(sum(map(prod, self.layers())), np.float32)
        embeddings, w_hidden, _, _, class_bias, _, token_bias = self.views(params)
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden.shape)
        smoothed_counts = counts.reshape(token_bias.shape) + 0.01
        class_bias[:] = np.log(smoothed_counts.sum(axis=1) / smoothed_counts.sum())
        token_bias[:] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return params


class WindowNetwork:
    """A per-task network replica. ``weights`` is flat so that replicas are easy to average."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._layers = shape.views(self.weights)
        complex_shape = shape.tokens + 1, shape.hidden // 2
        self._slots = np.arange(prod(complex_shape)).reshape(complex_shape)
        self._squares = np.ones_like(self.weights)

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log probability of each target given its context window."""
        order, class_idx, token_idx, blocks = self._by_class(targets)
        _, class_exp, token_exp = self._forward(windows.T.take(order, axis=1), blocks)
        result = np.empty(len(order))
        result[order] = _target_log_probs(class_exp, class_idx) + _target_log_probs(
            token_exp, token_idx
        )
        return result

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the targets."""
        order, class_idx, token_idx, blocks = self._by_class(targets)
        context = windows.T.take(order, axis=1)
        hidden, class_exp, token_exp = self._forward(context, blocks)
        class_error = _cross_entropy_gradient(class_exp, class_idx)
        token_error = _cross_entropy_gradient(token_exp, token_idx)
        embeddings, w_hidden, _, w_class, _, w_token, _ = self._layers
        grad = np.zeros_like(self.weights)
        ones = np.ones(len(order), np.float32)
        d_embeddings, d_w_hidden, *d_layers, d_w_token, d_token_bias = self.shape.views(
            grad
        )
        hidden_error = class_error @ w_class.T
        for class_id, block in blocks:
            d_w_token[class_id] = hidden[block].T @ token_error[block]
            d_token_bias[class_id] = ones[block] @ token_error[block]
            hidden_error[block] += token_error[block] @ w_token[class_id].T
        hidden_error *= hidden > 0
        layer_grads = (ones @ hidden_error, hidden.T @ class_error, ones @ class_error)
        for layer, values in zip(d_layers, layer_grads):
            layer[:] = values
        position_views = np.split(w_hidden, len(context)), np.split(
            d_w_hidden, len(context)
        )
        for tokens, w_position, d_w_position in zip(context, *position_views):
            error_by_token = self._summed_by(tokens, hidden_error)
            d_w_position[:] = embeddings.T @ error_by_token
            d_embeddings += error_by_token @ w_position.T
        return grad

    def learn(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Apply one AdaGrad update."""
        gradient = self.gradient(windows, targets)
        self._squares += gradient * gradient
        gradient /= np.sqrt(self._squares)
        gradient *= _LEARNING_RATE
        self.weights -= gradient

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Return the sort order by class, flat class and token indices, and row slices by class."""
        num_classes = self.shape.classes
        class_ids = targets // self.shape.classes
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        bounds = pairwise(offsets(np.bincount(class_ids)).tolist())
        blocks = [
            (class_id, slice(a, b)) for class_id, (a, b) in enumerate(bounds) if a < b
        ]
        row_starts = num_classes * np.arange(len(order))
        local_ids = targets - num_classes * class_ids
        return (
            order,
            row_starts + class_ids.take(order),
            row_starts + local_ids.take(order),
            blocks,
        )

    def _forward(self, context: np.ndarray, blocks: list) -> tuple[np.ndarray, ...]:
        """Return the hidden activations and the exponentiated class and token logits.

        ``context`` has one row of tokens per window position. A mini-batch has more windows than
        the vocabulary has tokens, so embeddings are projected before the lookup.
        """
        embeddings, w_hidden, hidden_bias, w_class, class_bias, w_token, token_bias = (
            self._layers
        )
        first, *rest = embeddings @ w_hidden.reshape(
            len(context), -1, self.shape.hidden
        )
        hidden = (first + hidden_bias).take(context[0], axis=0)
        for projected, tokens in zip(rest, context[1:]):
            hidden += projected.take(tokens, axis=0)
        np.maximum(hidden, 0, out=hidden)
        class_logits = hidden @ w_class
        class_logits += class_bias
        token_logits = np.empty_like(class_logits)
        for class_id, block in blocks:
            np.add(
                hidden[block] @ w_token[class_id],
                token_bias[class_id],
                out=token_logits[block],
            )
        return hidden, _exp_in_place(class_logits), _exp_in_place(token_logits)

    def _summed_by(self, tokens: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Sum the rows of ``error`` by token, using a complex view to add two columns at once."""
        sums = np.zeros(self._slots.size, np.complex64)
        slots = self._slots.take(tokens, axis=0)
        np.add.at(sums, slots.ravel(), error.view(np.complex64).ravel())
        return sums.view(np.float32).reshape(-1, self.shape.hidden)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place."""
    return np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _target_log_probs(exp_logits: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    """Return the log probability of each row's target, given as a flat index."""
    return np.log(exp_logits.take(target_idx) / _row_sums(exp_logits))


def _cross_entropy_gradient(
    exp_logits: np.ndarray, target_idx: np.ndarray
) -> np.ndarray:
    """Compute softmax probabilities minus the one-hot targets, in place."""
    exp_logits *= 1 / _row_sums(exp_logits)[:, None]
    exp_logits.reshape(-1)[target_idx] -= 1
    return exp_logits
