"""Feed-forward network for pseudo-likelihood scoring: context embeddings, one hidden layer and a softmax over classes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Number of context words on each side of the masked word.
CONTEXT_RADIUS = 2
NUM_CLASSES = 64

_VECTOR, _HIDDEN = 8, 32
_PARAM_SHAPES = (
    (_HIDDEN, 2 * CONTEXT_RADIUS * _VECTOR),
    (_HIDDEN, 1),
    (NUM_CLASSES, _HIDDEN),
    (NUM_CLASSES, 1),
)
_PARAM_OFFSETS = np.cumsum([rows * columns for rows, columns in _PARAM_SHAPES])
_BATCH_SIZE = 1024
_LEARNING_RATE = 0.04
_MEMORY = 0.99
_LEAST_SQUARE = 0.1


@dataclass(frozen=True)
class WindowNetwork:
    """Context window network whose weights are stored in one flat vector so they can be averaged across tasks."""

    weights: np.ndarray

    @classmethod
    def random(cls, num_groups: int, group_size: int, seed: int) -> WindowNetwork:
        """Randomly initialise a network with ``num_groups`` groups of ``group_size`` initially identical embeddings."""
        sample_normal = np.random.default_rng(seed).normal
        embeddings = np.repeat(
            sample_normal(0, 0.5, (num_groups, _VECTOR)), group_size, axis=0
        )
        return cls(
            np.append(sample_normal(0, 0.15, _PARAM_OFFSETS[-1]), embeddings).astype(
                np.float32
            )
        )

    def trained(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        lr_factors: Sequence[float],
        seed: int,
    ) -> WindowNetwork:
        """Return a copy trained for one shuffled RMSProp epoch, interpolating between the two learning rate factors."""
        order = np.random.default_rng(seed).permutation(len(targets))
        starts = range(0, len(targets), _BATCH_SIZE)
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        weights = self.weights.copy()
        grad_sq_sum = np.zeros_like(self.weights)
        scratch = np.empty_like(self.weights)
        network = WindowNetwork(weights)
        for step, (start, lr_factor) in enumerate(
            zip(starts, np.linspace(*lr_factors, len(starts), endpoint=False).tolist()),
            1,
        ):
            gradient = network.gradient(
                contexts[start : start + _BATCH_SIZE],
                targets[start : start + _BATCH_SIZE],
            )
            # An exponentially decayed sum needs fewer passes over the weights than a moving average.
            grad_sq_sum *= _MEMORY
            grad_sq_sum += np.square(gradient, out=scratch)
            effective_steps = (1 - _MEMORY**step) / (1 - _MEMORY)
            gradient /= np.sqrt(
                np.add(grad_sq_sum, _LEAST_SQUARE * effective_steps, out=scratch),
                out=scratch,
            )
            gradient *= _LEARNING_RATE * lr_factor * effective_steps**0.5
            weights -= gradient
        return network

    def log_chances(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class given the corresponding row of ``contexts``."""
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            logits = self._forward(contexts[batch])[-1]
            log_probs[batch] = logits[
                targets[batch], np.arange(logits.shape[1])
            ] - np.log(np.exp(logits).sum(axis=0))
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, in the same layout as ``weights``."""
        hidden_weights, _, output_weights, _, embeddings = self._layers
        inputs, hidden, logits = self._forward(contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / logit_grad.sum(axis=0)
        logit_grad[targets, np.arange(len(targets))] -= 1
        hidden_grad = output_weights.T @ logit_grad
        hidden_grad *= hidden > 0
        input_grad = (
            hidden_weights.T.reshape(-1, _VECTOR, _HIDDEN)
            .swapaxes(0, 1)
            .reshape(-1, _HIDDEN)
            @ hidden_grad
        )
        input_ids = contexts.T.astype(np.intp, order="C").ravel()
        embedding_grad = np.empty_like(embeddings)
        for grad_column, dim_grad in zip(
            embedding_grad.T, input_grad.reshape(_VECTOR, -1)
        ):
            grad_column[:] = np.bincount(input_ids, dim_grad, len(embeddings))
        grads = (
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
            logit_grad @ hidden.T,
            logit_grad.sum(axis=1),
            embedding_grad,
        )
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=self.weights.dtype
        )

    @cached_property
    def _layers(self) -> list[np.ndarray]:
        layout = zip(
            (0, *_PARAM_OFFSETS),
            (*_PARAM_OFFSETS, None),
            (*_PARAM_SHAPES, (-1, _VECTOR)),
        )
        return [
            self.weights[start:stop].reshape(shape) for start, stop, shape in layout
        ]

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias, embeddings = (
            self._layers
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = hidden_weights @ inputs.T
        hidden += hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
