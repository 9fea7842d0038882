"""Linear layers, softmax and cross-entropy loss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LinearLayer(NamedTuple):
    """A linear layer with one row of ``weights`` and one ``bias`` per unit."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def zeros(cls, num_units: int, num_inputs: int) -> LinearLayer:
        """Create a zero-initialised output layer, which predicts every class with equal probability."""
        return cls(np.zeros((num_units, num_inputs)), np.zeros(num_units))

    @property
    def units(self) -> int:
        return self.weights.shape[0]

    @property
    def inputs(self) -> int:
        return self.weights.shape[1]

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass on a batch using fast matrix multiplication."""
        return inputs @ self.weights.T + self.bias

    def apply_repeatably(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass in float64, with bitwise identical results regardless of a row's batch position."""
        return (
            np.einsum(
                "ri,ui->ru", inputs.astype(np.float64), self.weights.astype(np.float64)
            )
            + self.bias
        )


Layers = dict[str, LinearLayer]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def cross_entropy_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the cross-entropy loss of each row."""
    shifted_logits = logits.astype(np.float64) - logits.max(axis=1, keepdims=True)
    return (
        np.log(np.exp(shifted_logits).sum(axis=1))
        - shifted_logits[np.arange(len(labels)), labels]
    )
