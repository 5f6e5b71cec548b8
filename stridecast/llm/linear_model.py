"""Multinomial logistic regression over sparse features, trained by FTRL-Proximal.

Follow-the-regularised-leader keeps two sums per weight and derives the weight from
them when it is needed; the L1 part of its elastic-net penalty leaves most weights
at exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LinearModel:
    labels: list[str]
    weights: np.ndarray  # features x labels
    temperature: float = 1.0

    def probabilities(self, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        return softmax(value @ self.weights[index] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, labels: list[str], n_features: int,
          rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> LinearModel:
    """Fit on (feature indexes, values) rows in the order given; ``targets`` index ``labels``."""
    gathered = np.zeros((n_features, len(labels)))
    squares = np.zeros((n_features, len(labels)))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(epochs):
        for (index, value), target in zip(rows, targets):
            z, n = gathered[index], squares[index]
            now = weights(z, n)
            error = softmax(value @ now)
            error[target] -= 1
            gradient = value[:, None] * error
            grown = n + gradient ** 2
            gathered[index] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            squares[index] = grown
    return LinearModel(labels, weights(gathered, squares))


def calibrate(model: LinearModel, rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray) -> LinearModel:
    """Set the temperature that makes rows kept out of training likeliest."""
    if not rows:
        return model
    scores = np.stack([value @ model.weights[index] for index, value in rows])

    def loss(temperature):
        likely = softmax(scores / temperature)[np.arange(len(targets)), targets]
        return -np.log(np.maximum(likely, 1e-12)).mean()

    return LinearModel(model.labels, model.weights, float(min(np.geomspace(0.02, 20, 121), key=loss)))
