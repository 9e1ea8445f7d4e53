"""Follow-the-regularised-leader training of sparse multinomial logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def train(
    rows: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_features: int,
    n_classes: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.1,
    l2: float = 0.1,
    epochs: int = 3,
) -> np.ndarray:
    """Weights ``(n_features + 1, n_classes)``; the last row holds the intercepts.

    ``rows`` are ``(distinct feature numbers, values, class)``. Each coordinate has
    its own learning rate; ``l1`` keeps weights of weak features at exactly zero
    and ``l2`` shrinks the rest. Intercepts are not penalised.
    """
    z = np.zeros((n_features + 1, n_classes))
    n = np.zeros_like(z)

    def weights(zi: np.ndarray, ni: np.ndarray, one: float, two: float) -> np.ndarray:
        return np.where(np.abs(zi) <= one, 0.0, (np.sign(zi) * one - zi) / ((beta + np.sqrt(ni)) / alpha + two))

    for _ in range(epochs):
        for features, values, label in rows:
            at = np.append(features, n_features).astype(np.int64)
            x = np.append(values, 1.0)[:, None]
            zi, ni = z[at], n[at]
            w = weights(zi, ni, l1, l2)
            w[-1] = weights(zi[-1], ni[-1], 0.0, 0.0)
            error = softmax((x * w).sum(0))
            error[label] -= 1
            gradient = x * error
            grown = ni + gradient**2
            z[at] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[at] = grown
    out = weights(z, n, l1, l2)
    out[-1] = weights(z[-1], n[-1], 0.0, 0.0)
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    """Softmax over the last axis."""
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)
