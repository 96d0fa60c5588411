"""Gradient descent optimizer shared by the small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
