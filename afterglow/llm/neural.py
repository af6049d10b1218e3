"""Shared utilities for the two recurrent networks: flat weight vectors and the Adam optimizer."""

from collections.abc import Mapping
from math import prod

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def init_weight_vector(shapes: Shapes, scale: float, seed: int) -> np.ndarray:
    size = sum(map(prod, shapes.values()))
    return np.random.default_rng(seed).normal(0, scale, size).astype(np.float32)


def named_views(vector: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split the flat ``vector`` into named matrix views. Writing to a view modifies the vector."""
    parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes.values()])[:-1])
    return {
        name: part.reshape(shapes[name])
        for name, part in zip(shapes, parts, strict=True)
    }


def sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


class Adam:
    """Adam optimizer that updates ``vector`` in place, clipping mean-loss gradients to norm 1."""

    def __init__(self, vector: np.ndarray, damping: float = 1e-8):
        self.vector = vector
        self.damping = damping
        self.steps = 0
        self.mean = np.zeros_like(vector)
        self.square = np.zeros_like(vector)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        # Keep the moment estimates of unused weights from decaying into slow subnormal floats.
        gradient += 1e-15
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.vector -= learning_rate * self.mean / (np.sqrt(self.square) + self.damping)
