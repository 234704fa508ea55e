"""The Adam optimizer (Kingma and Ba, 2015) for weights stored in NumPy arrays."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


def flattened(weights: Weights) -> np.ndarray:
    """Flatten all weights into a single vector, ordered by name."""
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def unflatten_weights(weights: Weights, values: np.ndarray) -> Weights:
    """Split ``values`` into views shaped like ``weights``. Inverse of ``flattened``."""
    names = sorted(weights)
    parts = np.split(values, np.cumsum([weights[name].size for name in names]))
    return {name: part.reshape(weights[name].shape) for name, part in zip(names, parts)}


class Adam:
    """Adam optimizer starting from ``initial``. ``weights`` is a live view of current values."""

    def __init__(self, initial: Weights, learning_rate: float) -> None:
        self._values = flattened(initial)
        self._rate = learning_rate
        self._n_steps = 0
        self._mean, self._square = np.zeros_like(self._values), np.zeros_like(
            self._values
        )
        self.weights = unflatten_weights(initial, self._values)

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step using ``gradients``."""
        self._n_steps += 1
        gradient = flattened(gradients)
        bias_correction = (1 - _SQUARE_DECAY**self._n_steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._n_steps
        )
        # The epsilon terms keep zero-gradient moments from decaying into slow subnormal floats.
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean + _EPSILON**2)
        self._square += (1 - _SQUARE_DECAY) * (
            gradient * gradient - self._square + _EPSILON**2
        )
        self._values -= (
            self._rate * bias_correction * self._mean / np.sqrt(self._square)
        )
