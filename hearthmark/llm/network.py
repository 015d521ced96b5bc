"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
# Every n-th row is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with centred and scaled inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
    ) -> MLPClassifier:
        """Minimise cross-entropy with Adam. Expects shuffled rows; with no rows, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        params = (
            rng.normal(0, num_features**-0.5, (num_features, units)),
            np.zeros(units),
            np.zeros(units),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(num_features), 1.0, params)
        model = cls(inputs.mean(0), float(np.sqrt(inputs.var(0).mean())) or 1.0, params)
        holdout_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        train_indices = np.flatnonzero(~holdout_mask)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step in range(1, steps + 1):
            batch_indices = rng.choice(train_indices, _BATCH_ROWS)
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                params,
                model.slopes(inputs[batch_indices], labels[batch_indices]),
                moments,
            ):
                grad = grad + _WEIGHT_DECAY * param
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        temperature = fit_temperature(
            model.logits(inputs[holdout_mask]), labels[holdout_mask]
        )
        return replace(model, temperature=temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_bias = self.layers
        scaled = (inputs - self.centre) / self.scale
        activations = np.maximum(scaled @ hidden_weights + hidden_biases, 0)
        return scaled, activations, activations @ output_weights + output_bias

    def slopes(self, inputs: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy with respect to each array in ``layers``."""
        scaled, activations, logits = self._forward(inputs)
        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.layers[2]) * (activations > 0)
        return (
            scaled.T @ hidden_grads,
            hidden_grads.sum(0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._forward(inputs)[2]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits, or 1 if a class is missing.

    Targets are smoothed as in Platt scaling; otherwise perfect separation would drive the temperature to zero.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    temperatures = np.geomspace(1 / 8, 8, 121)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
