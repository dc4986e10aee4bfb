"""A two-layer MLP for binary classification, calibrated with temperature scaling.

Temperature scaling is from Guo et al., "On calibration of modern neural networks", ICML 2017.
"""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class MlpClassifier:
    """Standardises its inputs by `centre` and `scale`, then applies a ReLU and a linear layer."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, n_hidden: int = 32, n_steps: int = 3000
) -> MlpClassifier:
    """Train on 80% of the examples and calibrate the temperature on the held-out 20%.

    If the training split lacks either class, the model always predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    holdout_mask = rng.permutation(len(labels)) % 5 == 4
    inputs = features[~holdout_mask]
    targets = labels[~holdout_mask]
    prior_log_odds = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
    params = (
        hidden_weights,
        np.zeros(n_hidden),
        np.zeros(n_hidden),
        np.array([prior_log_odds]),
    )
    if len(np.unique(targets)) < 2:
        return MlpClassifier(np.zeros(n_features), np.ones(n_features), params)
    network = MlpClassifier(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, params)
    _optimize_with_adam(
        params, (inputs - network.centre) / network.scale, targets, n_steps, rng
    )
    temperature = fit_temperature(
        network.logits(features[holdout_mask]), labels[holdout_mask]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling. Otherwise, a perfectly classified sample would drive
    the temperature to zero.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not (n_positive and n_negative):
        return 1.0
    soft_labels = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - soft_labels * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(params: tuple, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _optimize_with_adam(
    params: tuple,
    inputs: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise the cross-entropy with Adam, updating `params` in place."""
    hidden_weights, _, output_weights, _ = params
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(params, inputs[batch_indices])
        logit_grad = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
            logit_grad.sum(),
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**step) / rms
