"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4
# Every nth example is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)
# Clip standardized features to this bound so that an outlier text cannot cause extreme hidden activations.
_MAX_DEVIATIONS = 8.0


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a single output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.mean) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass on standardized features and return the hidden activations and logits."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(self.standardized(features))[1] / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    group_sizes: Sequence[int],
    hidden_units: int = 32,
    seed: int = 0,
) -> MlpClassifier:
    """Train and calibrate an MLP on pre-shuffled examples. With no examples, it always predicts 0.5.

    ``group_sizes`` gives the width of each feature group. All groups are scaled to the same total variance, so that a
    high-dimensional vector does not dominate an informative scalar feature.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    scaling_features = features if len(features) else np.zeros((1, num_features))
    model = MlpClassifier(
        mean=scaling_features.mean(axis=0),
        scale=(scaling_features.std(axis=0) + 1e-6)
        * np.sqrt(np.repeat(group_sizes, group_sizes), dtype=np.float32),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )
    inputs = model.standardized(features)
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    if len(labels):
        _train_with_adam(model, inputs[~is_held_out], labels[~is_held_out], rng)
    return replace(
        model,
        temperature=fit_temperature(
            model.layers(inputs[is_held_out])[1], labels[is_held_out]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy. Return 1 if either class is missing.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def cross_entropy(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=cross_entropy))


def _train_with_adam(
    model: MlpClassifier,
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train in place, minimizing cross-entropy with Adam (Kingma and Ba, 2015) and learning rate decay to zero."""
    parameters = [
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    ]
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = inputs[batch_idx].astype(np.float64)
        hidden, logits = model.layers(batch)
        output_error = (_sigmoid(logits) - labels[batch_idx]) / _BATCH_SIZE
        hidden_error = np.outer(output_error, model.output_weights) * (hidden > 0)
        gradients = [
            batch.T @ hidden_error + _WEIGHT_DECAY * model.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ output_error + _WEIGHT_DECAY * model.output_weights,
            output_error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
