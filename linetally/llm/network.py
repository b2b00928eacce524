"""A two-layer neural network trained on log loss with mini-batch Adam."""

import numpy as np

from linetally.llm.calibration import sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.001
_MAX_Z_SCORE = 8


class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a linear output.

    Inputs with a smaller ``feature_scale`` need larger weights, so weight decay regularises them
    more strongly.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        feature_scale: np.ndarray | float = 1,
    ):
        self._emphasis = feature_scale
        self._mean = features.mean(axis=0)
        self._spread = features.std(axis=0) + 1e-6
        inputs = self._standardise(features)
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        self._weights = [
            rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
            np.zeros(1),
        ]
        moments = [np.zeros((2, *weights.shape)) for weights in self._weights]
        for step in range(1, TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            gradients = self._gradients(inputs[batch_indices], labels[batch_indices])
            step_size = (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, (first_moment, second_moment), gradient in zip(
                self._weights, moments, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the logit (log odds of label 1) for each row."""
        return self._forward(self._standardise(features))[1]

    def _standardise(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self._mean) / self._spread
        return self._emphasis * np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self._weights
        hidden, logits = self._forward(inputs)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]
