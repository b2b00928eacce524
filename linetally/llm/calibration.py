"""Calibrate classifier margins into probabilities using held-out examples."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def platt_targets(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's smoothing to binary labels to avoid overconfidence on small samples."""
    positives = labels.sum()
    negatives = len(labels) - positives
    return np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))


class IsotonicCurve:
    """Isotonic regression by pool adjacent violators (PAVA), with linear interpolation."""

    def __init__(self, margins: np.ndarray, targets: np.ndarray):
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for pool in np.column_stack(
            [counts, values * counts, np.bincount(inverse, targets)]
        ):
            while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0] - 1e-12:
                pool = pool + pools.pop()
            pools.append(pool)
        sizes, margin_sums, target_sums = np.transpose(pools)
        self.margins = margin_sums / sizes
        self.probabilities = target_sums / sizes

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_temperature(margins: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search [1/20, 20] for the scaling temperature that minimises log loss."""

    def log_loss(temperature: float) -> float:
        scaled = margins / temperature
        return np.sum(np.logaddexp(0, scaled) - targets * scaled)

    return float(min(np.geomspace(1 / 20, 20, 201), key=log_loss))
