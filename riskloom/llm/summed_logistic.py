"""Distributed ridge logistic regression on byte-valued features, fitted from per-task sums.

The sums are integers, so they are exact regardless of aggregation order. The first weight is the bias.
"""

import numpy as np

_ROWS_PER_STEP = 2_048
_WEIGHT_SCALE = 1 << 32
_ERROR_SCALE = 1 << 22
_DEVIATION_SCALE = 1 << 9
_MAX_STEPS = 100


def sums_length(num_weights: int) -> int:
    return 1 + 4 * num_weights + num_weights * (num_weights + 1) // 2


def compute_logistic_sums(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss, per-class feature sums, sums of squares, gradient and Hessian in one array."""
    weights = np.rint(weights * _WEIGHT_SCALE) / _WEIGHT_SCALE
    sums = np.zeros(sums_length(len(weights)), np.int64)
    triu_idx = np.triu_indices(len(weights))
    for start in range(0, len(features), _ROWS_PER_STEP):
        is_positive = labels[start : start + _ROWS_PER_STEP]
        design = np.ones((len(is_positive), len(weights)))
        design[:, 1:] = features[start : start + _ROWS_PER_STEP]
        logits = design @ weights
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        loss = np.rint(
            (np.logaddexp(0, logits) - is_positive * logits) * _ERROR_SCALE
        ).sum()
        residuals = np.rint((probs - is_positive) * _ERROR_SCALE)
        pos_sums, neg_sums, gradient = (
            np.array([is_positive, ~is_positive, residuals]) @ design
        )
        sum_squares = np.einsum("ij,ij->j", design, design)
        design *= np.rint(np.sqrt(probs * (1 - probs)) * _DEVIATION_SCALE)[:, None]
        parts = [
            [loss],
            pos_sums,
            neg_sums,
            sum_squares,
            gradient,
            (design.T @ design)[triu_idx],
        ]
        sums += np.concatenate(parts).astype(np.int64)
    return sums


class NewtonSolver:
    """Newton solver. Call ``step`` with the sums over all rows at ``weights`` until ``is_done``.

    The ridge penalty applies to standardized features, and targets are smoothed (Platt, 1999).
    """

    def __init__(self, weights: np.ndarray, ridge: float) -> None:
        self.weights = weights
        self.rows = 0
        self.is_done = False
        self._ridge = ridge
        self._best = weights
        self._least_loss = np.inf
        self._steps = 0

    def step(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack towards the best weights if the loss increased."""
        weights = self.weights
        num_weights = len(self.weights)
        pos_sums, neg_sums, sum_squares, scaled_gradient = sums[
            1 : 1 + 4 * num_weights
        ].reshape(4, num_weights)
        self.rows, self._steps = int(pos_sums[0] + neg_sums[0]), self._steps + 1
        if not self.rows:
            self.is_done = True
            return
        if self._steps > _MAX_STEPS:
            raise ArithmeticError("The logistic regression does not converge.")

        penalty = self._ridge * (
            sum_squares / self.rows - ((pos_sums + neg_sums) / self.rows) ** 2 + 1
        )
        penalty[0] = 0
        label_smoothing = pos_sums / (pos_sums[0] + 2) - neg_sums / (neg_sums[0] + 2)
        loss = sums[0] / _ERROR_SCALE + weights @ (
            label_smoothing + penalty * weights / 2
        )
        tolerance = 1e-3 + 1e-6 * self.rows
        if loss > self._least_loss + tolerance:
            self.weights = self._best + (weights - self._best) / 4
            return

        hessian = np.zeros((num_weights, num_weights))
        hessian[np.triu_indices(num_weights)] = (
            sums[1 + 4 * num_weights :] / _DEVIATION_SCALE**2
        )
        hessian += np.triu(hessian, 1).T + np.diag(penalty + 1e-3)
        gradient = scaled_gradient / _ERROR_SCALE + label_smoothing + penalty * weights
        newton_step = np.linalg.solve(hessian, gradient)
        self._best, self._least_loss = weights, loss
        self.weights, self.is_done = (
            weights - newton_step,
            newton_step @ gradient < tolerance,
        )
