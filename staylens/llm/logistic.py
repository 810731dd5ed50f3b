"""Logistic regression and Platt scaling on one feature view of a bounded set of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.quality_views import N_TOKENS

# L2 penalties. Dense ratio features are few and informative; token features are many and noisy.
_SHARE_PENALTY = 0.01
_TOKEN_PENALTY = 1.0
_NEWTON_STEPS = 25
_SOLVER_STEPS = 25


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


class DesignMatrix:
    """A matrix of dense features, an intercept column and L2-normalised sparse token features."""

    def __init__(self, dense: np.ndarray, tokens: pa.Array | None = None):
        self.dense = np.column_stack([dense, np.ones(len(dense))])
        self.n_tokens = 0
        self.tokens = np.empty(0, int)
        self.counts = np.zeros(len(dense), int)
        if tokens is not None:
            self.n_tokens = N_TOKENS
            self.tokens = pc.list_flatten(tokens).to_numpy().astype(int)
            self.counts = pc.list_value_length(tokens).to_numpy()
        self.rows = np.repeat(np.arange(len(dense)), self.counts)
        self.scale = 1 / np.sqrt(self.counts.clip(1))
        feature_counts = [self.n_tokens, self.dense.shape[1]]
        self.penalty = np.repeat([_TOKEN_PENALTY, _SHARE_PENALTY], feature_counts)

    @classmethod
    def of_view(cls, batch: pa.Table | pa.RecordBatch, view: str) -> DesignMatrix:
        dense = (
            pc.list_flatten(batch[f"{view}_shares"]).to_numpy().reshape(len(batch), -1)
        )
        return cls(dense, batch[f"{view}_tokens"])

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.rows, weights[self.tokens], len(self.dense))
        return sparse * self.scale + np.einsum(
            "ij,j->i", self.dense, weights[self.n_tokens :]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        token_values = np.repeat(row_values * self.scale, self.counts)
        sparse = np.bincount(self.tokens, token_values, self.n_tokens)
        return np.concatenate([sparse, row_values @ self.dense])


def _newton_direction(
    x: DesignMatrix, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradient, stopping at a relative residual of 0.1."""
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = -gradient
    for _ in range(_SOLVER_STEPS):
        hessian_product = (
            x.transposed_times(curvature * x.times(direction)) + x.penalty * direction
        )
        prev_residual_sq = residual @ residual
        step_size = prev_residual_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        if residual @ residual <= 0.01 * (gradient @ gradient):
            break
        direction = residual + direction * (residual @ residual) / prev_residual_sq
    return step


def fit_logistic(x: DesignMatrix, targets: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the L2-regularised log loss for targets in [0, 1]."""

    def loss(weights: np.ndarray) -> float:
        margins = x.times(weights)
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + x.penalty @ weights**2 / 2

    weights = np.zeros(len(x.penalty))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(x.times(weights))
        gradient = x.transposed_times(probs - targets) + x.penalty * weights
        if np.abs(gradient).max() < 0.02:
            break
        step = _newton_direction(x, probs * (1 - probs), gradient)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights


@dataclass(frozen=True)
class ViewModel:
    """A classifier for one feature view. Its margins are calibrated log odds."""

    view: str
    weights: np.ndarray

    @classmethod
    def fit(cls, view: str, training: pa.Table, calibration: pa.Table) -> ViewModel:
        """Fit on ``training``, then apply Platt scaling using ``calibration``.

        Both tables must contain the view's feature columns and a ``label`` column.
        """
        weights = fit_logistic(
            DesignMatrix.of_view(training, view), training["label"].to_numpy()
        )
        margins = DesignMatrix.of_view(calibration, view).times(weights)
        targets = smooth_labels(calibration)
        slope, bias = fit_logistic(DesignMatrix(margins), targets)
        if slope < 0:
            slope, bias = 0.0, log_odds(targets.mean())
        return cls(view, np.append(slope * weights[:-1], slope * weights[-1] + bias))

    def margins(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        return DesignMatrix.of_view(batch, self.view).times(self.weights)


def smooth_labels(table: pa.Table) -> np.ndarray:
    """Apply Laplace smoothing to binary labels to avoid overconfidence on small samples."""
    labels = table["label"].to_numpy()
    n_pos = labels.sum()
    return np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )


def log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
