"""Classifier chains: linear models that use earlier models' predictions as additional features.

A model is more confident on its training rows than on unseen data, so training the next model on
in-sample predictions would overweight them. It is trained on out-of-fold predictions instead, each
made by a model that has not seen the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Minimum G statistic for selecting a sparse feature that is overrepresented in a category.
# About one in ten thousand unrelated words reaches this threshold by chance.
MIN_EVIDENCE = 14.0
RIDGE = 0.02

_NEWTON_STEPS = 30
_GRADIENT_STEPS = 40


@dataclass(frozen=True)
class Features:
    """A feature matrix of sparse cue columns in COO format, followed by dense columns."""

    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray
    n_cues: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.rows, self.values * weights[self.cues], len(self.dense)
        )
        return sparse + self.dense @ weights[self.n_cues :]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        sparse = np.bincount(self.cues, self.values * vector[self.rows], self.n_cues)
        return np.append(sparse, vector @ self.dense)

    def with_column(self, column: np.ndarray) -> Features:
        dense = np.column_stack([self.dense, column])
        return Features(self.rows, self.cues, self.values, self.n_cues, dense)

    def only(self, mask: np.ndarray) -> Features:
        filtered = (array[mask] for array in (self.rows, self.cues, self.values))
        return Features(*filtered, self.n_cues, self.dense)


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one classifier per category and return their weight vectors.

    Each vector covers the sparse features, dense features and earlier classifiers' probabilities.

    Args:
        labels: One column per category, containing 0, 1, or NaN for an unknown label.
        folds: The fold of each row.
    """
    chain_weights = []
    for position, label in enumerate(labels.T, 1):
        chain_weights.append(_fit_classifier(features, label))
        if position < labels.shape[1]:
            features = features.with_column(predict_out_of_fold(features, label, folds))
    return chain_weights


def predict_chain(
    chain_weights: Sequence[np.ndarray], features: Features
) -> np.ndarray:
    """Return one column of predicted probabilities per classifier."""
    for weights in chain_weights:
        features = features.with_column(_sigmoid(features.times(weights)))
    return features.dense[:, -len(chain_weights) :]


def predict_out_of_fold(
    features: Features, label: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted without the labels of its fold."""
    probabilities = np.zeros(len(label))
    for fold in np.unique(folds):
        held_out = folds == fold
        weights = _fit_classifier(features, np.where(held_out, np.nan, label))
        probabilities[held_out] = _sigmoid(features.times(weights))[held_out]
    return probabilities


def _fit_classifier(features: Features, label: np.ndarray) -> np.ndarray:
    has_label = ~np.isnan(label)
    is_positive = label == 1
    totals = np.bincount(features.cues, has_label[features.rows], features.n_cues)
    positives = np.bincount(features.cues, is_positive[features.rows], features.n_cues)
    prior = (is_positive.sum() + 0.5) / (has_label.sum() + 1)
    g_statistic = 2 * (
        _log_likelihood_ratio_term(positives, totals * prior)
        + _log_likelihood_ratio_term(totals - positives, totals * (1 - prior))
    )
    is_selected = (g_statistic >= MIN_EVIDENCE) & (positives > totals * prior)
    return _logistic_regression(
        features.only(is_selected[features.cues]), is_positive, has_label
    )


def _log_likelihood_ratio_term(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(len(observed)), where=observed > 0)
    )


def _logistic_regression(
    features: Features, label: np.ndarray, has_label: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised log loss on labelled rows using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            has_label @ (np.logaddexp(0, logits) - label * logits)
            + RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(features.n_cues + features.dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(has_label * (probabilities - label))
            + RIDGE * weights
        )
        if np.abs(gradient).max() < 1e-3:
            break
        step = _newton_step(
            features, has_label * probabilities * (1 - probabilities), gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _newton_step(
    features: Features, curvature: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients, without forming the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(_GRADIENT_STEPS):
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + RIDGE * direction
        )
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        if residual @ residual < 1e-4 * (gradient @ gradient):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
