"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS = 1200, 128
_LEARNING_RATE = 0.005
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999

# The L2 penalty corresponds to a fixed prior, so it shrinks with more labels, down to a floor suited to label noise.
_PRIOR_STRENGTH, _LEAST_PENALTY = 4.0, 0.004

_FOLDS = 3
_TEMPERATURES = np.geomspace(0.25, 4, 161)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    spread: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives each row the same result regardless of the other rows in the batch.
        inputs = (features.astype(float) - self.centre) / self.spread
        hidden = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return np.einsum("ij,j->i", hidden, self.output_weights) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_calibrated(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train a network on all rows and calibrate its temperature on out-of-fold logits.

    With a single class, the predicted probability always equals that label. With no labels, it is always one.
    """
    if len(set(labels)) < 2:
        constant_logit = np.array([np.inf if labels.all() else -np.inf])
        return Network(
            np.zeros(1),
            1.0,
            np.zeros((features.shape[1], 1)),
            np.zeros(1),
            np.zeros(1),
            constant_logit,
        )
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in range(_FOLDS):
        is_held_out = folds == fold
        oof_logits[is_held_out] = _train(
            features[~is_held_out], labels[~is_held_out], seed
        ).logits(features[is_held_out])
    return replace(
        _train(features, labels, seed), temperature=fit_temperature(oof_logits, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Platt's label smoothing avoids overconfidence on small samples."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimise L2-regularised log loss using Adam, random mini-batches and a learning rate that decays to zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    mean = features.mean(axis=0, dtype=float)
    scale = float(np.sqrt(features.var(axis=0, dtype=float).mean())) or 1.0
    l2_penalty = max(_PRIOR_STRENGTH / len(labels), _LEAST_PENALTY)
    parameters = hidden_weights, hidden_bias, output_weights, output_bias = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, 1 / _HIDDEN_UNITS, _HIDDEN_UNITS),
        np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs = (features[batch_indices] - mean) / scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error + l2_penalty * hidden_weights,
            hidden_error.sum(axis=0),
            error @ hidden + l2_penalty * output_weights,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_MOMENTUM**step)
            / (1 - _MOMENTUM**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, scale, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
