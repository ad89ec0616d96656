"""Logistic regression on a sample that fits in memory."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid that maps scores to probabilities (Platt, 1999).

    Labels are smoothed with one pseudo-observation per class, so the fit stays finite even if the
    classes are perfectly separable or one is missing.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    l2_penalty = 1e-4
    weights = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + l2_penalty * weights
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float, max_iter: int = 60
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimise total log loss plus ``penalty`` times the L1 norm.

    ``features`` is a boolean matrix of shape (n_features, n_samples). Uses coordinate descent with
    damped Newton steps. The intercept is updated with each weight, which implicitly centres the
    feature. One pseudo-observation per class keeps the intercept finite.
    """
    weights = np.zeros(len(features))
    labels = np.append(labels, [0, 1])
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    logits = np.full(len(labels), intercept)
    probs = sigmoid(logits)
    samples_by_feature = [np.flatnonzero(feature) for feature in features]
    for _ in range(max_iter):
        max_step = 0.0
        for feature, samples in enumerate(samples_by_feature):
            gradient = (probs[samples] - labels[samples]).sum()
            if weights[feature] == 0 and abs(gradient) <= penalty:
                continue
            variance = probs * (1 - probs) + 1e-9
            feature_mean = variance[samples].sum() / variance.sum()
            intercept_grad = (probs - labels).sum()
            hessian = variance.sum() * feature_mean * (1 - feature_mean)
            newton_weight = (
                weights[feature] - (gradient - feature_mean * intercept_grad) / hessian
            )
            soft_thresholded = np.sign(newton_weight) * max(
                0.0, abs(newton_weight) - penalty / hessian
            )
            step = float(np.clip(soft_thresholded - weights[feature], -1, 1))
            intercept_step = -feature_mean * step - float(
                np.clip(intercept_grad / variance.sum(), -1, 1)
            )
            weights[feature] += step
            intercept += intercept_step
            logits += intercept_step
            logits[samples] += step
            probs = sigmoid(logits)
            max_step = max(max_step, abs(step))
        if max_step < 1e-3:
            break
    return float(intercept), weights
