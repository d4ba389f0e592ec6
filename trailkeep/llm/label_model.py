"""Weak supervision: fit models to labeler votes instead of ground-truth labels.

Both estimators take one row per distinct vote or feature pattern, along with its count. The input
size therefore depends on the number of labelers rather than the number of documents. See Ratner
et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).
"""

import numpy as np

# Weight of a labeler's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 50

# Clip accuracies so that a labeler's votes are never inverted or treated as certain.
_ACCURACY_RANGE = (0.5, 0.99)

_RIDGE = 0.1
_TOLERANCE = 1e-7


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


def estimate_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    known_positive: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's posterior probability of being positive.

    `votes` holds 1, -1 or 0 (abstain) per pattern and labeler. Expectation-maximisation alternates
    between computing posteriors from accuracy-weighted votes and re-estimating the accuracies,
    until convergence. Patterns flagged in `known_positive` have their posterior fixed at 1.
    """
    accuracies = priors
    while True:
        posteriors = np.where(known_positive, 1.0, _sigmoid(votes @ logit(accuracies)))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        estimate = (correct + _PRIOR_VOTES * priors) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            return accuracies, posteriors


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    init_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression to the soft labels `targets` by Newton's method with step halving.

    An L2 penalty shrinks towards `init_weights`, so unseen features keep their initial weight.
    """

    def loss(weights: np.ndarray) -> float:
        scores = features @ weights
        log_loss = counts @ (np.logaddexp(0, scores) - targets * scores)
        return log_loss + _RIDGE / 2 * np.square(weights - init_weights).sum()

    weights = init_weights
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - init_weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(init_weights)), gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step
