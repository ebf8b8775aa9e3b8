"""Train a weakly supervised classifier from noisy labeler votes, without ground-truth labels.

Reliability estimation and classifier training both use counts of distinct vote patterns, which
are few regardless of corpus size. A vote on a span is +1 (positive), -1 (negative) or 0 (abstain).
"""

from dataclasses import dataclass

import numpy as np

# Prior on each labeler's reliability, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Labelers are assumed to be no worse than chance and never perfectly accurate.
_RELIABILITY_RANGE = (0.5, 0.995)
_ABSTAIN_MARGIN = 0.1
_RIDGE = 1.0
_MAX_STEPS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and logistic ``weights`` (votes, then extra features)."""

    reliabilities: tuple[float, ...]
    weights: tuple[float, ...]


def fit_classifier(
    votes: np.ndarray, extra_features: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit on distinct rows of ``votes`` and further ``traits``, which occur ``counts`` times."""
    reliabilities = estimate_reliabilities(votes, counts)
    # With few spans, this prior keeps the classifier close to a reliability-weighted vote.
    prior = np.concatenate(
        [_log_odds(reliabilities), np.zeros(extra_features.shape[1])]
    )
    features = np.hstack([votes, extra_features])
    soft_labels = _sigmoid(features @ prior)
    # Assign each span its most likely label, or 0.5 if votes are absent or cancel out.
    labels = np.where(abs(soft_labels - 0.5) < _ABSTAIN_MARGIN, 0.5, soft_labels > 0.5)
    weights = _fit_logistic_regression(features, labels, counts, prior)
    return SpanClassifier(tuple(reliabilities.tolist()), tuple(weights.tolist()))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Assumes independent labeler errors and equal class priors.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    n_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        n_correct += _PRIOR_RELIABILITY * _PRIOR_VOTES
        previous = reliabilities
        reliabilities = (n_correct / n_votes).clip(*_RELIABILITY_RANGE)
        if abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty that shrinks the weights towards ``prior``.

    Updates use an upper bound on the Hessian, so unlike Newton steps they cannot overshoot.
    """
    hessian_bound = features.T * counts @ features / 4 + _RIDGE * np.eye(len(prior))
    inverse_bound = np.linalg.inv(hessian_bound)
    weights = prior
    for _ in range(_MAX_STEPS):
        residuals = counts * (_sigmoid(features @ weights) - labels)
        step = inverse_bound @ (residuals @ features + _RIDGE * (weights - prior))
        weights = weights - step
        if abs(step).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
