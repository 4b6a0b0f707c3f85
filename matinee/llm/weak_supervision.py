"""Weak supervision from labeling function votes, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

The input is a table of distinct vote patterns and their counts, so its size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20.0
# Votes alone cannot distinguish a labeling from its inverse, so labeling functions are assumed better than chance.
RELIABILITY_RANGE = (0.6, 0.99)
# Log odds for a span whose votes cancel out. Negative so that ambiguous spans are not flagged.
PRIOR_LOG_ODDS = -0.25


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation over the latent labels.

    `votes` has one row per pattern and one column per labeling function, with values 1, -1 or 0 (abstain).
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iterations):
        positive_prob = _sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(*RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-8:
            break
    return reliabilities


def train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    reliabilities: np.ndarray,
    n_iterations: int = 200,
) -> np.ndarray:
    """Fit logistic regression on soft labels from the votes. Return weights for the votes, features and intercept.

    The L2 penalty shrinks the weights towards an equally weighted vote, which is the result when there is no data.
    """
    uniform_weights = np.full(votes.shape[1], _log_odds(PRIOR_RELIABILITY))
    prior = np.concatenate(
        [uniform_weights, np.zeros(features.shape[1]), [PRIOR_LOG_ODDS]]
    )
    inputs = np.column_stack([votes, features, np.ones(len(counts))])
    soft_labels = _sigmoid(votes @ _log_odds(reliabilities) + PRIOR_LOG_ODDS)
    # Use a fixed upper bound on the Hessian of the loss so no step can overshoot (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(
        inputs.T * counts @ inputs / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(n_iterations):
        gradient = (counts * (_sigmoid(inputs @ weights) - soft_labels)) @ inputs + (
            weights - prior
        )
        weights = weights - inv_hessian_bound @ gradient
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
