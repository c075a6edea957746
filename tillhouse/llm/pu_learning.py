"""Positive-unlabelled (PU) learning: train a classifier without negative labels.

Unlabelled data is a mixture of positives (a fraction ``prior``) and negatives, so the negative risk is
the loss on the unlabelled examples minus the positives' contribution. Sampling noise can push this
estimate below zero, which leads to overfitting, so it is clamped at zero (Kiryo, Niu,
du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.learning import Adam, sigmoid

_INITIAL_LEARNING_RATE = 0.5


class LogisticModel(NamedTuple):
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class."""
        return features @ self.weights + self.bias


def non_negative_risk(
    model: LogisticModel, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> float:
    """Return the non-negative PU estimate of the log loss over both classes."""
    positive_logits = model.logits(positives)
    unlabelled_logits = model.logits(unlabelled)
    return prior * np.logaddexp(0, -positive_logits).mean() + max(
        0, _loss_on_negatives(positive_logits, unlabelled_logits, prior)
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 600,
    l2_penalty: float = 3e-5,
) -> LogisticModel:
    """Fit a model that minimises ``non_negative_risk`` with L2 regularisation on the weights."""
    centre = positives.mean(axis=0)
    positives, unlabelled = (
        np.column_stack([features - centre, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    parameters = np.zeros(len(centre) + 1)
    is_weight = np.arange(len(centre) + 1) < len(centre)
    optimiser = Adam(parameters)
    for step in range(steps):
        positive_logits = positives @ parameters
        unlabelled_logits = unlabelled @ parameters
        unlabelled_gradient = (
            sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled_logits)
        )
        negative_risk_gradient = unlabelled_gradient - prior * sigmoid(
            positive_logits
        ) @ positives / len(positive_logits)
        if _loss_on_negatives(positive_logits, unlabelled_logits, prior) < 0:
            # The model has started to overfit, so take a gradient ascent step on the negative risk.
            gradient = -negative_risk_gradient
        else:
            gradient = negative_risk_gradient - prior * sigmoid(
                -positive_logits
            ) @ positives / len(positive_logits)
        optimiser.step(
            _INITIAL_LEARNING_RATE * (1 - step / steps),
            gradient + 2 * l2_penalty * parameters * is_weight,
        )
    return LogisticModel(
        parameters[:-1], float(parameters[-1] - centre @ parameters[:-1])
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from score histograms with ascending bins.

    Above a high enough score only positives remain, so the ratio of the two tail masses equals the prior.
    Uses the threshold with the lowest upper confidence bound on that ratio (Garg et al., "Mixture
    proportion estimation and PU learning: a modern approach", 2021).
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    confidence_margin = sum(
        (np.log(4 / 0.1) / (2 * counts.sum())) ** 0.5
        for counts in (positive_counts, unlabelled_counts)
    )
    best_index = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(min(unlabelled_tail[best_index] / positive_tail[best_index], 1))


def _loss_on_negatives(
    positive_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> float:
    return (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
