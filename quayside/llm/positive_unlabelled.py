"""Non-negative positive-unlabelled learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) of a sparse linear model.

Unlabelled rows are a mixture containing positives at a known rate, the class prior. With no labelled negatives, the
negative-class loss is estimated as the loss on the unlabelled rows minus the prior times the loss on the positives.
Overfitting drives this estimate below zero, which is impossible for a true loss. When that happens, the gradient step
pushes it back up.
"""

from typing import NamedTuple

import numpy as np

# Decay rates for the Adam optimiser's first and second moments.
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


class TrainingExamples(NamedTuple):
    """Row ``rows[i]`` has one occurrence of ``features[i]``. A row may be both ``positive`` and ``unlabelled``."""

    rows: np.ndarray
    features: np.ndarray
    positive: np.ndarray
    unlabelled: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_risk_gradients(
    logits: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the corrected risk with respect to each row's logit, under the sigmoid loss."""
    scores = sigmoid(logits)
    pos_weights = prior * positive / positive.sum()
    neg_weights = unlabelled / unlabelled.sum() - pos_weights
    return (
        scores
        * (1 - scores)
        * (neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights)
    )


def fit_weights(
    examples: TrainingExamples,
    features: int,
    prior: float,
    num_steps: int = 400,
    learning_rate: float = 0.1,
    weight_decay: float = 1e-6,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and bias. Weights are non-negative, so that benign text cannot outweigh the rest."""
    params = np.append(np.zeros(features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, features + 1))
    for step in range(1, num_steps + 1):
        logits = params[-1] + np.bincount(
            examples.rows, params[examples.features], len(examples.positive)
        )
        logit_grads = compute_risk_gradients(
            logits, examples.positive, examples.unlabelled, prior
        )
        weight_grads = (
            np.bincount(examples.features, logit_grads[examples.rows], features)
            + weight_decay * params[:-1]
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        params -= (
            learning_rate
            * first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
