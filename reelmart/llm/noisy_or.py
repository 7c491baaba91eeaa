"""Noisy-OR multiple-instance learning: infer which instances are positive from bag-level labels.

An instance's probability of being positive increases with the sum of its feature weights, and a bag is positive if any
instance is: P(bag) = 1 - (1 - leak) * product of (1 - P(instance)). Computations use hazards, -log(1 - P), which are
additive. The leak term accounts for positive bags with no known cause. An instance without features has zero hazard,
so bag size alone never increases a bag's probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 300
LEARNING_RATE = 0.1
# L1 penalty, in log-likelihood, per unit that a weight deviates from its prior.
REGULARIZATION_STRENGTH = 1.0
# Sum of weights at which an instance has about a 50% probability of being positive.
MIDPOINT = 4.0

_FIRST_WEIGHT, _FIRST_LOG_LEAK = 1.0, -5.0


@dataclass(frozen=True)
class NoisyOr:
    """Model parameters: non-negative feature weights and the leak hazard."""

    weights: np.ndarray
    leak: float


def evidence_to_hazard(evidence: np.ndarray) -> np.ndarray:
    """Convert summed feature weights to the hazard of a logistic probability, shifted so that 0 maps to 0."""
    return np.logaddexp(0, evidence - MIDPOINT) - np.logaddexp(0, -MIDPOINT)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities."""
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class Bags:
    """Sparse training data: `features[i]` occurs in `instances[i]`, and each instance belongs to one bag.

    `importance` is the sample weight: the number of bags in the population that each sampled bag represents.
    """

    features: np.ndarray
    instances: np.ndarray
    bag_of_instance: np.ndarray
    is_positive: np.ndarray
    importance: np.ndarray


def fit_noisy_or(bags: Bags, prior_weights: np.ndarray) -> NoisyOr:
    """Maximize the log-likelihood of the bag labels using Adam, with L1 regularization toward `prior_weights`.

    The labels carry no signal for a feature that only co-occurs with stronger ones, so it keeps its prior weight.
    """
    parameters = np.append(np.maximum(prior_weights, _FIRST_WEIGHT), _FIRST_LOG_LEAK)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        gradient = _compute_gradient(_model_from_parameters(parameters), bags)
        gradient[:-1] += np.where(
            parameters[:-1] < prior_weights,
            -REGULARIZATION_STRENGTH,
            REGULARIZATION_STRENGTH,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    # Zero out weights below one step size: they are noise, which for a common word would accumulate in very long bags.
    parameters[:-1] *= parameters[:-1] >= LEARNING_RATE
    return _model_from_parameters(parameters)


def _model_from_parameters(parameters: np.ndarray) -> NoisyOr:
    return NoisyOr(parameters[:-1], float(np.exp(parameters[-1])))


def _compute_gradient(model: NoisyOr, bags: Bags) -> np.ndarray:
    evidence = np.bincount(
        bags.instances, model.weights[bags.features], len(bags.bag_of_instance)
    )
    hazards = model.leak + np.bincount(
        bags.bag_of_instance, evidence_to_hazard(evidence), len(bags.is_positive)
    )
    hazard_grad = bags.importance * (
        1 - bags.is_positive / hazard_to_probability(hazards)
    )
    evidence_grad = hazard_grad[bags.bag_of_instance] / (
        1 + np.exp(MIDPOINT - evidence)
    )
    weight_grad = np.bincount(
        bags.features, evidence_grad[bags.instances], len(model.weights)
    )
    return np.append(weight_grad, hazard_grad.sum() * model.leak)
