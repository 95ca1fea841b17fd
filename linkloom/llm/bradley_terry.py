"""A Bradley-Terry model whose strengths are a function of features.

Item A is preferred to item B with probability ``sigmoid(strength_a - strength_b)``. Strength is
linear in a basis expansion of the features, so fitting is logistic regression on the differences.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_RAMPS_PER_FEATURE = 6
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ranker:
    """Additive model that is piecewise linear per feature and constant outside the training range.

    ``knots`` has one ascending row per feature; ``weights`` holds the change across each segment.
    """

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, winners: np.ndarray, losers: np.ndarray, penalty: float = 1e-4
    ) -> Self:
        """Minimise the mean logistic loss over pairs of feature rows, with an L2 ``penalty``."""
        quantiles = np.linspace(0, 1, _RAMPS_PER_FEATURE + 1)
        knots = np.quantile(np.vstack([winners, losers]), quantiles, axis=0).T
        return cls(
            knots,
            _minimise_loss(
                _ramp_basis(winners, knots) - _ramp_basis(losers, knots), penalty
            ),
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each feature row. Its absolute value never exceeds ``bound``."""
        return (_ramp_basis(features, self.knots) * self.weights).sum(axis=1)

    @property
    def bound(self) -> float:
        return float(np.abs(self.weights).sum())


def _ramp_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Return each feature's relative position in every knot interval, clipped to [0, 1]."""
    widths = np.diff(knots, axis=1)
    fractions = (features[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return fractions.clip(0, 1).reshape(len(features), -1)


def _minimise_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the loss using Newton's method with a step-halving line search."""
    n_pairs, n_weights = differences.shape

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(n_weights)
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(n_weights), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError("the ranking model did not converge")
