"""Anderson acceleration (Fang and Saad, 2009, type I) for parameters that are split into many partitions.

Each partition stores its slice of the last few iterates, along with their gradients and its local update steps. A few
inner products, summed across partitions, describe how the gradient changes within the subspace of those iterates. The
next iterate is the optimum in that subspace plus the step that would be taken from there. Near a maximum this converges
like preconditioned conjugate gradients, but needs one pass over the data per step and no inner iteration.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 12


class MixingCoefficients(NamedTuple):
    """Coefficients for the next iterate: `weights` combines the stored iterates and `share` scales their steps."""

    weights: np.ndarray
    share: float


class IterateHistory(NamedTuple):
    """Recent iterates, gradients and steps for one parameter partition, one row per iteration, oldest first."""

    points: np.ndarray
    slopes: np.ndarray
    steps: np.ndarray

    @classmethod
    def empty(cls, num_parameters: int) -> IterateHistory:
        return cls(*np.zeros((3, 0, num_parameters)))

    def extended(
        self, point: np.ndarray, gradient: np.ndarray, step: np.ndarray
    ) -> IterateHistory:
        return IterateHistory(
            *(
                np.vstack(rows)[-HISTORY_SIZE:]
                for rows in zip(self, (point, gradient, step), strict=True)
            )
        )

    def products(self) -> np.ndarray:
        """Return this partition's inner products for `solve_mixing_coefficients`.

        Each iterate difference is multiplied by each negated gradient difference and by the latest gradient.
        """
        return (
            np.diff(self.points, axis=0) @ -np.diff(self.slopes, axis=0, append=0).T
        ).ravel()

    def stride(self) -> float:
        """Return the largest absolute parameter change in the last update or the next proposed step."""
        return np.abs(
            np.vstack([np.diff(self.points[-2:], axis=0), self.steps[-1]])
        ).max(initial=0)

    def mixed(self, coefficients: MixingCoefficients) -> np.ndarray:
        return coefficients.weights @ (self.points + coefficients.share * self.steps)


def solve_mixing_coefficients(inner_products: np.ndarray) -> MixingCoefficients:
    """Solve for the coefficients at which the gradient along every stored iterate difference would vanish.

    `inner_products` is the sum of `IterateHistory.products` over all partitions.
    """
    num_diffs = math.isqrt(len(inner_products))
    curvature, gradients = np.hsplit(
        inner_products.reshape(num_diffs, num_diffs + 1), [num_diffs]
    )
    # Iterate differences shrink by orders of magnitude, so normalise them before the rank cutoff is applied.
    scale = 1 / np.sqrt(
        np.where(curvature.diagonal() > 0, curvature.diagonal(), np.inf)
    )
    step_sizes = (
        scale
        * np.linalg.lstsq(
            curvature * scale * scale[:, None], scale * gradients.ravel(), rcond=1e-8
        )[0]
    )
    return MixingCoefficients(-np.diff(step_sizes, prepend=0, append=-1), 1.0)


def last_iterate_coefficients(
    history: IterateHistory, step_size: float
) -> MixingCoefficients:
    """Return coefficients that step from the latest iterate only.

    Each partition's step is an ascent direction, so the combined step improves the objective for a small enough
    `step_size`.
    """
    return MixingCoefficients(np.eye(len(history.points))[-1], step_size)
