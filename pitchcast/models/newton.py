"""Batched maximisation of Dixon-Coles likelihoods, with fallbacks for problems that have no valid maximum.

Problems within a task take Newton steps as a batch. Each step is solved by conjugate gradients, so the cost scales
with the number of pairings rather than quadratically with the number of teams. Every decision is made per problem, so
a result does not depend on the rest of its batch. Problems that span multiple tasks use a different optimiser, with
the same stopping criteria and fallbacks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple, Self

import numpy as np

from pitchcast.models.likelihood import RHO_MARGIN

# There is no overall iteration limit. A problem has stalled if its gap has not halved in this many iterations.
MAX_STALLED_ITERATIONS = 50
_MAX_INNER_ITERATIONS = 500
_MAX_HALVINGS = 30
MAX_STEP_SIZE = 0.9
# Steps tend to zero at a finite maximum. If the gradient vanishes while steps exceed this, the maximum is at infinity.
_DIVERGENCE_STEP_THRESHOLD = 0.2
# Rho diverges when there are too few low scores to constrain it. Stop once it drives a tau below this.
_DIVERGENCE_TAU_THRESHOLD = -50.0

_PROGRESS_DTYPE = np.dtype(
    [
        ("iterations", int),
        ("gap", float),
        ("last_step", float),
        ("to_beat", float),
        ("until", int),
    ]
)


class SolverConfig(NamedTuple):
    """Convergence and fallback settings.

    A problem has converged once its *gap*, the maximum of |gradient| / (1 + expected goals) over its parameters, is
    below `tolerance`. With `stand_ins` disabled, goalless teams get no pseudo-count and a maximum at infinity is
    approached until that tolerance is met.
    """

    tolerance: float = 1e-8
    stand_ins: bool = True


class ConvergenceReport(NamedTuple):
    """Convergence diagnostics per problem. A `constrained` problem has no valid maximum and uses a finite fallback."""

    converged: np.ndarray
    constrained: np.ndarray
    iterations: np.ndarray
    gap: np.ndarray


class OptimisationProblems(ABC):
    """A batch of problems and their current parameters. Arrays hold one value per problem.

    A problem's parameters are home, rho, and each team's offence and defence. The base rate is absorbed into the
    strengths, and home advantage is split between the sides, which keeps it nearly independent of the strengths.
    """

    credited: np.ndarray
    rho: np.ndarray

    @abstractmethod
    def climb(self, tolerance: float) -> np.ndarray:
        """Optimise each problem while `should_continue` holds. Return the progress records (see `init_progress`)."""

    @abstractmethod
    def top_rates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum rate and the maximum product of a pairing's two rates at the current parameters."""

    @abstractmethod
    def tamed(self, mask: np.ndarray) -> Self:
        """Return the selected problems at an initial guess, with low-score weights zeroed and goals floored above 0."""

    @abstractmethod
    def update(self, mask: np.ndarray, solved: Self) -> None:
        """Overwrite the parameters of the selected problems with those from `solved`."""


class NewtonProblems(OptimisationProblems):
    """Problems optimised by Newton-CG, each tracking a pending step from its current parameters."""

    pairings: np.ndarray

    def climb(self, tolerance: float) -> np.ndarray:
        return _run_newton_iterations(
            self, tolerance, init_progress(len(self.pairings))
        )

    @abstractmethod
    def try_step(self, step_size: np.ndarray) -> np.ndarray:
        """Return the log-likelihood after the step scaled by `step_size`, or NaN if an observed score is impossible."""

    @abstractmethod
    def take_step(self) -> np.ndarray:
        """Accept the last trial point and return its gap."""

    @abstractmethod
    def start_step(self) -> tuple[np.ndarray, np.ndarray]:
        """Initialise a zero step and an ascent direction. Return the same norms as `extend_step`."""

    @abstractmethod
    def curvature(self) -> np.ndarray:
        """Return the curvature of the negative log-likelihood along the search direction."""

    @abstractmethod
    def extend_step(self, alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add `alpha` times the search direction to the step.

        Return two squared norms of the residual: preconditioned, and scaled in the same way as the gap.
        """

    @abstractmethod
    def turn(self, beta: np.ndarray) -> None:
        """Set the search direction to the preconditioned residual plus `beta` times the previous direction."""

    @abstractmethod
    def step_length(self) -> np.ndarray:
        """Return the step's largest absolute change in any parameter."""

    @abstractmethod
    def subset(self, mask: np.ndarray) -> Self:
        """Return the selected problems with their current parameters."""


def maximise(problems: OptimisationProblems, config: SolverConfig) -> ConvergenceReport:
    """Maximise each likelihood in place, using a fallback if the maximum is at infinity or makes a tau negative.

    The fallback refits the rates alone, then clips the first fit's rho so that every tau stays positive.
    """
    with np.errstate(all="ignore"):
        progress = problems.climb(config.tolerance)
        invalid = config.stand_ins & (
            (_compute_min_tau(problems) <= 0)
            | (progress["last_step"] > _DIVERGENCE_STEP_THRESHOLD)
        )
        if invalid.any():
            fallback = problems.tamed(invalid)
            progress[invalid] = fallback.climb(config.tolerance)
            fallback.rho = problems.rho[invalid]
            fallback.rho = (
                fallback.rho
                * RHO_MARGIN
                / np.maximum(1 - _compute_min_tau(fallback), RHO_MARGIN)
            )
            problems.update(invalid, fallback)
    gap = progress["gap"]
    return ConvergenceReport(
        gap < config.tolerance,
        invalid | problems.credited,
        progress["iterations"].astype(np.int32),
        gap,
    )


def init_progress(num_problems: int) -> np.ndarray:
    """Create one progress record per problem, tracking its `iterations`, `gap` and `last_step` length."""
    progress = np.zeros(num_problems, _PROGRESS_DTYPE)
    progress["to_beat"] = np.inf
    return progress


def should_continue(
    problems: OptimisationProblems,
    active: np.ndarray,
    progress: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return a mask of the `active` problems that have not converged, stalled or diverged in rho.

    Call this after recording a new gap. It also updates the stall tracking in `progress`.
    """
    gap = progress["gap"]
    improved = gap < progress["to_beat"]
    progress["to_beat"][improved] = gap[improved] / 2
    progress["until"][improved] = (
        progress["iterations"][improved] + MAX_STALLED_ITERATIONS
    )
    active = active & (gap >= tolerance) & (progress["iterations"] < progress["until"])
    if (large_rho := active & (np.abs(problems.rho) > 1)).any():
        active &= ~large_rho | (_compute_min_tau(problems) > _DIVERGENCE_TAU_THRESHOLD)
    return active


def is_no_worse(
    candidate: np.ndarray | float, baseline: np.ndarray | float
) -> np.ndarray:
    """Return whether the `candidate` log-likelihood is at least `baseline`, up to rounding error. False for NaN."""
    return candidate >= baseline - 1e-13 * np.abs(baseline)


def _compute_min_tau(problems: OptimisationProblems) -> np.ndarray:
    (max_rate, max_product), rho = problems.top_rates(), problems.rho
    return 1 - rho * np.where(rho > 0, np.maximum(max_product, 1), -max_rate)


def _run_newton_iterations(
    problems: NewtonProblems, tolerance: float, progress: np.ndarray
) -> np.ndarray:
    """Run Newton iterations, recursing on the active problems once they hold at most half of the pairings."""
    active = np.ones(len(problems.pairings), bool)
    log_likelihood = problems.try_step(np.zeros(len(active)))
    while True:
        gap = progress["gap"] = problems.take_step()
        active = should_continue(problems, active, progress, tolerance)
        if 2 * problems.pairings[active].sum() <= problems.pairings.sum():
            break

        _solve_newton_step(
            problems, active, np.maximum(np.minimum(gap, 0.1), tolerance / 4 / gap)
        )
        step_length, log_likelihood = _backtrack_step(problems, log_likelihood)
        progress["iterations"] += active
        progress["last_step"][active] = step_length[active]
        active &= step_length > 0

    if active.any():
        remaining = problems.subset(active)
        progress[active] = _run_newton_iterations(
            remaining, tolerance, progress[active]
        )
        problems.update(active, remaining)
    return progress


def _solve_newton_step(
    problems: NewtonProblems, active: np.ndarray, rtol: np.ndarray
) -> None:
    """Run preconditioned conjugate gradients until the residual falls to `rtol` times its initial norm."""
    norm, scaled_norm = problems.start_step()
    solving = active & (norm > 0)
    target_norm = scaled_norm * rtol**2
    for iteration in range(_MAX_INNER_ITERATIONS):
        curvature = problems.curvature()
        # Where the likelihood is not concave, keep the step so far, or use the preconditioned gradient on iteration 0.
        alpha = np.where(curvature > 0, norm / curvature, iteration == 0)
        previous_norm, (norm, scaled_norm) = norm, problems.extend_step(
            np.where(solving, alpha, 0)
        )
        solving &= (curvature > 0) & (scaled_norm > target_norm)
        if not solving.any():
            break
        problems.turn(np.where(solving, norm / previous_norm, 0))


def _backtrack_step(
    problems: NewtonProblems, baseline: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Halve each step until its log-likelihood is at least `baseline`. Return the step length and log-likelihood."""
    step_length = problems.step_length()
    step_size = MAX_STEP_SIZE / np.maximum(step_length, MAX_STEP_SIZE)
    for factor in [0.5] * _MAX_HALVINGS + [0, 0]:
        log_likelihood = problems.try_step(step_size)
        acceptable = is_no_worse(log_likelihood, baseline)
        if acceptable.all():
            break
        step_size[~acceptable] *= factor
    return step_size * step_length, log_likelihood
