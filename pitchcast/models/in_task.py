"""NumPy solver for problems whose pairings fit in a single task. Batches are concatenated into flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pitchcast.models.likelihood import (
    RATE_FLOOR,
    MIN_GOAL_RATE,
    SufficientStats,
    negative_hessian_product,
    compute_derivatives,
    compute_taus,
)
from pitchcast.models.newton import NewtonProblems, SolverConfig, maximise


class Problem(NamedTuple):
    """Input for one run: the team count, each pairing's two team indices, and its `SufficientStats` as seven rows."""

    teams: int
    host: np.ndarray
    guest: np.ndarray
    sums: np.ndarray

    def tamed(self) -> Problem:
        """Return a regularised copy with low-score weights zeroed and goals floored at `MIN_GOAL_RATE` per match."""
        weight = self.sums[0]
        goals = self.sums[1:3]
        low_scores = self.sums[3:]
        return self._replace(
            sums=np.vstack(
                [weight, np.maximum(goals, MIN_GOAL_RATE * weight), 0 * low_scores]
            )
        )


class Solution(NamedTuple):
    """Centred parameters and convergence diagnostics. `strengths` has one (offence, defence) row per team."""

    base: float
    home: float
    rho: float
    strengths: np.ndarray
    converged: bool
    constrained: bool
    iterations: int
    gap: float

    def point(self) -> np.ndarray:
        """Return the solver's parameter vector: home, rho, then interleaved offence and defence, which absorb base."""
        return np.concatenate(
            [
                [self.home, self.rho],
                self.strengths.ravel() + (self.base / 2 + self.home / 4),
            ]
        )


class SubproblemResult(NamedTuple):
    """The result of `solve_subproblem`.

    `slopes` (the gradient), `step` and `gap` cover the free teams only. `level` is the log-likelihood of the pairings
    in `pairing_mask`. `shares` has three rows: those pairings' contributions to each parameter's gradient, expected
    goals and curvature.
    """

    slopes: np.ndarray
    step: np.ndarray
    gap: float
    level: float
    shares: np.ndarray
    top_rates: np.ndarray


def solve(
    problems: list[Problem],
    config: SolverConfig,
    initial_points: list[np.ndarray] | None = None,
) -> list[Solution]:
    """Return each problem's maximum or constrained fallback, starting from `initial_points` or a default guess."""
    if not problems:
        return []
    batch = _ProblemBatch(
        problems,
        config.stand_ins,
        None if initial_points is None else np.concatenate(initial_points),
    )
    reports = zip(*maximise(batch, config), strict=True)
    solutions = []
    for params, report in zip(
        np.split(batch.values, batch.starts[1:]), reports, strict=True
    ):
        (home, rho), strengths = params[:2], params[2:].reshape(-1, 2)
        means = strengths.sum(axis=0) / len(strengths)
        solutions.append(
            Solution(means.sum() - home / 2, home, rho, strengths - means, *report)
        )
    return solutions


def solve_subproblem(
    problem: Problem,
    point: np.ndarray,
    num_free: int,
    pairing_mask: np.ndarray,
    tolerance: float,
) -> SubproblemResult:
    """Evaluate a subproblem at `point`, then optimise its first `num_free` teams with all other parameters fixed."""
    with np.errstate(all="ignore"):
        return _Subproblem(problem, point, num_free).improve(pairing_mask, tolerance)


class _ProblemBatch(NewtonProblems):
    """Problems solved as one vectorised batch. In `values`, each has home, rho, then interleaved offence and defence."""

    def __init__(
        self, problems: list[Problem], credit: bool, values: np.ndarray | None = None
    ) -> None:
        self._problems, self._credit = problems, credit
        self._sizes = np.array([2 + 2 * problem.teams for problem in problems])
        self.pairings = np.array([len(problem.host) for problem in problems])
        self.starts = self._sizes.cumsum() - self._sizes
        self._home_at, self._rho_at = self.starts, self.starts + 1
        self._first_pairings = self.pairings.cumsum() - self.pairings

        team_offsets = np.repeat(self.starts + 2, self.pairings)
        host = team_offsets + 2 * np.concatenate([problem.host for problem in problems])
        guest = team_offsets + 2 * np.concatenate(
            [problem.guest for problem in problems]
        )
        # Indices of the attacking team's offence and the opponent's defence, for the home and the away rate.
        self._terms = (host, guest + 1), (guest, host + 1)

        stats = np.concatenate([problem.sums for problem in problems], axis=1)
        goalless = credit & (self._to_teams(stats[1], stats[2]) == 0)
        needs_smoothing = np.array(
            [goalless[offence] | goalless[defence] for offence, defence in self._terms]
        )
        stats[1:3] += needs_smoothing * MIN_GOAL_RATE * stats[0]
        self.credited = self._total(needs_smoothing.sum(axis=0)) > 0
        self._sums = SufficientStats(*stats)
        self._unseen = stats[3:] == 0
        self.values = self._first_guess() if values is None else values
        self._step = np.zeros_like(self.values)

    @property
    def rho(self) -> np.ndarray:
        return self.values[self._rho_at]

    @rho.setter
    def rho(self, rho: np.ndarray) -> None:
        self.values[self._rho_at] = rho

    def try_step(self, step_size: np.ndarray) -> np.ndarray:
        self._tried = self.values + self._each(step_size) * self._step
        stats, (log_home, log_away, rho) = self._sums, self._to_pairings(self._tried)
        home, away = np.exp(log_home), np.exp(log_away)
        taus = [
            np.where(unseen, 1, tau)
            for unseen, tau in zip(
                self._unseen, compute_taus(home, away, rho), strict=True
            )
        ]
        log_likelihoods = (
            stats.home_goals * log_home
            + stats.away_goals * log_away
            - stats.weight * (home + away)
        )
        for weight, tau in zip(stats[3:], taus, strict=True):
            log_likelihoods += weight * np.log(tau)
        self._point, self._levels = (home, away, rho, taus), log_likelihoods
        return self._total(log_likelihoods)

    def take_step(self) -> np.ndarray:
        weight, (home, away, *_) = self._sums.weight, self._point
        self.values, self._local = self._tried, compute_derivatives(
            self._sums, *self._point
        )
        self._residual = self._to_parameters(
            self._local.home, self._local.away, self._local.rho
        )
        self._scale = self._to_parameters(weight * home, weight * away, weight, power=2)
        self._relative = 1 / (1 + self._scale)
        return self._largest(self._residual * self._relative)

    def start_step(self) -> tuple[np.ndarray, np.ndarray]:
        self._inverse = 1 / (self._scale + 1e-12)
        self._inverse[self._rho_at] = 1 / (self._total(self._local.rho_rho) + 1e-12)
        residual_norms = self._slopes_left()
        self._step, self._heading = np.zeros_like(self.values), self._uphill
        return residual_norms

    def curvature(self) -> np.ndarray:
        self._bend = self._to_parameters(
            *negative_hessian_product(self._local, *self._to_pairings(self._heading))
        )
        return self._dot(self._heading, self._bend)

    def extend_step(self, alpha: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        alpha = self._each(alpha)
        self._step += alpha * self._heading
        self._residual -= alpha * self._bend
        return self._slopes_left()

    def turn(self, beta: np.ndarray) -> None:
        self._heading = self._uphill + self._each(beta) * self._heading

    def step_length(self) -> np.ndarray:
        return self._largest(self._step)

    def top_rates(self) -> tuple[np.ndarray, np.ndarray]:
        home, away, _ = self._to_pairings(self.values)
        max_rate, max_product = np.exp(
            np.maximum.reduceat(
                [np.maximum(home, away), home + away], self._first_pairings, axis=1
            )
        )
        return max_rate, max_product

    def subset(self, mask: np.ndarray) -> _ProblemBatch:
        return _ProblemBatch(
            self._chosen(mask), self._credit, self.values[self._each(mask)]
        )

    def tamed(self, mask: np.ndarray) -> _ProblemBatch:
        return _ProblemBatch(
            [problem.tamed() for problem in self._chosen(mask)], credit=False
        )

    def update(self, mask: np.ndarray, solved: _ProblemBatch) -> None:
        self.values[self._each(mask)] = solved.values

    def _first_guess(self) -> np.ndarray:
        """Estimate initial parameters from each team's average goals for and against, assuming average opponents."""
        weight, home, away = map(self._total, self._sums[:3])
        mean_rate = np.maximum((home + away) / (2 * weight), RATE_FLOOR)
        team_weights = self._to_teams(self._sums.weight, self._sums.weight)
        team_weights[self._home_at] = team_weights[self._rho_at] = 1
        team_rates = np.maximum(
            self._to_teams(*self._sums[1:3]) / team_weights, RATE_FLOOR
        )
        values = np.log(team_rates) - self._each(np.log(mean_rate) / 2)
        values[self._home_at], values[self._rho_at] = (home - away) / (
            weight * mean_rate
        ), 0
        return values

    def _slopes_left(self) -> tuple[np.ndarray, np.ndarray]:
        self._uphill, scaled_residual = (
            self._residual * self._inverse,
            self._residual * self._relative,
        )
        return self._dot(self._residual, self._uphill), self._dot(
            scaled_residual, scaled_residual
        )

    def _chosen(self, mask: np.ndarray) -> list[Problem]:
        return [self._problems[index] for index in np.flatnonzero(mask)]

    def _each(self, per_problem: np.ndarray) -> np.ndarray:
        """Repeat each problem's value once for each of its parameters."""
        return np.repeat(per_problem, self._sizes)

    def _total(self, per_pairing: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_pairing, self._first_pairings)

    def _dot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add.reduceat(left * right, self.starts)

    def _largest(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(np.abs(values), self.starts)

    def _to_pairings(
        self, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map a parameter vector to each pairing's home log rate, away log rate and rho."""
        advantage = np.repeat(values[self._home_at] / 2, self.pairings)
        home, away = (
            values[offence] + values[defence] for offence, defence in self._terms
        )
        return (
            home + advantage,
            away - advantage,
            np.repeat(values[self._rho_at], self.pairings),
        )

    def _to_parameters(
        self, home: np.ndarray, away: np.ndarray, rho: np.ndarray, power: int = 1
    ) -> np.ndarray:
        """Apply the transpose of `_to_pairings`. `power=2` squares its coefficients, as for a Hessian diagonal."""
        values = self._to_teams(home, away)
        values[self._home_at] = (
            self._total(home) * 0.5**power + self._total(away) * (-0.5) ** power
        )
        values[self._rho_at] = self._total(rho)
        return values

    def _to_teams(self, home: np.ndarray, away: np.ndarray) -> np.ndarray:
        size = self.starts[-1] + self._sizes[-1]
        sides = zip(self._terms, (home, away), strict=True)
        return sum(
            np.bincount(indices, weights, size)
            for term_indices, weights in sides
            for indices in term_indices
        )


class _Subproblem(_ProblemBatch):
    """A single problem in which only the first `num_free` teams are optimised."""

    def __init__(self, problem: Problem, point: np.ndarray, num_free: int) -> None:
        super().__init__([problem], credit=False, values=point)
        self._free = np.zeros(len(point), bool)
        self._free[2 : 2 + 2 * num_free] = True

    def improve(self, pairing_mask: np.ndarray, tolerance: float) -> SubproblemResult:
        """Reduce the gap by a factor of 1000. More precision would be wasted, as the other parameters change too."""
        (log_likelihood,), (gap,) = self.try_step(np.zeros(1)), self.take_step()
        weight, derivs, (home, away, *_) = (
            self._sums.weight * pairing_mask,
            self._local,
            self._point,
        )
        gradient = super()._to_parameters(
            derivs.home * pairing_mask,
            derivs.away * pairing_mask,
            derivs.rho * pairing_mask,
        )
        scale = super()._to_parameters(weight * home, weight * away, weight, power=2)
        contributions = np.array([gradient, scale, scale])
        contributions[2, 1] = derivs.rho_rho @ pairing_mask
        initial_values = self.values
        free_gradient = self._residual[self._free]
        metrics = (
            gap,
            self._levels @ pairing_mask,
            contributions,
            np.ravel(self.top_rates()),
        )
        if np.isfinite(log_likelihood):
            self.climb(max(gap, tolerance / 10) / 1000)
        return SubproblemResult(
            free_gradient, (self.values - initial_values)[self._free], *metrics
        )

    def _to_parameters(
        self, home: np.ndarray, away: np.ndarray, rho: np.ndarray, power: int = 1
    ) -> np.ndarray:
        return super()._to_parameters(home, away, rho, power) * self._free
