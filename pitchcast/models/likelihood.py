"""The Dixon-Coles likelihood for one pairing of a home team (host) and an away team (guest).

    home_rate = exp(base + home + offence[host] + defence[guest])
    away_rate = exp(base + offence[guest] + defence[host])
    P(x, y)   = tau(x, y) * Poisson(x; home_rate) * Poisson(y; away_rate)

where tau differs from 1 only at the four lowest scores. A pairing's log-likelihood depends on its weighted
scorelines only through the seven `SufficientStats`. The formulas use only arithmetic operators, so they work on
both NumPy arrays and Spark columns.
"""

from __future__ import annotations

from typing import Any, NamedTuple

# Pseudo-count, in goals per match, for a team that never scored or never conceded and so has no finite estimate.
MIN_GOAL_RATE = 0.05
# A rho that would make any tau negative is clipped to this fraction of its feasible bound.
RHO_MARGIN = 0.99
# Lower bound on a rate before taking its logarithm for the initial guess.
RATE_FLOOR = 1e-9


class SufficientStats(NamedTuple):
    """The total weight of a pairing's scorelines, their weighted goals, and the weight of each low score."""

    weight: Any
    home_goals: Any
    away_goals: Any
    nil_nil: Any
    nil_one: Any
    one_nil: Any
    one_one: Any


class Derivatives(NamedTuple):
    """The gradient and negative Hessian of the log-likelihood with respect to the two log rates and rho."""

    home: Any
    away: Any
    rho: Any
    home_home: Any
    away_away: Any
    rho_rho: Any
    home_away: Any
    home_rho: Any
    away_rho: Any


def compute_taus(home_rate: Any, away_rate: Any, rho: Any) -> tuple[Any, Any, Any, Any]:
    """Return the correction factors for 0-0, 0-1, 1-0 and 1-1."""
    return (
        1 - home_rate * away_rate * rho,
        1 + home_rate * rho,
        1 + away_rate * rho,
        1 - rho,
    )


def compute_derivatives(
    stats: SufficientStats, home_rate: Any, away_rate: Any, rho: Any, taus: Any
) -> Derivatives:
    """Compute the gradient and negative Hessian of the log-likelihood.

    `taus` holds the four correction factors. A score with zero weight may use any non-zero value.
    """
    # The magnitude of d log(tau) / d rho for each low score, then the same multiplied by the score's weight.
    dlog_tau = (
        home_rate * away_rate / taus[0],
        home_rate / taus[1],
        away_rate / taus[2],
        1 / taus[3],
    )
    weighted = [
        weight * deriv for weight, deriv in zip(stats[3:], dlog_tau, strict=True)
    ]
    nil_nil_term = weighted[0] / taus[0]
    home_rho = nil_nil_term - weighted[1] / taus[1]
    away_rho = nil_nil_term - weighted[2] / taus[2]
    home_expected = stats.weight * home_rate
    away_expected = stats.weight * away_rate
    return Derivatives(
        home=stats.home_goals - home_expected + rho * (weighted[1] - weighted[0]),
        away=stats.away_goals - away_expected + rho * (weighted[2] - weighted[0]),
        rho=weighted[1] + weighted[2] - weighted[0] - weighted[3],
        home_home=home_expected + rho * home_rho,
        away_away=away_expected + rho * away_rho,
        rho_rho=weighted[0] * dlog_tau[0]
        + weighted[1] * dlog_tau[1]
        + weighted[2] * dlog_tau[2]
        + weighted[3] * dlog_tau[3],
        home_away=rho * nil_nil_term,
        home_rho=home_rho,
        away_rho=away_rho,
    )


def negative_hessian_product(
    derivs: Derivatives, home: Any, away: Any, rho: Any
) -> tuple[Any, Any, Any]:
    """Multiply the negative Hessian by a vector of changes in the two log rates and rho."""
    return (
        derivs.home_home * home + derivs.home_away * away + derivs.home_rho * rho,
        derivs.home_away * home + derivs.away_away * away + derivs.away_rho * rho,
        derivs.home_rho * home + derivs.away_rho * away + derivs.rho_rho * rho,
    )
