"""Slow reference implementations, written directly from the mathematical definitions, to test the library against."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

OTHER_TEAM = "Other team"
Parameters = dict[tuple[str, str], float]


class Match(NamedTuple):
    """A completed match whose score is represented by (home goals, away goals, probability) tuples."""

    date: dt.date
    host: int
    guest: int
    scorelines: list[tuple[int, int, float]]


def poisson_binomial_pmf(probabilities: Iterable[float]) -> np.ndarray:
    pmf = np.ones(1)
    for probability in probabilities:
        pmf = np.convolve(pmf, [1 - probability, probability])
    return pmf


def build_scoreline_grid(
    home_rate: float, away_rate: float, rho: float = 0.0
) -> np.ndarray:
    home_pmf, away_pmf = (
        [math.exp(-rate) * rate**k / math.factorial(k) for k in range(26)]
        for rate in (home_rate, away_rate)
    )
    grid = np.outer(home_pmf, away_pmf)
    grid[:2, :2] *= [
        [1 - home_rate * away_rate * rho, 1 + home_rate * rho],
        [1 + away_rate * rho, 1 - rho],
    ]
    return grid


def get_outcome_probabilities(grid: np.ndarray) -> tuple[float, float, float]:
    return np.tril(grid, -1).sum(), np.trace(grid), np.triu(grid, 1).sum()


def forecast_scorelines(
    parameters: Parameters, home_team: int | str, away_team: int | str
) -> np.ndarray:
    home_team, away_team = (
        (
            str(team)
            if {("offence", str(team)), ("defence", str(team))} <= parameters.keys()
            else OTHER_TEAM
        )
        for team in (home_team, away_team)
    )
    base = parameters["base", ""]
    home_rate = math.exp(
        base
        + parameters["home", ""]
        + parameters["offence", home_team]
        + parameters["defence", away_team]
    )
    away_rate = math.exp(
        base + parameters["offence", away_team] + parameters["defence", home_team]
    )
    return build_scoreline_grid(home_rate, away_rate, parameters["rho", ""])


def blend_parameters(
    first: Parameters, second: Parameters, weight: float
) -> Parameters:
    return {
        key: math.log(
            (1 - weight) * math.exp(first[key]) + weight * math.exp(second[key])
        )
        for key in first.keys() & second.keys()
    }


def window(matches: Iterable[Match], date: dt.date, days: int) -> list[Match]:
    return [match for match in matches if 1 <= (date - match.date).days <= days]


def fit(matches: list[Match], date: dt.date, epsilon: float) -> Parameters | None:
    """Fit maximum-likelihood parameters with Newton's method on dense matrices with one row per scoreline.

    Return None unless the optimum is finite, unique and valid.
    """
    match_counts = Counter(
        team for match in matches for team in (match.host, match.guest)
    )
    labels = {
        team: str(team) if count >= 5 else OTHER_TEAM
        for team, count in match_counts.items()
    }
    teams = sorted(set(labels.values()))
    rows = [
        (
            teams.index(labels[m.host]),
            teams.index(labels[m.guest]),
            x,
            y,
            p * math.exp(epsilon * (date - m.date).days),
        )
        for m in matches
        for x, y, p in m.scorelines
    ]
    if not rows:
        return None
    home_index, away_index, x, y, weight = map(np.array, zip(*rows, strict=True))

    # Free parameters: base, home, rho, and all offences and defences but the last, which is set by sum-to-zero coding.
    coding = np.vstack([np.eye(len(teams) - 1), -np.ones(len(teams) - 1)])
    ones = np.ones((len(rows), 1))
    zeros = np.zeros((len(rows), 1))
    home_design = np.hstack([ones, ones, zeros, coding[home_index], coding[away_index]])
    away_design = np.hstack(
        [ones, zeros, zeros, coding[away_index], coding[home_index]]
    )
    rho_design = np.eye(home_design.shape[1])[2]
    # Every tau has the form 1 + sign * rho * exp(tau_design @ theta).
    sign = np.where((x > 1) | (y > 1), 0, np.where(x == y, -1, 1))
    tau_design = (x == 0)[:, None] * home_design + (y == 0)[:, None] * away_design

    def log_likelihood(theta: np.ndarray) -> float:
        log_home = home_design @ theta
        log_away = away_design @ theta
        tau = 1 + sign * theta[2] * np.exp(tau_design @ theta)
        return (
            weight
            @ (
                x * log_home
                - np.exp(log_home)
                + y * log_away
                - np.exp(log_away)
                + np.log(tau)
            )
            if tau.min() > 0
            else -np.inf
        )

    theta = np.zeros(len(rho_design))
    for _ in range(60):
        home_rate, away_rate, tau_factor = (
            np.exp(design @ theta) for design in (home_design, away_design, tau_design)
        )
        rho_grad = sign * tau_factor / (1 + sign * theta[2] * tau_factor)
        log_tau_grad = rho_grad[:, None] * (theta[2] * tau_design + rho_design)
        gradient = (
            (weight * (x - home_rate)) @ home_design
            + (weight * (y - away_rate)) @ away_design
            + weight @ log_tau_grad
        )
        cross_term = np.outer((weight * rho_grad) @ tau_design, rho_design)
        hessian_terms = (
            (home_design, home_rate),
            (away_design, away_rate),
            (log_tau_grad, 1),
            (tau_design, -rho_grad * theta[2]),
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            sum((d.T * (weight * scale)) @ d for d, scale in hessian_terms)
            - cross_term
            - cross_term.T
        )
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-12)
        )
        if np.abs(step).max() < 1e-7:
            break
        step /= max(1, 2 * np.abs(step).max())
        while log_likelihood(theta + step) < log_likelihood(theta) - 1e-10:
            step /= 2
        theta += step
    else:
        return None

    rho = theta[2]
    if (
        eigenvalues[0] < 1e-7
        or min(
            1 - rho,
            *(1 - home_rate * away_rate * rho),
            *(1 + np.maximum(home_rate, away_rate) * rho),
        )
        <= 0
    ):
        return None
    parameters = {(kind, OTHER_TEAM): 0.0 for kind in ("offence", "defence")}
    for kind, free_params in zip(
        ("offence", "defence"), np.split(theta[3:], 2), strict=True
    ):
        parameters |= {
            (kind, team): value
            for team, value in zip(teams, coding @ free_params, strict=True)
        }
    return parameters | {
        ("base", ""): theta[0],
        ("home", ""): theta[1],
        ("rho", ""): rho,
    }
