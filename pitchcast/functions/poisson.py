"""Poisson goal model with the Dixon-Coles low-score correction. These functions take and return Spark SQL strings."""

from __future__ import annotations

import math

from pitchcast.functions.columns import sql_double_literal
from pitchcast.functions.scorelines import GRID_SIZE


def poisson_distribution(rate: str, grid_size: int = GRID_SIZE) -> str:
    """Return SQL for the array of Poisson probabilities of 0 to `grid_size - 1` goals."""
    return f"transform(sequence(0, {grid_size - 1}), k -> {poisson_probability('k', rate, grid_size)})"


def poisson_probability(goals: str, rate: str, grid_size: int = GRID_SIZE) -> str:
    """Return SQL for the Poisson probability of a goal count below `grid_size`. A rate of 0 puts all mass on 0 goals."""
    log_factorials = f"array({', '.join(sql_double_literal(math.lgamma(k + 1)) for k in range(grid_size))})"
    return f"if({rate} = 0, double({goals} = 0), exp({goals} * ln({rate}) - {rate} - {log_factorials}[{goals}]))"


def dixon_coles_tau(
    home_rate: str = "home_rate", away_rate: str = "away_rate", rho: str = "rho"
) -> str:
    """Return SQL for the Dixon-Coles correction factor at `home_goals` and `away_goals`.

    The factor redistributes probability among the scorelines 0-0, 0-1, 1-0 and 1-1.
    """
    return f"""CASE
        WHEN home_goals > 1 OR away_goals > 1 THEN 1
        WHEN home_goals = 0 AND away_goals = 0 THEN 1 - {home_rate} * {away_rate} * {rho}
        WHEN home_goals = 0 THEN 1 + {home_rate} * {rho}
        WHEN away_goals = 0 THEN 1 + {away_rate} * {rho}
        ELSE 1 - {rho} END"""


def score_probability() -> str:
    """Return SQL for the probability of `home_goals` and `away_goals` given `home_rate`, `away_rate` and `rho`.

    Scorelines outside the grid have probability 0.
    """
    probability = f"{dixon_coles_tau()} * {poisson_probability('home_goals', 'home_rate')} * {poisson_probability('away_goals', 'away_rate')}"
    return f"if(greatest(home_goals, away_goals) < {GRID_SIZE}, {probability}, 0)"
