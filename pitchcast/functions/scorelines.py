"""Column expressions for match outcomes, losses and time-decay weights.

A goal distribution is an array whose element k is the probability of exactly k goals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.columns import ColumnOrName, as_column

HOME_WIN = "Home win"
DRAW = "Draw"
AWAY_WIN = "Away win"
OUTCOME_COLUMNS = {HOME_WIN: "p_home", DRAW: "p_draw", AWAY_WIN: "p_away"}
PROBABILITY_COLUMNS = list(OUTCOME_COLUMNS.values())

# Forecasts cover 0 to 25 goals per team.
GRID_SIZE = 26
# Probabilities are clipped to this minimum so that a zero-probability result has a finite log loss.
MIN_SCORED_PROBABILITY = 1e-15

_PROBABILITIES_TYPE = "struct<p_home: double, p_draw: double, p_away: double>"


def scoreline_to_outcome(
    home_goals: ColumnOrName = "home_goals", away_goals: ColumnOrName = "away_goals"
) -> Column:
    """Return 'Home win', 'Draw' or 'Away win', or null if either goal count is null."""
    home = as_column(home_goals)
    away = as_column(away_goals)
    return (
        F.when(home > away, HOME_WIN)
        .when(home == away, DRAW)
        .when(home < away, AWAY_WIN)
    )


def outcome_probability(outcome_col: str) -> Column:
    """Select `p_home`, `p_draw` or `p_away` according to the outcome in `outcome_col`."""
    cases = " ".join(
        f"WHEN '{label}' THEN {name}" for label, name in OUTCOME_COLUMNS.items()
    )
    return F.expr(f"CASE {outcome_col} {cases} END")


def log_loss(probability: ColumnOrName) -> Column:
    """Return the negative natural log of the probability assigned to the observed result."""
    return 0.0 - F.log(F.greatest(probability, F.lit(MIN_SCORED_PROBABILITY)))


def decay_weight(days_ago: ColumnOrName, epsilon: float | Column) -> Column:
    """Return the exponential time-decay weight of a past match. `epsilon` is negative, or 0 for no decay."""
    return F.exp(as_column(days_ago) * epsilon)


def scoreline_outcome_probabilities(scorelines_col: str) -> Column:
    """Sum an array of scoreline probabilities by outcome. Nulls are skipped, and outcomes with no scorelines get 0."""
    sum_exprs = (
        f"""'{name}', coalesce(aggregate({scorelines_col}, 0D, (sum, cell) ->
            if(cell.home_goals {comparison} cell.away_goals, sum + coalesce(cell.probability, 0), sum)), 0)"""
        for name, comparison in zip(PROBABILITY_COLUMNS, "> = <".split(), strict=True)
    )
    return F.expr(f"named_struct({', '.join(sum_exprs)})")


def independent_outcome_probabilities(home: ColumnOrName, away: ColumnOrName) -> Column:
    """Compute outcome probabilities from two independent goal distributions without building the scoreline grid."""

    def compute_probabilities(home: pa.Array, away: pa.Array) -> pa.Array:
        lengths = [
            side.value_lengths().fill_null(0).to_numpy() for side in (home, away)
        ]
        pmf_matrices = np.zeros(
            (2, len(home), max(side_lengths.max(initial=1) for side_lengths in lengths))
        )
        for matrix, side, side_lengths in zip(
            pmf_matrices, (home, away), lengths, strict=True
        ):
            matrix[np.arange(matrix.shape[1]) < side_lengths[:, None]] = (
                side.flatten().to_numpy()
            )
        return pa.StructArray.from_arrays(
            _sum_by_outcome(*pmf_matrices), PROBABILITY_COLUMNS
        )

    return F.arrow_udf(compute_probabilities, _PROBABILITIES_TYPE)(home, away)


def poisson_outcome_probabilities(
    home_rate: ColumnOrName, away_rate: ColumnOrName, rho: ColumnOrName
) -> Column:
    """Compute the outcome probabilities of a Dixon-Coles forecast without building the scoreline grid."""

    def compute_probabilities(
        home_rate: pa.Array, away_rate: pa.Array, rho: pa.Array
    ) -> pa.Array:
        home, away = (
            _poisson_pmf_matrix(rate.to_numpy(zero_copy_only=False))
            for rate in (home_rate, away_rate)
        )
        p_home, p_draw, p_away = _sum_by_outcome(home, away)
        # The low-score correction shifts equal probability mass from 0-0 and 1-1 to 1-0 and 0-1.
        correction = home[:, 1] * away[:, 1] * rho.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays(
            [p_home + correction, p_draw - 2 * correction, p_away + correction],
            PROBABILITY_COLUMNS,
        )

    return F.arrow_udf(compute_probabilities, _PROBABILITIES_TYPE)(
        home_rate, away_rate, rho
    )


def _poisson_pmf_matrix(rates: np.ndarray) -> np.ndarray:
    """Return one Poisson PMF row per rate, using the recurrence p(k) = p(k - 1) * rate / k."""
    factors = np.column_stack(
        [np.exp(-rates), rates[:, None] / np.arange(1, GRID_SIZE)]
    )
    return factors.cumprod(axis=1)


def _sum_by_outcome(home: np.ndarray, away: np.ndarray) -> list[np.ndarray]:
    """Return the home win, draw and away win probabilities for two PMF matrices.

    A team with k goals wins whenever its opponent scores fewer, so cumulative sums replace the scoreline grid.
    """

    def compute_win_probability(team: np.ndarray, opponent: np.ndarray) -> np.ndarray:
        return (team[:, 1:] * opponent[:, :-1].cumsum(axis=1)).sum(axis=1)

    return [
        compute_win_probability(home, away),
        (home * away).sum(axis=1),
        compute_win_probability(away, home),
    ]
