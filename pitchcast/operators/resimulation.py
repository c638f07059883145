"""Derive a match's scoreline probabilities from its shots.

Resimulation uses no random sampling: each shot is an independent trial with its xG as the success probability, which
gives each side an exact goal distribution. Their product is the scoreline distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal
from pitchcast.functions.poisson import poisson_distribution
from pitchcast.functions.scorelines import (
    GRID_SIZE,
    outcome_probability,
    independent_outcome_probabilities,
    scoreline_to_outcome,
)
from pitchcast.operators.distributions import compute_success_distributions
from pitchcast.operators.selection import HAS_SCORE, with_shot_totals
from pitchcast.runtime import repartition_by_hash

# Minimum scoring probability for any shot, including own goals.
MIN_XG = 0.0001
# Scorelines with both goal counts below this are included even when their probability is 0.
MIN_SCORELINE_GRID_SIZE = 5
# Scorelines less likely than this are not worth training on.
MIN_PROBABILITY = 0.01

_INVALID_XG = "(xg IS NULL OR xg > 1)"
_SCORELINE_FILTER = (
    f"probability > 0 OR greatest(home_goals, away_goals) < {MIN_SCORELINE_GRID_SIZE}"
)


def compute_goal_distributions(
    shots: DataFrame,
    matches: DataFrame | None = None,
    up_to: int = GRID_SIZE,
    min_xg: float = MIN_XG,
) -> DataFrame:
    """Compute the `home` and `away` goal distributions for each match with shots, or each row of `matches` if given.

    Also count all `shots` and those with `invalid` xG. A shot with an unknown side is attributed to the away team.
    """
    probability_sql = (
        f"if({_INVALID_XG}, NULL, greatest(xg, {sql_double_literal(min_xg)}))"
    )
    trials = shots.selectExpr(
        "match_id",
        f"if(is_home, {probability_sql}, NULL) AS home",
        f"if(is_home, NULL, {probability_sql}) AS away",
    )
    invalid_count_sql = "count_if(home IS NULL AND away IS NULL) AS invalid"
    distributions = compute_success_distributions(
        trials, ["match_id"], ["home", "away"], [invalid_count_sql], up_to, onto=matches
    )
    return distributions.selectExpr(
        "* EXCEPT (trials, invalid, home, away)",
        "coalesce(trials, 0) AS shots",
        "coalesce(invalid, 0) AS invalid",
        "home",
        "away",
    )


def with_goal_distributions(
    matches: DataFrame, shots: DataFrame, up_to: int = GRID_SIZE, min_xg: float = MIN_XG
) -> DataFrame:
    """Add both sides' goal distributions, dropping matches with invalid xG. No shots means 0-0 with probability 1."""
    return (
        compute_goal_distributions(shots, matches, up_to, min_xg)
        .filter("invalid = 0")
        .drop("shots", "invalid")
    )


def find_invalid_shots(shots: DataFrame) -> DataFrame:
    """Return the shots whose invalid xG excludes their match from resimulation, with the `reason`."""
    return shots.filter(_INVALID_XG).selectExpr(
        "match_id",
        "id AS shot_id",
        "xg",
        "if(xg IS NULL, 'xg_missing', 'xg_above_one') AS reason",
    )


def resimulate_matches(
    matches: DataFrame, shots: DataFrame, up_to: int = GRID_SIZE, min_xg: float = MIN_XG
) -> DataFrame:
    """Return one row per match and possible scoreline below `up_to` goals per side, preserving the match columns."""
    return explode_scorelines(
        with_goal_distributions(matches, shots, up_to, min_xg), up_to
    )


def explode_scorelines(distributions: DataFrame, up_to: int = GRID_SIZE) -> DataFrame:
    """Explode the goal distributions into one row per scoreline with positive probability or within the minimum grid."""
    return build_scoreline_grid(_pad_distributions(distributions, up_to)).filter(
        _SCORELINE_FILTER
    )


def pack_resimulations(distributions: DataFrame, up_to: int = GRID_SIZE) -> DataFrame:
    """Replace the goal distributions with `json`, a JSON array of the scorelines that `resimulate_matches` returns."""
    scorelines_sql = """flatten(transform(home, (home_probability, home_goals) ->
        transform(away, (away_probability, away_goals) -> named_struct(
            'home_goals', home_goals, 'away_goals', away_goals,
            'home_probability', home_probability, 'away_probability', away_probability,
            'probability', home_probability * away_probability))))"""
    filter_sql = f"c.probability > 0 OR greatest(c.home_goals, c.away_goals) < {MIN_SCORELINE_GRID_SIZE}"
    return _pad_distributions(distributions, up_to).selectExpr(
        "* EXCEPT (home, away)",
        f"to_json(filter({scorelines_sql}, c -> {filter_sql})) AS json",
    )


def compute_resimulated_outcomes(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Add the xG-implied `p_home`, `p_draw` and `p_away`, the actual `outcome` and its probability `p_actual`."""
    return (
        with_goal_distributions(matches, shots)
        .withColumns(
            {
                "chances": independent_outcome_probabilities("home", "away"),
                "outcome": F.when(F.expr(HAS_SCORE), scoreline_to_outcome()),
            }
        )
        .selectExpr("* EXCEPT (home, away, chances, outcome)", "chances.*", "outcome")
        .withColumn("p_actual", outcome_probability("outcome"))
    )


def build_soft_label_rows(
    matches: DataFrame, shots: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return one row per match and scoreline with at least `min_probability`, replacing the actual goal counts."""
    distributions = with_goal_distributions(
        matches.drop("home_goals", "away_goals"), shots
    )
    return build_scoreline_grid(distributions, min_probability).drop(
        "home_probability", "away_probability"
    )


def compute_poisson_scorelines(
    matches: DataFrame,
    shots: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    up_to: int = GRID_SIZE,
) -> DataFrame:
    """Return scorelines above `min_probability`, modelling each side's goals as Poisson with its total xG as the rate."""
    totals = with_shot_totals(
        repartition_by_hash(matches.select("match_id"), "match_id"), shots
    )
    valid_totals = totals.filter(
        "least(home_xg, away_xg) >= 0 AND greatest(home_xg, away_xg) < double('infinity')"
    )
    rates = valid_totals.selectExpr(
        "match_id", "home_xg AS home_rate", "away_xg AS away_rate"
    )
    grid = build_scoreline_grid(
        with_poisson_distributions(rates, up_to), min_probability
    )
    return grid.filter(
        f"probability > {sql_double_literal(min_probability)}"
    ).selectExpr("match_id", "home_goals", "away_goals", "probability")


def with_poisson_distributions(rates: DataFrame, up_to: int = GRID_SIZE) -> DataFrame:
    """Add the Poisson goal distributions `home` and `away` for `home_rate` and `away_rate`."""
    home_sql, away_sql = (
        poisson_distribution(rate, up_to) for rate in ("home_rate", "away_rate")
    )
    return rates.selectExpr("*", f"{home_sql} AS home", f"{away_sql} AS away")


def build_scoreline_grid(
    distributions: DataFrame, min_probability: float | None = None
) -> DataFrame:
    """Explode the `home` and `away` goal distributions into one row per scoreline.

    A scoreline's probability never exceeds `home_probability`, so rows are filtered on it before the second explode.
    """
    threshold_sql = (
        None if min_probability is None else sql_double_literal(min_probability)
    )
    grid = distributions.selectExpr(
        "* EXCEPT (home)", "posexplode_outer(home) AS (home_goals, home_probability)"
    )
    if threshold_sql:
        grid = grid.filter(f"home_probability >= {threshold_sql}")
    grid = grid.selectExpr(
        "* EXCEPT (away)", "posexplode_outer(away) AS (away_goals, away_probability)"
    )
    grid = grid.selectExpr(
        "* EXCEPT (home_probability, away_probability)",
        "home_probability",
        "away_probability",
        "home_probability * away_probability AS probability",
    )
    return grid.filter(f"probability >= {threshold_sql}") if threshold_sql else grid


def _pad_distributions(distributions: DataFrame, up_to: int) -> DataFrame:
    min_length = min(MIN_SCORELINE_GRID_SIZE, up_to)
    return distributions.withColumns(
        {
            side: F.expr(
                f"concat({side}, array_repeat(0D, {min_length} - size({side})))"
            )
            for side in ("home", "away")
        }
    )
