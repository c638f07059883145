"""Shot reports: finishing luck, xG timelines, and reconciliation of shot goals against match scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.folding import compute_group_pmfs

_GOALS_AND_XG_EXPRS = ("bigint(result <=> 'Goal') AS goals", "xg")


def select_valid_attempts(shots: DataFrame) -> DataFrame:
    """Return the shots relevant to finishing analysis: those with a valid xG, excluding own goals."""
    return shots.filter("xg BETWEEN 0 AND 1 AND result IS DISTINCT FROM 'OwnGoal'")


def compute_goal_tail_probabilities(shots: DataFrame, keys: list[str]) -> DataFrame:
    """Return `shots`, `goals` and `xg` per group, with exact probabilities of at least and at most that many goals."""
    group_pmfs = compute_group_pmfs(shots, keys, "xg", _GOALS_AND_XG_EXPRS)

    def mass_sql(comparison: str) -> str:
        return f"aggregate(filter(pmf, (p, i) -> first + i {comparison} goals), 0D, (sum, p) -> sum + p)"

    masses = group_pmfs.selectExpr(
        "*",
        f"{mass_sql('<')} AS fewer",
        f"{mass_sql('=')} AS same",
        f"{mass_sql('>')} AS more",
    )
    return masses.selectExpr(
        *keys,
        "trials AS shots",
        "goals",
        "xg",
        "(same + more) / (fewer + (same + more)) AS p_at_least",
        "(fewer + same) / ((fewer + same) + more) AS p_at_most",
    )


def build_xg_timeline(
    matches: DataFrame, shots: DataFrame, minutes_per_step: int = 5, steps: int = 18
) -> DataFrame:
    """Return each side's cumulative xG per match at the end of each `step`. The last step includes added time."""
    valid_shots = shots.filter("minute IS NOT NULL AND xg BETWEEN 0 AND 1")
    cutoffs = [f"minute < {minutes_per_step * step}" for step in range(1, steps)] + [
        "true"
    ]
    cumulative_xg = valid_shots.groupBy("match_id").agg(
        *(
            F.expr(
                f"array({', '.join(f'sum(if({side_filter} AND {cutoff}, xg, 0))' for cutoff in cutoffs)}) AS {name}"
            )
            for name, side_filter in (("home", "is_home"), ("away", "NOT is_home"))
        )
    )
    timelines = matches.select("match_id").join(cumulative_xg, "match_id", "left")
    return timelines.selectExpr(
        "*", f"explode(sequence(1, {steps})) AS step"
    ).selectExpr(
        "match_id",
        "step",
        "coalesce(home[step - 1], 0) AS home_xg",
        "coalesce(away[step - 1], 0) AS away_xg",
    )


def compute_player_spells(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the first and last shot date per player, team and season, as `lower` and `upper`.

    Shots are deduplicated before the join, so each match joins to each of its shooters only once.
    """
    return (
        shots.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
        .select("match_id", "player_id", "team_id")
        .distinct()
        .join(matches, "match_id")
        .groupBy("player_id", "team_id", "season_id")
        .agg(F.expr("min(date) AS lower"), F.expr("max(date) AS upper"))
    )


def reconcile_goals(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Return matches whose score differs from the goals and own goals in the shot data, with a `reason`."""
    goal_counts = shots.groupBy("match_id").agg(
        F.expr(
            "count_if(is_home AND result = 'Goal' OR NOT is_home AND result = 'OwnGoal') AS shot_home_goals"
        ),
        F.expr(
            "count_if(NOT is_home AND result = 'Goal' OR is_home AND result = 'OwnGoal') AS shot_away_goals"
        ),
        F.expr("count(*) AS shots"),
    )
    joined = matches.select("match_id", "home_goals", "away_goals").join(
        goal_counts, "match_id", "left"
    )
    return (
        joined.fillna(0, goal_counts.columns[1:])
        .filter(
            "NOT (home_goals <=> shot_home_goals AND away_goals <=> shot_away_goals)"
        )
        .selectExpr(
            "*",
            """CASE WHEN (home_goals >= 0 AND away_goals >= 0) IS NOT TRUE THEN 'no_score'
                WHEN shots = 0 THEN 'no_shots' ELSE 'mismatch' END AS reason""",
        )
    )
