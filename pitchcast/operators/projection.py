"""Project final standings from each team's current points and the forecasts for its unplayed fixtures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.scorelines import PROBABILITY_COLUMNS
from pitchcast.operators.selection import (
    HAS_SCORE,
    with_match_id_and_date,
    explode_match_sides,
)
from pitchcast.operators.skew import salted_join
from pitchcast.operators.standings import POINTS_FOR_WIN
from pitchcast.runtime import materialize, repartition_by_hash

# With this many simulated seasons, the standard error of an estimated probability is at most 0.005.
DEFAULT_SIMULATIONS = 10_000
TEAMS_PER_TASK = 256

_SEASON_KEY = ["league_id", "season_id"]
_TEAM_KEY = [*_SEASON_KEY, "team_id"]
_ODDS_SCHEMA = """league_id bigint, season_id bigint, team_id bigint, teams bigint,
    p_first double, p_last double, mean_position double"""


def project_season_points(fixtures: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return expected final points and `played`, `remaining` and `uncounted` fixture counts per league, season and team.

    `forecasts` has one row of outcome probabilities per remaining `match_id`. A fixture with neither a valid score nor
    a forecast is reported as `uncounted` and earns no points.
    """
    team_totals = (
        _build_team_fixtures(fixtures, forecasts)
        .groupBy(*_TEAM_KEY)
        .agg(
            F.expr("count_if(played) AS played"),
            F.expr("count_if(remaining) AS remaining"),
            F.expr("count_if(NOT played AND NOT remaining) AS uncounted"),
            F.expr("sum(points) AS points"),
            F.expr(
                f"coalesce(sum({POINTS_FOR_WIN} * if(is_home, p_home, p_away) + p_draw), 0) AS expected"
            ),
        )
    )
    projected_points_sql = f"points + least(greatest(expected, 0), {POINTS_FOR_WIN} * remaining) AS projected_points"
    return team_totals.selectExpr("* EXCEPT (expected)", projected_points_sql)


def simulate_season_odds(
    fixtures: DataFrame,
    forecasts: DataFrame,
    num_simulations: int = DEFAULT_SIMULATIONS,
    seed: int = 0,
    teams_per_task: int = TEAMS_PER_TASK,
) -> DataFrame:
    """Estimate each team's `p_first`, `p_last` and `mean_position` among the `teams` of a season with remaining fixtures.

    The remaining fixtures are simulated `num_simulations` times, and teams tied on points split their positions evenly.
    Sampling is seeded per match id, so both teams get the same results even in different tasks. A season with more than
    `teams_per_task` teams is split into partitions, which exchange only the number of teams on each points total.
    """

    def compute_points_histogram(teams: pa.Table) -> pa.Table:
        unique_points, counts = _count_teams_by_points(
            _simulate_final_points(teams, num_simulations, seed)
        )
        points_idx, simulation_idx = np.nonzero(counts)
        season_columns = {
            name: pa.repeat(teams[name][0], len(points_idx))
            for name in (*_SEASON_KEY, "parts")
        }
        return pa.table(
            season_columns
            | {
                "level": unique_points[points_idx],
                "simulation": simulation_idx,
                "count": counts[counts > 0],
            }
        )

    def compute_position_odds(teams: pa.Table, season_counts: pa.Table) -> pa.Table:
        points = _simulate_final_points(teams, num_simulations, seed)
        unique_points, counts = (
            _unpack_season_counts(season_counts, num_simulations)
            if len(season_counts)
            else _count_teams_by_points(points)
        )
        count_indices = np.searchsorted(unique_points, points), np.arange(
            num_simulations
        )
        num_tied = counts[count_indices]
        num_at_or_below = counts.cumsum(axis=0)[count_indices]
        num_teams = counts[:, 0].sum()
        odds = {
            "p_first": (num_at_or_below == num_teams) / num_tied,
            "p_last": (num_at_or_below == num_tied) / num_tied,
            "mean_position": num_teams - num_at_or_below + (num_tied + 1) / 2,
        }
        team_columns = {name: teams[name] for name in (*_TEAM_KEY, "teams")}
        return pa.table(
            team_columns | {name: values.mean(axis=1) for name, values in odds.items()}
        )

    games_sql = f"collect_list(struct(match_id, is_home, {', '.join(PROBABILITY_COLUMNS)})) FILTER (WHERE remaining) AS games"
    teams = (
        _build_team_fixtures(fixtures, forecasts)
        .groupBy(*_TEAM_KEY)
        .agg(F.expr("sum(points) AS points"), F.expr(games_sql))
    )
    teams = materialize(teams)
    season_sizes = teams.groupBy(*_SEASON_KEY).agg(
        F.expr("count(*) AS teams"), F.expr("max(size(games)) > 0 AS unfinished")
    )
    partitioned_teams = salted_join(
        teams, season_sizes.filter("unfinished"), _SEASON_KEY, ["team_id"]
    ).selectExpr(
        "*",
        f"ceil(teams / {teams_per_task}) AS parts",
        "pmod(xxhash64(team_id), parts) AS part",
    )
    partition_key = [*_SEASON_KEY, "part"]
    partitioned_teams = materialize(partitioned_teams)
    counts_schema = "league_id bigint, season_id bigint, parts bigint, level bigint, simulation bigint, count bigint"
    season_counts = (
        repartition_by_hash(partitioned_teams.filter("parts > 1"), *partition_key)
        .groupBy(*partition_key)
        .applyInArrow(compute_points_histogram, counts_schema)
        .groupBy(*_SEASON_KEY, "parts", "level", "simulation")
        .agg(F.expr("sum(count) AS count"))
        .groupBy(*_SEASON_KEY, "parts", "level")
        .agg(F.expr("collect_list(struct(simulation, count)) AS counts"))
        .selectExpr(
            *_SEASON_KEY, "explode(sequence(0, parts - 1)) AS part", "level", "counts"
        )
    )
    return (
        repartition_by_hash(partitioned_teams, *partition_key)
        .groupBy(*partition_key)
        .cogroup(
            repartition_by_hash(season_counts, *partition_key).groupBy(*partition_key)
        )
        .applyInArrow(compute_position_odds, _ODDS_SCHEMA)
    )


def _build_team_fixtures(fixtures: DataFrame, forecasts: DataFrame) -> DataFrame:
    matches = with_match_id_and_date(fixtures).join(
        forecasts.select("match_id", *PROBABILITY_COLUMNS), "match_id", "left"
    )
    points_sql = f"if(goals_for > goals_against, {POINTS_FOR_WIN}, int(goals_for = goals_against))"
    return explode_match_sides(matches, "goals").selectExpr(
        "*",
        f"(is_result AND {HAS_SCORE}) IS TRUE AS played",
        "p_draw IS NOT NULL AS remaining",
        f"if(played, {points_sql}, 0) AS points",
    )


def _simulate_final_points(
    teams: pa.Table, num_simulations: int, seed: int
) -> np.ndarray:
    """Return final points with one row per team and one column per simulation. Negative probabilities are clipped to 0."""
    points = np.repeat(teams["points"].to_numpy()[:, None], num_simulations, axis=1)
    for team_points, games in zip(points, teams["games"], strict=True):
        for game in games.as_py():
            cumulative_probs = np.maximum(
                [game[name] for name in PROBABILITY_COLUMNS], 0
            ).cumsum()
            samples = (
                np.random.default_rng([seed, game["match_id"] % 2**64]).random(
                    num_simulations
                )
                * cumulative_probs[-1]
            )
            outcome_points = np.array([POINTS_FOR_WIN, 1, 0])[
                :: 1 if game["is_home"] else -1
            ]
            team_points += outcome_points[
                np.searchsorted(cumulative_probs[:-1], samples, side="right")
            ]
    return points


def _count_teams_by_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct final points totals in ascending order, and the team count per total and simulation."""
    (unique_points, inverse_indices), num_simulations = (
        np.unique(points, return_inverse=True),
        points.shape[1],
    )
    flat_indices = inverse_indices.reshape(points.shape) * num_simulations + np.arange(
        num_simulations
    )
    return unique_points, np.bincount(
        flat_indices.ravel(), minlength=len(unique_points) * num_simulations
    ).reshape(-1, num_simulations)


def _unpack_season_counts(
    season_counts: pa.Table, num_simulations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert counts summed over all of a season's partitions to the format returned by `_count_teams_by_points`."""
    season_counts, counts = season_counts.sort_by("level"), np.zeros(
        (len(season_counts), num_simulations), np.int64
    )
    for row, entries in zip(counts, season_counts["counts"], strict=True):
        simulation_idx, count = (
            column.to_numpy() for column in entries.values.flatten()
        )
        row[simulation_idx] = count
    return season_counts["level"].to_numpy(), counts
