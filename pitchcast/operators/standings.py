"""Team reports: league tables, form, power rankings and turnover between seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal
from pitchcast.operators.ordering import with_rank
from pitchcast.operators.resimulation import compute_resimulated_outcomes
from pitchcast.operators.scoring import SIGNIFICANT_PLACES
from pitchcast.operators.selection import (
    with_match_id_and_date,
    select_match_results,
    explode_match_sides,
    with_shot_totals,
)
from pitchcast.operators.skew import salted_join
from pitchcast.operators.windows import trailing_window_sql
from pitchcast.runtime import materialize
from pitchcast.sources.schemas import RUN_KEY

POINTS_FOR_WIN = 3


def build_expected_points_table(fixtures: DataFrame, shots: DataFrame) -> DataFrame:
    """Build each season's league table, with every team's actual points and xG-based expected points."""
    matches = compute_resimulated_outcomes(select_match_results(fixtures), shots)
    sides = explode_match_sides(
        matches.withColumnsRenamed({"p_home": "home_win", "p_away": "away_win"}),
        "goals",
        "win",
    )
    team_totals = sides.groupBy("league_id", "season_id", "team_id").agg(
        F.expr("count(*) AS played"),
        F.expr("sum(goals_for) AS goals_for"),
        F.expr("sum(goals_against) AS goals_against"),
        F.expr(
            f"sum(if(goals_for > goals_against, {POINTS_FOR_WIN}, int(goals_for = goals_against))) AS points"
        ),
        F.expr(f"sum({POINTS_FOR_WIN} * win_for + p_draw) AS expected_points"),
    )
    order_by = ["points", "goals_for - goals_against", "goals_for"]
    bucket = "struct(points, goals_for - goals_against)"
    return with_rank(
        materialize(team_totals),
        ["league_id", "season_id"],
        order_by,
        bucket,
        "position",
    )


def compute_team_form(
    fixtures: DataFrame, shots: DataFrame, days: int, epsilon: float
) -> DataFrame:
    """Return, per fixture and team, the league `matches` count and time-weighted mean xG over the previous `days`."""
    matches = with_match_id_and_date(fixtures)
    team_day_key = ["league_id", "team_id", "date"]
    daily = (
        explode_match_sides(with_shot_totals(matches, shots), "xg")
        .groupBy(*team_day_key)
        .agg(
            F.expr("count_if(is_result) AS played"),
            *(
                F.expr(f"sum(if(is_result, {name}, 0)) AS {name}")
                for name in ("xg_for", "xg_against")
            ),
        )
    )

    # Scaling all weights leaves a weighted mean unchanged, so they can be relative to any fixed day and summed by
    # a window function. To avoid overflow, dates are bucketed into periods of one window length. A window spans
    # at most two periods, so each day needs only two weights: one for even periods and one for odd periods.
    window = trailing_window_sql(days, "league_id", "team_id")
    weighted = daily.selectExpr(
        "*",
        f"pmod(floor(unix_date(date) / {days}), 2) AS parity",
        f"pmod(unix_date(date), {days}) AS day_of_period",
        f"exp({sql_double_literal(epsilon)} * ({days} * parity - day_of_period)) AS even_weight",
        f"exp({sql_double_literal(epsilon)} * ({days} * (1 - parity) - day_of_period)) AS odd_weight",
    )

    def mean_sql(name: str) -> str:
        even_mean, odd_mean = (
            f"try_divide(sum({name} * {weight}) OVER {window}, sum(played * {weight}) OVER {window})"
            for weight in ("even_weight", "odd_weight")
        )
        return f"if(parity = 0, {even_mean}, {odd_mean}) AS {name}"

    form = weighted.selectExpr(
        *team_day_key,
        f"coalesce(sum(played) OVER {window}, 0) AS matches",
        mean_sql("xg_for"),
        mean_sql("xg_against"),
    )
    return (
        explode_match_sides(matches)
        .join(form, team_day_key)
        .selectExpr("match_id", "is_home", "team_id", "matches", "xg_for", "xg_against")
    )


def rank_team_strengths(parameters: DataFrame) -> DataFrame:
    """Return `strength` and `rank` per run and rated `team_id`, plus its rank in the previous run that rated it."""
    team_params = parameters.selectExpr(
        "*", "try_cast(team AS bigint) AS team_id"
    ).filter("team_id IS NOT NULL")
    margin_expr = "max(if(kind = 'offence', value, NULL)) - max(if(kind = 'defence', value, NULL)) AS margin"
    margins = materialize(
        team_params.groupBy(*RUN_KEY, "team_id")
        .agg(F.expr(margin_expr))
        .filter("margin IS NOT NULL")
    )
    rounded_margins = margins.selectExpr(
        "*", f"round(margin, {SIGNIFICANT_PLACES}) AS level"
    )
    return with_rank(
        rounded_margins, RUN_KEY, ["level"], "rint(level * 4096)", "rank"
    ).selectExpr(
        *RUN_KEY,
        "team_id",
        "exp(margin) AS strength",
        "rank",
        "lag(rank) OVER (PARTITION BY league_id, model, team_id ORDER BY date) AS previous_rank",
    )


def compute_league_turnover(fixtures: DataFrame, seasons: DataFrame) -> DataFrame:
    """Classify each team as 'stayed', 'joined' or 'left' for every pair of consecutive seasons of a league."""
    entries = _get_match_sides_with_year(fixtures, seasons).selectExpr(
        "league_id",
        "team_id",
        "stack(2, year, true, year + 1, false) AS (season, current)",
    )
    status = "CASE WHEN bool_and(current) THEN 'joined' WHEN bool_or(current) THEN 'stayed' ELSE 'left' END AS status"
    team_statuses = entries.groupBy("league_id", "season", "team_id").agg(
        F.expr(status)
    )
    has_both_years = F.expr(
        "bool_or(current) AND bool_or(NOT current) AS has_both_years"
    )
    consecutive_seasons = (
        entries.groupBy("league_id", "season")
        .agg(has_both_years)
        .filter("has_both_years")
    )
    turnover = salted_join(
        team_statuses,
        consecutive_seasons,
        ["league_id", "season"],
        ["team_id"],
        "left_semi",
    )
    return turnover.selectExpr(
        "league_id", "int(season) AS season", "team_id", "status"
    )


def find_matches_of_moved_teams(fixtures: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the `match_id` of each fixture with a team that moved in from another league that season."""
    sides = _get_match_sides_with_year(fixtures, seasons)
    new_teams = (
        compute_league_turnover(fixtures, seasons)
        .filter("status = 'joined'")
        .withColumnRenamed("season", "year")
    )
    # A new team did not play in this league the previous year, so any fixture that year was in another league.
    moved_teams = new_teams.join(
        sides.selectExpr("team_id", "year + 1 AS year").distinct(),
        ["team_id", "year"],
        "left_semi",
    )
    moved_team_sides = salted_join(
        sides, moved_teams, ["league_id", "year", "team_id"], ["id"], "left_semi"
    )
    return moved_team_sides.selectExpr("id AS match_id").distinct()


def _get_match_sides_with_year(fixtures: DataFrame, seasons: DataFrame) -> DataFrame:
    years = seasons.selectExpr(
        "id AS season_id", "bigint(try_cast(name AS int)) AS year"
    ).filter("year IS NOT NULL")
    return explode_match_sides(fixtures.join(years, "season_id"))
