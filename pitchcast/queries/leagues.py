"""Reports on leagues, teams and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.dates import (
    date_add_part,
    date_diff_part,
    date_trunc_part,
    last_day_of,
)
from pitchcast.functions.numeric import UNITS_PER_MILE, haversine_distance, safe_add
from pitchcast.models.definitions import DEFAULT_EPSILON, DEFAULT_WINDOW
from pitchcast.operators import components, reshape, standings
from pitchcast.operators.ordering import with_previous
from pitchcast.operators.selection import (
    with_match_id_and_date,
    select_finished_matches,
    explode_match_sides,
)
from pitchcast.sources.tables import read_table, read_tables

# Hours after kickoff until a team is considered rested.
RECOVERY_HOURS = 72


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build league tables with each team's actual and xG-based expected points."""
    return standings.build_expected_points_table(
        *read_tables(spark, data_dir, "fixtures", "shots")
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's time-weighted xG for and against before every fixture."""
    return standings.compute_team_form(
        *read_tables(spark, data_dir, "fixtures", "shots"),
        DEFAULT_WINDOW,
        DEFAULT_EPSILON,
    )


def league_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that stayed in, joined or left each league between consecutive seasons."""
    return standings.compute_league_turnover(
        *read_tables(spark, data_dir, "fixtures", "base_season")
    )


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components by finished matches; strengths are only comparable within a component."""
    return components.find_schedule_components(
        select_finished_matches(read_table(spark, data_dir, "fixtures"))
    )


def league_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and goals per day from each league's first fixture to its last, zero-filling gaps."""
    fixtures = with_match_id_and_date(read_table(spark, data_dir, "fixtures"))
    goals = F.when(
        F.col("is_result"), safe_add(F.expr("bigint(home_goals)"), "away_goals")
    ).otherwise(0)
    daily_totals = fixtures.groupBy("league_id", "date").agg(
        F.expr("count(*) AS scheduled"),
        F.expr("count_if(is_result) AS finished"),
        F.sum(goals).alias("goals"),
    )
    # Expand each match date into one row per day until the next match date to avoid a calendar join.
    end_date_expr = "coalesce(lead(date) OVER (PARTITION BY league_id ORDER BY date), date + 1) AS until"
    days = reshape.with_date_spine(
        daily_totals.selectExpr("*", end_date_expr), "day", "date", "until"
    )
    return days.selectExpr(
        "league_id",
        "date(date_day) AS date_day",
        *(
            f"if(date(date_day) = date, {name}, 0) AS {name}"
            for name in ("scheduled", "finished", "goals")
        ),
    )


def rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar boundaries crossed between each team's consecutive fixtures and add kickoff period columns."""
    matches = with_match_id_and_date(read_table(spark, data_dir, "fixtures"))
    sides = explode_match_sides(matches).select(
        "match_id", "is_home", "team_id", "kickoff"
    )
    order_by = ["kickoff", "match_id", "NOT is_home"]
    lagged = with_previous(
        sides,
        ["team_id"],
        order_by,
        "kickoff",
        buckets=["trunc(date(kickoff), 'month')"],
    )
    date_parts = "hour", "day", "week", "month", "year"
    gap_columns = {
        f"{part}s": date_diff_part(part, "previous", "kickoff") for part in date_parts
    }
    period_columns = {
        "week_start": date_trunc_part("week", "kickoff"),
        "month_end": last_day_of("month", "kickoff"),
        "quarter_end": last_day_of("quarter", "kickoff"),
        "rested_at": date_add_part("hour", RECOVERY_HOURS, "kickoff"),
    }
    return lagged.withColumns(gap_columns | period_columns).drop("kickoff", "previous")


def travel_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the away team's travel distance for each fixture; null if either venue location is unknown."""
    fixtures, teams = read_tables(spark, data_dir, "fixtures", "teams")
    for side in ("home", "away"):
        venues = teams.selectExpr(
            f"id AS {side}_team_id", f"lat AS {side}_lat", f"lon AS {side}_lon"
        )
        fixtures = fixtures.join(venues, f"{side}_team_id", "left")
    distances = fixtures.withColumn(
        "miles", haversine_distance("home_lat", "home_lon", "away_lat", "away_lon")
    )
    return distances.selectExpr(
        "id AS match_id",
        "away_team_id",
        "miles",
        f"miles * {UNITS_PER_MILE['km']} AS km",
    )


def unpivot_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each fixture's goals, xG and provider forecasts to long format."""
    excluded = ["season_id", "kickoff", "is_result", "home_team_id", "away_team_id"]
    return reshape.unpivot(
        read_table(spark, data_dir, "fixtures"),
        ["id", "league_id"],
        excluded,
        cast_to="double",
    )
