"""Reports on shots and shooters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions import text
from pitchcast.functions.numeric import clamp, width_bucket
from pitchcast.operators import reshape, shooting
from pitchcast.operators.selection import select_finished_matches
from pitchcast.sources.tables import read_table, read_tables

MINUTES_OF_PLAY = 90
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2^14 shooters and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def team_goal_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tail probabilities for each team's season goal total, given the xG of its shots."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    match_seasons = select_finished_matches(fixtures).select(
        "match_id", "league_id", "season_id"
    )
    attempts = (
        shooting.select_valid_attempts(shots)
        .filter("team_id IS NOT NULL")
        .join(match_seasons, "match_id")
    )
    return shooting.compute_goal_tail_probabilities(
        attempts, ["league_id", "season_id", "team_id"]
    )


def player_finishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's goals and xG, with the exact probability of scoring at least that many by chance."""
    shots, players = read_tables(spark, data_dir, "shots", "players")
    player_stats = shooting.compute_goal_tail_probabilities(
        shooting.select_valid_attempts(shots).filter("player_id IS NOT NULL"),
        ["player_id"],
    )
    stats_with_names = player_stats.join(
        players.withColumnRenamed("id", "player_id"), "player_id", "left"
    )
    return stats_with_names.selectExpr(
        "player_id", "name", "shots", "goals", "xg", "p_at_least"
    )


def xg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative home and away xG for each finished match at five-minute intervals."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    return shooting.build_xg_timeline(select_finished_matches(fixtures), shots)


def goals_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, goals and xG for minutes 1 to 90, zero-filling gaps; added time counts as minute 90."""
    attempts = shooting.select_valid_attempts(
        read_table(spark, data_dir, "shots")
    ).filter("minute IS NOT NULL")
    minute_totals = attempts.groupBy(
        (clamp("minute", 0, MINUTES_OF_PLAY - 1) + 1).alias("minute")
    ).agg(
        F.expr("count(*) AS shots"),
        F.expr("count_if(result = 'Goal') AS goals"),
        F.expr("sum(xg) AS xg"),
    )
    return (
        reshape.generate_series(spark, MINUTES_OF_PLAY)
        .toDF("minute")
        .join(minute_totals, "minute", "left")
        .fillna(0)
    )


def shot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shots, goals and xG on a 16 by 8 pitch grid, with extra buckets for out-of-range coordinates."""
    shots_with_coords = read_table(spark, data_dir, "shots").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    shots_by_zone = shots_with_coords.groupBy(
        width_bucket("x", 0, 1, 16).alias("x_zone"),
        width_bucket("y", 0, 1, 8).alias("y_zone"),
    )
    return shots_by_zone.agg(
        F.expr("count(*) AS shots"),
        F.expr("count_if(result = 'Goal') AS goals"),
        F.expr("coalesce(sum(xg), 0) AS xg"),
    )


def pivot_shot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot shots to one row per team: counts by result, xG by situation, high-xG shots and distinct scorers."""
    result_aliases = {
        "Goal": "goal",
        "Saved": "saved",
        "Blocked": "blocked",
        "OffTarget": "off_target",
        "Woodwork": "woodwork",
    }
    situation_aliases = {
        "OpenPlay": "open_play",
        "Corner": "corner",
        "Penalty": "penalty",
    }
    shots_by_team = (
        read_table(spark, data_dir, "shots")
        .filter("team_id IS NOT NULL")
        .groupBy("team_id")
    )
    return shots_by_team.agg(
        *reshape.pivot_columns("result", result_aliases, prefix="n_"),
        *reshape.pivot_columns(
            "situation", situation_aliases, then=F.expr("coalesce(xg, 0)"), prefix="xg_"
        ),
        *reshape.pivot_columns(
            "xg", {0.1: "10", 0.3: "30"}, compare=">=", prefix="n_xg_"
        ),
        *reshape.pivot_columns(
            "result",
            {"Goal": "scorers"},
            F.count_distinct,
            then=F.col("player_id"),
            otherwise=None,
        ),
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical shot column and of `player_id`."""
    columns = ["body_part", "result", "situation", "previous_action", "player_id"]
    return reshape.get_top_column_values(
        read_table(spark, data_dir, "shots"), columns, limit=10
    )


def approx_xg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of xG for each situation and body part."""
    group_columns = ["situation", "body_part"]
    shots = (
        read_table(spark, data_dir, "shots")
        .filter("xg BETWEEN 0 AND 1")
        .fillna("(none)", group_columns)
    )
    quantiles = shots.groupBy(*group_columns).agg(
        F.expr("count(*) AS shots"),
        F.percentile_approx("xg", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return quantiles.selectExpr(
        *group_columns, "shots", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_distinct_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shooters per league-season, per league and overall.

    Shots are scanned once to build a theta sketch per league-season, and the sketches are merged for the rollups.
    A merged sketch depends only on the set of players, not on row order or duplicates.
    """
    shots, fixtures = read_tables(spark, data_dir, "shots", "fixtures")
    season_sketches = (
        shots.filter("player_id IS NOT NULL")
        .join(
            fixtures.selectExpr("id AS match_id", "league_id", "season_id"), "match_id"
        )
        .groupBy("league_id", "season_id")
        .agg(
            F.expr("count(*) AS shots"),
            F.expr(f"theta_sketch_agg(player_id, {SKETCH_BITS}) AS players"),
        )
    )
    scopes_expr = "array(concat(league_id, '/', season_id), string(league_id), 'all')"
    scoped_sketches = season_sketches.selectExpr(
        "*", f"explode({scopes_expr}) AS scope"
    )
    return scoped_sketches.groupBy("scope").agg(
        F.expr("sum(shots) AS shots"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(players, {SKETCH_BITS})) AS shooters"
        ),
    )


def player_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive display and lookup columns from the raw player names."""
    clean_name_expr = text.str_replace("name", "&#039;", "'").alias("clean_name")
    players = read_table(spark, data_dir, "players").select("id", clean_name_expr)
    name = F.col("clean_name")
    return players.withColumns(
        {
            "name_length": text.str_length(name),
            "space_at": text.str_position(name, " "),
            "first_part": text.str_split_part(name, " ", 1),
            "second_part": text.str_split_part(name, " ", 2),
            "ending": text.str_right(name, 3),
            "name_md5": text.hash_md5(name),
            "label": text.str_concat(name, F.lit("#"), "id"),
        }
    )
