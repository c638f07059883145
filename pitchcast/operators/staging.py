"""Flatten landed JSON documents into typed staging tables.

Match lists and shot documents are first parsed into *records*: one typed row per element, with every field
the staging tables need, so that each document is parsed only once. A value that fails the cast to its column's
type becomes null, and the raw value is kept in the record's `misfits` for `find_rejected_values` to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import lexicographic_min
from pitchcast.functions.documents import (
    parse_json_lenient,
    scalar_text_or_null,
    safe_cast_text,
)
from pitchcast.sources.schemas import (
    MATCH_LIST_SCHEMA,
    RUN_KEY,
    RUN_PREDICTIONS_SCHEMA,
    SCORELINES_SCHEMA,
    SHOT_DOCUMENT_SCHEMA,
)

# Column name -> (source field in the JSON element, target type).
_MATCH_COLUMNS = {
    "id": ("element.id", "bigint"),
    "kickoff": ("element.datetime", "timestamp_ntz"),
    "is_result": ("element.isResult", "boolean"),
    "home_team_id": ("element.h.id", "bigint"),
    "away_team_id": ("element.a.id", "bigint"),
    "home_goals": ("element.goals.h", "int"),
    "away_goals": ("element.goals.a", "int"),
    "home_xg": ("element.xG.h", "double"),
    "away_xg": ("element.xG.a", "double"),
    "forecast_h": ("element.forecast.w", "double"),
    "forecast_d": ("element.forecast.d", "double"),
    "forecast_a": ("element.forecast.l", "double"),
}
_SHOT_COLUMNS = {
    "id": ("element.id", "bigint"),
    "minute": ("element.minute", "int"),
    "x": ("element.X", "double"),
    "y": ("element.Y", "double"),
    "xg": ("element.xG", "double"),
    "body_part": ("element.shotType", "string"),
    "result": ("element.result", "string"),
    "situation": ("element.situation", "string"),
    "previous_action": ("element.lastAction", "string"),
    "player_id": ("element.player_id", "bigint"),
}
_REQUIRED_FIXTURE_COLUMNS = ["id", "kickoff", "home_team_id", "away_team_id"]


def parse_match_records(match_lists: DataFrame) -> DataFrame:
    """Parse the match lists in column `json` into one record per element, passing through other columns except `id`."""
    elements = match_lists.drop("id").selectExpr(
        "* EXCEPT (json)",
        f"explode({parse_json_lenient('json', MATCH_LIST_SCHEMA)}) AS element",
    )
    return _cast_records(
        elements, _MATCH_COLUMNS, "array(element.h, element.a) AS teams"
    )


def parse_shot_records(documents: DataFrame) -> DataFrame:
    """Parse the documents in column `json` into one record per home or away shot; see `parse_match_records`."""
    sides = documents.drop("id").selectExpr(
        "* EXCEPT (json)",
        f"{parse_json_lenient('json', SHOT_DOCUMENT_SCHEMA)} AS sides",
    )
    elements = sides.selectExpr(
        "* EXCEPT (sides)",
        "explode(concat(coalesce(sides.h, array()), coalesce(sides.a, array()))) AS element",
    )
    return _cast_records(
        elements, _SHOT_COLUMNS, "element.h_a = 'h' AS is_home", "element.player"
    )


def stage_match(records: DataFrame) -> DataFrame:
    """Build the `match` table: every listed match, played or not, including duplicates."""
    return records.selectExpr("league_id", "season_id", *_MATCH_COLUMNS)


def stage_team(records: DataFrame) -> DataFrame:
    """Build the `team` table. A renamed team keeps the title that sorts first, with its short title."""
    return deduplicate_team_titles(count_team_name_variants(records))


def stage_player(records: DataFrame) -> DataFrame:
    """Build the `player` table, keeping the name variant that sorts first for each player."""
    return deduplicate_player_names(count_player_name_variants(records))


def count_team_name_variants(records: DataFrame, weight: str = "1") -> DataFrame:
    """Sum `weight` as `mentions` for each distinct team `id`, `title` and `short_title`."""
    teams = records.selectExpr("inline(teams)", f"{weight} AS weight").withColumn(
        "id", F.expr(safe_cast_text("id", "bigint"))
    )
    return (
        teams.filter("id IS NOT NULL")
        .groupBy("id", "title", "short_title")
        .agg(F.expr("sum(weight) AS mentions"))
    )


def count_player_name_variants(records: DataFrame, weight: str = "1") -> DataFrame:
    """Sum `weight` as `mentions` for each distinct player `id` and `name`."""
    by_player_name = records.filter("player_id IS NOT NULL").groupBy(
        F.expr("player_id AS id"), F.expr("player AS name")
    )
    return by_player_name.agg(F.expr(f"sum({weight}) AS mentions"))


def deduplicate_team_titles(spellings: DataFrame) -> DataFrame:
    names = lexicographic_min("title", "short_title").alias("names")
    return spellings.groupBy("id").agg(names).selectExpr("id", "names.*")


def deduplicate_player_names(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy("id").agg(F.expr("min(name) AS name"))


def get_match_teams(match: DataFrame) -> DataFrame:
    """Return one pair of team ids per `match_id`, even if the match has duplicate rows."""
    teams = lexicographic_min("home_team_id", "away_team_id").alias("teams")
    return match.groupBy("id").agg(teams).selectExpr("id AS match_id", "teams.*")


def stage_shot(records: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Build the `shot` table using `get_match_teams` output. Both team ids are null if the match or side is unknown."""
    return records.join(match_teams, "match_id", "left").selectExpr(
        "id",
        "match_id",
        *list(_SHOT_COLUMNS)[1:],
        "is_home",
        "CASE is_home WHEN true THEN home_team_id WHEN false THEN away_team_id END AS team_id",
        "CASE is_home WHEN true THEN away_team_id WHEN false THEN home_team_id END AS opponent_id",
    )


def find_rejected_values(records: DataFrame, *document_key: str) -> DataFrame:
    """Return one row per failed cast, with the document key, record id, `column_name` and raw `value`."""
    return records.selectExpr(*document_key, "id", "inline(misfits)")


def stage_resimulation(base_resimulation: DataFrame) -> DataFrame:
    """Build the `resimulation` table: one row per match and stored scoreline."""
    return base_resimulation.selectExpr(
        "match_id", f"inline({parse_json_lenient('json', SCORELINES_SCHEMA)})"
    )


def parse_saved_predictions(base_backtest: DataFrame) -> DataFrame:
    """Return one row per prediction of each saved run, with its `match_id` and its array of `scorelines`."""
    return base_backtest.selectExpr(
        *RUN_KEY,
        f"inline({parse_json_lenient('json', RUN_PREDICTIONS_SCHEMA)}.predictions)",
    )


def stage_backtest_scoreline(base_backtest: DataFrame) -> DataFrame:
    """Build the `backtest_scoreline` table: one row per saved run, match and scoreline."""
    return parse_saved_predictions(base_backtest).selectExpr(
        "* EXCEPT (scorelines)", "inline(scorelines)"
    )


def select_valid_matches(match: DataFrame) -> DataFrame:
    """Return the staged matches usable as fixtures: those with an id, a kickoff and both teams, deduplicated by id.

    Among duplicates, such as those left by a postponement, the row with the latest kickoff is kept.
    """
    order_by = f"kickoff DESC, is_result DESC, {', '.join(match.columns)}"
    row_number = f"row_number() OVER (PARTITION BY id ORDER BY {order_by}) AS place"
    return (
        match.dropna(subset=_REQUIRED_FIXTURE_COLUMNS)
        .selectExpr("*", row_number)
        .filter("place = 1")
        .drop("place")
    )


def find_rejected_matches(match: DataFrame, usable: DataFrame) -> DataFrame:
    """Return the staged rows that are not in `usable`, with the rejection `reason`."""
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in _REQUIRED_FIXTURE_COLUMNS
    )
    return match.exceptAll(usable).selectExpr(
        "*", f"CASE {null_cases} ELSE 'listed_again' END AS reason"
    )


def _cast_records(
    elements: DataFrame, columns: dict[str, tuple[str, str]], *extra_exprs: str
) -> DataFrame:
    cast_exprs = (
        f"{scalar_text_or_null(source) if data_type == 'string' else safe_cast_text(source, data_type)} AS {name}"
        for name, (source, data_type) in columns.items()
    )
    cast_errors = {
        f"{name} IS NULL AND {source} IS NOT NULL": f"struct('{name}' AS column_name, {source} AS value)"
        for name, (source, _) in columns.items()
    }
    error_items = ", ".join(
        f"if({condition}, {error_struct}, NULL)"
        for condition, error_struct in cast_errors.items()
    )
    errors_expr = f"if({' OR '.join(cast_errors)}, array_compact(array({error_items})), NULL) AS misfits"
    return elements.selectExpr("*", *cast_exprs).selectExpr(
        "* EXCEPT (element)", *extra_exprs, errors_expr
    )
