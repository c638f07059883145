"""Select and filter matches, shots, scorelines and saved runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import DateLike, timestamp_literal
from pitchcast.functions.documents import array_size_or_zero, parse_json_lenient
from pitchcast.operators.skew import broadcast_if_small
from pitchcast.runtime import snapshot
from pitchcast.sources.schemas import RUN_KEY, RUN_SUMMARY_SCHEMA

HAS_SCORE = "home_goals >= 0 AND away_goals >= 0"
SHOT_TOTALS = (
    "count_if(is_home) AS home_shots",
    "count_if(NOT is_home) AS away_shots",
    "coalesce(sum(xg) FILTER (WHERE is_home), 0) AS home_xg",
    "coalesce(sum(xg) FILTER (WHERE NOT is_home), 0) AS away_xg",
)

Ids = Collection[int | None] | None


def select_finished_matches(
    fixtures: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    league_ids: Ids = None,
    season_ids: Ids = None,
) -> DataFrame:
    """Return finished fixtures from `start` to `end` (exclusive), renaming `id` to `match_id` and adding `date`.

    Every filter is optional; pass None, or a list containing None, to disable it.
    """
    matches = fixtures.filter("is_result")
    if start is not None:
        matches = matches.filter(F.col("kickoff") >= timestamp_literal(start))
    if end is not None:
        matches = matches.filter(F.col("kickoff") < timestamp_literal(end))
    for column, ids in (("league_id", league_ids), ("season_id", season_ids)):
        if ids is not None and None not in ids:
            matches = matches.filter(F.col(column).isin(*ids))
    return with_match_id_and_date(matches)


def with_match_id_and_date(fixtures: DataFrame) -> DataFrame:
    return fixtures.selectExpr(
        "id AS match_id", "date(kickoff) AS date", "* EXCEPT (id)"
    )


def select_match_results(fixtures: DataFrame) -> DataFrame:
    """Return finished matches with a known score, used for model training and evaluation."""
    return select_finished_matches(fixtures).filter(HAS_SCORE)


def explode_match_sides(matches: DataFrame, *measures: str) -> DataFrame:
    """Explode each match into a home row and an away row, with `is_home` and `team_id`.

    For each measure M, such as 'goals', derive `M_for` and `M_against` from `home_M` and `away_M`.
    """

    def build_side_struct(side: str, opponent: str) -> str:
        measure_fields = "".join(
            f", {side}_{m} AS {m}_for, {opponent}_{m} AS {m}_against" for m in measures
        )
        return f"struct({side == 'home'} AS is_home, {side}_team_id AS team_id{measure_fields})"

    return matches.selectExpr(
        "*",
        f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))",
    )


def select_matchdays(matches: DataFrame) -> DataFrame:
    """Return the distinct league and date pairs in `matches`."""
    return matches.select("league_id", "date").distinct()


def select_shots(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the shots for the given matches."""
    return shots.join(matches.select("match_id"), "match_id", "left_semi")


def with_shot_totals(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Add each side's shot count and total xG, defaulting to 0 when it has no shots.

    The totals replace the provider's `home_xg` and `away_xg`, which discount shots from the same attack.
    """
    totals = shots.groupBy("match_id").agg(*map(F.expr, SHOT_TOTALS))
    return (
        matches.drop("home_xg", "away_xg")
        .join(totals, "match_id", "left")
        .withColumns(
            {name: F.expr(f"coalesce({name}, 0)") for name in totals.columns[1:]}
        )
    )


def match_xg(match_ids: DataFrame, shots: DataFrame) -> DataFrame:
    """Build the `match_xg` table: one row of shot totals per row of `match_ids`."""
    return with_shot_totals(match_ids, shots).selectExpr(
        "match_id",
        "int(home_shots) AS home_shots",
        "int(away_shots) AS away_shots",
        "home_xg",
        "away_xg",
    )


def select_matches(
    fixtures: DataFrame,
    teams: DataFrame,
    shots: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    league_ids: Ids = None,
    season_ids: Ids = None,
) -> DataFrame:
    """Return finished matches between known teams, with team names, total shot xG and age in days as of `end`."""
    matches = with_shot_totals(
        select_finished_matches(fixtures, start, end, league_ids, season_ids), shots
    )
    for side in ("home", "away"):
        matches = matches.join(
            teams.selectExpr(f"id AS {side}_team_id", f"title AS {side}_team"),
            f"{side}_team_id",
        )
    days_ago = F.datediff(
        F.lit(None) if end is None else timestamp_literal(end), "date"
    )
    return matches.withColumn("days_ago", days_ago).withColumnsRenamed(
        {"home_xg": "naive_home_xg", "away_xg": "naive_away_xg"}
    )


def select_resimulations(
    resimulation: DataFrame, matches: DataFrame, min_probability: float
) -> DataFrame:
    """Return the given matches' scorelines with at least `min_probability`, adding both team ids."""
    likely_scorelines = resimulation.filter(F.col("probability") >= min_probability)
    return likely_scorelines.join(
        matches.select("match_id", "home_team_id", "away_team_id"), "match_id"
    )


def select_backtests(base_backtest: DataFrame, run_keys: DataFrame) -> DataFrame:
    """Return the saved run summary for each league, model and exact date in `run_keys`, with nulls for missing runs."""
    documents = base_backtest.selectExpr(
        "* EXCEPT (json)",
        f"{parse_json_lenient('json', RUN_SUMMARY_SCHEMA)} AS document",
    )
    summaries = documents.selectExpr(
        *RUN_KEY,
        "id AS run_id",
        "version",
        "document.parameters.*",
        f"{array_size_or_zero('document.predictions')} AS predictions",
    )
    return run_keys.join(summaries, RUN_KEY, "left")


def cross_join_saved_models(days: DataFrame, base_backtest: DataFrame) -> DataFrame:
    """Cross join `days` with the distinct model names in the saved runs, without shuffling `days`."""
    models = snapshot(base_backtest.select("model").distinct(), names=F.count("*"))
    return days.crossJoin(broadcast_if_small(models.rows, models.metrics["names"]))
