"""Data quality check suites. Tables are referenced by their names in the data directory."""

from pitchcast.models.registry import REGISTRY
from pitchcast.operators.checks import (
    Check,
    accepted_range,
    accepted_values,
    at_least_one,
    between_0_and_1,
    cardinality_equality,
    equal_rowcount,
    equality,
    expression_is_true,
    fewer_rows_than,
    not_accepted_values,
    not_constant,
    not_negative,
    not_null,
    relationships,
    unique,
    unique_combination,
)
from pitchcast.operators.scoring import SIGNIFICANT_PLACES
from pitchcast.sources.schemas import LANDING_KEYS

_KEYED_TABLES = ("base_league", "base_season", "players", "teams", "fixtures", "shots")

# Checks for the staging tables and forecasts.
STANDARD_CHECKS = (
    *(check(table, "id") for table in _KEYED_TABLES for check in (unique, not_null)),
    *(not_null("teams", column) for column in ("title", "short_title")),
    *(
        not_null("fixtures", column)
        for column in ("kickoff", "is_result", "home_team_id", "away_team_id")
    ),
    *(
        relationships("fixtures", column, to="teams")
        for column in ("home_team_id", "away_team_id")
    ),
    *(
        not_negative("fixtures", column)
        for column in ("home_goals", "away_goals", "home_xg", "away_xg")
    ),
    *(
        between_0_and_1("fixtures", column)
        for column in ("forecast_h", "forecast_d", "forecast_a")
    ),
    *(
        not_null("shots", column)
        for column in ("match_id", "player_id", "team_id", "opponent_id")
    ),
    *(between_0_and_1("shots", column) for column in ("x", "y", "xg")),
    *(
        relationships("shots", column, to="teams")
        for column in ("team_id", "opponent_id")
    ),
    relationships("shots", "player_id", to="players"),
    relationships("shots", "match_id", to="fixtures"),
    relationships("backtest_outcome", "match_id", to="fixtures"),
    relationships("backtest_outcome", "league_id", to="base_league"),
    # Round first, since floating-point error can push a sum of probabilities above 1.
    Check(
        "backtest_outcome",
        "probability",
        "between_0_and_1",
        violation=f"round(probability, {SIGNIFICANT_PLACES}) NOT BETWEEN 0 AND 1",
    ),
)

# Rules that apply only to finished matches or to certain kinds of shot.
_CONDITIONAL_RULES = {
    "result_has_goals": expression_is_true(
        "fixtures",
        "home_goals IS NOT NULL AND away_goals IS NOT NULL",
        where="is_result",
    ),
    "goals_range": accepted_range("fixtures", "home_goals", 0, 25, where="is_result"),
    "forecast_sums_to_one": expression_is_true(
        "fixtures",
        "abs(forecast_h + forecast_d + forecast_a - 1) <= 0.005",
        where="is_result",
    ),
    "goal_id_unique": unique("shots", "id", where="result = 'Goal'"),
    "shot_match_finished": relationships(
        "shots",
        "match_id",
        to="fixtures",
        where="team_id IS NOT NULL",
        to_where="is_result",
    ),
    "attempt_xg_range": accepted_range(
        "shots", "xg", 0, 1, inclusive=False, where="result != 'OwnGoal'"
    ),
}
CONDITIONAL_CHECKS = tuple(
    check.named(name) for name, check in _CONDITIONAL_RULES.items()
)

# Checks for the landing tables. `flattened` is recomputed from the saved runs for reconciliation: the scoreline table
# is append-only, so it can drift out of sync with them.
LANDING_CHECKS = (
    *(unique_combination(table, key) for table, key in LANDING_KEYS.items()),
    relationships("base_matches", "league_id", to="base_league"),
    relationships("base_matches", "season_id", to="base_season"),
    not_accepted_values("base_matches", "json", ["[]"]),
    at_least_one("base_shots", "match_id"),
    fewer_rows_than("base_matches", "base_shots"),
    accepted_values("base_backtest", "model", list(REGISTRY)),
    not_constant("base_backtest", "date"),
    equal_rowcount("backtest_scoreline", "flattened"),
    equality("backtest_scoreline", "flattened"),
    cardinality_equality("backtest_scoreline", "model", "flattened", "model"),
)
