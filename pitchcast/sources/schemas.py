"""Declared schemas of the stored tables and of the JSON documents inside the landing tables."""

RUN_KEY = ["league_id", "model", "date"]
FORECAST_KEY = [*RUN_KEY, "match_id"]

# Landing tables hold one row per natural key.
LANDING_KEYS = {
    "base_league": ["name"],
    "base_season": ["name"],
    "base_matches": ["league_id", "season_id"],
    "base_shots": ["match_id"],
    "base_resimulation": ["match_id"],
    "base_backtest": RUN_KEY,
}

TABLES = {
    "site_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, html string",
    "base_league": "id bigint, name string",
    "base_season": "id bigint, name string",
    "base_matches": "id bigint, league_id bigint, season_id bigint, json string, version string",
    "base_shots": "id bigint, match_id bigint, json string, version string",
    "base_resimulation": "id bigint, match_id bigint, json string, version string",
    "base_backtest": "id bigint, league_id bigint, model string, date date, json string, version string",
    "fixtures": """
        id bigint, league_id bigint, season_id bigint, kickoff timestamp_ntz, is_result boolean,
        home_team_id bigint, away_team_id bigint, home_goals int, away_goals int,
        home_xg double, away_xg double, forecast_h double, forecast_d double, forecast_a double""",
    "shots": """
        id bigint, match_id bigint, minute int, x double, y double, xg double,
        body_part string, result string, situation string, previous_action string,
        player_id bigint, is_home boolean, team_id bigint, opponent_id bigint""",
    "teams": "id bigint, title string, short_title string, lat double, lon double",
    "players": "id bigint, name string",
    "backtest_scoreline": """
        league_id bigint, model string, date date, match_id bigint,
        home_goals int, away_goals int, probability double""",
    "model_run": """
        league_id bigint, model string, date date, settings string,
        matches bigint, converged boolean, constrained boolean, iterations int, gap double""",
    "model_parameter": "league_id bigint, model string, date date, kind string, team string, value double",
    "model_forecast": """
        league_id bigint, model string, date date, match_id bigint,
        home_rate double, away_rate double, rho double,
        scorelines array<struct<home_goals: int, away_goals: int, probability: double>>,
        p_home double, p_draw double, p_away double""",
}
# Job bookkeeping tables. Like the tables above, these read as empty until the first write.
JOB_TABLES = {
    "base_matches_source": "league_id bigint, season_id bigint, fetch_id bigint",
    "base_shots_source": "match_id bigint, fetch_id bigint",
    "pending_correction": "league_id bigint, date date, match_id bigint, trains boolean",
    "staging_change": "update bigint, table_name string, row_key string, row string, copies bigint",
}
RUN_PARTS = ("run", "parameter", "forecast")
TABLES |= {f"model_group_{part}": TABLES[f"model_{part}"] for part in RUN_PARTS}

# Tables that are refreshed by key are clustered by that key. Each layout is (clustering expression, sort columns):
# rows with the same expression value go to as few files as possible, and each file is sorted by the columns.
RUN_SORT_COLUMNS = ["model", "league_id", "date"]
_RUN_TABLES = [
    "base_backtest",
    "backtest_scoreline",
    "backtest_report",
    *(t for t in TABLES if t.startswith("model_")),
]
_MATCH_TABLES = ["base_shots", "base_resimulation", "live_match_xg", "live_outcome"]
TABLE_LAYOUTS = {
    **dict.fromkeys(_RUN_TABLES, ("xxhash64(model, league_id)", RUN_SORT_COLUMNS)),
    **dict.fromkeys(
        _MATCH_TABLES, ("try_cast(match_id AS bigint) DIV 1024", ["match_id"])
    ),
    "base_matches": ("league_id", ["league_id", "season_id"]),
    "page_document": ("left(doc_key, length(doc_key) - 3)", ["kind", "doc_key"]),
}
# These keys get a Bloom filter: they are looked up in small batches and are too high-cardinality for Parquet's
# dictionary encoding.
BLOOM_FILTER_KEYS = {
    **dict.fromkeys(_MATCH_TABLES, "match_id"),
    **dict.fromkeys(["rejected_page", "page_status", "base_shots_source"], "fetch_id"),
    "page_document": "doc_key",
}

# The provider sends every number as a JSON string, so its fields are parsed as strings and cast afterwards.
_TEAM_SCHEMA = "struct<id: string, title: string, short_title: string>"
MATCH_LIST_SCHEMA = f"""array<struct<
    id: string, isResult: string, datetime: string, h: {_TEAM_SCHEMA}, a: {_TEAM_SCHEMA},
    goals: struct<h: string, a: string>, xG: struct<h: string, a: string>,
    forecast: struct<w: string, d: string, l: string>>>"""

_SHOT_SCHEMA = """struct<
    id: string, minute: string, result: string, X: string, Y: string, xG: string, player: string,
    h_a: string, player_id: string, situation: string, shotType: string, lastAction: string>"""
SHOT_DOCUMENT_SCHEMA = f"struct<h: array<{_SHOT_SCHEMA}>, a: array<{_SHOT_SCHEMA}>>"

SCORELINES_SCHEMA = (
    "array<struct<home_goals: int, away_goals: int, probability: double>>"
)

# A saved run is large, so each reader declares only the fields that it needs.
RUN_PREDICTIONS_SCHEMA = f"struct<predictions: array<struct<match_id: bigint, scorelines: {SCORELINES_SCHEMA}>>>"
PARAMETER_PAIRS_SCHEMA = "array<array<string>>"
RUN_PARAMETERS_SCHEMA = f"struct<parameters: struct<params: {PARAMETER_PAIRS_SCHEMA}>>"
RUN_SUMMARY_SCHEMA = """struct<
    parameters: struct<time_window: int, epsilon: double>, predictions: array<struct<match_id: bigint>>>"""
