"""DuckDB SQL equivalents of the queries in `quality`."""

from pitchcast.models.registry import REGISTRY
from pitchcast.queries.landing_sql import LATEST_PAGES, STORED_DOCUMENTS
from pitchcast.queries.scoring_sql import OUTCOME_PROBABILITIES
from pitchcast.queries.staging_sql import MATCH_COLUMNS, STAGE_BACKTEST_SCORELINE
from pitchcast.sources.schemas import LANDING_KEYS


def _failure_count_queries(
    check_name: str, columns: str, failure_clause: str
) -> list[str]:
    """Build a failure count query per TABLE.COLUMN in `columns`, exposed to `failure_clause` as `checked.value`."""
    return [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name, count(*) AS failures
            FROM (WITH checked AS (SELECT {column} AS value FROM {table}) SELECT value FROM checked {failure_clause})"""
        for table, column in (name.split(".") for name in columns.split())
    ]


def _orphan_count_queries(columns: str, parent: str) -> list[str]:
    return _failure_count_queries(
        "relationships",
        columns,
        f"ANTI JOIN {parent} ON id = value WHERE value IS NOT NULL",
    )


_ID_COLUMNS = "base_league.id base_season.id players.id teams.id fixtures.id shots.id"
_SUITE_QUERIES = [
    *_failure_count_queries(
        "unique", _ID_COLUMNS, "GROUP BY value HAVING count(value) > 1"
    ),
    *_failure_count_queries(
        "not_null",
        f"""{_ID_COLUMNS} fixtures.kickoff fixtures.is_result fixtures.home_team_id fixtures.away_team_id teams.title
            teams.short_title shots.match_id shots.player_id shots.team_id shots.opponent_id""",
        "WHERE value IS NULL",
    ),
    *_orphan_count_queries(
        "fixtures.home_team_id fixtures.away_team_id shots.team_id shots.opponent_id",
        "teams",
    ),
    *_orphan_count_queries("shots.player_id", "players"),
    *_orphan_count_queries("shots.match_id backtest_outcome.match_id", "fixtures"),
    *_orphan_count_queries("backtest_outcome.league_id", "base_league"),
    *_failure_count_queries(
        "not_negative",
        "fixtures.home_goals fixtures.away_goals fixtures.home_xg fixtures.away_xg",
        "WHERE value < 0",
    ),
    *_failure_count_queries(
        "between_0_and_1",
        "fixtures.forecast_h fixtures.forecast_d fixtures.forecast_a shots.x shots.y shots.xg",
        "WHERE value NOT BETWEEN 0 AND 1",
    ),
    *_failure_count_queries(
        "between_0_and_1",
        "backtest_outcome.probability",
        "WHERE round(value, 9) NOT BETWEEN 0 AND 1",
    ),
]

CHECK_SUITE = f"WITH backtest_outcome AS ({OUTCOME_PROBABILITIES}) {' UNION ALL '.join(_SUITE_QUERIES)}"

CHECK_FILTERED_RULES = """
SELECT 'result_has_goals' AS rule, count(*) AS checked,
       count(*) FILTER (home_goals IS NULL OR away_goals IS NULL) AS failures
FROM fixtures WHERE is_result
UNION ALL
SELECT 'goal_id_unique', coalesce(sum(copies), 0)::BIGINT, count(*) FILTER (copies > 1)
FROM (SELECT count(*) AS copies FROM shots WHERE result = 'Goal' GROUP BY id)
UNION ALL
SELECT 'shot_match_finished', count(*), count(*) FILTER (match_id NOT IN (SELECT id FROM fixtures WHERE is_result))
FROM shots WHERE team_id IS NOT NULL
UNION ALL
SELECT 'attempt_xg_range', count(*), count(*) FILTER (NOT (xg > 0 AND xg < 1)) FROM shots WHERE result != 'OwnGoal'
UNION ALL
SELECT 'goals_range', count(*), count(*) FILTER (home_goals NOT BETWEEN 0 AND 25) FROM fixtures WHERE is_result
UNION ALL
SELECT 'forecast_sums_to_one', count(*), count(*) FILTER (abs(forecast_h + forecast_d + forecast_a - 1) > 0.005)
FROM fixtures WHERE is_result
"""

_DUPLICATE_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{", ".join(key)}' AS column_name, 'unique_combination' AS check_name,
               count(*) AS failures
        FROM (SELECT 1 FROM {table} GROUP BY {", ".join(key)} HAVING count(*) > 1)"""
    for table, key in LANDING_KEYS.items()
)

CHECK_LANDING_TABLES = f"""
WITH a AS (FROM backtest_scoreline), b AS ({STAGE_BACKTEST_SCORELINE}),
a_models AS (SELECT model, count(*) FROM a GROUP BY ALL), b_models AS (SELECT model, count(*) FROM b GROUP BY ALL)
{_DUPLICATE_KEY_COUNTS}
UNION ALL SELECT 'base_matches', 'league_id', 'relationships', count(*)
FROM base_matches WHERE league_id NOT IN (SELECT id FROM base_league)
UNION ALL SELECT 'base_matches', 'season_id', 'relationships', count(*)
FROM base_matches WHERE season_id NOT IN (SELECT id FROM base_season)
UNION ALL SELECT 'base_matches', 'json', 'not_accepted_values', count(DISTINCT json) FROM base_matches WHERE json = '[]'
UNION ALL SELECT 'base_shots', 'match_id', 'at_least_one', (count(match_id) = 0)::INT FROM base_shots
UNION ALL SELECT 'base_matches', '*', 'fewer_rows_than', if(surplus = 0, 1, greatest(surplus, 0))
FROM (SELECT count(*) - (SELECT count(*) FROM base_shots) AS surplus FROM base_matches)
UNION ALL SELECT 'base_backtest', 'model', 'accepted_values', count(DISTINCT model)
FROM base_backtest WHERE model NOT IN {tuple(REGISTRY)}
UNION ALL SELECT 'base_backtest', 'date', 'not_constant', (count(DISTINCT date) = 1)::INT FROM base_backtest
UNION ALL SELECT 'backtest_scoreline', '*', 'equal_rowcount', abs(count(*) - (SELECT count(*) FROM b)) FROM a
UNION ALL SELECT 'backtest_scoreline', '*', 'equality', x + y + abs(x - y)
FROM (SELECT count(*) AS x, (SELECT count(*) FROM (FROM b EXCEPT FROM a)) AS y FROM (FROM a EXCEPT FROM b))
UNION ALL SELECT 'backtest_scoreline', 'model', 'cardinality_equality', count(*)
FROM ((FROM a_models EXCEPT FROM b_models) UNION ALL (FROM b_models EXCEPT FROM a_models))
"""

CHECK_UNIQUE_COMBINATION = """
SELECT * EXCLUDE (probability), count(*) AS copies FROM backtest_scoreline GROUP BY ALL HAVING copies > 1
"""

CHECK_VALUE_LISTS = """
SELECT 'accepted_values' AS check_name, 'result' AS column_name, result AS value, count(*) AS row_count
FROM shots WHERE result NOT IN ('Goal', 'OwnGoal', 'Saved', 'Blocked', 'OffTarget', 'Woodwork') GROUP BY ALL
UNION ALL
SELECT 'accepted_values', 'body_part', body_part, count(*)
FROM shots WHERE body_part NOT IN ('Right', 'Left', 'Head', 'Other') GROUP BY ALL
UNION ALL
SELECT 'accepted_values', 'situation', situation, count(*)
FROM shots WHERE situation NOT IN ('OpenPlay', 'Corner', 'SetPlay', 'FreeKick', 'Penalty') GROUP BY ALL
UNION ALL
SELECT 'not_accepted_values', 'previous_action', previous_action, count(*)
FROM shots WHERE previous_action IN ('n/a', '') GROUP BY ALL
"""

CHECK_COLUMN_HEALTH = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, column_name,
           counts[1] AS filled, counts[1] = 0 AS is_empty, counts[2] = 1 AS is_constant
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {source_sql})
          ON COLUMNS(*) INTO NAME column_name VALUE counts)
    """
    for relation, source_sql in (
        ("shots", "shots"),
        ("finished", "fixtures WHERE is_result"),
        ("unplayed", "fixtures WHERE NOT is_result"),
    )
)

CHECK_RECENCY = """
SELECT *, if(latest >= TIMESTAMP '2018-04-02' - INTERVAL 7 DAY, 0, 1) AS failures
FROM (
    SELECT id AS league_id, 'results' AS source,
           (SELECT max(kickoff) FROM fixtures WHERE is_result AND league_id = l.id) AS latest
    FROM base_league l
    UNION ALL
    SELECT id, 'backtests', (SELECT max(date)::TIMESTAMP FROM base_backtest WHERE league_id = l.id) FROM base_league l)
"""

CHECK_SEQUENTIAL_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, entry::VARCHAR AS value, previous::VARCHAR AS previous_value
    FROM (SELECT entry, lag(entry) OVER (ORDER BY entry) AS previous FROM ({source_sql})) WHERE entry != previous + {step}
    """
    for check_name, source_sql, step in (
        ("match_ids", "SELECT id AS entry FROM fixtures", 1),
        ("shot_ids", "SELECT id AS entry FROM shots", 1),
        (
            "match_weeks",
            "SELECT DISTINCT date_trunc('week', kickoff)::DATE AS entry FROM fixtures",
            7,
        ),
    )
)

CHECK_EXCLUSIVE_RANGES = """
WITH spell AS (
    SELECT player_id, team_id, season_id, min(kickoff)::DATE AS lower, max(kickoff)::DATE AS upper
    FROM shots JOIN fixtures ON fixtures.id = match_id
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL),
setting AS (
    SELECT gaps, unnest([true, false]) AS zero_length_allowed
    FROM unnest(['allowed', 'not_allowed', 'required']) t(gaps))
SELECT gaps, zero_length_allowed, count(lower) AS spells,
       count(*) FILTER (lower = upper AND NOT zero_length_allowed OR CASE gaps
           WHEN 'allowed' THEN upper > next WHEN 'not_allowed' THEN upper != next ELSE upper >= next END) AS failures
FROM setting
LEFT JOIN (SELECT *, lead(lower) OVER (PARTITION BY player_id ORDER BY lower, upper) AS next FROM spell) ON true
GROUP BY ALL
"""

CHECK_REFRESH_EQUALITY = f"""
WITH pair AS (
    SELECT doc_key, s.payload AS stored, f.payload AS fresh
    FROM ({STORED_DOCUMENTS}) s JOIN ({LATEST_PAGES}) f USING (kind, doc_key) WHERE kind = 'matches'),
listed AS (
    SELECT is_stored, doc_key, id, kickoff, is_result, home_goals, away_goals, home_xg, away_xg
    FROM (
        SELECT is_stored, doc_key, {MATCH_COLUMNS}
        FROM (SELECT true AS is_stored, doc_key, unnest(stored -> '$[*]') AS e FROM pair
              UNION ALL SELECT false, doc_key, unnest(fresh -> '$[*]') FROM pair))),
s AS (SELECT * EXCLUDE (is_stored) FROM listed WHERE is_stored),
f AS (SELECT * EXCLUDE (is_stored) FROM listed WHERE NOT is_stored),
s_values AS (SELECT doc_key, home_goals, count(*) FROM s GROUP BY ALL),
f_values AS (SELECT doc_key, home_goals, count(*) FROM f GROUP BY ALL),
counted AS (
    SELECT doc_key,
           (SELECT count(*) FROM s WHERE doc_key = p.doc_key) AS stored_rows,
           (SELECT count(*) FROM f WHERE doc_key = p.doc_key) AS fresh_rows,
           (SELECT count(*) FROM (FROM s EXCEPT FROM f) WHERE doc_key = p.doc_key) AS only_stored,
           (SELECT count(*) FROM (FROM f EXCEPT FROM s) WHERE doc_key = p.doc_key) AS only_fresh,
           (SELECT count(*) FROM (FROM s INTERSECT FROM f) WHERE doc_key = p.doc_key) AS in_both,
           (SELECT count(*) FROM s WHERE doc_key = p.doc_key AND is_result) AS a,
           (SELECT count(*) FROM f WHERE doc_key = p.doc_key AND is_result) AS b,
           (SELECT count(*) FROM ((FROM s_values EXCEPT FROM f_values) UNION ALL (FROM f_values EXCEPT FROM s_values))
            WHERE doc_key = p.doc_key) AS cardinality
    FROM pair p)
SELECT split_part(doc_key, '/', 1) AS league, split_part(doc_key, '/', 2) AS season,
       stored_rows, fresh_rows, only_stored, only_fresh, in_both,
       only_stored + only_fresh + abs(only_stored - only_fresh) AS equality,
       abs(stored_rows - fresh_rows) AS equal_rowcount,
       CASE WHEN a < b THEN 0 WHEN a = b THEN 1 ELSE a - b END AS fewer_results, cardinality
FROM counted
"""

RECONCILE_GOALS = """
SELECT *, CASE WHEN coalesce(home_goals, -1) < 0 OR coalesce(away_goals, -1) < 0 THEN 'no_score'
               WHEN shots = 0 THEN 'no_shots' ELSE 'mismatch' END AS reason
FROM (
    SELECT f.id AS match_id, home_goals, away_goals,
           count(*) FILTER (result = CASE WHEN is_home THEN 'Goal' WHEN NOT is_home THEN 'OwnGoal' END)
               AS shot_home_goals,
           count(*) FILTER (result = CASE WHEN is_home THEN 'OwnGoal' WHEN NOT is_home THEN 'Goal' END)
               AS shot_away_goals,
           count(s.id) AS shots
    FROM fixtures f LEFT JOIN shots s ON s.match_id = f.id WHERE is_result GROUP BY ALL)
WHERE home_goals IS DISTINCT FROM shot_home_goals OR away_goals IS DISTINCT FROM shot_away_goals
"""
