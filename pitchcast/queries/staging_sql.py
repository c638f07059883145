"""DuckDB SQL equivalents of the `staging` queries."""

from pitchcast.queries.landing_sql import REFRESHED_DOCUMENTS
from pitchcast.queries.scoring_sql import outcome_probabilities_sql

MATCH_COLUMNS = """
    try_cast(e ->> 'id' AS BIGINT) AS id,
    try_strptime(e ->> 'datetime', '%Y-%m-%d %H:%M:%S') AS kickoff,
    try_cast(e ->> 'isResult' AS BOOLEAN) AS is_result,
    try_cast(e ->> '$.h.id' AS BIGINT) AS home_team_id, try_cast(e ->> '$.a.id' AS BIGINT) AS away_team_id,
    try_cast(e ->> '$.goals.h' AS INT) AS home_goals, try_cast(e ->> '$.goals.a' AS INT) AS away_goals,
    try_cast(e ->> '$.xG.h' AS DOUBLE) AS home_xg, try_cast(e ->> '$.xG.a' AS DOUBLE) AS away_xg,
    try_cast(e ->> '$.forecast.w' AS DOUBLE) AS forecast_h,
    try_cast(e ->> '$.forecast.d' AS DOUBLE) AS forecast_d,
    try_cast(e ->> '$.forecast.l' AS DOUBLE) AS forecast_a
"""

_EXPLODED_MATCHES = (
    "SELECT league_id, season_id, unnest(json -> '$[*]') AS e FROM base_matches"
)
_EXPLODED_SHOTS = "SELECT match_id, unnest((json -> '$.h[*]') || (json -> '$.a[*]')) AS e FROM base_shots"
_SCORELINE_COLUMNS = """
    (e ->> 'home_goals')::INT AS home_goals, (e ->> 'away_goals')::INT AS away_goals,
    (e ->> 'probability')::DOUBLE AS probability
"""

PREDICTIONS = """
SELECT league_id, model, date, (p ->> 'match_id')::BIGINT AS match_id, p -> '$.scorelines[*]' AS scorelines
FROM (SELECT league_id, model, date, unnest(json -> '$.predictions[*]') AS p FROM base_backtest)
"""


def _shot_totals_sql(matches: str, shots: str) -> str:
    return f"""
    SELECT m.id AS match_id,
           (count(*) FILTER (is_home))::INT AS home_shots, (count(*) FILTER (NOT is_home))::INT AS away_shots,
           coalesce(sum(xg) FILTER (is_home), 0) AS home_xg, coalesce(sum(xg) FILTER (NOT is_home), 0) AS away_xg
    FROM (SELECT DISTINCT id FROM {matches} WHERE id IS NOT NULL) m LEFT JOIN {shots} s ON s.match_id = m.id
    GROUP BY m.id
    """


STAGE_MATCH = f"SELECT league_id, season_id, {MATCH_COLUMNS} FROM ({_EXPLODED_MATCHES})"

STAGE_TEAM = f"""
SELECT try_cast(t ->> 'id' AS BIGINT) AS id, t ->> 'title' AS title, t ->> 'short_title' AS short_title
FROM (SELECT unnest([e -> 'h', e -> 'a']) AS t FROM ({_EXPLODED_MATCHES}))
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY title NULLS LAST, short_title NULLS LAST) = 1
"""

STAGE_PLAYER = f"""
SELECT try_cast(e ->> 'player_id' AS BIGINT) AS id, min(e ->> 'player') AS name
FROM ({_EXPLODED_SHOTS}) WHERE id IS NOT NULL GROUP BY ALL
"""

STAGE_SHOT = f"""
SELECT try_cast(e ->> 'id' AS BIGINT) AS id, match_id, try_cast(e ->> 'minute' AS INT) AS minute,
       try_cast(e ->> 'X' AS DOUBLE) AS x, try_cast(e ->> 'Y' AS DOUBLE) AS y, try_cast(e ->> 'xG' AS DOUBLE) AS xg,
       e ->> 'shotType' AS body_part, e ->> 'result' AS result, e ->> 'situation' AS situation,
       e ->> 'lastAction' AS previous_action, try_cast(e ->> 'player_id' AS BIGINT) AS player_id,
       (e ->> 'h_a') = 'h' AS is_home,
       CASE WHEN is_home THEN home_team_id WHEN NOT is_home THEN away_team_id END AS team_id,
       CASE WHEN is_home THEN away_team_id WHEN NOT is_home THEN home_team_id END AS opponent_id
FROM ({_EXPLODED_SHOTS})
LEFT JOIN (
    SELECT id AS match_id, home_team_id, away_team_id FROM ({STAGE_MATCH})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY home_team_id NULLS LAST, away_team_id NULLS LAST) = 1
) USING (match_id)
"""

STAGE_RESIMULATION = f"""
SELECT match_id, {_SCORELINE_COLUMNS} FROM (SELECT match_id, unnest(json -> '$[*]') AS e FROM base_resimulation)
"""

STAGE_BACKTEST_SCORELINE = f"""
SELECT league_id, model, date, match_id, {_SCORELINE_COLUMNS}
FROM (SELECT league_id, model, date, match_id, unnest(scorelines) AS e FROM ({PREDICTIONS}))
"""

LOADED_SCORELINES = f"""
SELECT *, 'kept' AS action FROM backtest_scoreline
UNION ALL
SELECT *, 'appended' FROM ({STAGE_BACKTEST_SCORELINE}) ANTI JOIN backtest_scoreline USING (league_id, model, date)
"""

APPEND_BACKTEST_SCORELINE = f"""
SELECT league_id, model, date, action,
       count(DISTINCT match_id) AS matches, count(*) AS scorelines, sum(probability) AS total_probability
FROM ({LOADED_SCORELINES}) GROUP BY ALL
"""

UPDATE_FORECAST_TABLES = f"""
WITH updated AS (
    SELECT *, 'kept' AS action FROM backtest_scoreline ANTI JOIN base_backtest USING (league_id, model, date)
    UNION ALL
    SELECT *, 'inserted' FROM ({STAGE_BACKTEST_SCORELINE}))
{outcome_probabilities_sql("updated", "action")}
"""

REBUILD_FROM_SCRATCH = f"""
WITH rebuilt AS ({STAGE_BACKTEST_SCORELINE}),
listed AS (
    SELECT 'document' AS part, league_id, model, date FROM base_backtest
    UNION ALL BY NAME SELECT 'old' AS part, * FROM backtest_scoreline
    UNION ALL BY NAME SELECT 'new' AS part, * FROM rebuilt
    UNION ALL BY NAME SELECT 'removed' AS part, * FROM (FROM backtest_scoreline EXCEPT ALL FROM rebuilt)
    UNION ALL BY NAME SELECT 'added' AS part, * FROM (FROM rebuilt EXCEPT ALL FROM backtest_scoreline)
    UNION ALL BY NAME SELECT 'outcome' AS part, * FROM ({outcome_probabilities_sql("rebuilt")}))
SELECT league_id, model, date,
       CASE WHEN NOT bool_or(part = 'document') THEN 'archived'
            WHEN NOT bool_or(part IN ('removed', 'added')) THEN 'unchanged'
            WHEN NOT bool_or(part = 'old') THEN 'added' ELSE 'repaired' END AS action,
       count(*) FILTER (part = 'old') AS old_rows, count(*) FILTER (part = 'new') AS new_rows,
       count(*) FILTER (part = 'removed') AS removed_rows, count(*) FILTER (part = 'added') AS added_rows,
       count(*) FILTER (part = 'outcome') AS outcome_rows,
       coalesce(sum(probability) FILTER (part = 'outcome'), 0) AS total_probability
FROM listed GROUP BY ALL
"""

MATCH_XG = _shot_totals_sql("fixtures", "shots")

BUILD_TABLES = f"""
WITH match AS ({STAGE_MATCH}), shot AS ({STAGE_SHOT}), scoreline AS ({STAGE_BACKTEST_SCORELINE})
SELECT 'league' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total FROM base_league
UNION ALL SELECT 'season', count(*), NULL FROM base_season
UNION ALL SELECT 'team', count(*), NULL FROM ({STAGE_TEAM})
UNION ALL SELECT 'player', count(*), NULL FROM ({STAGE_PLAYER})
UNION ALL SELECT 'match', count(*), coalesce(sum(home_xg), 0) FROM match
UNION ALL SELECT 'shot', count(*), coalesce(sum(xg), 0) FROM shot
UNION ALL SELECT 'match_xg', count(*), coalesce(sum(home_xg + away_xg), 0) FROM ({_shot_totals_sql("match", "shot")})
UNION ALL SELECT 'resimulation', count(*), coalesce(sum(probability), 0) FROM ({STAGE_RESIMULATION})
UNION ALL SELECT 'backtest_scoreline', count(*), coalesce(sum(probability), 0) FROM scoreline
UNION ALL SELECT 'backtest_outcome', count(*), coalesce(sum(probability), 0) FROM ({outcome_probabilities_sql("scoreline")})
"""

INSERT_BY_PERIOD = """
SELECT date_trunc('month', kickoff)::DATE AS month,
       count(*) AS shots, count(DISTINCT match_id) AS matches, max(kickoff) AS last_kickoff
FROM shots JOIN fixtures ON fixtures.id = match_id
WHERE kickoff > TIMESTAMP '2014-07-01' AND kickoff < TIMESTAMP '2021-07-01' - INTERVAL 1 MILLISECOND
GROUP BY ALL
"""

CLEAN_SHOT_EXPORT = """
SELECT md5(concat(match_id, '-', id, '-', player_id, '-', situation)) AS shot_key, id, match_id, minute, xg,
       nullif(body_part, '') AS body_part, nullif(result, '') AS result, nullif(situation, '') AS situation,
       nullif(previous_action, '') AS previous_action, player_id, is_home::VARCHAR AS is_home, team_id
FROM shots
"""

_STAGED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, coalesce({key}::VARCHAR, '') AS row_key, staged::VARCHAR AS content "
    f"FROM ({sql}) staged"
    for table, key, sql in (
        ("match", "id", STAGE_MATCH),
        ("team", "id", STAGE_TEAM),
        ("player", "id", STAGE_PLAYER),
        ("shot", "match_id", STAGE_SHOT),
        (
            "match_xg",
            "match_id",
            f"""SELECT * REPLACE (round(home_xg, 9) AS home_xg, round(away_xg, 9) AS away_xg)
            FROM ({_shot_totals_sql(f"({STAGE_MATCH})", f"({STAGE_SHOT})")})""",
        ),
    )
)

# Diff two full builds, before and after landing. New league and season names have no fixed id, so a negative hash
# serves as a placeholder.
UPDATE_STAGED_TABLES = f"""
WITH documents AS MATERIALIZED ({REFRESHED_DOCUMENTS}),
compared AS (
    SELECT table_name, row_key, count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM (
        SELECT *, false AS is_new FROM ({_STAGED_ROWS})
        UNION ALL (
            WITH base_shots AS (
                SELECT doc_key::BIGINT AS match_id, payload AS json FROM documents WHERE kind = 'shots'),
            base_matches AS (
                SELECT coalesce(l.id, -(hash(split_part(doc_key, '/', 1)) >> 2)::BIGINT) AS league_id,
                       coalesce(s.id, -(hash(split_part(doc_key, '/', 2)) >> 2)::BIGINT) AS season_id, payload AS json
                FROM documents
                LEFT JOIN base_league l ON l.name = split_part(doc_key, '/', 1)
                LEFT JOIN base_season s ON s.name = split_part(doc_key, '/', 2)
                WHERE kind = 'matches')
            SELECT *, true FROM ({_STAGED_ROWS})))
    GROUP BY table_name, row_key, content)
SELECT table_name, row_key,
       CASE WHEN sum(old) = 0 THEN 'inserted' WHEN sum(new) = 0 THEN 'deleted' ELSE 'updated' END AS action,
       sum(old)::BIGINT AS old_rows, sum(new)::BIGINT AS new_rows,
       sum(greatest(old - new, 0))::BIGINT AS removed_rows, sum(greatest(new - old, 0))::BIGINT AS added_rows
FROM compared GROUP BY table_name, row_key HAVING bool_or(old != new)
"""
