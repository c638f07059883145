"""DuckDB SQL equivalents of the exact (non-approximate) queries in `shots`."""

from pitchcast.queries.resimulation_sql import goal_pmf_sql
from pitchcast.queries.scoring_sql import FINISHED_MATCHES

_SEASON_ATTEMPTS = f"""
SELECT league_id, season_id, team_id,
       count(*) AS shots, count(*) FILTER (result = 'Goal') AS goals, sum(xg) AS xg, list(xg) AS chances
FROM shots JOIN ({FINISHED_MATCHES}) USING (match_id)
WHERE team_id IS NOT NULL AND xg BETWEEN 0 AND 1 AND result IS DISTINCT FROM 'OwnGoal' GROUP BY ALL
"""

TEAM_GOAL_SURPRISE = f"""
SELECT * EXCLUDE (pmf), list_sum(pmf[goals + 1:]) AS p_at_least, list_sum(pmf[:goals + 1]) AS p_at_most
FROM ({goal_pmf_sql(_SEASON_ATTEMPTS)})
"""

XG_TIMELINE = f"""
SELECT m.match_id, step,
       coalesce(sum(xg) FILTER (is_home), 0) AS home_xg, coalesce(sum(xg) FILTER (NOT is_home), 0) AS away_xg
FROM (SELECT match_id, unnest(range(1, 19))::INT AS step FROM ({FINISHED_MATCHES})) m
LEFT JOIN (FROM shots WHERE minute IS NOT NULL AND xg BETWEEN 0 AND 1) s
    ON s.match_id = m.match_id AND least(minute, 89) < 5 * step
GROUP BY ALL
"""

GOALS_BY_MINUTE = """
SELECT n AS minute, count(id) AS shots, count(*) FILTER (result = 'Goal') AS goals, coalesce(sum(xg), 0) AS xg
FROM range(1, 91) t(n)
LEFT JOIN (FROM shots WHERE minute IS NOT NULL AND xg BETWEEN 0 AND 1 AND result IS DISTINCT FROM 'OwnGoal')
    ON n = least(greatest(minute, 0), 89) + 1
GROUP BY n
"""

SHOT_ZONES = """
SELECT CASE WHEN x < 0 THEN 0 WHEN x >= 1 THEN 17 ELSE floor(16 * x) + 1 END::INT AS x_zone,
       CASE WHEN y < 0 THEN 0 WHEN y >= 1 THEN 9 ELSE floor(8 * y) + 1 END::INT AS y_zone,
       count(*) AS shots, count(*) FILTER (result = 'Goal') AS goals, coalesce(sum(xg), 0) AS xg
FROM shots WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""

PIVOT_SHOT_RESULTS = """
SELECT team_id,
       count(*) FILTER (result = 'Goal') AS n_goal,
       count(*) FILTER (result = 'Saved') AS n_saved,
       count(*) FILTER (result = 'Blocked') AS n_blocked,
       count(*) FILTER (result = 'OffTarget') AS n_off_target,
       count(*) FILTER (result = 'Woodwork') AS n_woodwork,
       coalesce(sum(xg) FILTER (situation = 'OpenPlay'), 0) AS xg_open_play,
       coalesce(sum(xg) FILTER (situation = 'Corner'), 0) AS xg_corner,
       coalesce(sum(xg) FILTER (situation = 'Penalty'), 0) AS xg_penalty,
       count(*) FILTER (xg >= 0.1) AS n_xg_10,
       count(*) FILTER (xg >= 0.3) AS n_xg_30,
       count(DISTINCT player_id) FILTER (result = 'Goal') AS scorers
FROM shots WHERE team_id IS NOT NULL GROUP BY ALL
"""

TOP_COLUMN_VALUES = """
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST))::INT AS rank,
       value, count(*) AS row_count
FROM (
    SELECT unnest(['body_part', 'result', 'situation', 'previous_action', 'player_id']) AS column_name,
           unnest([body_part, result, situation, previous_action, player_id::VARCHAR]) AS value
    FROM shots)
GROUP BY column_name, value QUALIFY rank <= 10
"""

PLAYER_NAME_FIELDS = """
SELECT id, replace(name, '&#039;', '''') AS clean_name, length(clean_name)::INT AS name_length,
       strpos(clean_name, ' ')::INT AS space_at, string_split(clean_name, ' ')[1] AS first_part,
       string_split(clean_name || ' ', ' ')[2] AS second_part, right(clean_name, 3) AS ending,
       md5(clean_name) AS name_md5, concat(clean_name, '#', id) AS label
FROM players
"""
