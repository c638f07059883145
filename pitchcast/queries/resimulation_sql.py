"""DuckDB SQL equivalents of the queries in `resimulation`."""

from pitchcast.queries.scoring_sql import (
    FINISHED_MATCHES,
    OUTCOME,
    OUTCOME_SUMS,
    VALID_RESULTS,
)
from pitchcast.queries.staging_sql import MATCH_XG, STAGE_RESIMULATION


def goal_pmf_sql(source_sql: str) -> str:
    """Return SQL that replaces the `chances` list in `source_sql` with `pmf`, the probabilities of 0, 1, ... goals."""
    return f"""
    WITH RECURSIVE fold AS (
        SELECT *, [1::DOUBLE] AS pmf FROM ({source_sql})
        UNION ALL
        SELECT * REPLACE (
            chances[2:] AS chances,
            list_transform(list_zip(pmf || [0], [0] || pmf), lambda z: z[1] * (1 - chances[1]) + z[2] * chances[1])
                AS pmf)
        FROM fold WHERE len(chances) > 0)
    SELECT * EXCLUDE (chances) FROM fold WHERE coalesce(len(chances), 0) = 0
    """


def resimulated_grid_sql(matches_sql: str, shots_table: str) -> str:
    """Return SQL for all 676 scorelines of each match whose shots all have a valid xG."""
    xg_by_side_sql = f"""
    SELECT match_id, side, list(greatest(xg, 0.0001)) FILTER (s.id IS NOT NULL AND (is_home IS TRUE) = side) AS chances
    FROM (SELECT match_id, unnest([true, false]) AS side FROM ({matches_sql})) LEFT JOIN {shots_table} s USING (match_id)
    WHERE match_id NOT IN (SELECT match_id FROM {shots_table} WHERE xg IS NULL OR xg > 1) GROUP BY ALL
    """
    return f"""
    WITH counts AS (
        SELECT match_id, side, goals::INT AS goals, coalesce(pmf[goals + 1], 0) AS chance
        FROM (SELECT *, unnest(range(26)) AS goals FROM ({goal_pmf_sql(xg_by_side_sql)})))
    SELECT match_id, h.goals AS home_goals, a.goals AS away_goals,
           h.chance AS home_probability, a.chance AS away_probability, h.chance * a.chance AS probability
    FROM counts h JOIN counts a USING (match_id) WHERE h.side AND NOT a.side
    """


def poisson(goals: str, rate: str) -> str:
    return f"(exp(-{rate}) * pow({rate}, {goals}) / gamma({goals} + 1))"


def expand_scorelines_sql(source_sql: str) -> str:
    return f"""
    SELECT *, unnest(range(26))::INT AS away_goals
    FROM (SELECT *, unnest(range(26))::INT AS home_goals FROM ({source_sql}))
    """


def _resimulation_report_sql(pending_predicate: str) -> str:
    return f"""
    WITH pending AS (SELECT match_id FROM ({FINISHED_MATCHES}) WHERE {pending_predicate}),
    fresh AS (
        SELECT match_id, count(*) AS scorelines, {OUTCOME_SUMS}
        FROM ({RESIMULATE_MATCHES}) SEMI JOIN pending USING (match_id) GROUP BY ALL),
    stale AS (
        SELECT match_id, any_value(json_array_length(json))::BIGINT, {OUTCOME_SUMS}
        FROM base_resimulation ANTI JOIN fresh USING (match_id) LEFT JOIN ({STAGE_RESIMULATION}) USING (match_id)
        GROUP BY ALL)
    SELECT match_id,
           CASE WHEN match_id NOT IN (FROM pending) THEN 'kept'
                WHEN match_id NOT IN (SELECT match_id FROM fresh) THEN 'rejected'
                WHEN match_id IN (SELECT match_id FROM base_resimulation) THEN 'replaced'
                ELSE 'inserted' END AS action,
           scorelines, p_home, p_draw, p_away
    FROM (FROM fresh UNION ALL FROM stale) FULL JOIN pending USING (match_id)
    """


_VALID_SIDES = """
SELECT match_id, is_home, list(xg) AS chances FROM shots WHERE is_home IS NOT NULL
GROUP BY ALL HAVING count(*) = count(*) FILTER (xg BETWEEN 0 AND 1)
"""

GOAL_DISTRIBUTIONS = f"""
SELECT *, sum(pmf) OVER (PARTITION BY match_id, is_home ORDER BY goals) AS cdf,
       sum(pmf) OVER (PARTITION BY match_id, is_home ORDER BY goals DESC) AS p_value
FROM (SELECT match_id, is_home, unnest(range(len(pmf)))::INT AS goals, unnest(pmf) AS pmf FROM ({goal_pmf_sql(_VALID_SIDES)}))
"""

RESIMULATE_MATCHES = f"""
SELECT * FROM ({resimulated_grid_sql(FINISHED_MATCHES, "shots")}) WHERE probability > 0 OR home_goals < 5 AND away_goals < 5
"""

RESIMULATED_OUTCOMES = f"""
SELECT *, CASE outcome WHEN 'Home win' THEN p_home WHEN 'Draw' THEN p_draw WHEN 'Away win' THEN p_away END AS p_actual
FROM (SELECT match_id, {OUTCOME_SUMS} FROM ({RESIMULATE_MATCHES}) GROUP BY ALL)
LEFT JOIN (SELECT match_id, {OUTCOME} AS outcome FROM ({VALID_RESULTS})) USING (match_id)
"""

POISSON_SCORELINES = f"""
SELECT match_id, home_goals, away_goals,
       {poisson("home_goals", "home_xg")} * {poisson("away_goals", "away_xg")} AS probability
FROM ({expand_scorelines_sql(MATCH_XG)}) SEMI JOIN ({FINISHED_MATCHES}) USING (match_id)
WHERE home_xg >= 0 AND away_xg >= 0 AND probability > 0.01
"""

SOFT_LABEL_ROWS = f"""
SELECT match_id, league_id, date, home_team_id, away_team_id, r.home_goals, r.away_goals, probability
FROM ({RESIMULATE_MATCHES}) r JOIN ({FINISHED_MATCHES}) USING (match_id) WHERE probability >= 0.01
"""

SELECT_RESIMULATIONS = f"""
SELECT r.*, home_team_id, away_team_id
FROM ({STAGE_RESIMULATION}) r JOIN ({FINISHED_MATCHES}) USING (match_id) WHERE probability >= 0.01
"""

RESIMULATE_MISSING = _resimulation_report_sql(
    "match_id NOT IN (SELECT match_id FROM base_resimulation)"
)

RESIMULATE_REFRESH = _resimulation_report_sql("true")
