"""DuckDB SQL equivalents of the `training` queries that do not fit a model."""

from pitchcast.queries.scoring_sql import FINISHED_MATCHES, VALID_RESULTS
from pitchcast.queries.staging_sql import MATCH_XG

MATCHDAYS = f"""
SELECT league_id, date, count(*) AS matches, list(match_id ORDER BY match_id) AS match_ids
FROM ({FINISHED_MATCHES}) WHERE date >= DATE '2015-07-01' GROUP BY ALL
"""


def window_matches(lookback_days: int) -> str:
    return f"""
    SELECT d.date, (d.date - r.date)::INT AS days_ago, r.* EXCLUDE (date)
    FROM ({MATCHDAYS}) d JOIN ({VALID_RESULTS}) r ON r.league_id = d.league_id AND d.date - r.date BETWEEN 1 AND {lookback_days}
    """


SELECT_MATCHES = f"""
SELECT match_id, league_id, season_id, kickoff, h.title AS home_team, a.title AS away_team, home_goals, away_goals,
       x.home_xg AS naive_home_xg, x.away_xg AS naive_away_xg, (DATE '2018-04-01' - date)::INT AS days_ago
FROM ({FINISHED_MATCHES}) JOIN ({MATCH_XG}) x USING (match_id)
JOIN teams h ON h.id = home_team_id JOIN teams a ON a.id = away_team_id
WHERE date < DATE '2018-04-01'
"""

TRAINING_WINDOWS = f"""
SELECT league_id, date, match_id, days_ago, exp(-0.001568 * days_ago) AS weight FROM ({window_matches(730)})
"""

LUMP_RARE_TEAMS = f"""
WITH history AS ({window_matches(730)})
SELECT league_id, date, team_id, sum(counts)::BIGINT AS matches,
       if(sum(counts) >= 5, team_id::VARCHAR, 'Other team') AS label
FROM (
    SELECT league_id, date, unnest([home_team_id, away_team_id]) AS team_id, 1 AS counts FROM history
    UNION ALL
    SELECT league_id, date, unnest([home_team_id, away_team_id]), 0
    FROM ({FINISHED_MATCHES}) SEMI JOIN history USING (league_id, date))
GROUP BY league_id, date, team_id
"""
