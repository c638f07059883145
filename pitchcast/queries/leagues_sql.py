"""DuckDB SQL equivalents of the queries in `leagues`."""

from pitchcast.queries.resimulation_sql import RESIMULATED_OUTCOMES
from pitchcast.queries.scoring_sql import VALID_RESULTS
from pitchcast.queries.staging_sql import MATCH_XG

_FIXTURE_SIDES = """
SELECT id AS match_id, league_id, season_id, kickoff, kickoff::DATE AS date, is_result,
       unnest([true, false]) AS is_home,
       unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS opponent_id
FROM fixtures
"""

EXPECTED_POINTS_TABLE = f"""
WITH side AS (
    SELECT league_id, season_id, unnest([home_team_id, away_team_id]) AS team_id,
           p_draw, unnest([p_home, p_away]) AS p_win,
           unnest([home_goals, away_goals]) AS scored, unnest([away_goals, home_goals]) AS conceded
    FROM ({RESIMULATED_OUTCOMES}) JOIN ({VALID_RESULTS}) USING (match_id))
SELECT *, (rank() OVER (
    PARTITION BY league_id, season_id
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INT AS position
FROM (
    SELECT league_id, season_id, team_id, count(*) AS played,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
           sum(CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END)::BIGINT AS points,
           sum(3 * p_win + p_draw) AS expected_points
    FROM side GROUP BY ALL)
"""

TEAM_FORM = f"""
WITH side AS (
    SELECT *, if(is_home, home_xg, away_xg) AS own, if(is_home, away_xg, home_xg) AS other
    FROM ({_FIXTURE_SIDES}) JOIN ({MATCH_XG}) USING (match_id))
SELECT f.match_id, f.is_home, f.team_id, count(h.match_id) AS matches,
       weighted_avg(h.own, exp(-0.0065 * (f.date - h.date))) AS xg_for,
       weighted_avg(h.other, exp(-0.0065 * (f.date - h.date))) AS xg_against
FROM side f LEFT JOIN (FROM side WHERE is_result) h
    ON h.league_id = f.league_id AND h.team_id = f.team_id AND h.date < f.date AND h.date >= f.date - 360
GROUP BY f.match_id, f.is_home, f.team_id
"""

LEAGUE_TURNOVER = f"""
WITH later AS (
    SELECT DISTINCT league_id, try_cast(name AS INT) AS season, team_id
    FROM ({_FIXTURE_SIDES}) JOIN base_season ON id = season_id),
earlier AS (SELECT * REPLACE (season + 1 AS season) FROM later)
SELECT * FROM (
    SELECT *, 'stayed' AS status FROM (FROM later INTERSECT FROM earlier)
    UNION ALL SELECT *, 'joined' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'left' FROM (FROM earlier EXCEPT FROM later))
SEMI JOIN later USING (league_id, season) SEMI JOIN earlier USING (league_id, season)
"""

SCHEDULE_COMPONENTS = f"""
WITH RECURSIVE link AS (SELECT DISTINCT team_id, opponent_id, league_id FROM ({_FIXTURE_SIDES}) WHERE is_result),
reach AS (
    SELECT DISTINCT team_id, team_id AS origin FROM link
    UNION SELECT opponent_id, origin FROM reach JOIN link USING (team_id) WHERE origin < opponent_id),
member AS (SELECT team_id, min(origin) AS component FROM reach GROUP BY ALL)
SELECT * FROM member JOIN (
    SELECT component, count(DISTINCT team_id) AS teams, count(DISTINCT league_id) AS leagues
    FROM member JOIN link USING (team_id) GROUP BY ALL) USING (component)
"""

LEAGUE_CALENDAR = """
SELECT d.league_id, date_day, count(id) AS scheduled, count(*) FILTER (is_result) AS finished,
       (coalesce(sum(home_goals) FILTER (is_result), 0)
        + coalesce(sum(away_goals) FILTER (is_result), 0))::BIGINT AS goals
FROM (
    SELECT league_id, unnest(generate_series(min(kickoff)::DATE, max(kickoff)::DATE, INTERVAL 1 DAY))::DATE AS date_day
    FROM fixtures GROUP BY league_id) d
LEFT JOIN fixtures f ON f.league_id = d.league_id AND kickoff::DATE = date_day
GROUP BY ALL
"""

REST_PERIODS = f"""
SELECT match_id, is_home, team_id,
       date_diff('hour', previous, kickoff) AS hours, date_diff('day', previous, kickoff) AS days,
       (days + dayofweek(previous)) // 7 AS weeks,
       date_diff('month', previous, kickoff) AS months, date_diff('year', previous, kickoff) AS years,
       date_trunc('week', kickoff)::TIMESTAMP AS week_start, last_day(kickoff) AS month_end,
       last_day(date_trunc('quarter', kickoff) + INTERVAL 2 MONTH) AS quarter_end,
       kickoff + INTERVAL 72 HOUR AS rested_at
FROM (SELECT *, lag(kickoff) OVER (PARTITION BY team_id ORDER BY kickoff, match_id, is_home DESC) AS previous
      FROM ({_FIXTURE_SIDES}))
"""

TRAVEL_DISTANCES = """
SELECT f.id AS match_id, away_team_id,
       2 * 3961 * asin(sqrt(pow(sin(radians(a.lat - h.lat) / 2), 2)
           + cos(radians(h.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - h.lon) / 2), 2))) AS miles,
       miles * 1.60934 AS km
FROM fixtures f LEFT JOIN teams h ON h.id = home_team_id LEFT JOIN teams a ON a.id = away_team_id
"""

UNPIVOT_FIXTURES = """
SELECT id, league_id,
       unnest(['home_goals', 'away_goals', 'home_xg', 'away_xg', 'forecast_h', 'forecast_d', 'forecast_a'])
           AS field_name,
       unnest([home_goals, away_goals, home_xg, away_xg, forecast_h, forecast_d, forecast_a]) AS value
FROM fixtures
"""
