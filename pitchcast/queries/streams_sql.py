"""DuckDB SQL equivalents of the final tables returned by the `streams` queries."""

from pitchcast.queries.landing_sql import PAYLOAD_RECORDS, LATEST_PAGES, PAGES
from pitchcast.queries.resimulation_sql import resimulated_grid_sql
from pitchcast.queries.scoring_sql import OUTCOME_SUMS, VALID_RESULTS
from pitchcast.queries.staging_sql import PREDICTIONS, STAGE_SHOT

STREAM_LAND_PAGES = f"SELECT kind, doc_key, fetch_id, fetched_at, len({PAYLOAD_RECORDS}) AS records FROM ({LATEST_PAGES})"

STREAM_PAGE_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'no_data') AS no_data,
       count(*) FILTER (status = 'bad_json') AS bad_json, count(*) FILTER (status = 'other_page') AS other_page
FROM ({PAGES}) GROUP BY ALL
"""

STREAM_STAGE_SHOTS = f"""
SELECT match_id, count(*) AS shots, count(*) FILTER (is_home) AS home_shots, count(team_id) AS with_team,
       coalesce(sum(xg), 0) AS xg
FROM ({STAGE_SHOT}) GROUP BY ALL
"""

STREAM_MATCH_XG = """
SELECT match_id, count(*) FILTER (is_home) AS home_shots, count(*) FILTER (NOT is_home) AS away_shots,
       coalesce(sum(xg) FILTER (is_home), 0) AS home_xg, coalesce(sum(xg) FILTER (NOT is_home), 0) AS away_xg,
       max(minute) AS last_minute
FROM (SELECT DISTINCT * FROM shots) GROUP BY ALL
"""

STREAM_RESIMULATED_OUTCOMES = f"""
WITH delivered AS (SELECT DISTINCT * FROM shots),
seen AS (SELECT match_id, count(*) AS shots FROM delivered GROUP BY ALL)
SELECT * FROM seen
LEFT JOIN (SELECT match_id, {OUTCOME_SUMS} FROM ({resimulated_grid_sql("FROM seen", "delivered")}) GROUP BY ALL)
USING (match_id)
"""

STREAM_FORECAST_SCORES = f"""
SELECT league_id, model, count(*) AS forecasts, avg(-ln(greatest(chance, 1e-15))) AS mean_loss, max(date) AS last_date
FROM (
    SELECT p.league_id, model, p.date, coalesce(list_sum([
        (e ->> 'probability')::DOUBLE FOR e IN scorelines
        IF sign((e ->> 'home_goals')::INT - (e ->> 'away_goals')::INT) = sign(home_goals - away_goals)]), 0) AS chance
    FROM ({PREDICTIONS}) p JOIN ({VALID_RESULTS}) USING (match_id))
GROUP BY ALL
"""
