"""DuckDB SQL equivalents of the queries in `saved_runs`."""

from pitchcast.queries.resimulation_sql import poisson, expand_scorelines_sql
from pitchcast.queries.scoring_sql import FINISHED_MATCHES, OUTCOME_SUMS, VALID_RESULTS
from pitchcast.queries.training_sql import MATCHDAYS

SELECT_BACKTEST = f"""
SELECT league_id, model, date, id AS run_id, version,
       (json ->> '$.parameters.time_window')::INT AS time_window, (json ->> '$.parameters.epsilon')::DOUBLE AS epsilon,
       len(json -> '$.predictions[*]')::INT AS predictions
FROM (SELECT league_id, date, unnest((SELECT list(DISTINCT model) FROM base_backtest)) AS model FROM ({MATCHDAYS}))
LEFT JOIN base_backtest USING (league_id, model, date)
"""

BACKTEST_COVERAGE = """
SELECT DISTINCT CASE WHEN id IS NULL THEN 'rows' WHEN match_id IS NULL THEN 'document' ELSE 'both' END AS stored,
       league_id, model, date
FROM base_backtest FULL JOIN backtest_scoreline USING (league_id, model, date)
"""

MODEL_PARAMS = """
SELECT league_id, model, date, lower(coalesce(pair ->> '$[0][0]', pair ->> '$[0]')) AS kind,
       coalesce(pair ->> '$[0][1]', '') AS team, (pair ->> '$[1]')::DOUBLE AS value
FROM (
    SELECT league_id, model, date, unnest(pairs) AS pair, unnest(range(len(pairs))) AS place
    FROM (SELECT *, json -> '$.parameters.params[*]' AS pairs FROM base_backtest))
WHERE (pair ->> '$[0]') IN ('base', 'home', 'rho') OR (pair ->> '$[0][0]') IN ('Offence', 'Defence')
QUALIFY row_number() OVER (PARTITION BY league_id, model, date, kind, team ORDER BY place DESC) = 1
"""


def _forecast_grid_sql(
    parameters_sql: str, fixtures_sql: str, key: str = "league_id, date"
) -> str:
    """Return SQL for each run's scoreline forecasts of the fixtures joined on `key`.

    `fixtures_sql` must provide the home and away teams as `host` and `guest`.
    """
    resolve_team = "if(map_contains(v, 'offence' || {0}) AND map_contains(v, 'defence' || {0}), {0}, 'Other team')".format
    rates_sql = f"""
    SELECT league_id, model, date, match_id, v['rho'] AS rho, {resolve_team("host")} AS h, {resolve_team("guest")} AS g,
           exp(v['base'] + v['home'] + v['offence' || h] + v['defence' || g]) AS home_rate,
           exp(v['base'] + v['offence' || g] + v['defence' || h]) AS away_rate
    FROM (SELECT league_id, model, date, map_from_entries(list((kind || team, value))) AS v
          FROM ({parameters_sql}) GROUP BY ALL)
    JOIN ({fixtures_sql}) USING ({key})
    WHERE home_rate + away_rate + rho IS NOT NULL
    """
    return f"""
    SELECT *, {poisson("home_goals", "home_rate")} * {poisson("away_goals", "away_rate")}
        * CASE [home_goals, away_goals]
        WHEN [0, 0] THEN 1 - home_rate * away_rate * rho WHEN [0, 1] THEN 1 + home_rate * rho
        WHEN [1, 0] THEN 1 + away_rate * rho WHEN [1, 1] THEN 1 - rho ELSE 1 END AS probability
    FROM ({expand_scorelines_sql(rates_sql)})
    """


_NAMED_FIXTURES = f"SELECT *, home_team_id::VARCHAR AS host, away_team_id::VARCHAR AS guest FROM ({FINISHED_MATCHES})"

PREDICT_SCORELINES = f"""
SELECT league_id, model, date, match_id, home_goals, away_goals, probability
FROM ({_forecast_grid_sql(MODEL_PARAMS, _NAMED_FIXTURES)})
"""

ENSEMBLE_PARAMS = f"""
WITH saved AS ({MODEL_PARAMS})
SELECT league_id, printf('ensemble-%.5f', g) AS model, date, kind, team, ln((1 - g) * exp(a) + g * exp(b)) AS value
FROM (
    SELECT league_id, date, kind, team, one.value AS a, other.value AS b, 0.05 + 0.9 * unnest(range(8)) / 7 AS g
    FROM saved one JOIN saved other USING (league_id, date, kind, team)
    WHERE one.model = 'dixon-coles-0.001568' AND other.model = 'dixon-coles-xg-0.003234')
"""

_TRANSPLANT_PARAMS = f"""
SELECT * REPLACE ('transplant' AS model) FROM ({MODEL_PARAMS}) p
WHERE p.model = if(kind = 'rho', 'dixon-coles-0.001568', 'dixon-coles-xg-0.003234')
"""
_LUMPED_TEAM_TEMPLATE = f"""if((
    SELECT sum((r.home_team_id = f.@)::INT + (r.away_team_id = f.@)::INT) FROM ({VALID_RESULTS}) r
    WHERE r.league_id = f.league_id AND f.date - r.date BETWEEN 1 AND 360) >= 5, f.@::VARCHAR, 'Other team')"""
_LUMPED_FIXTURES = f"""
SELECT *, {_LUMPED_TEAM_TEMPLATE.replace("@", "home_team_id")} AS host, {_LUMPED_TEAM_TEMPLATE.replace("@", "away_team_id")} AS guest
FROM ({FINISHED_MATCHES}) f
"""

RHO_TRANSPLANT = f"""
SELECT league_id, date, match_id, home_rate, away_rate, rho, {OUTCOME_SUMS}
FROM ({_forecast_grid_sql(_TRANSPLANT_PARAMS, _LUMPED_FIXTURES)}) GROUP BY ALL
"""

_LATEST_RUN_FIXTURES = f"""
SELECT *,
       if(model LIKE '%transplant', {_LUMPED_TEAM_TEMPLATE.replace("@", "home_team_id")}, home_team_id::VARCHAR) AS host,
       if(model LIKE '%transplant', {_LUMPED_TEAM_TEMPLATE.replace("@", "away_team_id")}, away_team_id::VARCHAR) AS guest
FROM (
    SELECT id AS match_id, league_id, model, home_team_id, away_team_id, max(date) AS date
    FROM fixtures JOIN (SELECT DISTINCT league_id, model, date FROM every_parameter) USING (league_id)
    WHERE date <= kickoff::DATE GROUP BY ALL) f
"""

FORECAST_FROM_SAVED = f"""
WITH saved AS ({MODEL_PARAMS}),
blended AS ({ENSEMBLE_PARAMS}),
derived AS (
    FROM blended
    UNION ALL SELECT * REPLACE ('dixon-coles-xg-rho-transplant' AS model)
    FROM ({_TRANSPLANT_PARAMS}) SEMI JOIN blended USING (league_id, date)),
every_parameter AS (FROM saved UNION ALL FROM derived ANTI JOIN saved USING (league_id, model, date))
SELECT match_id, league_id, is_result, model, date AS run_date, home_rate, away_rate, rho, {OUTCOME_SUMS}
FROM ({_forecast_grid_sql("FROM every_parameter", _LATEST_RUN_FIXTURES, "league_id, model, date")})
JOIN (SELECT id AS match_id, is_result FROM fixtures) USING (match_id) GROUP BY ALL
"""

TEAM_STRENGTH_RANKINGS = f"""
WITH saved AS ({MODEL_PARAMS}),
ranked AS (
    SELECT league_id, model, date, try_cast(team AS BIGINT) AS team_id, exp(o.value - d.value) AS strength,
           (rank() OVER (PARTITION BY league_id, model, date ORDER BY round(o.value - d.value, 9) DESC))::INT AS rank
    FROM saved o JOIN saved d USING (league_id, model, date, team)
    WHERE o.kind = 'offence' AND d.kind = 'defence' AND team != 'Other team' AND o.value - d.value IS NOT NULL)
SELECT league_id, model, date, team_id, title, strength, rank,
       lag(rank) OVER (PARTITION BY league_id, model, team_id ORDER BY date) AS previous_rank
FROM ranked LEFT JOIN teams ON teams.id = team_id
"""
