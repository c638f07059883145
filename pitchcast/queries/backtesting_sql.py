"""DuckDB reference SQL for the `backtesting` queries that do not require a fitted model."""

from pitchcast.queries.resimulation_sql import poisson, expand_scorelines_sql
from pitchcast.queries.scoring_sql import (
    FINISHED_MATCHES,
    OUTCOME_SUMS,
    outcome_probabilities_sql,
)
from pitchcast.queries.staging_sql import LOADED_SCORELINES
from pitchcast.queries.training_sql import window_matches

BENCHMARK_FORECAST = f"""
SELECT league_id, date, match_id, s.home_goals, s.away_goals, probability
FROM (
    SELECT league_id, date, home_goals, away_goals,
           count(*) / sum(count(*)) OVER (PARTITION BY league_id, date) AS probability
    FROM ({window_matches(730)}) GROUP BY league_id, date, home_goals, away_goals) s
JOIN ({FINISHED_MATCHES}) USING (league_id, date)
"""

BACKTEST_REFRESH = f"""
WITH redone AS (SELECT *, 'benchmark' AS model, true AS refreshed FROM ({BENCHMARK_FORECAST})),
scoreline AS (
    FROM redone UNION ALL BY NAME
    SELECT *, false AS refreshed FROM ({LOADED_SCORELINES}) ANTI JOIN redone USING (league_id, model, date))
{outcome_probabilities_sql("scoreline", "refreshed")}
"""

_SCORING_AVERAGES = f"""
WITH history AS ({window_matches(360)}),
rate AS (
    SELECT league_id, date, team_id, (sum(goals) + 1) / (count(*) + 1) AS rate
    FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id, unnest([home_goals, away_goals]) AS goals
          FROM history)
    GROUP BY ALL)
SELECT f.league_id, f.date, match_id, train_matches, coalesce(h.rate, 1) AS home_rate, coalesce(a.rate, 1) AS away_rate
FROM ({FINISHED_MATCHES}) f
JOIN (SELECT league_id, date, count(*) AS train_matches FROM history GROUP BY ALL) USING (league_id, date)
LEFT JOIN rate h ON (h.league_id, h.date, h.team_id) = (f.league_id, f.date, home_team_id)
LEFT JOIN rate a ON (a.league_id, a.date, a.team_id) = (f.league_id, f.date, away_team_id)
"""

BACKTEST_CUSTOM_MODEL = f"""
SELECT league_id, date, match_id, train_matches, home_rate, away_rate, {OUTCOME_SUMS}
FROM (
    SELECT *, {poisson("home_goals", "home_rate")} * {poisson("away_goals", "away_rate")} AS probability
    FROM ({expand_scorelines_sql(_SCORING_AVERAGES)}))
GROUP BY ALL
"""
