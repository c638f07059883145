"""DuckDB SQL equivalents of the queries in `scoring`."""

OUTCOME = """CASE WHEN home_goals > away_goals THEN 'Home win' WHEN home_goals = away_goals THEN 'Draw'
                  WHEN home_goals < away_goals THEN 'Away win' END"""

OUTCOME_SUMS = """
    coalesce(sum(probability) FILTER (home_goals > away_goals), 0) AS p_home,
    coalesce(sum(probability) FILTER (home_goals = away_goals), 0) AS p_draw,
    coalesce(sum(probability) FILTER (home_goals < away_goals), 0) AS p_away
"""

FINISHED_MATCHES = "SELECT id AS match_id, kickoff::DATE AS date, * EXCLUDE (id) FROM fixtures WHERE is_result"
VALID_RESULTS = f"{FINISHED_MATCHES} AND home_goals >= 0 AND away_goals >= 0"


def outcome_probabilities_sql(scorelines_table: str, *extra_columns: str) -> str:
    return f"""
    SELECT league_id, model, date, match_id, {OUTCOME} AS outcome,
           {", ".join(["sum(probability) AS probability", *extra_columns])}
    FROM {scorelines_table} WHERE outcome IS NOT NULL GROUP BY ALL
    """


OUTCOME_PROBABILITIES = outcome_probabilities_sql("backtest_scoreline")

NLL_SCORELINE = f"""
SELECT *, -ln(greatest(probability, 1e-15)) AS loss
FROM (
    SELECT b.league_id, model, b.date, match_id, r.home_goals, r.away_goals,
           coalesce(sum(probability) FILTER (b.home_goals = r.home_goals AND b.away_goals = r.away_goals), 0)
               AS probability
    FROM backtest_scoreline b JOIN ({VALID_RESULTS}) r USING (match_id) GROUP BY ALL)
"""

NLL_OUTCOME = f"""
SELECT *, -ln(greatest(probability, 1e-15)) AS loss
FROM (
    SELECT league_id, model, date, match_id, outcome,
           coalesce(sum(probability) FILTER ({OUTCOME} = outcome), 0) AS probability
    FROM backtest_scoreline JOIN (SELECT match_id, {OUTCOME} AS outcome FROM ({VALID_RESULTS})) USING (match_id)
    GROUP BY ALL)
"""

MODEL_LEADERBOARD = f"""
SELECT *, (rank() OVER (PARTITION BY scope ORDER BY round(outcome_loss, 9)))::INT AS rank
FROM (
    SELECT coalesce(league_id::VARCHAR, 'all') AS scope, model,
           count(*) AS forecasts, avg(o.loss) AS outcome_loss, avg(s.loss) AS scoreline_loss
    FROM ({NLL_OUTCOME}) o JOIN ({NLL_SCORELINE}) s USING (league_id, model, date, match_id)
    GROUP BY GROUPING SETS ((league_id, model), (model)))
"""

FORECAST_CALIBRATION = f"""
WITH forecast AS (
    SELECT league_id, model, date, match_id, actual, {OUTCOME_SUMS}
    FROM backtest_scoreline JOIN (SELECT match_id, {OUTCOME} AS actual FROM ({VALID_RESULTS})) USING (match_id)
    GROUP BY ALL),
stated AS (
    SELECT model, actual, unnest(['Home win', 'Draw', 'Away win']) AS outcome,
           least(greatest(round(unnest([p_home, p_draw, p_away]), 9), 0), 1) AS p
    FROM forecast)
SELECT model, outcome, if(p = 1, 10, floor(10 * p) + 1)::INT AS bin, count(*) AS forecasts,
       avg(p) AS mean_probability, count(*) FILTER (outcome = actual) AS hits, avg((outcome = actual)::INT) AS hit_rate
FROM stated GROUP BY ALL
"""

MODEL_HEAD_TO_HEAD = f"""
WITH scored AS ({NLL_OUTCOME})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS matches, avg(a.loss) AS loss_a, avg(b.loss) AS loss_b,
       count(*) FILTER (a.loss < b.loss - 1e-9) AS a_better, count(*) FILTER (b.loss < a.loss - 1e-9) AS b_better
FROM scored a JOIN scored b USING (league_id, date, match_id) WHERE a.model < b.model GROUP BY ALL
"""

BACKTEST_MODEL_CHOICE = f"""
WITH forecast AS (SELECT league_id, model, date, match_id, {OUTCOME_SUMS} FROM backtest_scoreline GROUP BY ALL),
scored AS (SELECT n.*, r.date AS played FROM ({NLL_OUTCOME}) n JOIN ({VALID_RESULTS}) r USING (match_id)),
candidate AS (
    SELECT f.*, count(*) AS past_forecasts, avg(s.loss) AS past_loss
    FROM forecast f
    JOIN scored s ON (s.league_id, s.model) = (f.league_id, f.model) AND s.date < f.date AND played < f.date
    GROUP BY ALL)
SELECT league_id, date, match_id, count(*) OVER rivals AS candidates, model, past_forecasts, past_loss,
       p_home, p_draw, p_away, loss
FROM candidate LEFT JOIN scored USING (league_id, model, date, match_id)
WINDOW rivals AS (PARTITION BY league_id, date, match_id)
QUALIFY row_number() OVER (rivals ORDER BY round(past_loss, 9), model) = 1
"""
