"""Build match forecasts from model parameters.

A forecast is one row per run and fixture with the outcome probabilities `p_home`, `p_draw` and `p_away`. Its
scoreline distribution is stored either as the three values that define all 676 scorelines (`home_rate`, `away_rate`,
`rho`) or as an explicit array, `scorelines`. The full grid is only expanded when needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.poisson import score_probability, dixon_coles_tau
from pitchcast.functions.scorelines import (
    outcome_probability,
    scoreline_outcome_probabilities,
    log_loss,
    poisson_outcome_probabilities,
    scoreline_to_outcome,
)
from pitchcast.models.parameters import SHARED_KINDS, TEAM_KINDS
from pitchcast.operators.resimulation import (
    build_scoreline_grid,
    with_poisson_distributions,
)
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.skew import salted_join
from pitchcast.operators.windows import OTHER_TEAM, count_recent_appearances, team_label
from pitchcast.runtime import repartition_by_hash, repartition_by_range
from pitchcast.sources.schemas import FORECAST_KEY, RUN_SORT_COLUMNS

FIXTURE_COLUMNS = ["league_id", "date", "match_id", "home_team_id", "away_team_id"]
# Salt matchdays with more fixtures than this when joining to their runs, as each fixture fans out to many rows.
FIXTURES_PER_SALT = 20_000

# The seven parameters that a fixture's forecast depends on, and the goal rates computed from them.
TERM_COLUMNS = [
    *SHARED_KINDS,
    *(f"{role}_{kind}" for role in ("host", "guest") for kind in TEAM_KINDS),
]
RATE_EXPRS = [
    "exp(base + home + host_offence + guest_defence) AS home_rate",
    "exp(base + guest_offence + host_defence) AS away_rate",
]

Derivation = Callable[[DataFrame], DataFrame]


def get_fixture_terms(
    parameters: DataFrame, fixtures: DataFrame, derive: Derivation | None = None
) -> DataFrame:
    """Return the `TERM_COLUMNS` for each fixture and each model that ran on its league and date.

    A team missing its offence or defence falls back to 'Other team' for both. Rows that still have a null term are
    dropped. All fixture columns are kept except the two team ids. If `fixtures` has a `model` column, each fixture
    is joined to that model only.

    When many models are derived from the same `parameters`, `derive` adds `model` and `value` after the join to the
    fixtures, so the join and the following shuffle cost no more than for a single model.
    """
    passthrough_cols = [
        name
        for name in fixtures.columns
        if name not in ("home_team_id", "away_team_id")
    ]
    roles = fixtures.selectExpr(
        *passthrough_cols,
        f"""stack(4, 'host', string(home_team_id), 'guest', string(away_team_id), 'other', '{OTHER_TEAM}', 'all', '')
            AS (role, team)""",
    )

    def value_sql(role: str, kind: str) -> str:
        return f"max(if(role = '{role}' AND kind = '{kind}', value, NULL))"

    term_exprs = [f"{value_sql('all', kind)} AS {kind}" for kind in SHARED_KINDS] + [
        f"if(count_if(role = '{role}') = 2, {value_sql(role, kind)}, {value_sql('other', kind)}) AS {role}_{kind}"
        for role in ("host", "guest")
        for kind in TEAM_KINDS
    ]
    join_keys = [
        name for name in ("league_id", "model", "date", "team") if name in roles.columns
    ]
    joined = salted_join(
        roles, parameters, join_keys, ["match_id"], rows_per_salt=FIXTURES_PER_SALT
    )
    if derive is not None:
        joined = derive(repartition_by_hash(joined, "match_id"))
    fixture_terms = joined.groupBy(*dict.fromkeys(["model", *passthrough_cols])).agg(
        *map(F.expr, term_exprs)
    )
    return fixture_terms.filter(
        " AND ".join(f"{term} IS NOT NULL" for term in TERM_COLUMNS)
    )


def join_run_values(fixtures: DataFrame, run_values: DataFrame) -> DataFrame:
    """Join fixtures to `run_values` on league and date, salting large matchdays to avoid skew."""
    return salted_join(
        fixtures,
        run_values,
        ["league_id", "date"],
        ["match_id"],
        rows_per_salt=FIXTURES_PER_SALT,
    )


def compute_fixture_rates(
    parameters: DataFrame, fixtures: DataFrame, derive: Derivation | None = None
) -> DataFrame:
    """Compute `home_rate`, `away_rate` and `rho` for each run and fixture."""
    return get_fixture_terms(
        parameters, fixtures.selectExpr(*FIXTURE_COLUMNS), derive
    ).selectExpr(*FORECAST_KEY, *RATE_EXPRS, "rho")


def with_rare_teams_grouped(
    fixtures: DataFrame, finished: DataFrame, days: int
) -> DataFrame:
    """Relabel teams in the finished `fixtures` as 'Other team' if they have too few appearances in the last `days`.

    Both sides of the join grow with the number of matches and use far more memory than their shuffle size suggests,
    so this uses a sort-merge join with an explicit partition count instead of a broadcast.
    """
    labels = count_recent_appearances(finished, days).select(
        "league_id", "date", "team_id", team_label().alias("label")
    )
    for team_col in ("home_team_id", "away_team_id"):
        join_keys = ["league_id", "date", team_col]
        fixtures = repartition_by_hash(fixtures, *join_keys).join(
            repartition_by_hash(labels.toDF(*join_keys, "label"), *join_keys).hint(
                "merge"
            ),
            join_keys,
        )
        fixtures = fixtures.selectExpr(
            f"* EXCEPT ({team_col}, label)", f"label AS {team_col}"
        )
    return fixtures


def build_poisson_forecasts(rates: DataFrame) -> DataFrame:
    """Add outcome probabilities from `home_rate` and `away_rate`. `rho` defaults to 0 (independent goals)."""
    if "rho" not in rates.columns:
        rates = rates.withColumn("rho", F.lit(0.0))
    probabilities = rates.withColumn(
        "chances", poisson_outcome_probabilities("home_rate", "away_rate", "rho")
    )
    return probabilities.selectExpr("* EXCEPT (chances)", "chances.*")


def build_scoreline_forecasts(scorelines: DataFrame) -> DataFrame:
    """Add outcome probabilities from an array of `scorelines` (`home_goals`, `away_goals`, `probability`)."""
    probabilities = scorelines.withColumn(
        "chances", scoreline_outcome_probabilities("scorelines")
    )
    return probabilities.selectExpr("* EXCEPT (chances)", "chances.*")


def build_poisson_grid(rates: DataFrame) -> DataFrame:
    """Return one row per forecast and scoreline, for 0 to 25 goals a side, without clipping or renormalising."""
    return _expand_rates_to_scorelines(
        repartition_by_hash(
            rates.selectExpr(*FORECAST_KEY, "home_rate", "away_rate", "rho"),
            "match_id",
            "model",
        )
    )


def with_losses(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add the leaderboard log losses, `loss` (scoreline) and `outcome_loss`, to rate-based or array-based forecasts.

    Only the actual scoreline is evaluated, so a parameter sweep can be scored without expanding its grids.
    """
    results = select_match_results(fixtures).select(
        "match_id", "home_goals", "away_goals"
    )
    is_actual = "cell.home_goals = home_goals AND cell.away_goals = away_goals"
    lookup_sql = f"aggregate(scorelines, 0D, (sum, cell) -> sum + if({is_actual}, coalesce(cell.probability, 0), 0))"
    probability = F.expr(f"coalesce({lookup_sql}, {score_probability()})")
    joined = forecasts.join(results, "match_id").withColumn(
        "outcome", scoreline_to_outcome()
    )
    return joined.withColumns(
        {
            "loss": log_loss(probability),
            "outcome_loss": log_loss(outcome_probability("outcome")),
        }
    )


def explode_forecast_scorelines(forecasts: DataFrame) -> DataFrame:
    """Explode rate-based and array-based forecasts into `backtest_scoreline` rows, ordering them before the fan-out."""
    subsets = forecasts.filter("scorelines IS NOT NULL"), forecasts.filter(
        "scorelines IS NULL"
    )
    array_based, rate_based = (
        repartition_by_range(df, *RUN_SORT_COLUMNS, "match_id") for df in subsets
    )
    return array_based.selectExpr(*FORECAST_KEY, "inline(scorelines)").union(
        _expand_rates_to_scorelines(rate_based)
    )


def _expand_rates_to_scorelines(rates: DataFrame) -> DataFrame:
    return build_scoreline_grid(with_poisson_distributions(rates)).selectExpr(
        *FORECAST_KEY,
        "home_goals",
        "away_goals",
        f"{dixon_coles_tau()} * probability AS probability",
    )
