"""Forecast arbitrary fixtures from saved backtest parameters, without refitting."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.models.definitions import DerivedModel, Model
from pitchcast.models.forecasts import (
    RATE_EXPRS,
    get_fixture_terms,
    build_poisson_forecasts,
    with_rare_teams_grouped,
    join_run_values,
)
from pitchcast.models.parameters import (
    ParentParameters,
    filter_by_models,
    get_parent_coverage,
)
from pitchcast.models.registry import REGISTRY, resolve_model_stages
from pitchcast.operators.selection import (
    with_match_id_and_date,
    select_match_results,
    select_matchdays,
)
from pitchcast.plans.backtest import RunStore
from pitchcast.runtime import materialize
from pitchcast.sources.schemas import RUN_KEY

_TEAM_ID_COLUMNS = ["home_team_id", "away_team_id"]


def forecast_from_saved(
    store: RunStore,
    fixtures: DataFrame,
    models: Collection[str] | None = None,
    history: DataFrame | None = None,
    registry: Mapping[str, Model] = REGISTRY,
) -> DataFrame:
    """Forecast each fixture, played or not, using each model's latest run for its league as of the fixture date.

    Derived models in `registry` use a saved run if there is one, and otherwise derive one wherever all parents have a
    run. `models` filters by name. Models that require a minimum of recent matches per team count them in `history`,
    which defaults to `fixtures`. If the latest run lacks a value there is no forecast, and no fallback to an older run.

    Overwrites and returns `saved_forecast`, where `date` is the run date. Saved runs are not modified.
    """
    runs, parameters = _with_derived_runs(
        materialize(store.saved_parameters()), registry
    )
    if models is not None:
        runs = filter_by_models(runs, models)
    matches = with_match_id_and_date(fixtures).select(
        "league_id", "date", "match_id", "is_result", *_TEAM_ID_COLUMNS
    )
    latest_runs = materialize(get_latest_runs(select_matchdays(matches), runs))
    fixture_runs = join_run_values(matches, latest_runs).selectExpr(
        "* EXCEPT (date, run_date)", "run_date AS date"
    )

    terms = get_fixture_terms(
        parameters,
        _relabel_rare_teams(
            fixture_runs, fixtures if history is None else history, registry
        ),
    )
    forecasts = build_poisson_forecasts(
        terms.selectExpr(*RUN_KEY, "match_id", "is_result", *RATE_EXPRS, "rho")
    )
    return store.warehouse.replace("saved_forecast", forecasts)


def get_latest_runs(matchdays: DataFrame, runs: DataFrame) -> DataFrame:
    """As-of join: for each league and date in `matchdays`, return each model's latest `run_date` up to that date.

    Matchdays and runs are unioned into one window partition per league and model, bounded by the number of dates.
    """
    lookups = matchdays.join(runs.select("league_id", "model").distinct(), "league_id")
    combined = lookups.selectExpr(*RUN_KEY, "true AS asked").union(
        runs.selectExpr(*RUN_KEY, "false")
    )
    run_date_expr = "max(if(asked, NULL, date)) OVER (PARTITION BY league_id, model ORDER BY date) AS run_date"
    return (
        combined.selectExpr("*", run_date_expr)
        .filter("asked AND run_date IS NOT NULL")
        .drop("asked")
    )


def _with_derived_runs(
    parameters: DataFrame, registry: Mapping[str, Model]
) -> tuple[DataFrame, DataFrame]:
    runs = materialize(parameters.select(*RUN_KEY).distinct())
    for stage in resolve_model_stages(
        [name for name, model in registry.items() if isinstance(model, DerivedModel)],
        registry,
    ):
        derivable_runs = get_parent_coverage(runs, stage).filter("size(missing) = 0")
        new_runs = materialize(
            derivable_runs.join(runs, RUN_KEY, "left_anti").select(*RUN_KEY)
        )
        runs = runs.union(new_runs)
        parameters = parameters.unionByName(
            ParentParameters(parameters, stage).derive(stage, new_runs)
        )
    return runs, parameters


def _relabel_rare_teams(
    fixture_runs: DataFrame, history: DataFrame, registry: Mapping[str, Model]
) -> DataFrame:
    """Relabel teams as 'Other team' where the model does not rate them individually on the run date."""
    windows = {
        name: m.time_window
        for name, m in registry.items()
        if isinstance(m, DerivedModel) and m.time_window
    }
    parts = [
        fixture_runs.filter(~F.col("model").isin(*windows)).withColumns(
            {c: F.col(c).cast("string") for c in _TEAM_ID_COLUMNS}
        )
    ]
    for days in set(windows.values()):
        window_fixtures = filter_by_models(
            fixture_runs, [name for name in windows if windows[name] == days]
        )
        # Rows with null goals do not count as appearances, but ensure a count is computed for their date.
        appearances = select_match_results(history).unionByName(
            window_fixtures.drop("model"), allowMissingColumns=True
        )
        parts.append(with_rare_teams_grouped(window_fixtures, appearances, days))
    return reduce(DataFrame.unionByName, parts)
