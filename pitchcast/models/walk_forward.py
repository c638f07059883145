"""Walk-forward evaluation: for each matchday, train on the preceding days and forecast its fixtures.

Leagues, dates and fitted models are used as keys in a few large joins and aggregations instead of being looped over.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.functions.columns import sql_string_literal
from pitchcast.models.definitions import (
    DerivedModel,
    DixonColes,
    LocalModelAdapter,
    Model,
    TrainedModel,
)
from pitchcast.models.evidence import TrainingData
from pitchcast.models.fitting import RunPlan, fit_strengths
from pitchcast.models.forecasts import (
    FIXTURE_COLUMNS,
    compute_fixture_rates,
    build_poisson_forecasts,
    with_rare_teams_grouped,
)
from pitchcast.models.local import run_local_model
from pitchcast.models.parameters import (
    ParentParameters,
    case_by_model,
    filter_by_models,
)
from pitchcast.operators.reshape import conform_to_schema
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.windows import TrainingWindows
from pitchcast.runtime import run_concurrently, materialize
from pitchcast.sources.schemas import RUN_KEY, TABLES
from pitchcast.sources.warehouse import empty_table


@dataclass(frozen=True)
class RunOutputs:
    """Run results matching the schemas of the `model_run`, `model_parameter` and `model_forecast` tables."""

    runs: DataFrame
    parameters: DataFrame
    forecasts: DataFrame


def train_and_forecast(
    history: TrainingData,
    plan: RunPlan,
    models: Mapping[str, TrainedModel],
    fixtures: DataFrame,
) -> RunOutputs:
    """Train the planned runs and forecast the `fixtures` for each run's league and `date`."""
    fixtures = fixtures.selectExpr(*FIXTURE_COLUMNS)
    runs, parameters, forecasts = [], [], []
    if dixon_coles_models := {
        name: model for name, model in models.items() if isinstance(model, DixonColes)
    }:
        fits = fit_strengths(history, plan, dixon_coles_models, fixtures=fixtures)
        runs.append(fits.runs)
        parameters.append(fits.parameters)
        forecasts.append(build_poisson_forecasts(fits.rates))
    for name, model in models.items():
        if isinstance(model, LocalModelAdapter):
            model_runs, predictions = run_local_model(
                name, model, plan, select_match_results(history.fixtures), fixtures
            )
            runs.append(model_runs)
            forecasts.append(predictions)
        elif name not in dixon_coles_models:
            model_runs = filter_by_models(plan.rows, [name])
            windows = TrainingWindows(
                model_runs.drop("model"),
                select_match_results(history.fixtures),
                model.time_window,
            )
            predictions = model.predict(
                model.fit(windows),
                fixtures.join(model_runs, ["league_id", "date"], "left_semi"),
            )
            runs.append(model_runs)
            forecasts.append(
                predictions.selectExpr("*", f"{sql_string_literal(name)} AS model")
            )
    return _assemble_run_outputs(models, runs, parameters, forecasts)


def derive_and_forecast(
    saved_parameters: DataFrame,
    runs: DataFrame,
    models: Mapping[str, DerivedModel],
    finished_matches: DataFrame | None = None,
) -> RunOutputs:
    """Compute `runs` of derived models from their parents' saved parameters, without refitting.

    If `finished_matches` is given, each run forecasts the matches for its league and date. Fixtures are joined to the
    parent parameters once, regardless of how many models are derived from them.
    """

    def prepare_fixtures(window_days: int | None) -> DataFrame:
        fixtures = finished_matches.selectExpr(*FIXTURE_COLUMNS)
        return (
            materialize(
                with_rare_teams_grouped(fixtures, finished_matches, window_days)
            )
            if window_days
            else fixtures
        )

    windows = (
        []
        if finished_matches is None
        else list(dict.fromkeys(model.time_window for model in models.values()))
    )
    parents, *fixtures_per_window = run_concurrently(
        runs.sparkSession,
        partial(ParentParameters, saved_parameters, models),
        *(partial(prepare_fixtures, window_days) for window_days in windows),
    )
    rates, forecasts = [], []
    for window_days, fixtures in zip(windows, fixtures_per_window, strict=True):
        window_models = {
            name: model
            for name, model in models.items()
            if model.time_window == window_days
        }
        rates.append(
            compute_fixture_rates(
                parents.rows, fixtures, partial(parents.values, window_models)
            )
        )
    if rates:
        forecasts.append(
            build_poisson_forecasts(
                reduce(DataFrame.union, rates).join(runs, RUN_KEY, "left_semi")
            )
        )
    return _assemble_run_outputs(
        models, [runs.select(*RUN_KEY)], [parents.derive(models, runs)], forecasts
    )


def forecast_from_parameters(
    parameters: DataFrame,
    runs: DataFrame,
    models: Mapping[str, DixonColes],
    fixtures: DataFrame,
) -> RunOutputs:
    """Return fitted `runs` with their existing `parameters` and new forecasts for the `fixtures` on their dates."""
    return _assemble_run_outputs(
        models,
        [runs],
        [parameters],
        [build_poisson_forecasts(compute_fixture_rates(parameters, fixtures))],
    )


def _assemble_run_outputs(
    models: Mapping[str, Model],
    runs: list[DataFrame],
    parameters: list[DataFrame],
    forecasts: list[DataFrame],
) -> RunOutputs:
    settings_sql = case_by_model(
        {
            name: sql_string_literal(json.dumps(model.describe()))
            for name, model in models.items()
        }
    )
    runs_with_settings = [
        (
            df
            if "settings" in df.columns
            else df.withColumn("settings", F.expr(settings_sql))
        )
        for df in runs
    ]
    tables = {
        "model_run": runs_with_settings,
        "model_parameter": parameters,
        "model_forecast": forecasts,
    }
    return RunOutputs(
        *(
            _union_with_schema(runs[0].sparkSession, table, dfs)
            for table, dfs in tables.items()
        )
    )


def _union_with_schema(
    spark: SparkSession, table: str, dfs: list[DataFrame]
) -> DataFrame:
    empty_df = empty_table(spark, StructType.fromDDL(TABLES[table]))
    return (
        reduce(
            DataFrame.union,
            (conform_to_schema(df, dict(empty_df.dtypes)) for df in dfs),
        )
        if dfs
        else empty_df
    )
