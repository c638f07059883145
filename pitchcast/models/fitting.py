"""Fit Dixon-Coles models for every league, date and model of a backtest in one job.

Training windows for neighbouring dates overlap almost entirely, so runs are grouped into *blocks* of nearby dates.
Each match is shuffled once per block rather than once per run and model, and the task slices each window from its
block. Larger leagues get shorter blocks to balance task cost; a minimum block length limits how often a match is
shuffled. If a run's window is too large for one task, its pairings are computed from running sums instead and it is
fitted by the distributed solver.

The fixtures to forecast are also shuffled with their block. There are far fewer fixtures than parameters, and this
avoids a join on the parameter table.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchcast.functions.columns import sql_string_literal
from pitchcast.models import forecasts
from pitchcast.models.blocks import (
    NO_DATA_SOLUTION,
    FIT_WITH_RATES_SCHEMA,
    ModelSpec,
    fit_block,
    with_log_rates,
)
from pitchcast.models.definitions import DixonColes, TrainedModel
from pitchcast.models.distributed import solve_distributed
from pitchcast.models.evidence import TrainingData, build_training_matches
from pitchcast.models.likelihood import SufficientStats
from pitchcast.models.newton import SolverConfig
from pitchcast.models.parameters import (
    case_by_model,
    filter_by_models,
    build_parameter_rows,
)
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.skew import prefilter_by_keys
from pitchcast.operators.windows import (
    OTHER_TEAM,
    TrainingWindows,
    select_runs_with_history,
)
from pitchcast.runtime import materialize, snapshot, repartition_by_hash
from pitchcast.sources.schemas import FORECAST_KEY, RUN_KEY

logger = logging.getLogger(__name__)

# Maximum window size for a single-task fit. At this size the arrays take a few hundred megabytes.
MAX_TASK_MATCHES = 500_000

# Work is measured as matches per window, summed over runs. Blocks are sized so that daily runs of every model
# would total at most _BLOCK_WORK, and each task gets about _WORK_PER_TASK.
_BLOCK_WORK = 1_000_000
_WORK_PER_TASK = 600_000
_MAX_TASKS = 100_000
_WORK_PER_BATCH = 5_000_000_000
_MAX_BLOCK_DAYS = 128
_MIN_FIT_BLOCK_DAYS = 16
_BLOCK_KEY = ["league_id", "days", "block_days", "block"]
_SLOT_DAYS = 16
_MATCHDAY_KEY = ["league_id", "date"]
_RUN_COLUMNS = [*RUN_KEY, "matches", "day"]

REPORT_COLUMNS = ["converged", "constrained", "iterations", "gap"]


@dataclass(frozen=True)
class RunPlan:
    """The runs to compute, with each run's window size in the `matches` column.

    `largest` is the maximum window size and `work` is the total. `earliest` and `latest` are None if there are no runs.
    """

    rows: DataFrame
    count: int
    earliest: dt.date | None
    latest: dt.date | None
    largest: int
    work: int


class FitResults(NamedTuple):
    """`runs` holds each run's window size and convergence diagnostics; `parameters` is the long-format parameter table.

    `rates` is equivalent to `compute_fixture_rates` applied to those parameters and the fixtures to forecast.
    """

    runs: DataFrame
    parameters: DataFrame
    rates: DataFrame


def plan_runs(
    fixtures: DataFrame,
    dates: DataFrame,
    models: Mapping[str, TrainedModel],
    saved: DataFrame | None = None,
) -> RunPlan:
    """Plan one run per model for each league and date in `dates`, skipping empty windows and runs already in `saved`."""
    runs_per_window = []
    for days in sorted({model.time_window for model in models.values()}):
        model_names = ", ".join(
            sql_string_literal(name)
            for name, model in models.items()
            if model.time_window == days
        )
        runs = select_runs_with_history(dates, select_match_results(fixtures), days)
        runs_per_window.append(
            runs.selectExpr(
                "league_id",
                f"explode(array({model_names})) AS model",
                "date",
                "matches",
            )
        )
    runs = reduce(DataFrame.union, runs_per_window)
    if saved is not None:
        runs = runs.join(filter_by_models(saved, models), RUN_KEY, "left_anti")
    return _materialize_plan(runs)


def fit_strengths(
    history: TrainingData,
    plan: RunPlan,
    models: Mapping[str, DixonColes],
    max_task_matches: int = MAX_TASK_MATCHES,
    search: SolverConfig = SolverConfig(),
    fixtures: DataFrame | None = None,
) -> FitResults:
    """Fit the planned runs of `models` and compute goal rates for any `fixtures` with each run's league and `date`.

    Teams with too few appearances in a window share the parameters of 'Other team', which are present in every run
    and 0 if unused. Offence and defence strengths each sum to 0. A run is marked `constrained` and gets finite
    fallback values if its likelihood has no valid maximum, e.g. when a team never scored or the optimal rho would
    make a probability negative. `max_task_matches` only controls whether a run is fitted in one task or distributed.
    """
    sources = list(
        dict.fromkeys(
            (model.evidence, model.min_probability) for model in models.values()
        )
    )
    stats_offsets = {
        source: index * len(SufficientStats._fields)
        for index, source in enumerate(sources)
    }
    specs = {
        name: ModelSpec(
            model.time_window,
            model.epsilon,
            stats_offsets[model.evidence, model.min_probability],
        )
        for name, model in models.items()
    }
    match_results = select_match_results(history.fixtures).where(
        _in_training_range(plan, specs)
    )
    matches, runs = build_training_matches(
        match_results, history, sources
    ), filter_by_models(plan.rows, models)
    fixtures = (match_results.limit(0) if fixtures is None else fixtures).select(
        *forecasts.FIXTURE_COLUMNS
    )
    if plan.largest <= max_task_matches:
        return _fit_in_tasks(matches, runs, fixtures, specs, search, plan.work)
    matches = materialize(matches)
    small_fits = _fit_in_tasks(
        matches,
        runs.where(f"matches <= {max_task_matches}"),
        fixtures,
        specs,
        search,
        plan.work,
    )
    large_run_batches = split_plan(
        _materialize_plan(runs.where(f"matches > {max_task_matches}")), _WORK_PER_BATCH
    )
    parts = [
        small_fits,
        *(
            _fit_distributed(matches, batch, fixtures, specs, search, max_task_matches)
            for batch in large_run_batches
        ),
    ]
    return FitResults(
        *(reduce(DataFrame.unionByName, tables) for tables in zip(*parts, strict=True))
    )


def split_plan(plan: RunPlan, work: int) -> Iterator[RunPlan]:
    """Split `plan` by consecutive date ranges into batches of about `work` each. Every run is in exactly one batch."""
    batches = (
        [plan]
        if plan.work <= work
        else map(_materialize_plan, _batch_runs_by_date(plan, work))
    )
    return (batch for batch in batches if batch.count)


def with_blocks(
    runs: DataFrame, window_days_by_model: Mapping[str, int], min_block_days: int = 1
) -> DataFrame:
    """Add each run's epoch `day`, its model's window length as `days`, and its `block_days` and `block`.

    Block lengths are powers of two, so runs of similar size independently get the same length. A block is never
    longer than a window, so it holds at most the windows of its first and last runs.
    """
    max_block_days = f"least(days, {_MAX_BLOCK_DAYS}, greatest({_BLOCK_WORK // len(window_days_by_model)} / matches, {min_block_days}))"
    return runs.selectExpr(
        "*",
        "unix_date(date) AS day",
        f"{case_by_model(window_days_by_model)} AS days",
        f"int(pow(2, greatest(floor(log2({max_block_days})), 0))) AS block_days",
        "floor(day / block_days) AS block",
    )


def cogroup_by_block(
    matches: DataFrame, runs: DataFrame, work: int, right_df: DataFrame | None = None
) -> PandasCogroupedOps:
    """Cogroup each block's training matches with its runs, or with its rows in `right_df` if provided."""
    min_partitions = min(work // _WORK_PER_TASK, _MAX_TASKS)
    left, right = (
        repartition_by_hash(
            df.toDF(*df.columns), *_BLOCK_KEY, at_least=min_partitions
        ).groupBy(*_BLOCK_KEY)
        for df in (
            _matches_per_block(matches, runs),
            runs if right_df is None else right_df,
        )
    )
    return left.cogroup(right)


def _materialize_plan(runs: DataFrame) -> RunPlan:
    plan_snapshot = snapshot(
        runs,
        count=F.count("*"),
        earliest=F.min("date"),
        latest=F.max("date"),
        largest=F.expr("coalesce(max(matches), 0)"),
        work=F.expr("coalesce(sum(matches), 0)"),
    )
    return RunPlan(plan_snapshot.rows, **plan_snapshot.metrics)


def _in_training_range(plan: RunPlan, specs: Mapping[str, ModelSpec]) -> Column:
    """Return a predicate for match dates that could fall in a planned run's training window."""
    longest_window = max(spec.days for spec in specs.values())
    return (F.datediff(F.lit(plan.earliest), "date") <= longest_window) & (
        F.col("date") < plan.latest
    )


def _batch_runs_by_date(
    plan: RunPlan, work: int = _WORK_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield runs in batches of consecutive dates, to limit the scratch space their pairings need at once."""
    if plan.count:
        total_days = (plan.latest - plan.earliest).days + 1
        batch_days = math.ceil(total_days / math.ceil(plan.work / work))
        for offset in range(0, total_days, batch_days):
            yield plan.rows.where(
                F.datediff("date", F.lit(plan.earliest)).between(
                    offset, offset + batch_days - 1
                )
            )


def _fit_in_tasks(
    matches: DataFrame,
    runs: DataFrame,
    fixtures: DataFrame,
    specs: Mapping[str, ModelSpec],
    search: SolverConfig,
    work: int,
) -> FitResults:
    """Fit each block of runs and compute its fixtures' goal rates within one task.

    Matchdays with too many fixtures for one task are left out of their block and joined to the parameters afterwards.
    """

    def fit_and_predict(matches: pa.Table, block_rows: pa.Table) -> pa.Table:
        fits = fit_block(
            matches,
            block_rows.filter(block_rows["model"].is_valid()).select(_RUN_COLUMNS),
            specs,
            search,
        )
        return with_log_rates(fits, block_rows.filter(block_rows["model"].is_null()))

    runs = with_blocks(
        runs, {name: spec.days for name, spec in specs.items()}, _MIN_FIT_BLOCK_DAYS
    )
    fixture_counts = fixtures.groupBy(*_MATCHDAY_KEY).count()
    skewed_days = snapshot(
        fixture_counts.where(f"count > {forecasts.FIXTURES_PER_SALT}"),
        days=F.count("*"),
    )
    unskewed_fixtures = (
        fixtures.join(skewed_days.rows, _MATCHDAY_KEY, "left_anti")
        if skewed_days.metrics["days"]
        else fixtures
    )
    block_fixtures = unskewed_fixtures.join(
        runs.select(*_BLOCK_KEY, "date").distinct(), _MATCHDAY_KEY
    )
    blocks = cogroup_by_block(
        matches, runs, work, runs.unionByName(block_fixtures, allowMissingColumns=True)
    )
    fits = _materialize_and_report_fits(
        blocks.applyInArrow(fit_and_predict, from_arrow_schema(FIT_WITH_RATES_SCHEMA))
    )

    parameters = build_parameter_rows(
        fits,
        fits.selectExpr(*RUN_KEY, "inline(arrays_zip(team, offence, defence))"),
        RUN_KEY,
    )
    rates = fits.selectExpr(
        *RUN_KEY, "inline(arrays_zip(match_id, log_home_rate, log_away_rate))", "rho"
    ).selectExpr(
        *FORECAST_KEY,
        "exp(log_home_rate) AS home_rate",
        "exp(log_away_rate) AS away_rate",
        "rho",
    )
    if skewed_days.metrics["days"]:
        skewed_inputs = (
            df.join(skewed_days.rows, _MATCHDAY_KEY, "left_semi")
            for df in (parameters, fixtures)
        )
        rates = rates.unionByName(forecasts.compute_fixture_rates(*skewed_inputs))
    return FitResults(
        fits.select(*RUN_KEY, "matches", *REPORT_COLUMNS), parameters, rates
    )


def _matches_per_block(matches: DataFrame, runs: DataFrame) -> DataFrame:
    """Range-join matches to blocks using short time buckets, which also spread a large league across partitions."""
    block_ranges = runs.groupBy(*_BLOCK_KEY).agg(
        F.expr("min(day) - days AS first_day"), F.expr("max(day) - 1 AS last_day")
    )
    bucket_expr = f"explode(sequence(floor(first_day / {_SLOT_DAYS}), floor(last_day / {_SLOT_DAYS}))) AS slot"
    return (
        matches.selectExpr(
            "* EXCEPT (date)",
            "unix_date(date) AS day",
            f"floor(day / {_SLOT_DAYS}) AS slot",
        )
        .join(block_ranges.selectExpr("*", bucket_expr), ["league_id", "slot"])
        .where("day BETWEEN first_day AND last_day")
        .drop("slot", "first_day", "last_day")
    )


def _fit_distributed(
    matches: DataFrame,
    plan: RunPlan,
    fixtures: DataFrame,
    specs: Mapping[str, ModelSpec],
    search: SolverConfig,
    pairings_per_shard: int,
) -> FitResults:
    runs, pairings_per_window = plan.rows, []
    matches = prefilter_by_keys(
        matches.where(_in_training_range(plan, specs)), runs, "league_id", plan.count
    )
    for days in sorted({spec.days for spec in specs.values()}):
        matching_specs = {
            name: spec for name, spec in specs.items() if spec.days == days
        }
        pairings_per_window.append(
            _aggregate_pairings(
                matches, filter_by_models(runs, matching_specs), matching_specs, days
            )
        )
    pairings = reduce(DataFrame.union, pairings_per_window)
    solutions, strengths = solve_distributed(
        pairings, runs.select(*RUN_KEY), search, pairings_per_shard
    )

    defaults = {
        name: getattr(NO_DATA_SOLUTION, name)
        for name in ("base", "home", "rho", *REPORT_COLUMNS)
    }
    fits = _materialize_and_report_fits(
        runs.join(solutions, RUN_KEY, "left").fillna(defaults)
    )
    runs_without_other_team = runs.join(
        strengths.where(f"team = '{OTHER_TEAM}'"), RUN_KEY, "left_anti"
    )
    strengths = strengths.union(
        runs_without_other_team.selectExpr(*RUN_KEY, f"'{OTHER_TEAM}'", "0D", "0D")
    )
    parameters = build_parameter_rows(fits, strengths, RUN_KEY)
    return FitResults(
        fits.select(*RUN_KEY, "matches", *REPORT_COLUMNS),
        parameters,
        forecasts.compute_fixture_rates(parameters, fixtures),
    )


def _aggregate_pairings(
    matches: DataFrame, runs: DataFrame, specs: Mapping[str, ModelSpec], days: int
) -> DataFrame:
    """Sum time-weighted statistics per model, run date, host and guest. Models are unpivoted to rows only at the end."""
    num_stats = len(SufficientStats._fields)
    measures = [
        f"sums[{index}]"
        for index in range(max(spec.first_sum for spec in specs.values()) + num_stats)
    ]
    series = [
        (spec.first_sum + index, spec.epsilon)
        for spec in specs.values()
        for index in range(num_stats)
    ]
    windows = TrainingWindows(
        runs.select("league_id", "date", "matches").distinct(), matches, days
    )
    partial_sums = windows.decayed_pairings(measures, series)
    key_columns = partial_sums.columns[:4]
    sum_columns = partial_sums.columns[4:]
    stack_args = (
        ", ".join(
            [sql_string_literal(name), *sum_columns[index * num_stats :][:num_stats]]
        )
        for index, name in enumerate(specs)
    )
    return (
        partial_sums.groupBy(*key_columns)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_columns))
        .selectExpr(
            *key_columns,
            f"stack({len(specs)}, {', '.join(stack_args)}) AS (model, {', '.join(SufficientStats._fields)})",
        )
    )


def _materialize_and_report_fits(fits: DataFrame) -> DataFrame:
    fits_snapshot = snapshot(
        fits, fits=F.count("*"), unsettled=F.expr("count_if(NOT converged)")
    )
    if fits_snapshot.metrics["unsettled"]:
        logger.warning(
            "%(unsettled)d of %(fits)d fits did not converge", fits_snapshot.metrics
        )
    return fits_snapshot.rows
