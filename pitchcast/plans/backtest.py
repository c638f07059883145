"""Resumable walk-forward backtests and storage for their runs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import DateLike
from pitchcast.models.definitions import DerivedModel, Model, TrainedModel
from pitchcast.models.documents import run_documents
from pitchcast.models.evidence import TrainingData
from pitchcast.models.fitting import REPORT_COLUMNS, plan_runs, split_plan
from pitchcast.models.forecasts import explode_forecast_scorelines
from pitchcast.models.parameters import get_parent_coverage, saved_parameters
from pitchcast.models.registry import BACKTEST_START, REGISTRY, resolve_model_stages
from pitchcast.models.walk_forward import (
    RunOutputs,
    derive_and_forecast,
    train_and_forecast,
)
from pitchcast.operators.selection import (
    with_match_id_and_date,
    select_finished_matches,
    select_matchdays,
)
from pitchcast.operators.skew import salted_join
from pitchcast.plans.build import append_backtest_scoreline, build_outcomes
from pitchcast.runtime import run_concurrently, materialize, scratch_scope, snapshot
from pitchcast.sources.landing import assign_ids, lookup_ids_by_name, land_documents
from pitchcast.sources.schemas import RUN_KEY, RUN_PARTS
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Trained runs are committed in date-range batches, each with about this many training-window matches across its runs.
WORK_PER_COMMIT = 5_000_000_000
REPORT_TABLE = "backtest_report"


class RunStore(ABC):
    """Warehouse storage for backtest runs. Each run is saved atomically in a single commit."""

    missing_parents = "missing_parent"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def saved_runs(self) -> DataFrame:
        """Return the league, model and date of every saved run."""

    @abstractmethod
    def saved_parameters(self) -> DataFrame:
        """Return the parameters of the saved runs in long format."""

    @abstractmethod
    def save(self, outputs: RunOutputs, refresh: bool) -> None:
        """Save runs. If `refresh` is set, they may overwrite existing runs."""

    @abstractmethod
    def retire(self, run_keys: DataFrame) -> None:
        """Delete all data for the runs matching `run_keys`, which has some or all of the run key columns."""

    def before_backtest(self) -> None:
        """Hook called once before any run is computed."""

    def after_backtest(self) -> None:
        """Hook called once after all runs are saved."""


class TableRunStore(RunStore):
    """Store runs as rows in `model_run`, `model_parameter` and `model_forecast`.

    A forecast takes one row rather than 676, and no per-run aggregation is needed, so this scales to large sweeps and
    leagues of any size. Use a `prefix` other than 'model' to store a separate set of runs.
    """

    def __init__(self, warehouse: Warehouse, prefix: str = "model") -> None:
        super().__init__(warehouse)
        self.tables = self.runs, self.parameters, self.forecasts = [
            f"{prefix}_{suffix}" for suffix in RUN_PARTS
        ]
        if prefix != "model":
            self.missing_parents = f"{prefix}_missing_parent"

    def saved_runs(self) -> DataFrame:
        return self.warehouse.read(self.runs).select(*RUN_KEY)

    def saved_parameters(self) -> DataFrame:
        return self.warehouse.read(self.parameters)

    def save(self, outputs: RunOutputs, refresh: bool) -> None:
        """Save runs, keeping the large tables' existing partitioning by league and date block to avoid a shuffle."""
        append = self.warehouse.append
        with self.warehouse.transaction():
            if refresh:
                self.retire(outputs.runs.select(*RUN_KEY))
            run_concurrently(
                self.warehouse.spark,
                partial(append, self.runs, outputs.runs),
                partial(append, self.parameters, outputs.parameters, in_order=True),
                partial(append, self.forecasts, outputs.forecasts, in_order=True),
            )

    def retire(self, run_keys: DataFrame) -> None:
        _delete_runs(self.warehouse, self.tables, run_keys)


class DocumentRunStore(RunStore):
    """Store runs as JSON documents in `base_backtest`, flattened into `backtest_scoreline` and `backtest_outcome`.

    Each run's training window size and convergence are recorded in `backtest_report`.
    """

    def saved_runs(self) -> DataFrame:
        return self.warehouse.read("base_backtest").select(*RUN_KEY)

    def saved_parameters(self) -> DataFrame:
        return saved_parameters(self.warehouse.read("base_backtest"))

    def save(self, outputs: RunOutputs, refresh: bool) -> None:
        warehouse = self.warehouse
        runs, forecasts = run_concurrently(
            warehouse.spark,
            lambda: materialize(assign_ids(warehouse, "base_backtest", outputs.runs)),
            lambda: materialize(outputs.forecasts),
        )

        def write_documents() -> None:
            documents = run_documents(RunOutputs(runs, outputs.parameters, forecasts))
            land_documents(
                warehouse, "base_backtest", documents, refresh, in_order=True
            )

        def write_scorelines() -> None:
            """Write scorelines directly from the forecasts to avoid parsing the JSON documents."""
            warehouse.delete("backtest_scoreline", runs.select(*RUN_KEY))
            warehouse.append(
                "backtest_scoreline",
                explode_forecast_scorelines(forecasts),
                in_order=True,
            )

        def write_report() -> None:
            warehouse.upsert(
                REPORT_TABLE, runs.select(*RUN_KEY, "matches", *REPORT_COLUMNS), RUN_KEY
            )

        with warehouse.transaction():
            run_concurrently(
                warehouse.spark, write_documents, write_scorelines, write_report
            )

    def retire(self, run_keys: DataFrame) -> None:
        _delete_runs(
            self.warehouse,
            ["base_backtest", "backtest_scoreline", "backtest_outcome", REPORT_TABLE],
            run_keys,
        )

    def before_backtest(self) -> None:
        append_backtest_scoreline(self.warehouse)

    def after_backtest(self) -> None:
        build_outcomes(self.warehouse)


def backtest(
    store: RunStore,
    history: TrainingData,
    models: Iterable[str] | None = None,
    leagues: Collection[str] | None = None,
    start: DateLike | None = BACKTEST_START,
    end: DateLike | None = None,
    refresh: bool = False,
    registry: Mapping[str, Model] = REGISTRY,
    work_per_commit: int = WORK_PER_COMMIT,
) -> DataFrame:
    """Forecast every matchday from `start` with each of `models` (default: all), trained on earlier matches.

    Saved runs are skipped unless `refresh` is set. Trained models are committed in date-range batches before their
    derived models, so an interrupted job keeps its completed fits. Unknown model and league names are rejected up front.
    To run a custom model, add it to `registry`. Returns the league, model and date of the computed runs.
    """
    stages = resolve_model_stages(models, registry)
    if leagues is not None:
        history = history.of_leagues(
            lookup_ids_by_name(store.warehouse, "base_league", leagues)
        )
    finished = select_finished_matches(history.fixtures, start, end)

    store.before_backtest()
    computed_keys = store.saved_runs().limit(0)
    for stage in stages:
        if any(isinstance(model, DerivedModel) for model in stage.values()):
            runs = derive_runs(
                store,
                store,
                stage,
                history.fixtures,
                select_matchdays(finished),
                refresh,
            )
        else:
            runs = train_runs(store, stage, history, finished, refresh, work_per_commit)
        computed_keys = computed_keys.union(runs.select(*RUN_KEY))
    store.after_backtest()
    return computed_keys


def train_runs(
    store: RunStore,
    models: Mapping[str, TrainedModel],
    history: TrainingData,
    finished: DataFrame,
    refresh: bool,
    work_per_commit: int = WORK_PER_COMMIT,
) -> DataFrame:
    """Train and save a run of each model for every matchday of the `finished` matches. Returns the new runs."""
    plan = plan_runs(
        history.fixtures,
        finished,
        models,
        saved=None if refresh else store.saved_runs(),
    )
    logger.info("Training %d runs of %d models", plan.count, len(models))
    for batch in split_plan(plan, work_per_commit):
        fixtures = finished.filter(F.col("date").between(batch.earliest, batch.latest))
        with scratch_scope():
            store.save(train_and_forecast(history, batch, models, fixtures), refresh)
    return plan.rows


def derive_runs(
    source: RunStore,
    target: RunStore,
    models: Mapping[str, DerivedModel],
    fixtures: DataFrame | None = None,
    dates: DataFrame | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Save a run of each derived model wherever all its parents have a run in `source`, optionally limited to `dates`.

    If `fixtures` is given, each run forecasts the finished matches on its date. Dates with some but not all parent
    runs are recorded in the target's `missing_parents` table. Returns the new runs.
    """
    coverage = get_parent_coverage(source.saved_runs(), models)
    if dates is not None:
        coverage = coverage.join(dates, ["league_id", "date"], "left_semi")
    if not refresh:
        coverage = coverage.join(target.saved_runs(), RUN_KEY, "left_anti")
    has_all_parents = F.expr("size(missing) = 0")
    candidates = snapshot(
        coverage,
        ready=F.count_if(has_all_parents),
        blocked=F.count_if(~has_all_parents),
    )
    logger.info(
        "Deriving %(ready)d runs; %(blocked)d lack a parent", candidates.metrics
    )
    ready_runs = candidates.rows.filter(has_all_parents)

    def write_missing_parents() -> None:
        target.warehouse.delete(
            target.missing_parents, candidates.rows.select(*RUN_KEY)
        )
        target.warehouse.append(
            target.missing_parents,
            candidates.rows.selectExpr(*RUN_KEY, "explode(missing) AS parent"),
        )

    def save_derived_runs() -> None:
        if candidates.metrics["ready"]:
            finished = None if fixtures is None else select_finished_matches(fixtures)
            with scratch_scope():
                target.save(
                    derive_and_forecast(
                        source.saved_parameters(), ready_runs, models, finished
                    ),
                    refresh,
                )

    with target.warehouse.transaction():
        run_concurrently(
            target.warehouse.spark, write_missing_parents, save_derived_runs
        )
    return ready_runs


def forecast_upcoming(
    warehouse: Warehouse, history: TrainingData, models: Mapping[str, TrainedModel]
) -> DataFrame:
    """Train each league as of the day after its last finished match, and forecast its upcoming matches.

    Overwrites `upcoming_run`, `upcoming_parameter` and `upcoming_forecast`, and returns the forecasts. The `date`
    column in these tables is the league's training cutoff date.
    """
    cutoff_dates = (
        select_finished_matches(history.fixtures)
        .groupBy("league_id")
        .agg(F.expr("date_add(max(date), 1) AS date"))
    )
    plan = plan_runs(history.fixtures, cutoff_dates, models)
    unplayed = with_match_id_and_date(
        history.fixtures.filter("NOT is_result")
    ).withColumnRenamed("date", "kickoff_date")
    upcoming = salted_join(
        unplayed, select_matchdays(plan.rows), ["league_id"], ["match_id"]
    ).filter("kickoff_date >= date")
    outputs = train_and_forecast(history, plan, models, upcoming)
    return warehouse.replace_all(
        upcoming_forecast=outputs.forecasts,
        upcoming_run=outputs.runs,
        upcoming_parameter=outputs.parameters,
    )[0]


def _delete_runs(
    warehouse: Warehouse, tables: Iterable[str], run_keys: DataFrame
) -> None:
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            *(partial(warehouse.delete, table, run_keys) for table in tables),
        )
