"""Restartable end-to-end pipeline from stored pages to saved forecasts."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import DateLike, timestamp_literal
from pitchcast.models.evidence import TrainingData
from pitchcast.models.parameters import filter_by_models
from pitchcast.models.registry import BACKTEST_START, XG_MODEL, resolve_model_stages
from pitchcast.plans.backtest import DocumentRunStore, RunStore, backtest
from pitchcast.plans.ingest import ingest
from pitchcast.plans.resimulate import resimulate
from pitchcast.runtime import materialize
from pitchcast.sources.schemas import RUN_KEY
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PROGRESS_MARKER = "pages_to_forecasts"


def pages_to_forecasts(
    warehouse: Warehouse,
    pages: DataFrame,
    models: Iterable[str] = (XG_MODEL,),
    start: DateLike = BACKTEST_START,
) -> None:
    """Ingest and stage the latest pages, resimulate the matches and backtest `models`.

    Pages may revise old matches, so every stage runs in refresh mode, and runs for matchdays that no longer exist are
    deleted. Each stage commits its tables atomically with a progress marker. An interrupted job resumes at the first
    incomplete stage; after a successful job, the next one starts from the beginning.
    """
    models = list(models)
    resolve_model_stages(models)

    def run_ingest_stage() -> None:
        ingest(warehouse, pages, refresh=True)

    def run_resimulate_stage() -> None:
        history = load_staged_history(warehouse)
        resimulate(warehouse, history.fixtures, history.shots, refresh=True)

    def run_backtest_stage() -> None:
        store = DocumentRunStore(warehouse)
        previous_runs = load_staged_runs(store, models, start)
        current_runs = backtest(
            store, load_staged_history(warehouse), models, start=start, refresh=True
        )
        store.retire(
            materialize(previous_runs.join(current_runs, RUN_KEY, "left_anti"))
        )

    stages = {
        "ingest": run_ingest_stage,
        "resimulate": run_resimulate_stage,
        "backtest": run_backtest_stage,
    }
    completed_stages = warehouse.marked(_PROGRESS_MARKER, [])
    for name, run_stage in stages.items():
        if name not in completed_stages:
            logger.info("Starting stage %s", name)
            completed_stages = [*completed_stages, name]
            with warehouse.transaction():
                run_stage()
                warehouse.mark(
                    _PROGRESS_MARKER,
                    completed_stages if len(completed_stages) < len(stages) else [],
                )


def has_forecasts(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has backtest forecasts and no partially completed `pages_to_forecasts` job."""
    return "backtest_outcome" in warehouse and not warehouse.marked(_PROGRESS_MARKER)


def load_staged_history(warehouse: Warehouse) -> TrainingData:
    """Load the validated fixtures, staged shots and stored resimulations as training data.

    If a match's xG has become invalid, its old distribution remains stored but is excluded from training.
    """
    resimulation = (
        warehouse.read("resimulation") if "resimulation" in warehouse else None
    )
    if resimulation is not None and "rejected_shot" in warehouse:
        rejected_match_ids = (
            warehouse.read("rejected_shot").select("match_id").distinct()
        )
        resimulation = resimulation.join(rejected_match_ids, "match_id", "left_anti")
    return TrainingData(warehouse.read("fixture"), warehouse.read("shot"), resimulation)


def load_staged_runs(
    store: RunStore, models: Iterable[str], start: DateLike
) -> DataFrame:
    """Load the saved runs of `models` dated on or after `start`, for leagues with stored match lists."""
    runs = filter_by_models(store.saved_runs(), models).filter(
        F.col("date") >= timestamp_literal(start)
    )
    return runs.join(
        store.warehouse.read("base_matches"), "league_id", "left_semi"
    ).distinct()
