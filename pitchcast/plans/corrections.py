"""Ingest refetched pages and recompute only the results affected by their corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import DateLike
from pitchcast.models.definitions import DixonColes
from pitchcast.models.evidence import TrainingData
from pitchcast.models.fitting import plan_runs
from pitchcast.models.parameters import filter_by_models, saved_parameters
from pitchcast.models.registry import BACKTEST_START, REGISTRY, XG_MODEL
from pitchcast.models.walk_forward import forecast_from_parameters
from pitchcast.operators.scope import KeyScope
from pitchcast.operators.scoring import compute_outcome_probabilities
from pitchcast.operators.selection import (
    HAS_SCORE,
    with_match_id_and_date,
    select_finished_matches,
    select_matchdays,
)
from pitchcast.operators.validation import compare_row_counts
from pitchcast.operators.windows import TrainingWindows
from pitchcast.plans.backtest import REPORT_TABLE, DocumentRunStore, train_runs
from pitchcast.plans.build import is_staged
from pitchcast.plans.end_to_end import (
    has_forecasts,
    pages_to_forecasts,
    load_staged_history,
    load_staged_runs,
)
from pitchcast.plans.incremental import update_staging
from pitchcast.plans.resimulate import resimulate
from pitchcast.runtime import run_concurrently, snapshot
from pitchcast.sources.schemas import FORECAST_KEY, RUN_KEY
from pitchcast.sources.warehouse import Warehouse

_PENDING_CORRECTION_TABLE = "pending_correction"
_MATCHDAY_KEY = ["league_id", "date"]
_COMPARISON_COLUMNS = [
    *_MATCHDAY_KEY,
    "match_id",
    "is_result",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
]


def refresh_after_correction(
    warehouse: Warehouse,
    pages: DataFrame,
    model: str = XG_MODEL,
    start: DateLike = BACKTEST_START,
) -> DataFrame:
    """Produce the same result as `pages_to_forecasts`, refitting only runs with a changed match in their training window.

    Changed matches are recorded in `pending_correction` in the commit that lands them and remain there until the runs
    are committed, so none are lost if the job is interrupted. Overwrites and returns `correction_report`, which has one
    row per run and match forecast before or after the refresh, with the run's `action` (inserted, retired, refitted or
    kept) and the number of `changed` matches in its training window.
    """
    if not isinstance(REGISTRY.get(model), DixonColes):
        raise ValueError(f"{model!r} is not a fitted model of the registry")
    if not has_forecasts(warehouse):
        pages_to_forecasts(warehouse, pages.limit(0), [model], start)

    _land_corrections(warehouse, pages)
    pending = warehouse.read(_PENDING_CORRECTION_TABLE)
    match_scope = KeyScope(pending.select("match_id"))
    if match_scope.count:
        history = _filter_history(load_staged_history(warehouse), match_scope)
        resimulate(warehouse, history.fixtures, history.shots)
    with warehouse.transaction():
        report = _update_runs(DocumentRunStore(warehouse), pending, model, start)
        warehouse.create(_PENDING_CORRECTION_TABLE, pending.schema)
        return warehouse.replace("correction_report", report)


def find_changed_matches(before: TrainingData, after: TrainingData) -> DataFrame:
    """Return the old and new league, date and training eligibility (`trains`) of each match whose model inputs changed."""
    fixture_counts = compare_row_counts(
        with_match_id_and_date(before.fixtures),
        with_match_id_and_date(after.fixtures),
        _COMPARISON_COLUMNS,
    )
    shot_counts = compare_row_counts(
        before.shots, after.shots, ["match_id", "is_home", "xg"]
    )
    changed_id_dfs = [
        df.filter("left_rows != right_rows").select("match_id")
        for df in (fixture_counts, shot_counts)
    ]
    changed = fixture_counts.join(
        DataFrame.union(*changed_id_dfs).distinct(), "match_id", "left_semi"
    )
    return changed.selectExpr(
        *_MATCHDAY_KEY, "match_id", f"(is_result AND {HAS_SCORE}) IS TRUE AS trains"
    )


def _land_corrections(warehouse: Warehouse, pages: DataFrame) -> None:
    """Update the staging tables, record the changed matches and delete their resimulations in one commit.

    Only matches in the change log are compared, unless an interrupted ingest left documents that the log does not cover.
    """
    with warehouse.transaction():
        before = load_staged_history(warehouse)
        was_staged = is_staged(warehouse)
        change_log = update_staging(warehouse, pages).filter(
            "table_name IN ('match', 'shot')"
        )
        history_versions = before, load_staged_history(warehouse)
        if was_staged:
            match_scope = KeyScope(
                change_log.selectExpr("try_cast(row_key AS bigint) AS match_id")
            )
            if not match_scope.count:
                return
            history_versions = [
                _filter_history(history, match_scope) for history in history_versions
            ]
        changed_ids = warehouse.append(
            _PENDING_CORRECTION_TABLE, find_changed_matches(*history_versions)
        ).select("match_id")
        tables_to_invalidate = "base_resimulation", "resimulation", "rejected_shot"
        run_concurrently(
            warehouse.spark,
            *(
                partial(warehouse.delete, table, changed_ids)
                for table in tables_to_invalidate
            ),
        )


def _filter_history(history: TrainingData, matches: KeyScope) -> TrainingData:
    return TrainingData(matches.of(history.fixtures, "id"), matches.of(history.shots))


def _update_runs(
    store: DocumentRunStore, changed: DataFrame, name: str, start: DateLike
) -> DataFrame:
    warehouse = store.warehouse
    models = {name: REGISTRY[name]}
    history = load_staged_history(warehouse)
    finished = select_finished_matches(history.fixtures, start)
    saved_runs = load_staged_runs(store, models, start).selectExpr("*", "true AS saved")
    runs = plan_runs(history.fixtures, finished, models).rows.join(
        saved_runs, RUN_KEY, "full"
    )

    windows = TrainingWindows(
        runs.select(*_MATCHDAY_KEY, "matches"),
        changed.filter("trains"),
        models[name].time_window,
    )
    action_expr = """CASE WHEN saved IS NULL THEN 'inserted' WHEN matches IS NULL THEN 'retired'
        WHEN changed > 0 THEN 'refitted' ELSE 'kept' END AS action"""
    needs_reforecast = F.expr("action = 'kept' AND own_day_changed")
    needs_fit = F.expr("action IN ('inserted', 'refitted')")
    run_actions = snapshot(
        runs.join(
            windows.matches()
            .groupBy(*_MATCHDAY_KEY)
            .agg(F.expr("count(DISTINCT match_id) AS changed")),
            _MATCHDAY_KEY,
            "left",
        )
        .join(
            select_matchdays(changed).selectExpr("*", "true AS own_day_changed"),
            _MATCHDAY_KEY,
            "left",
        )
        .selectExpr(
            *RUN_KEY, action_expr, "coalesce(changed, 0) AS changed", "own_day_changed"
        ),
        outdated=F.count_if(needs_reforecast),
        retired=F.expr("count_if(action = 'retired')"),
        to_fit=F.count_if(needs_fit),
    )

    def read_forecast_keys() -> DataFrame:
        return filter_by_models(warehouse.read("backtest_outcome"), models).select(
            *FORECAST_KEY
        )

    previous_forecast_keys = read_forecast_keys()
    # Refit first so that later writes do not copy runs that are about to be replaced.
    if run_actions.metrics["to_fit"]:
        train_runs(
            store,
            models,
            history,
            finished.join(
                run_actions.rows.filter(needs_fit), _MATCHDAY_KEY, "left_semi"
            ),
            refresh=True,
        )
    if run_actions.metrics["retired"]:
        store.retire(run_actions.rows.filter("action = 'retired'").select(*RUN_KEY))
    if run_actions.metrics["outdated"]:
        runs_to_reforecast = run_actions.rows.filter(needs_reforecast).select(*RUN_KEY)
        parameters = saved_parameters(
            warehouse.read("base_backtest").join(
                runs_to_reforecast, RUN_KEY, "left_semi"
            )
        )
        if REPORT_TABLE in warehouse:
            runs_to_reforecast = runs_to_reforecast.join(
                warehouse.read(REPORT_TABLE), RUN_KEY, "left"
            )
        store.save(
            forecast_from_parameters(parameters, runs_to_reforecast, models, finished),
            refresh=True,
        )
    if run_actions.metrics["to_fit"] or run_actions.metrics["outdated"]:
        recomputed_scope = KeyScope(
            run_actions.rows.filter(needs_fit | needs_reforecast).select(*RUN_KEY)
        )
        warehouse.delete("backtest_outcome", recomputed_scope.keys)
        warehouse.append(
            "backtest_outcome",
            compute_outcome_probabilities(
                recomputed_scope.of(warehouse.read("backtest_scoreline"))
            ),
        )
    return (
        previous_forecast_keys.union(read_forecast_keys())
        .distinct()
        .join(run_actions.rows.drop("own_day_changed"), RUN_KEY)
    )
