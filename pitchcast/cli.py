"""Command-line interface. Run with `python -m pitchcast --warehouse DIR COMMAND` or through `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchcast.models.definitions import TrainedModel
from pitchcast.models.forecasts import with_losses
from pitchcast.models.registry import BACKTEST_START, GOALS_MODEL, REGISTRY, XG_MODEL
from pitchcast.operators.scoring import build_leaderboard, score_forecasts
from pitchcast.plans import (
    backlog,
    backtest,
    build,
    corrections,
    end_to_end,
    groups,
    incremental,
    saved_forecasts,
)
from pitchcast.plans.audit import audit_warehouse
from pitchcast.plans.ingest import ingest
from pitchcast.plans.migrate import migrate
from pitchcast.plans.model_output import FLATTENED_TABLES, update_model_output
from pitchcast.plans.resimulate import resimulate
from pitchcast.runtime import build_session, scratch_scope
from pitchcast.sources.schemas import RUN_KEY, TABLES
from pitchcast.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code: 1 if `check` finds failures, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchcast").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(options.master), options.warehouse)
    with scratch_scope():
        exit_code = options.run(warehouse, options) or 0
    if options.drop_superseded:
        warehouse.drop_superseded()
    return exit_code


def _cmd_adopt(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.table in warehouse:
        raise ValueError(f"The warehouse has a table {options.table!r} already")
    warehouse.adopt(options.table, options.path)


def _cmd_migrate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    for migration in migrate(warehouse):
        print(
            f"{migration.table_name}: {migration.action}, {migration.row_count} rows. {migration.changes}".strip()
        )


def _cmd_ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    ingest(
        warehouse,
        _pages(warehouse, options),
        options.leagues,
        options.seasons,
        options.refresh,
    )


def _cmd_update(warehouse: Warehouse, options: argparse.Namespace) -> None:
    changes = incremental.update_staging(warehouse, _pages(warehouse, options))
    incremental.summarize_changes(warehouse, changes).groupBy(
        "table_name", "action"
    ).count().sort("table_name").show()


def _cmd_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    documents = warehouse.spark.read.schema(TABLES[options.table]).parquet(options.path)
    update_model_output(warehouse, options.table, documents).groupBy(
        "action"
    ).count().show()


def _cmd_backlog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse.replace("fetch_backlog", backlog.build_fetch_backlog(warehouse)).groupBy(
        "kind", "reason"
    ).count().show()


def _cmd_build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    build.build_tables(warehouse, options.groups)


def _cmd_rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    print(
        "Rebuilt",
        ", ".join(
            build.rebuild_table(
                warehouse, options.table, options.dependants, options.full_refresh
            )
        ),
    )


def _cmd_resimulate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    history = end_to_end.load_staged_history(warehouse)
    resimulate(
        warehouse,
        history.fixtures,
        history.shots,
        options.leagues,
        options.seasons,
        options.refresh,
    )


def _cmd_backtest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    store = _create_run_store(warehouse, options)
    history = end_to_end.load_staged_history(warehouse)
    backtest.backtest(
        store,
        history,
        options.models,
        options.leagues,
        options.start,
        options.end,
        options.refresh,
    )


def _cmd_backtest_groups(warehouse: Warehouse, options: argparse.Namespace) -> None:
    history = end_to_end.load_staged_history(warehouse)
    groups.backtest_groups(
        warehouse,
        history,
        None,
        options.models,
        options.start,
        options.end,
        options.refresh,
    )


def _cmd_tune_groups(warehouse: Warehouse, options: argparse.Namespace) -> None:
    groups.tune_groups(
        warehouse,
        end_to_end.load_staged_history(warehouse),
        warehouse.read("season"),
        start=options.start,
    )
    warehouse.read("group_choice").groupBy("choice").count().show()


def _cmd_predict(warehouse: Warehouse, options: argparse.Namespace) -> None:
    store = _create_run_store(warehouse, options)
    fixtures = warehouse.read("fixture")
    saved_forecasts.forecast_from_saved(
        store, fixtures.filter("NOT is_result"), options.models, fixtures
    ).show()


def _cmd_forecast(warehouse: Warehouse, options: argparse.Namespace) -> None:
    models = {name: REGISTRY[name] for name in options.models}
    backtest.forecast_upcoming(
        warehouse, end_to_end.load_staged_history(warehouse), models
    ).drop("scorelines").show()


def _cmd_run_all(warehouse: Warehouse, options: argparse.Namespace) -> None:
    end_to_end.pages_to_forecasts(
        warehouse, _pages(warehouse, options), options.models, options.start
    )


def _cmd_correct(warehouse: Warehouse, options: argparse.Namespace) -> None:
    report = corrections.refresh_after_correction(
        warehouse, _pages(warehouse, options), start=options.start
    )
    report.dropDuplicates(RUN_KEY).groupBy("action").count().show()


def _cmd_leaderboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    score_fn, table = (
        (score_forecasts, "backtest_scoreline")
        if options.documents
        else (with_losses, "model_forecast")
    )
    scored = score_fn(
        warehouse.read(table), end_to_end.load_staged_history(warehouse).fixtures
    )
    build_leaderboard(scored).filter("scope = 'all'").orderBy("rank").show(
        len(REGISTRY), truncate=False
    )


def _cmd_check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    report = audit_warehouse(warehouse)
    report.results.filter("failures > 0").orderBy("check").show(100, truncate=False)
    return 0 if report.passed else 1


def _create_run_store(
    warehouse: Warehouse, options: argparse.Namespace
) -> backtest.RunStore:
    return (
        backtest.DocumentRunStore(warehouse)
        if options.documents
        else backtest.TableRunStore(warehouse)
    )


def _pages(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return warehouse.spark.read.schema(TABLES["site_pages"]).parquet(options.pages)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitchcast",
        description="Football match analytics and forecast backtesting.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="Spark master, if it is not set by spark-submit"
    )
    parser.add_argument(
        "--drop-superseded",
        action="store_true",
        help="remove files that this run wrote and replaced",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "pages": {"help": "Parquet table of stored pages"},
        "--leagues": {"nargs": "+", "metavar": "NAME", "help": "default: all"},
        "--seasons": {
            "nargs": "+",
            "metavar": "YEAR",
            "help": "start years; default: all",
        },
        "--start": {
            "default": BACKTEST_START,
            "metavar": "DATE",
            "help": "first matchday; default: %(default)s",
        },
        "--end": {"metavar": "DATE", "help": "stop before this day"},
        "--refresh": {
            "action": "store_true",
            "help": "redo what is stored instead of skipping it",
        },
        "--documents": {
            "action": "store_true",
            "help": "runs are kept as JSON documents instead of compact tables",
        },
        "--dependants": {
            "action": "store_true",
            "help": "also rebuild the tables that are made from it",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the scoreline table instead of adding to it",
        },
    }

    def add_command(
        name: str, handler: Callable, summary: str, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    def add_models_option(
        subparser: argparse.ArgumentParser,
        choices: Sequence[str],
        default: Sequence[str],
    ) -> None:
        subparser.add_argument(
            "--models", nargs="+", choices=choices, default=default, metavar="NAME"
        )

    adopt_parser = add_command(
        "adopt",
        _cmd_adopt,
        "start a table from existing Parquet files without copying them",
    )
    adopt_parser.add_argument("table")
    adopt_parser.add_argument("path")
    add_command(
        "migrate",
        _cmd_migrate,
        "create the landing tables or bring them to the current schema",
    )
    add_command(
        "ingest",
        _cmd_ingest,
        "land stored pages and stage them",
        "pages",
        "--leagues",
        "--seasons",
        "--refresh",
    )
    add_command(
        "update",
        _cmd_update,
        "land newer pages and restage only what they change",
        "pages",
    )
    load_parser = add_command(
        "load",
        _cmd_load,
        "land delivered runs or resimulations and flatten only those that changed",
    )
    load_parser.add_argument("table", choices=FLATTENED_TABLES)
    load_parser.add_argument("path")
    add_command(
        "backlog", _cmd_backlog, "list the documents that the next crawl should fetch"
    )
    add_command("build", _cmd_build, "rebuild the derived tables").add_argument(
        "--groups", nargs="+", choices=build.TABLE_GROUP_BUILDERS
    )
    rebuild_parser = add_command(
        "rebuild",
        _cmd_rebuild,
        "rebuild one derived table",
        "--dependants",
        "--full-refresh",
    )
    rebuild_parser.add_argument("table", choices=build.DERIVED_TABLES)
    add_command(
        "resimulate",
        _cmd_resimulate,
        "store scoreline distributions",
        "--leagues",
        "--seasons",
        "--refresh",
    )
    backtest_parser = add_command(
        "backtest",
        _cmd_backtest,
        "forecast every past matchday",
        "--leagues",
        "--start",
        "--end",
        "--refresh",
    )
    backtest_parser.add_argument("--documents", **shared_options["--documents"])
    backtest_groups_parser = add_command(
        "backtest-groups",
        _cmd_backtest_groups,
        "backtest linked leagues",
        "--start",
        "--end",
        "--refresh",
    )
    add_command(
        "tune-groups",
        _cmd_tune_groups,
        "choose which linked leagues to train together",
        "--start",
    )
    predict_parser = add_command(
        "predict",
        _cmd_predict,
        "forecast the unplayed fixtures from saved runs",
        "--documents",
    )
    for subparser in (backtest_parser, backtest_groups_parser, predict_parser):
        add_models_option(subparser, list(REGISTRY), default=list(REGISTRY))
    forecast_parser = add_command(
        "forecast", _cmd_forecast, "refit, and forecast the unplayed fixtures"
    )
    add_models_option(
        forecast_parser,
        [name for name, model in REGISTRY.items() if isinstance(model, TrainedModel)],
        [GOALS_MODEL],
    )
    run_parser = add_command(
        "run", _cmd_run_all, "ingest, resimulate and backtest", "pages", "--start"
    )
    add_models_option(run_parser, list(REGISTRY), default=[XG_MODEL])
    add_command(
        "correct",
        _cmd_correct,
        "take in refetched pages and refit what they change",
        "pages",
        "--start",
    )
    add_command(
        "leaderboard", _cmd_leaderboard, "rank the backtested models", "--documents"
    )
    add_command("check", _cmd_check, "run the standard data checks")
    return parser
