"""Queries that look up saved backtest runs, convert them between formats and forecast from their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchcast.functions.scorelines import PROBABILITY_COLUMNS
from pitchcast.models import documents, forecasts, parameters, tuning
from pitchcast.models.registry import (
    BACKTEST_START,
    ENSEMBLES,
    GOALS_MODEL,
    REGISTRY,
    TRANSPLANT_MODEL,
    XG_MODEL,
)
from pitchcast.operators import reshape, selection, standings, validation
from pitchcast.plans import saved_forecasts
from pitchcast.plans.backtest import DocumentRunStore, TableRunStore, derive_runs
from pitchcast.runtime import materialize
from pitchcast.sources.landing import assign_ids, land_documents
from pitchcast.sources.schemas import RUN_KEY
from pitchcast.sources.tables import open_warehouse, read_table, read_tables


def select_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved run for each model and matchday, with nulls where a run is missing."""
    matchdays = selection.select_matchdays(
        selection.select_finished_matches(
            read_table(spark, data_dir, "fixtures"), BACKTEST_START
        )
    )
    expected_runs = selection.cross_join_saved_models(
        matchdays, read_table(spark, data_dir, "base_backtest")
    )
    return selection.select_backtests(
        read_table(spark, data_dir, "base_backtest"), expected_runs
    )


def backtest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run is `stored`: as an unflattened 'document', only as flat 'rows', or as 'both'.

    A run stored only as rows would be lost if the scoreline table were rebuilt from the documents.
    """
    tables = read_tables(spark, data_dir, "base_backtest", "backtest_scoreline")
    document_keys, scoreline_keys = (
        table.select(*RUN_KEY).distinct() for table in tables
    )
    keys_by_storage = {
        "document": document_keys.subtract(scoreline_keys),
        "rows": scoreline_keys.subtract(document_keys),
        "both": document_keys.intersect(scoreline_keys),
    }
    return reshape.union_relations(keys_by_storage, source_column="stored")


def model_params(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the parameters of all saved runs in long format.

    The rows are written to `saved_parameter` and re-encoded into `saved_parameter_pairs`. Neither table is
    committed unless the pairs decode back to the same rows.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.transaction():
        param_rows = warehouse.replace(
            "saved_parameter", _load_saved_parameters(spark, data_dir)
        )
        encoded_pairs = warehouse.replace(
            "saved_parameter_pairs", parameters.encode_parameters(param_rows)
        )
        row_counts = validation.compare_row_counts(
            param_rows, parameters.decode_parameters(encoded_pairs), param_rows.columns
        )
        if mismatch := row_counts.filter("left_rows != right_rows").first():
            raise ValueError(
                f"A parameter does not survive being saved: {mismatch.asDict()}"
            )
    return param_rows


def pack_backtest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Nest the flat scoreline table into one document per run and upsert the documents into `base_backtest`."""
    scorelines = read_table(spark, data_dir, "backtest_scoreline")
    run_documents = materialize(
        documents.pack_scorelines(
            scorelines, read_table(spark, data_dir, "base_backtest")
        )
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    run_ids = assign_ids(warehouse, "base_backtest", run_documents.select(*RUN_KEY))
    land_documents(
        warehouse, "base_backtest", run_documents.join(run_ids, RUN_KEY), refresh=True
    )
    return run_documents


def predict_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full scoreline grid for each saved run's fixtures from the run's parameters."""
    finished_matches = selection.select_finished_matches(
        read_table(spark, data_dir, "fixtures")
    )
    return forecasts.build_poisson_grid(
        forecasts.compute_fixture_rates(
            _load_saved_parameters(spark, data_dir), finished_matches
        )
    )


def ensemble_params(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Blend the saved goals and xG models at eight weights and save each ensemble as a separate run."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, ["base_backtest"])
    derive_runs(DocumentRunStore(warehouse), TableRunStore(warehouse), ENSEMBLES)
    return parameters.filter_by_models(warehouse.read("model_parameter"), ENSEMBLES)


def rho_transplant(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save runs combining the xG model's team strengths with the goals model's rho, and return their forecasts."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, ["base_backtest"])
    models = {TRANSPLANT_MODEL: REGISTRY[TRANSPLANT_MODEL]}
    derive_runs(
        DocumentRunStore(warehouse),
        TableRunStore(warehouse),
        models,
        read_table(spark, data_dir, "fixtures"),
    )
    return parameters.filter_by_models(
        warehouse.read("model_forecast"), models
    ).selectExpr(
        "league_id",
        "date",
        "match_id",
        "home_rate",
        "away_rate",
        "rho",
        *PROBABILITY_COLUMNS,
    )


def forecast_from_saved(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each fixture from the latest saved run of each model, including ensembles and the rho transplant."""
    store = DocumentRunStore(
        open_warehouse(spark, warehouse_dir, data_dir, ["base_backtest"])
    )
    return saved_forecasts.forecast_from_saved(
        store, read_table(spark, data_dir, "fixtures")
    ).selectExpr(
        "match_id",
        "league_id",
        "is_result",
        "model",
        "date AS run_date",
        "home_rate",
        "away_rate",
        "rho",
        *PROBABILITY_COLUMNS,
    )


def learn_ensemble_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the xG model's ensemble weight for each league by minimizing the loss on actual scores."""
    fixtures = read_table(spark, data_dir, "fixtures")
    fitted_weights = tuning.learn_ensemble_weight(
        _load_saved_parameters(spark, data_dir), fixtures, GOALS_MODEL, XG_MODEL
    )
    return fitted_weights.withColumnsRenamed(
        {"first_loss": "goals_loss", "second_loss": "xg_loss", "weight": "xg_weight"}
    )


def team_strength_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by strength within each saved run, including each team's title and previous rank."""
    team_titles = read_table(spark, data_dir, "teams").selectExpr(
        "id AS team_id", "title"
    )
    rankings = standings.rank_team_strengths(
        _load_saved_parameters(spark, data_dir)
    ).join(team_titles, "team_id", "left")
    return rankings.selectExpr(
        *RUN_KEY, "team_id", "title", "strength", "rank", "previous_rank"
    )


def _load_saved_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return parameters.saved_parameters(read_table(spark, data_dir, "base_backtest"))
