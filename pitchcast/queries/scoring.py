"""Evaluation metrics for the stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchcast.models.tuning import choose_by_record
from pitchcast.operators import scoring
from pitchcast.plans.build import build_outcomes
from pitchcast.sources.schemas import FORECAST_KEY
from pitchcast.sources.tables import open_warehouse, read_tables


def outcome_probabilities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate each forecast into home win, draw and away win probabilities and write the outcome table."""
    return build_outcomes(
        open_warehouse(spark, warehouse_dir, data_dir, ["backtest_scoreline"])
    )


def nll_scoreline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's log loss on the exact final score."""
    return _load_scored_forecasts(spark, data_dir).drop(
        "outcome_probability", "outcome_loss"
    )


def nll_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's log loss on the actual outcome."""
    return _load_outcome_losses(spark, data_dir).selectExpr(
        *FORECAST_KEY, "outcome", "probability", "loss"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean loss, per league and overall."""
    return scoring.build_leaderboard(_load_scored_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed outcome frequencies."""
    return scoring.compute_calibration(_load_outcome_losses(spark, data_dir))


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise, using only the matches that both models forecast."""
    return scoring.compare_models_pairwise(_load_outcome_losses(spark, data_dir))


def leaderboard_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each model's mean loss, to distinguish real differences from noise."""
    return scoring.compute_bootstrap_intervals(_load_outcome_losses(spark, data_dir))


def backtest_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's forecast and loss from the model with the lowest historical loss in its league so far."""
    scorelines, fixtures = read_tables(
        spark, data_dir, "backtest_scoreline", "fixtures"
    )
    return choose_by_record(
        scoring.compute_wide_outcome_probabilities(scorelines), fixtures
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_forecasts(
        *read_tables(spark, data_dir, "backtest_scoreline", "fixtures")
    )


def _load_outcome_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.compute_outcome_losses(
        *read_tables(spark, data_dir, "backtest_scoreline", "fixtures")
    )
