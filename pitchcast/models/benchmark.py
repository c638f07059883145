"""The baseline forecast that other models are compared against."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.models.definitions import DEFAULT_WINDOW, Forecaster
from pitchcast.models.forecasts import build_scoreline_forecasts, join_run_values
from pitchcast.operators.windows import TrainingWindows


@dataclass(frozen=True)
class Benchmark(Forecaster):
    """Predicts every fixture from its league's scoreline frequencies in the training window, ignoring the teams."""

    time_window: int = DEFAULT_WINDOW

    def fit(self, windows: TrainingWindows) -> DataFrame:
        scoreline = (
            "struct(home_goals, away_goals, matches / window_matches AS probability)"
        )
        frequencies = windows.scoreline_counts().groupBy("league_id", "date")
        return build_scoreline_forecasts(
            frequencies.agg(
                F.expr(f"sort_array(collect_list({scoreline})) AS scorelines")
            )
        )

    def predict(self, fitted: DataFrame, fixtures: DataFrame) -> DataFrame:
        return join_run_values(fixtures, fitted)
