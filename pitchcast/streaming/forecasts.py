"""Streaming job that scores forecasts as saved runs and match results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchcast.models.forecasts import build_scoreline_forecasts
from pitchcast.operators.scoring import with_outcome_loss
from pitchcast.operators.staging import parse_saved_predictions
from pitchcast.sources.schemas import FORECAST_KEY
from pitchcast.sources.warehouse import Warehouse
from pitchcast.streaming.sink import write_batches

_LEADERBOARD_KEY = ["league_id", "model"]


def score_forecasts(
    runs: DataFrame,
    fixtures: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each forecast to `forecast_score` once its result is known, and update `live_leaderboard`.

    Forecasts and results may arrive in either order. The join state stores only a forecast's three outcome
    probabilities, not its scorelines.
    """

    def process_batch(batch: DataFrame) -> None:
        new_scores = warehouse.append("forecast_score", batch)
        entries = new_scores.selectExpr(
            *_LEADERBOARD_KEY,
            "1L AS forecasts",
            "loss AS total_loss",
            "date AS last_date",
        )
        if "live_leaderboard" in warehouse:
            existing_entries = warehouse.read("live_leaderboard").join(
                new_scores.select(*_LEADERBOARD_KEY).distinct(),
                _LEADERBOARD_KEY,
                "left_semi",
            )
            entries = entries.unionByName(existing_entries.drop("mean_loss"))
        updated_entries = entries.groupBy(*_LEADERBOARD_KEY).agg(
            F.expr("sum(forecasts) AS forecasts"),
            F.expr("sum(total_loss) AS total_loss"),
            F.expr("sum(total_loss) / sum(forecasts) AS mean_loss"),
            F.expr("max(last_date) AS last_date"),
        )
        warehouse.upsert("live_leaderboard", updated_entries, _LEADERBOARD_KEY)

    losses = with_outcome_loss(
        build_scoreline_forecasts(parse_saved_predictions(runs)).drop("scorelines"),
        fixtures,
    )
    scores = losses.select(*FORECAST_KEY, "outcome", "probability", "loss")
    return write_batches(
        scores, warehouse, "score_forecasts", process_batch, interval=interval
    )
