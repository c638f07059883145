"""Streaming jobs for shot documents and individual shots. Redelivered shots are counted only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchcast.functions.pmf import convolve
from pitchcast.functions.scorelines import (
    PROBABILITY_COLUMNS,
    GRID_SIZE,
    independent_outcome_probabilities,
)
from pitchcast.operators import staging
from pitchcast.operators.resimulation import compute_goal_distributions
from pitchcast.operators.selection import SHOT_TOTALS
from pitchcast.runtime import materialize
from pitchcast.sources.warehouse import Warehouse
from pitchcast.streaming.deliveries import deduplicate_stream
from pitchcast.streaming.sink import materialize_batch, upsert_updates, write_batches


def stage_shots(
    documents: DataFrame,
    match_lists: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming shot documents into typed rows and append them to `shot`.

    Teams come from a snapshot of `match_lists` taken at startup. A document is skipped if its match was already
    staged by a batch job or an earlier delivery.
    """
    teams = materialize(
        staging.get_match_teams(staging.parse_match_records(match_lists))
    )
    shots = staging.stage_shot(staging.parse_shot_records(documents), teams)
    if "shot" not in warehouse:
        warehouse.create("shot", shots.schema)
    append_new_shots = partial(warehouse.append_missing, "shot", key=["match_id"])
    return write_batches(
        shots, warehouse, "stage_shots", append_new_shots, interval=interval
    )


def live_match_xg(
    shots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each match's shot counts, xG totals and latest minute in `live_match_xg`."""
    unique_shots = deduplicate_stream(
        shots.select("id", "match_id", "is_home", "xg", "minute"), "id"
    )
    totals = unique_shots.groupBy("match_id").agg(
        *map(F.expr, (*SHOT_TOTALS, "max(minute) AS last_minute"))
    )
    return upsert_updates(totals, warehouse, "live_match_xg", ["match_id"], interval)


def live_outcomes(
    shots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each match's xG-based outcome probabilities in `live_outcome`; null once any shot has invalid xG.

    The table stores both teams' running goal distributions. Each micro-batch is aggregated separately and convolved
    with the stored distributions, so earlier shots are never reread.
    """

    def process_batch(new_shots: DataFrame) -> None:
        new_shots = materialize_batch(new_shots, warehouse)
        distributions = compute_goal_distributions(new_shots)
        if "live_outcome" in warehouse:
            distributions = _merge_with_stored(
                warehouse.read_near("live_outcome", new_shots.select("match_id")),
                distributions,
            )
        outcomes = distributions.withColumn(
            "chances", independent_outcome_probabilities("home", "away")
        ).selectExpr(
            "* EXCEPT (chances)",
            *(
                f"if(invalid = 0, chances.{name}, NULL) AS {name}"
                for name in PROBABILITY_COLUMNS
            ),
        )
        warehouse.upsert("live_outcome", outcomes, ["match_id"])

    unique_shots = deduplicate_stream(
        shots.select("id", "match_id", "is_home", "xg"), "id"
    )
    return write_batches(
        unique_shots, warehouse, "live_outcomes", process_batch, interval=interval
    )


def _merge_with_stored(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the shot counts and goal distributions in `updates` with those stored for the same matches."""
    previous_state = stored.selectExpr(
        "match_id", "struct(shots, invalid, home, away) AS so_far"
    )
    counts = {
        name: F.expr(f"{name} + coalesce(so_far.{name}, 0)")
        for name in ("shots", "invalid")
    }
    distributions = {
        side: convolve(side, F.expr(f"coalesce(so_far.{side}, array(1D))"), GRID_SIZE)
        for side in ("home", "away")
    }
    return (
        updates.join(previous_state, "match_id", "left")
        .withColumns(counts | distributions)
        .drop("so_far")
    )
