"""Compute and store a scoreline distribution for every finished match."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.resimulation import (
    find_invalid_shots,
    explode_scorelines,
    pack_resimulations,
    with_goal_distributions,
)
from pitchcast.operators.selection import select_finished_matches, select_shots
from pitchcast.operators.skew import prefilter_by_keys
from pitchcast.operators.staging import stage_resimulation
from pitchcast.runtime import (
    run_concurrently,
    materialize,
    snapshot,
    repartition_by_range,
)
from pitchcast.sources.landing import assign_ids, lookup_ids_by_name, land_documents
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def resimulate(
    warehouse: Warehouse,
    fixtures: DataFrame,
    shots: DataFrame,
    leagues: Collection[str] | None = None,
    seasons: Collection[str | int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Resimulate the finished matches that have no document in `base_resimulation`, or all of them with `refresh`.

    A match with an invalid xG is quarantined in `rejected_shot` instead, and keeps any existing document. The documents,
    the flattened `resimulation` table and the rejections are committed atomically. Returns the `match_id` and
    `is_new` flag of each document written.
    """
    league_ids = lookup_ids_by_name(warehouse, "base_league", leagues)
    season_ids = lookup_ids_by_name(warehouse, "base_season", seasons)
    stored = warehouse.read("base_resimulation")
    pending = select_finished_matches(
        fixtures, league_ids=league_ids, season_ids=season_ids
    ).select("match_id")
    pending = assign_ids(warehouse, "base_resimulation", pending)
    planned = snapshot(
        pending if refresh else pending.filter("is_new"), matches=F.count("*")
    )
    logger.info("Resimulating %(matches)d matches", planned.metrics)
    pending, shots = planned.rows, prefilter_by_keys(
        shots, planned.rows, "match_id", planned.metrics["matches"]
    )

    # Each match's two short arrays expand to hundreds of scorelines, so repartition before packing or exploding them.
    computed = materialize(with_goal_distributions(pending, shots))
    distributions = repartition_by_range(computed, "match_id")

    def write_documents() -> None:
        land_documents(
            warehouse,
            "base_resimulation",
            pack_resimulations(distributions),
            refresh,
            in_order=True,
        )

    def update_flattened_table() -> None:
        """Write new rows directly from the distributions. Existing documents are parsed only on the initial build."""
        retained = stage_resimulation(stored.join(computed, "match_id", "left_anti"))
        new_rows = explode_scorelines(distributions).select(*retained.columns)
        if "resimulation" in warehouse:
            warehouse.upsert("resimulation", new_rows, ["match_id"])
        else:
            warehouse.replace("resimulation", retained.union(new_rows))

    def quarantine_invalid_shots() -> None:
        warehouse.delete("rejected_shot", pending.select("match_id"))
        warehouse.append(
            "rejected_shot", select_shots(find_invalid_shots(shots), pending)
        )

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            write_documents,
            update_flattened_table,
            quarantine_invalid_shots,
        )
    return computed.select("match_id", "is_new")
