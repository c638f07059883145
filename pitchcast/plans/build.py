"""Build the derived tables from the landing tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators import staging
from pitchcast.operators.scoring import compute_outcome_probabilities
from pitchcast.operators.selection import match_xg
from pitchcast.runtime import Snapshot, run_concurrently, materialize, snapshot
from pitchcast.sources.buckets import BucketSpec
from pitchcast.sources.schemas import RUN_KEY
from pitchcast.sources.warehouse import Warehouse

# Set when an ingest lands documents and cleared once they are staged.
UNSTAGED_MARKER = "unstaged_documents"


def build_staging(warehouse: Warehouse) -> None:
    """Rebuild league, season, match, team, player, shot and match_xg, parsing every document once.

    Values that fail type conversion go to `rejected_match_value` and `rejected_shot_value`. Matches that are valid
    for modeling go to `fixture`, one complete row per id; the rest go to `rejected_match` with a reason.
    `team_spelling` and `player_spelling` count every name variant in the documents.
    """
    match_records, shot_snapshot = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            staging.parse_match_records(warehouse.read("base_matches"))
        ),
        lambda: snapshot_shot_records(warehouse.read("base_shots")),
    )
    shot_records = shot_snapshot.rows

    def build_match_tables() -> None:
        match = warehouse.replace("match", staging.stage_match(match_records))
        fixture = warehouse.replace("fixture", staging.select_valid_matches(match))
        warehouse.replace(
            "rejected_match", staging.find_rejected_matches(match, fixture)
        )

    def build_shot_tables() -> None:
        warehouse.replace(
            "match_xg",
            staged_match_xg(
                match_records, build_shot(warehouse, shot_snapshot, match_records)
            ),
        )

    def build_dimensions_and_reports() -> None:
        warehouse.replace_all(
            league=warehouse.read("base_league"),
            season=warehouse.read("base_season"),
            team=staging.stage_team(match_records),
            player=staging.stage_player(shot_records),
            team_spelling=staging.count_team_name_variants(match_records),
            player_spelling=staging.count_player_name_variants(shot_records),
            rejected_match_value=staging.find_rejected_values(
                match_records, "league_id", "season_id"
            ),
            rejected_shot_value=staging.find_rejected_values(shot_records, "match_id"),
        )

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            build_match_tables,
            build_shot_tables,
            build_dimensions_and_reports,
        )
        warehouse.mark(UNSTAGED_MARKER, False)


def is_staged(warehouse: Warehouse) -> bool:
    """Return whether `build_staging` has run and no later ingest was interrupted between landing and staging."""
    return "team_spelling" in warehouse and not warehouse.marked(UNSTAGED_MARKER)


def snapshot_shot_records(base_shots: DataFrame) -> Snapshot:
    return snapshot(staging.parse_shot_records(base_shots), shots=F.count("*"))


def build_shot(warehouse: Warehouse, records: Snapshot, match: DataFrame) -> DataFrame:
    """Rebuild the shot table, bucketed by `match_id`, from the output of `snapshot_shot_records`.

    A single shuffle serves both the team join and the bucketing, and downstream jobs keyed by match need no further shuffle.
    """
    bucket_spec = BucketSpec.for_rows(
        warehouse.spark, "match_id", records.metrics["shots"]
    )
    shots = staging.stage_shot(
        bucket_spec.dealt(records.rows), staging.get_match_teams(match)
    )
    return warehouse.replace_in_buckets("shot", shots, bucket_spec)


def build_resimulation(warehouse: Warehouse) -> DataFrame:
    """Rebuild the resimulation table."""
    return warehouse.replace(
        "resimulation", staging.stage_resimulation(warehouse.read("base_resimulation"))
    )


def build_backtest(warehouse: Warehouse) -> None:
    """Incrementally update backtest_scoreline and rebuild backtest_outcome."""
    with warehouse.transaction():
        append_backtest_scoreline(warehouse)
        build_outcomes(warehouse)


def append_backtest_scoreline(warehouse: Warehouse) -> DataFrame:
    """Flatten and append the saved runs that are not yet in backtest_scoreline. Returns the appended rows."""
    existing_keys = warehouse.read("backtest_scoreline").select(*RUN_KEY).distinct()
    new_runs = warehouse.read("base_backtest").join(existing_keys, RUN_KEY, "left_anti")
    return warehouse.append(
        "backtest_scoreline", staging.stage_backtest_scoreline(new_runs)
    )


def build_outcomes(warehouse: Warehouse) -> DataFrame:
    return warehouse.replace(
        "backtest_outcome",
        compute_outcome_probabilities(warehouse.read("backtest_scoreline")),
    )


TABLE_GROUP_BUILDERS = {
    "staging": build_staging,
    "resimulation": build_resimulation,
    "backtest": build_backtest,
}


def build_tables(warehouse: Warehouse, groups: Iterable[str] | None = None) -> None:
    """Build the given table groups (default: all) in one transaction. If any group fails, nothing is committed."""
    groups = list(TABLE_GROUP_BUILDERS if groups is None else dict.fromkeys(groups))
    if unknown := [name for name in groups if name not in TABLE_GROUP_BUILDERS]:
        raise ValueError(
            f"Unknown groups: {', '.join(unknown)}; choose from {', '.join(TABLE_GROUP_BUILDERS)}"
        )
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            *(partial(TABLE_GROUP_BUILDERS[name], warehouse) for name in groups),
        )


def staged_match_xg(match: DataFrame, shot: DataFrame) -> DataFrame:
    """Aggregate shot totals for each distinct non-null match id."""
    return match_xg(
        match.filter("id IS NOT NULL").selectExpr("id AS match_id").distinct(), shot
    )


def _derive_shot_table(base_shots: DataFrame, match: DataFrame) -> DataFrame:
    return staging.stage_shot(
        staging.parse_shot_records(base_shots), staging.get_match_teams(match)
    )


class DerivedTableSpec(NamedTuple):
    """A derived table's source tables and the transformation that computes all its rows from them."""

    sources: tuple[str, ...]
    rows: Callable[..., DataFrame]


# In topological order: every table comes after its sources.
DERIVED_TABLES = {
    "league": DerivedTableSpec(("base_league",), lambda df: df),
    "season": DerivedTableSpec(("base_season",), lambda df: df),
    "team": DerivedTableSpec(
        ("base_matches",),
        lambda df: staging.stage_team(staging.parse_match_records(df)),
    ),
    "player": DerivedTableSpec(
        ("base_shots",), lambda df: staging.stage_player(staging.parse_shot_records(df))
    ),
    "match": DerivedTableSpec(
        ("base_matches",),
        lambda df: staging.stage_match(staging.parse_match_records(df)),
    ),
    "fixture": DerivedTableSpec(("match",), staging.select_valid_matches),
    "rejected_match": DerivedTableSpec(
        ("match", "fixture"), staging.find_rejected_matches
    ),
    "shot": DerivedTableSpec(("base_shots", "match"), _derive_shot_table),
    "match_xg": DerivedTableSpec(("match", "shot"), staged_match_xg),
    "resimulation": DerivedTableSpec(
        ("base_resimulation",), staging.stage_resimulation
    ),
    "backtest_scoreline": DerivedTableSpec(
        ("base_backtest",), staging.stage_backtest_scoreline
    ),
    "backtest_outcome": DerivedTableSpec(
        ("backtest_scoreline",), compute_outcome_probabilities
    ),
}


def rebuild_table(
    warehouse: Warehouse,
    table: str,
    dependants: bool = False,
    full_refresh: bool = False,
) -> list[str]:
    """Rebuild a derived table, plus its downstream tables if `dependants` is set, in one commit. Returns their names.

    The scoreline table is updated by appending unless `full_refresh` is set. A full refresh repairs any drift from the
    saved runs and moves orphaned rows (runs with no document) to `backtest_scoreline_archive`, as they cannot be rebuilt.
    """
    if table not in DERIVED_TABLES:
        raise ValueError(
            f"Unknown table {table!r}; choose from {', '.join(DERIVED_TABLES)}"
        )
    rebuilt_tables = []
    with warehouse.transaction():
        for name, (sources, transform) in DERIVED_TABLES.items():
            if name != table and not (
                dependants and set(sources) & set(rebuilt_tables)
            ):
                continue
            rebuilt_tables.append(name)
            if name == "shot":
                build_shot(
                    warehouse,
                    snapshot_shot_records(warehouse.read("base_shots")),
                    warehouse.read("match"),
                )
                continue
            if name == "backtest_scoreline" and not full_refresh:
                append_backtest_scoreline(warehouse)
                continue
            if name == "backtest_scoreline":
                orphaned_rows = warehouse.read(name).join(
                    warehouse.read("base_backtest"), RUN_KEY, "left_anti"
                )
                warehouse.append("backtest_scoreline_archive", orphaned_rows)
            warehouse.replace(name, transform(*map(warehouse.read, sources)))
    return rebuilt_tables
