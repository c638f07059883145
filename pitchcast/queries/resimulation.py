"""Queries that compute scoreline distributions from shots, and jobs that store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchcast.functions.scorelines import PROBABILITY_COLUMNS
from pitchcast.operators import distributions, resimulation, selection, staging
from pitchcast.operators.scoring import compute_wide_outcome_probabilities
from pitchcast.plans.resimulate import resimulate
from pitchcast.runtime import run_concurrently, repartition_by_hash
from pitchcast.sources.tables import open_warehouse, read_table, read_tables


def goal_distributions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the exact goal PMF and both tails per match side; write sides with invalid xG to `rejected_side`."""
    shots = read_table(spark, data_dir, "shots").filter("is_home IS NOT NULL")
    side_key = ["match_id", "is_home"]
    probabilities, rejected = distributions.compute_probabilities_and_rejects(
        shots, side_key, "xg"
    )
    open_warehouse(spark, warehouse_dir).replace("rejected_side", rejected)
    return probabilities.selectExpr(
        *side_key, "int(successes) AS goals", "pmf", "cdf", "p_value"
    )


def resimulate_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each finished match's exact scoreline distribution; write shots with invalid xG to `rejected_shot`."""
    matches, shots = _read_finished_matches_and_shots(spark, data_dir)
    rejected = selection.select_shots(resimulation.find_invalid_shots(shots), matches)
    scorelines, _ = run_concurrently(
        spark,
        lambda: resimulation.resimulate_matches(matches.select("match_id"), shots),
        lambda: open_warehouse(spark, warehouse_dir).replace("rejected_shot", rejected),
    )
    return scorelines


def pack_resimulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each finished match's scoreline distribution as a JSON array for the landing table or export."""
    matches, shots = _read_finished_matches_and_shots(spark, data_dir)
    match_distributions = resimulation.with_goal_distributions(
        matches.select("match_id"), shots
    )
    return resimulation.pack_resimulations(
        repartition_by_hash(match_distributions, "match_id")
    )


def resimulated_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's outcome probabilities from shot xG, including the probability of the actual outcome."""
    outcomes = resimulation.compute_resimulated_outcomes(
        *_read_finished_matches_and_shots(spark, data_dir)
    )
    return outcomes.select("match_id", *PROBABILITY_COLUMNS, "outcome", "p_actual")


def poisson_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likely scorelines for each finished match with a Poisson model using only each side's total xG."""
    return resimulation.compute_poisson_scorelines(
        *_read_finished_matches_and_shots(spark, data_dir)
    )


def soft_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build xG model training rows, replacing each finished match's score with likely scorelines as soft labels."""
    matches, shots = _read_finished_matches_and_shots(spark, data_dir)
    match_metadata = matches.select(
        "match_id", "league_id", "date", "home_team_id", "away_team_id"
    )
    return resimulation.build_soft_label_rows(match_metadata, shots)


def select_resimulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored scorelines of finished matches that pass the probability threshold, with both team ids."""
    stored = staging.stage_resimulation(
        read_table(spark, data_dir, "base_resimulation")
    )
    matches = selection.select_finished_matches(read_table(spark, data_dir, "fixtures"))
    return selection.select_resimulations(stored, matches, resimulation.MIN_PROBABILITY)


def resimulate_missing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing distributions for finished matches and report the resulting state of each match."""
    return _resimulate_and_report(spark, data_dir, warehouse_dir, refresh=False)


def resimulate_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert distributions recomputed from the current shots and report the resulting state of each match."""
    return _resimulate_and_report(spark, data_dir, warehouse_dir, refresh=True)


def _resimulate_and_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, refresh: bool
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, ["base_resimulation"])
    upserted = resimulate(
        warehouse, *read_tables(spark, data_dir, "fixtures", "shots"), refresh=refresh
    )

    metric_columns = ["scorelines", *PROBABILITY_COLUMNS]
    outcomes = compute_wide_outcome_probabilities(
        warehouse.read("resimulation"), ["match_id"]
    )
    stored = (
        warehouse.read("base_resimulation")
        .join(outcomes, "match_id", "left")
        .fillna(0, metric_columns)
    )
    actions = upserted.selectExpr(
        "match_id", "if(is_new, 'inserted', 'replaced') AS action"
    ).union(
        warehouse.read("rejected_shot").selectExpr("match_id", "'rejected'").distinct()
    )
    return (
        stored.join(actions, "match_id", "full")
        .fillna("kept", ["action"])
        .select("match_id", "action", *metric_columns)
    )


def _read_finished_matches_and_shots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    return selection.select_finished_matches(fixtures), shots
