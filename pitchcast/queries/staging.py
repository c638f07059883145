"""Queries that stage the landing tables as flat, typed tables, plus related loads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.columns import bool_to_text
from pitchcast.functions.dates import now_utc
from pitchcast.functions.text import surrogate_key
from pitchcast.operators import reshape, selection, staging, validation
from pitchcast.plans import backfill, build, incremental, model_output
from pitchcast.queries.landing import PAGE_TABLES
from pitchcast.runtime import run_concurrently, materialize
from pitchcast.sources.schemas import LANDING_KEYS, RUN_KEY
from pitchcast.sources.tables import open_warehouse, read_table, read_tables

# Maps each derived table to the measure summed as its control total, used to reconcile two builds.
CONTROL_TOTALS = {
    "league": None,
    "season": None,
    "team": None,
    "player": None,
    "match": "home_xg",
    "shot": "xg",
    "match_xg": "home_xg + away_xg",
    "resimulation": "probability",
    "backtest_scoreline": "probability",
    "backtest_outcome": "probability",
}

# The backfill starts before the first season and runs in two loads; the second resumes where the first ended.
BACKFILL_START = "2014-07-01"
BACKFILL_END_DATES = ("2016-07-01", "2021-07-01")


def stage_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the match table, and record values that fail type casting in `rejected_match_value`."""
    records = materialize(_read_match_records(spark, data_dir))
    return open_warehouse(spark, warehouse_dir).replace_all(
        match=staging.stage_match(records),
        rejected_match_value=staging.find_rejected_values(
            records, "league_id", "season_id"
        ),
    )[0]


def stage_team(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the team table from the home and away teams in all match lists."""
    return open_warehouse(spark, warehouse_dir).replace(
        "team", staging.stage_team(_read_match_records(spark, data_dir))
    )


def stage_player(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the player table from the shooters in all shot documents."""
    return open_warehouse(spark, warehouse_dir).replace(
        "player", staging.stage_player(_read_shot_records(spark, data_dir))
    )


def stage_shot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the shot table bucketed by match, and record values that fail type casting in `rejected_shot_value`."""
    warehouse = open_warehouse(spark, warehouse_dir)
    records = build.snapshot_shot_records(read_table(spark, data_dir, "base_shots"))
    with warehouse.transaction():
        return run_concurrently(
            spark,
            lambda: build.build_shot(
                warehouse, records, _read_match_records(spark, data_dir)
            ),
            lambda: warehouse.replace(
                "rejected_shot_value",
                staging.find_rejected_values(records.rows, "match_id"),
            ),
        )[0]


def stage_resimulation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the resimulation table from the stored distributions."""
    return build.build_resimulation(
        open_warehouse(spark, warehouse_dir, data_dir, ["base_resimulation"])
    )


def stage_backtest_scoreline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten all saved runs and overwrite the scoreline table."""
    scorelines = staging.stage_backtest_scoreline(
        read_table(spark, data_dir, "base_backtest")
    )
    return open_warehouse(spark, warehouse_dir).replace(
        "backtest_scoreline", scorelines
    )


def append_backtest_scoreline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten and append the saved runs missing from the scoreline table, then summarize the table by run."""
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, ["base_backtest", "backtest_scoreline"]
    )
    existing = warehouse.read("backtest_scoreline")
    appended = build.append_backtest_scoreline(warehouse)
    scorelines = reshape.union_relations(
        {"kept": existing, "appended": appended}, source_column="action"
    )
    return scorelines.groupBy(*RUN_KEY, "action").agg(
        F.expr("count(DISTINCT match_id) AS matches"),
        F.expr("count(*) AS scorelines"),
        F.expr("sum(probability) AS total_probability"),
    )


def match_xg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the home and away shot counts and xG totals for each fixture."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    totals = selection.match_xg(fixtures.selectExpr("id AS match_id"), shots)
    return open_warehouse(spark, warehouse_dir).replace("match_xg", totals)


def build_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all ten derived tables and return each table's row count and control total."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, LANDING_KEYS)
    build.build_tables(warehouse)
    metrics_by_table = {
        table: warehouse.read(table).selectExpr(
            "count(*) AS row_count",
            f"double({f'coalesce(sum({measure}), 0)' if measure else 'NULL'}) AS total",
        )
        for table, measure in CONTROL_TOTALS.items()
    }
    return reshape.union_relations(metrics_by_table, source_column="table_name")


def update_staged_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the latest pages, update the staged tables incrementally, and report deleted and inserted rows."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, PAGE_TABLES)
    changes = incremental.update_staging(
        warehouse, read_table(spark, data_dir, "site_pages")
    )
    return incremental.summarize_changes(warehouse, changes)


def update_forecast_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the saved runs from `data_dir`, recomputing scorelines and outcomes only for new or changed runs.

    Returns the outcome table with each run's `action`; runs absent from the input are marked 'kept'.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, ["backtest_scoreline"])
    actions = model_output.update_model_output(
        warehouse, "base_backtest", read_table(spark, data_dir, "base_backtest")
    )
    return (
        warehouse.read("backtest_outcome")
        .join(actions, RUN_KEY, "left")
        .fillna("kept", ["action"])
    )


def rebuild_from_scratch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the scoreline and outcome tables from the saved runs, and report row-level drift for each run."""
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, ["base_backtest", "backtest_scoreline"]
    )
    old_scorelines = warehouse.read("backtest_scoreline")
    build.rebuild_table(
        warehouse, "backtest_scoreline", dependants=True, full_refresh=True
    )

    drift = validation.compare_row_counts(
        old_scorelines, warehouse.read("backtest_scoreline"), old_scorelines.columns
    ).selectExpr(
        *RUN_KEY,
        "left_rows AS old_rows",
        "right_rows AS new_rows",
        "greatest(left_rows - right_rows, 0) AS removed_rows",
        "greatest(right_rows - left_rows, 0) AS added_rows",
    )
    outcomes = warehouse.read("backtest_outcome")
    metrics = reshape.union_relations(
        {
            "documents": warehouse.read("base_backtest").selectExpr(
                *RUN_KEY, "1 AS documents"
            ),
            "scorelines": drift,
            "outcomes": outcomes.selectExpr(
                *RUN_KEY, "1 AS outcome_rows", "probability AS total_probability"
            ),
        }
    )
    measures = [*drift.columns[len(RUN_KEY) :], "outcome_rows", "total_probability"]
    run_totals = metrics.groupBy(*RUN_KEY).agg(
        *(F.expr(f"coalesce(sum({m}), 0) AS {m}") for m in ("documents", *measures))
    )
    action_expr = """CASE WHEN documents = 0 THEN 'archived' WHEN removed_rows + added_rows = 0 THEN 'unchanged'
        WHEN old_rows = 0 THEN 'added' ELSE 'repaired' END AS action"""
    return run_totals.selectExpr(*RUN_KEY, action_expr, *measures)


def insert_by_period(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill `dated_shot` in monthly batches across two loads, then summarize the table by month."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    source = shots.join(fixtures.selectExpr("id AS match_id", "kickoff"), "match_id")
    warehouse = open_warehouse(spark, warehouse_dir)
    for end_date in BACKFILL_END_DATES:
        backfill.insert_by_period(
            warehouse,
            "dated_shot",
            source,
            "kickoff",
            BACKFILL_START,
            end_date,
            "month",
        )
    return (
        warehouse.read("dated_shot")
        .groupBy(F.expr("trunc(date(kickoff), 'month') AS month"))
        .agg(
            F.expr("count(*) AS shots"),
            F.expr("count(DISTINCT match_id) AS matches"),
            F.expr("max(kickoff) AS last_kickoff"),
        )
    )


def clean_shot_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write `shot_export` for downstream systems.

    Drops the coordinates and `opponent_id`, converts blanks to null, and adds a surrogate key and load timestamp.
    """
    shots = reshape.select_except(
        read_table(spark, data_dir, "shots"), ["x", "y", "opponent_id"]
    )
    export = (
        reshape.blank_to_null(shots)
        .select(
            surrogate_key("match_id", "id", "player_id", "situation").alias("shot_key"),
            "*",
        )
        .withColumns({"is_home": bool_to_text("is_home"), "loaded_at": now_utc()})
    )
    return (
        open_warehouse(spark, warehouse_dir)
        .replace("shot_export", export)
        .drop("loaded_at")
    )


def _read_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_match_records(read_table(spark, data_dir, "base_matches"))


def _read_shot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_shot_records(read_table(spark, data_dir, "base_shots"))
