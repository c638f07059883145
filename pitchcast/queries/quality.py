"""Data quality reports. A check passes if it reports zero failures or returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.operators import reshape, shooting, validation
from pitchcast.operators.comparison import compare_match_lists
from pitchcast.operators.scoring import compute_outcome_probabilities
from pitchcast.operators.selection import (
    with_match_id_and_date,
    select_finished_matches,
)
from pitchcast.operators.staging import stage_backtest_scoreline
from pitchcast.plans.audit import run_audit
from pitchcast.plans.suites import CONDITIONAL_CHECKS, LANDING_CHECKS, STANDARD_CHECKS
from pitchcast.runtime import materialize, snapshot
from pitchcast.sources.pages import (
    extract_documents,
    get_latest_pages,
    filter_season_pages,
    filter_valid_pages,
    with_page_keys,
)
from pitchcast.sources.schemas import FORECAST_KEY, LANDING_KEYS
from pitchcast.sources.tables import open_warehouse, read_table, read_tables

# Accepted values and forbidden placeholders for the categorical shot columns.
ACCEPTED_LABELS = {
    "result": ("Goal", "OwnGoal", "Saved", "Blocked", "OffTarget", "Woodwork"),
    "body_part": ("Right", "Left", "Head", "Other"),
    "situation": ("OpenPlay", "Corner", "SetPlay", "FreeKick", "Penalty"),
}
FORBIDDEN_LABELS = {"previous_action": ("n/a", "")}

# A league is stale if its latest record is more than STALE_AFTER_DAYS days before RECENCY_AS_OF.
STALE_AFTER_DAYS = 7
RECENCY_AS_OF = "2018-04-02"


def check_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the standard checks on the staged tables and forecasts, and return the failure count per check."""
    table_names = "base_league", "base_season", "players", "teams", "fixtures", "shots"
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tables["backtest_outcome"] = materialize(
        compute_outcome_probabilities(read_table(spark, data_dir, "backtest_scoreline"))
    )
    results = run_audit(
        open_warehouse(spark, warehouse_dir), tables, STANDARD_CHECKS
    ).results
    return results.select("table_name", "column_name", "check_name", "failures")


def check_filtered_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the number of rows checked and the failure count for each conditional check."""
    tables = {name: read_table(spark, data_dir, name) for name in ("fixtures", "shots")}
    results = run_audit(
        open_warehouse(spark, warehouse_dir), tables, CONDITIONAL_CHECKS
    ).results
    return results.selectExpr("check_name AS rule", "checked", "failures")


def check_landing_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the landing tables, reconcile scorelines with stored backtest runs and count failures per check."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*LANDING_KEYS, "backtest_scoreline")
    }
    tables["flattened"] = materialize(
        stage_backtest_scoreline(read_table(spark, data_dir, "base_backtest"))
    )
    results = run_audit(
        open_warehouse(spark, warehouse_dir), tables, LANDING_CHECKS
    ).results
    return results.select("table_name", "column_name", "check_name", "failures")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate forecast scorelines."""
    scorelines = read_table(spark, data_dir, "backtest_scoreline")
    return validation.find_duplicates(
        scorelines, [*FORECAST_KEY, "home_goals", "away_goals"]
    )


def check_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shot labels that are forbidden or not among the accepted values."""
    return validation.find_invalid_values(
        read_table(spark, data_dir, "shots"), ACCEPTED_LABELS, FORBIDDEN_LABELS
    )


def check_column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all-null and constant columns in shots, finished fixtures and unplayed fixtures."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    finished = fixtures.filter("is_result")
    unplayed = fixtures.filter("is_result IS NOT TRUE")
    relations = {"shots": shots, "finished": finished, "unplayed": unplayed}
    profiles = {name: validation.profile_columns(df) for name, df in relations.items()}
    return reshape.union_relations(profiles, source_column="relation")


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each league's latest result and backtest run, flagging stale ones."""
    leagues, fixtures, backtests = read_tables(
        spark, data_dir, "base_league", "fixtures", "base_backtest"
    )
    events = {
        "results": fixtures.filter("is_result").selectExpr(
            "league_id", "kickoff AS time"
        ),
        "backtests": backtests.selectExpr("league_id", "date AS time"),
    }
    latest = (
        reshape.union_relations(events)
        .groupBy("league_id", "source")
        .agg(F.expr("max(time) AS latest"))
    )
    expected_keys = leagues.selectExpr(
        "id AS league_id", f"explode(array{tuple(events)}) AS source"
    )
    recency = expected_keys.join(latest, ["league_id", "source"], "left")
    return validation.with_staleness(recency, "day", STALE_AFTER_DAYS, RECENCY_AS_OF)


def check_sequential_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find gaps and duplicates in match ids, shot ids and match weeks, and write the counts to `sequence_report`."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    id_tables = {"match_ids": fixtures, "shot_ids": shots}
    ids = reshape.union_relations(id_tables, include=["id"], source_column="check_name")
    weeks = fixtures.selectExpr(
        "'match_weeks' AS check_name", "trunc(date(kickoff), 'week') AS monday"
    ).distinct()
    cast_exprs = [
        "check_name",
        "string(value) AS value",
        "string(previous_value) AS previous_value",
    ]
    id_breaks = validation.find_sequence_breaks(
        ids, "id", by=["check_name"]
    ).selectExpr(*cast_exprs)
    week_breaks = validation.find_sequence_breaks(
        weeks, "monday", 1, "week", by=["check_name"]
    ).selectExpr(*cast_exprs)

    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.transaction():
        breaks = warehouse.replace("sequence_break", id_breaks.union(week_breaks))
        count_exprs = (
            f"count_if(check_name = '{name}') AS {name}"
            for name in (*id_tables, "match_weeks")
        )
        warehouse.replace(
            "sequence_report",
            breaks.selectExpr(*count_exprs).unpivot([], None, "check_name", "failures"),
        )
    return breaks


def check_exclusive_ranges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count player-team spells that violate each range exclusivity rule, and write them to `failing_spell`."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    spells = snapshot(
        shooting.compute_player_spells(shots, with_match_id_and_date(fixtures)),
        spells=F.count("*"),
    )
    rules = [
        (gap_rule, allow_zero_length)
        for gap_rule in validation.GAP_RULES
        for allow_zero_length in (True, False)
    ]
    violations_sql = ", ".join(
        f"'{gap_rule}', {allow_zero_length}, {validation.range_violation_sql('lower', 'upper', gap_rule, allow_zero_length)}"
        for gap_rule, allow_zero_length in rules
    )
    checked = validation.with_next_range(
        spells.rows, "lower", "upper", ["player_id"]
    ).selectExpr(
        "*",
        f"stack({len(rules)}, {violations_sql}) AS (gaps, zero_length_allowed, fails)",
    )
    violations = open_warehouse(spark, warehouse_dir).replace(
        "failing_spell", checked.filter("fails").drop("fails")
    )

    counts_sql = ", ".join(
        f"""struct('{gap_rule}' AS gaps, {allow_zero_length} AS zero_length_allowed, {spells.metrics["spells"]}L AS spells,
            count_if(gaps = '{gap_rule}' AND zero_length_allowed = {allow_zero_length}) AS failures)"""
        for gap_rule, allow_zero_length in rules
    )
    return violations.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )


def check_refresh_equality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize how a refresh would change each stored match list, and write differing rows to `list_difference`."""
    pages, stored = read_tables(spark, data_dir, "site_pages", "base_matches")
    key = ["league", "season"]
    for dimension in key:
        lookup = read_table(spark, data_dir, f"base_{dimension}").toDF(
            f"{dimension}_id", dimension
        )
        stored = stored.join(lookup, f"{dimension}_id")
    season_pages = filter_season_pages(with_page_keys(pages)).drop("kind", "doc_key")
    latest_pages = get_latest_pages(
        filter_valid_pages(extract_documents(season_pages)), *key
    )
    pairs = stored.selectExpr(*key, "json AS stored").join(
        latest_pages.selectExpr(*key, "payload AS fresh"), key
    )

    comparison = compare_match_lists(pairs, key)
    open_warehouse(spark, warehouse_dir).replace(
        "list_difference", comparison.differences
    )
    return comparison.summary


def reconcile_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished matches where the goals in the shot data differ from the final score."""
    fixtures, shots = read_tables(spark, data_dir, "fixtures", "shots")
    return shooting.reconcile_goals(select_finished_matches(fixtures), shots)
