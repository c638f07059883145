"""Run the streaming jobs by replaying stored tables in micro-batches. Each query returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.sources.pages import MATCHES
from pitchcast.sources.tables import open_warehouse, read_table
from pitchcast.streaming import forecasts, pages, shots
from pitchcast.streaming.replay import replay_table


def stream_land_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest valid page for each league-season and match, with its record count."""
    warehouse = open_warehouse(spark, warehouse_dir)
    pages.land_pages(
        replay_table(warehouse, data_dir, "site_pages"), warehouse
    ).awaitTermination()
    documents = warehouse.read("page_document").selectExpr(
        "*", "from_json(payload, 'h string, a string') AS sides"
    )
    shot_count = " + ".join(
        f"coalesce(json_array_length(sides.{side}), 0)" for side in "ha"
    )
    record_count = f"bigint(if(kind = '{MATCHES}', json_array_length(payload), {shot_count})) AS records"
    return documents.selectExpr(
        "kind", "doc_key", "fetch_id", "fetched_at", record_count
    )


def stream_page_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count fetches by hour and status to quickly detect a blocked crawler or a page format change."""
    warehouse = open_warehouse(spark, warehouse_dir)
    pages.page_health(
        replay_table(warehouse, data_dir, "site_pages"), warehouse
    ).awaitTermination()
    return warehouse.read("page_health")


def stream_stage_shots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage shot documents as they land, then aggregate the resulting shot table by match."""
    warehouse = open_warehouse(spark, warehouse_dir)
    match_lists = read_table(spark, data_dir, "base_matches")
    shots.stage_shots(
        replay_table(warehouse, data_dir, "base_shots"), match_lists, warehouse
    ).awaitTermination()
    return (
        warehouse.read("shot")
        .groupBy("match_id")
        .agg(
            F.expr("count(*) AS shots"),
            F.expr("count_if(is_home) AS home_shots"),
            F.expr("count(team_id) AS with_team"),
            F.expr("coalesce(sum(xg), 0) AS xg"),
        )
    )


def stream_match_xg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute live shot counts and xG totals per match from a stream with duplicate and late-arriving rows."""
    warehouse = open_warehouse(spark, warehouse_dir)
    shots.live_match_xg(
        replay_table(warehouse, data_dir, "shots"), warehouse
    ).awaitTermination()
    return warehouse.read("live_match_xg")


def stream_resimulated_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each match's resimulated win, draw and loss probabilities as its shots arrive."""
    warehouse = open_warehouse(spark, warehouse_dir)
    shots.live_outcomes(
        replay_table(warehouse, data_dir, "shots"), warehouse
    ).awaitTermination()
    return warehouse.read("live_outcome").drop("invalid", "home", "away")


def stream_forecast_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard per league as backtest runs and match results arrive in either order."""
    warehouse = open_warehouse(spark, warehouse_dir)
    runs, fixtures = (
        replay_table(warehouse, data_dir, table)
        for table in ("base_backtest", "fixtures")
    )
    forecasts.score_forecasts(runs, fixtures, warehouse).awaitTermination()
    return warehouse.read("live_leaderboard").drop("total_loss")
