"""Queries that ingest stored pages into the landing tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.dates import date_add_part, date_trunc_part
from pitchcast.functions.numeric import safe_add
from pitchcast.functions.urls import url_host, url_parameter, url_path
from pitchcast.operators import reshape
from pitchcast.plans import backlog, ingest, migrate
from pitchcast.sources.pages import (
    MATCHES,
    SHOTS,
    extract_documents,
    filter_season_pages,
    with_page_keys,
)
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.tables import (
    open_warehouse,
    read_table,
    list_stored_tables,
    table_path,
)
from pitchcast.sources.warehouse import Warehouse

PAGE_TABLES = ("base_league", "base_season", "base_matches", "base_shots")
DOCUMENT_TABLES = ("base_matches", "base_shots", "base_resimulation", "base_backtest")


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedded JSON document for each fetch, or a status explaining why it is missing."""
    documents = extract_documents(read_table(spark, data_dir, "site_pages"))
    return documents.drop("url", "fetched_at").dropDuplicates(["fetch_id"])


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host, path and referrer from the URL of each fetch."""
    fetches = (
        read_table(spark, data_dir, "site_pages").select("fetch_id", "url").distinct()
    )
    url_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "ref": url_parameter("url", "ref"),
    }
    return fetches.withColumns(url_columns).drop("url")


def crawl_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fetches per hour from the first fetch to the last, zero-filling gaps to expose outages."""
    fetches = read_table(spark, data_dir, "site_pages").withColumn(
        "date_hour", date_trunc_part("hour", "fetched_at")
    )
    start, end = fetches.select(
        F.min("date_hour"), date_add_part("hour", 1, F.max("date_hour"))
    ).first()
    hourly_counts = fetches.groupBy("date_hour").agg(
        F.expr("count(DISTINCT fetch_id) AS fetches")
    )
    if start is None:
        return hourly_counts
    return (
        reshape.date_spine(spark, "hour", start, end)
        .join(hourly_counts, "date_hour", "left")
        .fillna(0)
    )


def register_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the league and season names found in page URLs, and list all names with their ids."""
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, ["base_league", "base_season"]
    )
    existing = {
        dimension: warehouse.read(f"base_{dimension}")
        for dimension in ("league", "season")
    }
    season_pages = filter_season_pages(
        with_page_keys(read_table(spark, data_dir, "site_pages"))
    )
    inserted = ingest.register_dimensions(warehouse, season_pages)
    dimension_tables = {
        dimension: stored.selectExpr("name", "id", "false AS is_new").union(
            new.selectExpr("name", "id", "true")
        )
        for (dimension, stored), new in zip(existing.items(), inserted, strict=True)
    }
    return reshape.union_relations(dimension_tables, source_column="dimension")


def ingest_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest new league-seasons and summarize every stored league-season from the staged tables."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, PAGE_TABLES)
    ingested = ingest.ingest(warehouse, read_table(spark, data_dir, "site_pages"))

    key = LANDING_KEYS["base_matches"]
    match_counts = (
        warehouse.read("match")
        .groupBy(*key, F.expr("id AS match_id"))
        .agg(F.expr("count(*) AS matches"), F.expr("count_if(is_result) AS finished"))
    )
    metric_columns = ["matches", "finished", "shots", "xg"]
    totals = (
        match_counts.join(
            _summarize_shot_documents(warehouse).withColumnRenamed("records", "shots"),
            "match_id",
            "left",
        )
        .groupBy(*key)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in metric_columns))
    )
    match_lists = _with_action(
        backlog.read_named_match_lists(warehouse), ingested.lists, key
    ).join(totals, key, "left")
    return match_lists.select("league", "season", "action", *metric_columns).fillna(
        0, metric_columns
    )


def ingest_pages_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert documents from the latest pages and report the action taken for each stored document."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, PAGE_TABLES)
    ingested = ingest.ingest(
        warehouse, read_table(spark, data_dir, "site_pages"), refresh=True
    )

    key = LANDING_KEYS["base_matches"]
    totals = (
        warehouse.read("match")
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS records"),
            F.sum(safe_add("home_xg", "away_xg")).alias("xg"),
        )
    )
    match_lists = _with_action(
        backlog.read_named_match_lists(warehouse), ingested.lists, key
    ).join(totals, key, "left")
    shots = _with_action(warehouse.read("base_shots"), ingested.shots, ["match_id"])
    shots = shots.join(_summarize_shot_documents(warehouse), "match_id", "left")
    report_exprs = [
        "action",
        "fetch_id",
        "coalesce(records, 0) AS records",
        "coalesce(xg, 0) AS xg",
    ]
    return match_lists.selectExpr(
        f"'{MATCHES}' AS kind", "concat(league, '/', season) AS doc_key", *report_exprs
    ).union(shots.selectExpr(f"'{SHOTS}'", "string(match_id)", *report_exprs))


def fetch_backlog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all pages, then write and return `fetch_backlog`: missing or outdated documents with attempt counts."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, PAGE_TABLES)
    ingest.ingest(warehouse, read_table(spark, data_dir, "site_pages"), refresh=True)
    return warehouse.replace("fetch_backlog", backlog.build_fetch_backlog(warehouse))


def migrate_landing_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the landing tables in `data_dir` with their existing schemas, migrate them and report on each."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.transaction():
        for table in list_stored_tables(spark, data_dir):
            if table in LANDING_KEYS and table not in warehouse:
                warehouse.adopt(table, table_path(data_dir, table))
    report = pa.Table.from_pylist(
        [migration._asdict() for migration in migrate.migrate(warehouse)]
    )
    return spark.createDataFrame(report)


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four landing tables into a catalog of stored documents, excluding the JSON payloads."""
    tables = {name: read_table(spark, data_dir, name) for name in DOCUMENT_TABLES}
    return reshape.union_relations(tables, types={"date": "string"}, exclude=["json"])


def _summarize_shot_documents(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("shot")
        .groupBy("match_id")
        .agg(F.expr("count(*) AS records"), F.expr("sum(xg) AS xg"))
    )


def _with_action(stored: DataFrame, ingested: DataFrame, key: list[str]) -> DataFrame:
    actions = ingested.selectExpr(
        *key, "fetch_id", "if(is_new, 'inserted', 'replaced') AS action"
    )
    return stored.join(actions, key, "left").fillna("kept", ["action"])
