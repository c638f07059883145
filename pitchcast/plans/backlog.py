"""Plan the next crawl from the stored documents and the fetch history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.plans.ingest import PAGE_STATUS_TABLE
from pitchcast.sources.pages import MATCHES, SHOTS, filter_season_pages
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.warehouse import Warehouse

_LIST = LANDING_KEYS["base_matches"]
_DOCUMENT = ["kind", "doc_key"]
_MATCH_LIST_KEY_EXPRS = f"'{MATCHES}' AS kind", "concat(league, '/', season) AS doc_key"


def build_fetch_backlog(warehouse: Warehouse) -> DataFrame:
    """Return the documents to fetch after an ingest, keyed by `kind` and `doc_key`, with a `reason` and attempt history.

    A document is 'missing' if it is expected but not stored. A match list is expected for every known league in every
    known season, and a shot document for every finished match. League and season names come from stored match lists and
    attempted fetches. A match list is 'outdated' if no page has replaced it and one of its unplayed matches was
    scheduled before the latest fetch.
    """
    fetches = warehouse.read(PAGE_STATUS_TABLE)
    match_lists = read_named_match_lists(warehouse)
    matches = warehouse.read("match").join(
        match_lists.select(*_LIST, "league", "season"), _LIST
    )

    league_seasons = match_lists.select("league", "season").union(
        filter_season_pages(fetches).select("league", "season")
    )
    # Seasons are named by year, so the collected array stays small regardless of the number of leagues.
    seasons = league_seasons.select(F.collect_set("season")).scalar()
    expected_lists = (
        league_seasons.select("league")
        .distinct()
        .select("league", seasons.alias("seasons"))
    )
    expected_lists = expected_lists.selectExpr(
        "league", "explode(seasons) AS season"
    ).selectExpr(*_MATCH_LIST_KEY_EXPRS)
    finished_ids = (
        matches.filter("is_result AND id IS NOT NULL")
        .selectExpr("id AS match_id")
        .distinct()
    )
    ids_without_shots = finished_ids.join(
        warehouse.read("base_shots"), "match_id", "left_anti"
    )
    missing = expected_lists.subtract(
        match_lists.selectExpr(*_MATCH_LIST_KEY_EXPRS)
    ).union(ids_without_shots.selectExpr(f"'{SHOTS}'", "string(match_id)"))

    overdue = matches.filter(
        ~F.col("is_result")
        & (F.col("kickoff") < fetches.select(F.max("fetched_at")).scalar())
    )
    outdated = (
        overdue.join(warehouse.read("base_matches_source"), _LIST, "left_anti")
        .selectExpr(*_MATCH_LIST_KEY_EXPRS)
        .distinct()
    )

    attempts = fetches.groupBy(*_DOCUMENT).agg(
        F.expr("count(DISTINCT fetch_id) AS attempts"),
        F.expr("max(struct(fetched_at, fetch_id, status)) AS last"),
    )
    backlog = missing.selectExpr("*", "'missing' AS reason").union(
        outdated.selectExpr("*", "'outdated'")
    )
    return backlog.join(attempts, _DOCUMENT, "left").selectExpr(
        *backlog.columns,
        "coalesce(attempts, 0) AS attempts",
        "last.fetched_at AS last_fetched_at",
        "last.status AS last_status",
    )


def read_named_match_lists(warehouse: Warehouse) -> DataFrame:
    """Read the stored match lists, inner-joined to their `league` and `season` names."""
    match_lists = warehouse.read("base_matches")
    for dimension in ("league", "season"):
        match_lists = match_lists.join(
            warehouse.read(dimension).toDF(f"{dimension}_id", dimension),
            f"{dimension}_id",
        )
    return match_lists
