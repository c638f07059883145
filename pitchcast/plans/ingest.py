"""Ingest match lists and shot documents from stored pages into the landing tables."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import safe_cast
from pitchcast.operators.skew import broadcast_if_small, prefilter_by_keys
from pitchcast.operators.staging import parse_match_records
from pitchcast.plans.build import UNSTAGED_MARKER, build_staging
from pitchcast.runtime import Snapshot, run_concurrently, materialize, snapshot
from pitchcast.sources.landing import (
    assign_ids,
    land_documents,
    register_names,
    validate_unique_keys,
)
from pitchcast.sources.pages import (
    MATCHES,
    SHOTS,
    extract_documents,
    get_latest_pages,
    filter_season_pages,
    get_rejected_pages,
    filter_valid_pages,
    with_page_keys,
    with_season_names,
)
from pitchcast.sources.pruning import build_pruning_filter
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PAGE_STATUS_TABLE = "page_status"
_FETCH_COLUMNS = ["fetch_id", "url", "fetched_at"]


class IngestResult(NamedTuple):
    """The documents written by an ingest: each one's key, source `fetch_id` and `is_new` flag."""

    lists: DataFrame
    shots: DataFrame


def ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    leagues: Collection[str] | None = None,
    seasons: Collection[str | int] | None = None,
    refresh: bool = False,
) -> IngestResult:
    """Land the latest valid page for each league-season and each of its finished matches, then rebuild staging.

    Existing league-seasons and matches are skipped unless `refresh` is set, in which case they are replaced.
    Invalid pages are quarantined in `rejected_page` and never remove a document. Both landing tables are committed
    atomically, so a league-season is never stored without its shots. Pages of other leagues and seasons are not read,
    and a previously processed fetch is reread only if its document needs to be landed.
    """
    with warehouse.transaction():
        landed = land(warehouse, pages, leagues, seasons, refresh)
        warehouse.mark(UNSTAGED_MARKER, True)
    build_staging(warehouse)
    return landed


def land(
    warehouse: Warehouse,
    pages: DataFrame,
    leagues: Collection[str] | None = None,
    seasons: Collection[str | int] | None = None,
    refresh: bool = False,
    only_changes: bool = False,
) -> IngestResult:
    """Run the landing step of `ingest`. The caller is responsible for updating the staging tables.

    Each document's source fetch is recorded in `base_matches_source` or `base_shots_source`. With `only_changes`,
    which requires up-to-date staging tables, those fetches are not landed again.
    """
    name_filter = F.lit(True)
    for column, names in (("league", leagues), ("season", seasons)):
        if names is not None:
            name_filter &= F.col(column).isin(*map(str, names))
    named_pages = with_season_names(with_page_keys(pages))
    pages = named_pages.filter(name_filter | ~F.col("kind").eqNullSafe(MATCHES)).select(
        *pages.columns
    )

    with warehouse.transaction():
        fetches = _FetchReader(warehouse, pages)
        steps = [partial(_land_documents, warehouse, fetches, refresh, only_changes)]
        if fetches.new_count or not only_changes:
            register_dimensions(warehouse, filter_season_pages(fetches.statuses))
            steps.append(lambda: quarantine_rejected_pages(warehouse, fetches.new))
            steps.append(
                lambda: warehouse.append(
                    PAGE_STATUS_TABLE, fetches.new.drop("payload").distinct()
                )
            )
        return run_concurrently(warehouse.spark, *steps)[0]


def register_dimensions(
    warehouse: Warehouse, named_pages: DataFrame
) -> list[DataFrame]:
    """Assign ids to new names in the `league` and `season` columns. Return the rows added to each dimension table."""

    def register(dimension: str) -> DataFrame:
        return register_names(
            warehouse,
            f"base_{dimension}",
            named_pages.selectExpr(f"{dimension} AS name"),
        )

    with warehouse.transaction():
        return run_concurrently(
            warehouse.spark, partial(register, "league"), partial(register, "season")
        )


def quarantine_rejected_pages(warehouse: Warehouse, documents: DataFrame) -> None:
    """Append invalid fetches to `rejected_page`, skipping those already recorded."""
    warehouse.append_missing(
        "rejected_page", get_rejected_pages(documents), ["fetch_id"]
    )


class _FetchReader:
    """Provides page `statuses`, decoding only `new` fetches, and loads payloads on demand.

    `near` is a pruning filter on `fetch_id` that lets a scan skip row groups containing none of these pages.
    """

    def __init__(self, warehouse: Warehouse, pages: DataFrame) -> None:
        self._pages = pages
        self._known = None
        self.near = F.lit(True)
        if PAGE_STATUS_TABLE in warehouse:
            incoming = materialize(pages.select(*_FETCH_COLUMNS).distinct())
            self.near = build_pruning_filter(incoming.select("fetch_id"))
            processed = warehouse.read(PAGE_STATUS_TABLE).filter(self.near)
            self._known = processed.join(incoming, _FETCH_COLUMNS, "left_semi")
            pages = self._pages_of(
                incoming.join(processed, _FETCH_COLUMNS, "left_anti")
            )
        decoded = snapshot(extract_documents(pages), count=F.count("*"))
        self.new = decoded.rows
        self.new_count = decoded.metrics["count"]
        self.statuses = self.new.drop("payload")
        if self._known is not None:
            self.statuses = self.statuses.unionByName(self._known)

    def payloads(self, selected: Snapshot) -> DataFrame:
        """Return one row of `fetch_id` and `json` per selected fetch. Other fetches may also be included."""
        documents = prefilter_by_keys(
            filter_valid_pages(self.new),
            selected.rows,
            "fetch_id",
            selected.metrics["pages"],
        )
        if self._known is not None:
            pages_to_reread = self._pages_of(
                self._known.join(selected.rows, "fetch_id", "left_semi")
            )
            documents = documents.unionByName(
                materialize(extract_documents(pages_to_reread))
            )
        return documents.selectExpr("fetch_id", "payload AS json").dropDuplicates(
            ["fetch_id"]
        )

    def _pages_of(self, fetches: DataFrame) -> DataFrame:
        """Return the pages for `fetches`, skipping the page scan if `fetches` is empty."""
        ids = snapshot(fetches.select("fetch_id"), count=F.count("*"))
        matched = self._pages.join(
            broadcast_if_small(ids.rows, ids.metrics["count"]), "fetch_id", "left_semi"
        )
        return matched if ids.metrics["count"] else matched.limit(0)


def _land_documents(
    warehouse: Warehouse, fetches: _FetchReader, refresh: bool, only_changes: bool
) -> IngestResult:
    """Land the latest valid pages. Ranking uses only ids and timestamps, so only selected payloads are shuffled."""
    valid_pages = filter_valid_pages(fetches.statuses)

    def select_fetches(table: str, latest: DataFrame) -> Snapshot:
        latest = latest.select(*LANDING_KEYS[table], "fetch_id")
        if only_changes:
            latest = latest.join(
                warehouse.read(f"{table}_source").filter(fetches.near),
                latest.columns,
                "left_anti",
            )
        with_ids = assign_ids(warehouse, table, latest)
        return snapshot(
            with_ids if refresh else with_ids.filter("is_new"), pages=F.count("*")
        )

    def load_documents(selected: Snapshot) -> DataFrame:
        return fetches.payloads(selected).join(
            selected.rows.hint("shuffle_hash"), "fetch_id"
        )

    def write(table: str, selected: Snapshot, documents: DataFrame) -> DataFrame:
        logger.info("Landing %d documents in %s", selected.metrics["pages"], table)
        if selected.metrics["pages"] or table not in warehouse:
            key = LANDING_KEYS[table]
            run_concurrently(
                warehouse.spark,
                partial(land_documents, warehouse, table, documents, refresh),
                partial(
                    warehouse.upsert,
                    f"{table}_source",
                    selected.rows.select(*key, "fetch_id"),
                    key,
                ),
            )
            if refresh:
                validate_unique_keys(warehouse, table, selected.rows)
        return selected.rows

    def write_shots() -> DataFrame:
        matches = parse_match_records(list_documents).select("id", "is_result")
        if only_changes:
            key = LANDING_KEYS["base_matches"]
            unchanged = latest_lists.join(lists.rows, key, "left_anti")
            matches = matches.union(
                warehouse.read("match")
                .join(unchanged, key, "left_semi")
                .select(*matches.columns)
            )
        finished = matches.filter("is_result").selectExpr("id AS match_id").distinct()
        match_pages = valid_pages.filter(f"kind = '{SHOTS}'").withColumn(
            "match_id", safe_cast("doc_key", "bigint")
        )
        shots = select_fetches(
            "base_shots",
            get_latest_pages(match_pages, "match_id").join(finished, "match_id"),
        )
        return write("base_shots", shots, load_documents(shots))

    latest_lists = _with_dimension_ids(
        warehouse, get_latest_pages(filter_season_pages(valid_pages), "doc_key")
    )
    lists = select_fetches("base_matches", latest_lists)
    list_documents = load_documents(lists)
    return IngestResult(
        *run_concurrently(
            warehouse.spark,
            partial(write, "base_matches", lists, list_documents),
            write_shots,
        )
    )


def _with_dimension_ids(warehouse: Warehouse, named_pages: DataFrame) -> DataFrame:
    for dimension in ("league", "season"):
        ids = (
            warehouse.read(f"base_{dimension}")
            .groupBy("name")
            .agg(F.min("id"))
            .toDF(dimension, f"{dimension}_id")
        )
        named_pages = named_pages.join(ids, dimension)
    return named_pages
