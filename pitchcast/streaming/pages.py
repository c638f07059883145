"""Streaming jobs that ingest and monitor fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchcast.functions.dates import date_trunc_part
from pitchcast.plans.ingest import quarantine_rejected_pages
from pitchcast.runtime import run_concurrently
from pitchcast.sources.pages import (
    STATUSES,
    extract_documents,
    get_latest_pages,
    filter_valid_pages,
)
from pitchcast.sources.warehouse import Warehouse
from pitchcast.streaming.deliveries import deduplicate_stream
from pitchcast.streaming.sink import materialize_batch, upsert_updates, write_batches

_DOCUMENT_KEY = ["kind", "doc_key"]


def land_pages(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid payload for each league-season and match into `page_document`.

    The target table serves as the state: a page replaces the stored one only if it is newer, regardless of arrival
    order. Invalid pages are quarantined in `rejected_page`.
    """

    def upsert_latest(documents: DataFrame) -> None:
        valid_pages = filter_valid_pages(documents).select(
            *_DOCUMENT_KEY, "fetch_id", "fetched_at", "payload"
        )
        latest_pages = get_latest_pages(valid_pages, *_DOCUMENT_KEY)
        if "page_document" in warehouse:
            version_expr = "struct(fetched_at, fetch_id)"
            stored_pages = warehouse.read_near(
                "page_document", valid_pages.select(*_DOCUMENT_KEY)
            )
            stored_versions = stored_pages.selectExpr(
                *_DOCUMENT_KEY, f"{version_expr} AS stored"
            )
            joined = latest_pages.join(stored_versions, _DOCUMENT_KEY, "left")
            latest_pages = joined.filter(
                f"stored IS NULL OR {version_expr} > stored"
            ).drop("stored")
        warehouse.upsert("page_document", latest_pages, _DOCUMENT_KEY)

    def process_batch(batch: DataFrame) -> None:
        documents = materialize_batch(batch, warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: upsert_latest(documents),
            lambda: quarantine_rejected_pages(warehouse, documents),
        )

    return write_batches(
        extract_documents(pages),
        warehouse,
        "land_pages",
        process_batch,
        interval=interval,
    )


def page_health(
    pages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of distinct fetches by extraction status in `page_health`."""
    hour_start = date_trunc_part("hour", "fetched_at").alias("hour_start")
    fetches = deduplicate_stream(
        extract_documents(pages).select("fetch_id", "status", hour_start), "fetch_id"
    )
    status_counts = (
        F.expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES
    )
    hourly_counts = fetches.groupBy("hour_start").agg(
        F.expr("count(*) AS pages"), *status_counts
    )
    return upsert_updates(
        hourly_counts, warehouse, "page_health", ["hour_start"], interval
    )
