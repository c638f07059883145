"""Incremental updates of the flattened tables, at a cost proportional to the changed model output.

Saved runs and resimulations may be computed externally and delivered as documents, often as a full snapshot each time.
Each flattened row depends on exactly one document, so incoming documents are compared with stored ones by digest, and
only those that differ are flattened and replaced in the downstream tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.scope import KeyScope
from pitchcast.operators.skew import broadcast_if_small
from pitchcast.plans.backtest import REPORT_TABLE
from pitchcast.plans.build import DERIVED_TABLES, rebuild_table
from pitchcast.runtime import run_concurrently, scratch_scope, snapshot
from pitchcast.sources.landing import assign_ids, land_documents
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.warehouse import Warehouse

# In dependency order: the first table is derived from the documents, and each later one from its predecessor.
FLATTENED_TABLES = {
    "base_backtest": ("backtest_scoreline", "backtest_outcome"),
    "base_resimulation": ("resimulation",),
}
# Rows in these tables become stale when the document they describe is replaced.
_REPORT_TABLES = {"base_backtest": (REPORT_TABLE,)}

_DIGEST_EXPR = "sha2(json, 256)"
_COMES = "action IN ('inserted', 'replaced')"
_GOES = "action = 'withdrawn'"


def update_model_output(
    warehouse: Warehouse,
    table: str,
    documents: DataFrame,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Upsert `documents`, delete the `withdrawn` keys and propagate both to the table's `FLATTENED_TABLES` atomically.

    `documents` has `id`, the table's key and `json`. The valid JSON document with the highest `id` is used for each
    key, but existing keys keep their ids. Rows with a null in the key are ignored, and deletes override upserts. Missing
    flattened tables are built first; rows for other keys are unchanged. Returns each input key with its `action`:
    inserted, replaced, kept (already stored), rejected (no valid JSON, so nothing changes) or withdrawn.
    """
    if table not in FLATTENED_TABLES:
        raise ValueError(
            f"Unknown table {table!r}; choose from {', '.join(FLATTENED_TABLES)}"
        )
    key = LANDING_KEYS[table]
    with scratch_scope() as retain, warehouse.transaction():
        for flattened_table in FLATTENED_TABLES[table]:
            if flattened_table not in warehouse:
                rebuild_table(warehouse, flattened_table)
        actions = _classify_changes(
            warehouse,
            table,
            documents,
            documents.limit(0) if withdrawn is None else withdrawn,
        )
        classified = retain(
            snapshot(
                actions,
                coming=F.count_if(F.expr(_COMES)),
                going=F.count_if(F.expr(_GOES)),
            )
        )

        if classified.metrics["going"]:
            warehouse.delete(table, classified.rows.filter(_GOES).select(*key))
        if classified.metrics["coming"] or classified.metrics["going"]:
            changed_keys = classified.rows.filter(f"{_COMES} OR {_GOES}").select(*key)
            stale_tables = *FLATTENED_TABLES[table], *_REPORT_TABLES.get(table, ())
            run_concurrently(
                warehouse.spark,
                *(
                    partial(warehouse.delete, name, changed_keys)
                    for name in stale_tables
                ),
            )
        if classified.metrics["coming"]:
            upserts = assign_ids(warehouse, table, classified.rows.filter(_COMES))
            _carry(
                warehouse,
                table,
                documents,
                broadcast_if_small(upserts, classified.metrics["coming"]),
            )
    return classified.rows.select(*key, "action")


def _classify_changes(
    warehouse: Warehouse, table: str, documents: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return each input key with its selected document's `digest` and its `action`, without shuffling payloads."""
    key = LANDING_KEYS[table]
    candidate_expr = f"if(get_json_object(json, '$') IS NULL, NULL, struct(id, {_DIGEST_EXPR} AS digest)) AS offer"
    incoming = documents.selectExpr(*key, candidate_expr).unionByName(
        withdrawn.selectExpr(*key, "true AS withdrawn"), allowMissingColumns=True
    )
    per_key = incoming.dropna(subset=key).groupBy(*key)
    requested = snapshot(
        per_key.agg(
            F.expr("max(offer).digest AS digest"), F.expr("any(withdrawn) AS withdrawn")
        )
    ).rows
    existing = (
        KeyScope(requested.select(*key))
        .of(warehouse.read(table))
        .selectExpr(*key, f"{_DIGEST_EXPR} AS stored")
    )
    action_expr = """CASE WHEN withdrawn THEN 'withdrawn' WHEN digest IS NULL THEN 'rejected'
        WHEN stored IS NULL THEN 'inserted' WHEN stored = digest THEN 'kept' ELSE 'replaced' END AS action"""
    stored_digests = existing.groupBy(*key).agg(F.expr("min(stored) AS stored"))
    return requested.join(stored_digests, key, "left").selectExpr(
        *key, "digest", action_expr
    )


def _carry(
    warehouse: Warehouse, table: str, documents: DataFrame, upserts: DataFrame
) -> None:
    """Land the documents that match `upserts` on key and digest, and append their flattened rows."""
    key = LANDING_KEYS[table]
    selected = documents.selectExpr(*key, "json", f"{_DIGEST_EXPR} AS digest").join(
        upserts, [*key, "digest"]
    )
    rows = land_documents(warehouse, table, selected.dropDuplicates(key), refresh=True)
    for flattened_table in FLATTENED_TABLES[table]:
        rows = warehouse.append(
            flattened_table, DERIVED_TABLES[flattened_table].rows(rows)
        )
