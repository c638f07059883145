"""Write to the landing tables, which hold one row per natural key with a stable surrogate id."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast import __version__
from pitchcast.runtime import materialize
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.warehouse import Warehouse

# Foreign keys to each name lookup table. A referenced id is never reassigned, even if it has no lookup row.
_ID_REFERENCES = {
    "base_league": ("league_id", ("base_matches", "base_backtest", "fixtures")),
    "base_season": ("season_id", ("base_matches", "fixtures")),
}
_NUM_ID_BUCKETS = 1024


def assign_ids(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Add `id` and `is_new` to rows with unique keys, reusing existing ids and allocating new ones above the maximum.

    For document tables, only row groups that may contain these keys or ids above the high-water mark are scanned.
    """
    key = LANDING_KEYS[table]
    existing_df = warehouse.read(table)
    if table in warehouse and "json" in existing_df.columns:
        df = materialize(df)
        existing_df = warehouse.read_near(table, df.select(*key))
    existing_ids = existing_df.groupBy(*key).agg(F.expr("min(id) AS stored_id"))
    max_id = _get_max_id(warehouse, table)
    return (
        df.join(existing_ids, key, "left")
        .withColumns(
            {
                "id": F.coalesce("stored_id", max_id + generate_id(key)),
                "is_new": F.isnull("stored_id"),
            }
        )
        .drop("stored_id")
    )


def generate_id(key: list[str]) -> Column:
    """Generate unique positive ids that depend only on the keys, so they are deterministic across task retries.

    Keys are hashed into buckets that are numbered in parallel and interleaved, leaving gaps but avoiding a global sort.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(key)}), {_NUM_ID_BUCKETS})"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {', '.join(key)})"
    )
    return F.expr(f"({row_number_expr} - 1L) * {_NUM_ID_BUCKETS} + {bucket_expr} + 1")


def land_documents(
    warehouse: Warehouse,
    table: str,
    documents: DataFrame,
    refresh: bool,
    in_order: bool = False,
) -> DataFrame:
    """Append documents (`id`, key columns, `json`) tagged with the package version, or upsert if `refresh` is set."""
    key = LANDING_KEYS[table]
    versioned_df = documents.selectExpr(
        "id", *key, "json", f"'{__version__}' AS version"
    )
    write_fn = partial(warehouse.upsert, key=key) if refresh else warehouse.append
    with warehouse.transaction():
        written_df = write_fn(table, versioned_df, in_order=in_order)
        (max_id,) = written_df.selectExpr(
            f"greatest(max(id), {warehouse.marked(_max_id_marker(table), 0)})"
        ).first()
        warehouse.mark(_max_id_marker(table), max_id)
    return written_df


def register_names(warehouse: Warehouse, table: str, names_df: DataFrame) -> DataFrame:
    """Append the `name` values missing from a lookup table and return the inserted rows."""
    names_with_ids = assign_ids(warehouse, table, names_df.select("name").distinct())
    return warehouse.append(table, names_with_ids.filter("is_new").select("id", "name"))


def lookup_ids_by_name(
    warehouse: Warehouse, table: str, names: Collection[str | int] | None
) -> list[int] | None:
    """Return the ids of league or season names, or None if `names` is None. Raises `ValueError` for unknown names."""
    if names is None:
        return None
    requested_names = {str(name) for name in names}
    matched_rows = (
        warehouse.read(table).filter(F.col("name").isin(*requested_names)).collect()
    )
    if unknown_names := requested_names - {row.name for row in matched_rows}:
        raise ValueError(
            f"Not in {table}: {', '.join(sorted(unknown_names))}. Have these pages been ingested?"
        )
    return [row.id for row in matched_rows]


def validate_unique_keys(
    warehouse: Warehouse, table: str, written_df: DataFrame
) -> None:
    """Raise `ValueError` unless each key in `written_df` is stored exactly once. Parquet has no unique constraints."""
    key = LANDING_KEYS[table]
    stored_df = written_df.select(*key).join(
        warehouse.read_near(table, written_df.select(*key)), key, "left"
    )
    if (
        violation := stored_df.groupBy(*key)
        .agg(F.expr("count(id) AS copies"))
        .filter("copies != 1")
        .first()
    ):
        raise ValueError(
            f"{table} does not hold a key exactly once: {violation.asDict()}"
        )


def _get_max_id(warehouse: Warehouse, table: str) -> Column:
    """Return the maximum id in use as a scalar subquery.

    The high-water mark is only a lower bound for the scan, so ids from imported rows and other writers are included.
    """
    high_water_mark, (fk_column, fk_tables) = warehouse.marked(
        _max_id_marker(table), 0
    ), _ID_REFERENCES.get(table, ("id", ()))
    referenced_ids = (
        warehouse.read(fk_table).select(fk_column)
        for fk_table in fk_tables
        if fk_table in warehouse
    )
    used_ids = reduce(
        DataFrame.union, referenced_ids, warehouse.read(table).select("id")
    )
    return (
        used_ids.filter(f"id > {high_water_mark}")
        .selectExpr(f"coalesce(max(id), {high_water_mark})")
        .scalar()
    )


def _max_id_marker(table: str) -> str:
    return f"highest_id:{table}"
