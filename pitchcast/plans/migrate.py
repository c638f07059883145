"""Create the landing tables, or migrate those written by an older version to the current schema."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.runtime import run_concurrently
from pitchcast.sources.landing import generate_id
from pitchcast.sources.schemas import LANDING_KEYS, TABLES
from pitchcast.sources.warehouse import Warehouse

UNKNOWN_VERSION = "unknown"


class MigrationResult(NamedTuple):
    """A table's migration action ('created', 'migrated' or 'unchanged'), schema changes and resulting counts."""

    table_name: str
    action: str
    changes: str
    row_count: int
    repeated_keys: int


def migrate(warehouse: Warehouse) -> list[MigrationResult]:
    """Migrate every landing table to its declared schema. Derived tables are not modified.

    Missing ids are generated and a missing version defaults to 'unknown'. All tables are committed atomically, and
    none is changed if a key or document column is missing or a cast would be lossy.
    """
    with warehouse.transaction():
        return run_concurrently(
            warehouse.spark,
            *(partial(_migrate_table, warehouse, table) for table in LANDING_KEYS),
        )


def _migrate_table(warehouse: Warehouse, table: str) -> MigrationResult:
    schema = StructType.fromDDL(TABLES[table])
    if table not in warehouse:
        warehouse.create(table, schema)
        return MigrationResult(table, "created", "", 0, 0)

    stored = warehouse.read(table)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    changes = _diff_schemas(dict(stored.dtypes), target_types)
    if changes:
        stored = warehouse.replace(
            table, _conform_to_schema(stored, table, target_types)
        )
    key_counts = stored.groupBy(*LANDING_KEYS[table]).count()
    stats = key_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 1)"
    ).first()
    return MigrationResult(
        table, "migrated" if changes else "unchanged", "; ".join(changes), *stats
    )


def _diff_schemas(
    source_types: dict[str, str], target_types: dict[str, str]
) -> list[str]:
    changes = [f"drop {name}" for name in source_types if name not in target_types]
    for name, data_type in target_types.items():
        if name not in source_types:
            changes.append(f"add {name}")
        elif source_types[name] != data_type:
            changes.append(f"cast {name} from {source_types[name]} to {data_type}")
    if not changes and list(source_types) != list(target_types):
        changes.append("reorder columns")
    return changes


def _conform_to_schema(
    stored: DataFrame, table: str, target_types: dict[str, str]
) -> DataFrame:
    source_types = dict(stored.dtypes)
    defaults = {
        "id": generate_id(LANDING_KEYS[table]),
        "version": F.lit(UNKNOWN_VERSION),
    }
    if missing_columns := [
        name
        for name in target_types
        if name not in source_types and name not in defaults
    ]:
        raise ValueError(
            f"Cannot migrate {table}: it has no {', '.join(missing_columns)}"
        )

    casts, lossy_cast_checks = {}, []
    for name in target_types.keys() & source_types.keys():
        if source_types[name].startswith(("struct", "array", "map", "variant")):
            casts[name] = F.to_json(name)
        else:
            casts[name] = F.col(name).cast(target_types[name])
            lossy_cast_checks.append(
                f"NOT try_cast(try_cast({name} AS {target_types[name]}) AS {source_types[name]}) <=> {name}"
            )
    if (
        invalid_row := stored.filter(" OR ".join(lossy_cast_checks))
        .select(*LANDING_KEYS[table])
        .first()
    ):
        raise ValueError(
            f"Cannot migrate {table}: a value of {invalid_row.asDict()} does not fit its new type"
        )
    return stored.select(
        *((defaults | casts)[name].alias(name) for name in target_types)
    )
