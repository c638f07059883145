"""Incremental updates of the staging tables, at a cost proportional to the changed landing documents.

For each table, only the keys affected by a changed document are recomputed, and only the files of keys whose rows
actually differ are rewritten. A team's or player's name is the minimum across all documents, an aggregate that does not
support retraction. Spelling variants are therefore counted, and a replaced document's counts are subtracted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators import staging
from pitchcast.operators.scope import KeyScope
from pitchcast.plans.build import build_staging, is_staged, staged_match_xg
from pitchcast.plans.ingest import land
from pitchcast.runtime import run_concurrently, materialize, snapshot
from pitchcast.sources.pruning import build_pruning_filter
from pitchcast.sources.schemas import LANDING_KEYS
from pitchcast.sources.warehouse import Warehouse

CHANGE_LOG_TABLE = "staging_change"
# Tables tracked in the change log, mapped to the column used as their `row_key`.
ROW_KEYS = {
    "match": "id",
    "team": "id",
    "player": "id",
    "shot": "match_id",
    "match_xg": "match_id",
}
# xG totals within this tolerance differ only by floating-point summation order.
XG_TOLERANCE = 1e-9

_UPDATES_MARKER = "staging_updates"
_LIST = LANDING_KEYS["base_matches"]
_MATCH = LANDING_KEYS["base_shots"]


def update_staging(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Land the latest pages in refresh mode and incrementally update staging to match a full rebuild.

    Pages that are already the source of a stored document are not decoded again. Documents, staging tables and the
    change log are committed atomically, so an interruption cannot lose or duplicate data. Missing or stale staging
    tables are fully rebuilt first. Returns this update's entries in `staging_change`: each `row` removed from or added
    to one of the `ROW_KEYS` tables, as JSON, with its signed row count in `copies`.
    """
    if not is_staged(warehouse):
        build_staging(warehouse)
    with warehouse.transaction():
        old_lists = warehouse.read("base_matches")
        old_shots = warehouse.read("base_shots")
        landed = land(warehouse, pages, refresh=True, only_changes=True)
        list_scope, shot_scope = run_concurrently(
            warehouse.spark,
            partial(KeyScope, landed.lists.select(*_LIST)),
            partial(KeyScope, landed.shots.select(*_MATCH)),
        )
        update = _StagingUpdate(warehouse)
        if list_scope.count or shot_scope.count:
            update.restage(list_scope, old_lists, shot_scope, old_shots)
        run_concurrently(
            warehouse.spark,
            *(
                partial(_append_new_names, warehouse, table)
                for table in ("league", "season")
            ),
        )
        return update.write_log()


def summarize_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Summarize the latest `changes` by table and `row_key`: the `action` and old, new, removed and added row counts."""
    change_counts = changes.groupBy("table_name", "row_key").agg(
        F.expr("sum(greatest(-copies, 0)) AS removed_rows"),
        F.expr("sum(greatest(copies, 0)) AS added_rows"),
    )

    def read_row_keys(table: str, key: str) -> DataFrame:
        keys = changes.filter(f"table_name = '{table}'").selectExpr(
            f"try_cast(row_key AS bigint) AS {key}"
        )
        pruned = warehouse.read(table).filter(
            build_pruning_filter(keys) | F.isnull(key)
        )
        return pruned.selectExpr(f"'{table}' AS table_name", _row_key_expr(key))

    stored = run_concurrently(
        warehouse.spark, *(partial(read_row_keys, *table) for table in ROW_KEYS.items())
    )
    counts = (
        reduce(DataFrame.union, stored)
        .groupBy("table_name", "row_key")
        .agg(F.expr("count(*) AS new_rows"))
    )
    return (
        change_counts.join(counts, ["table_name", "row_key"], "left")
        .fillna(0, ["new_rows"])
        .selectExpr("*", "new_rows - added_rows + removed_rows AS old_rows")
        .selectExpr(
            *("table_name", "row_key"),
            "CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted' ELSE 'updated' END AS action",
            *("old_rows", "new_rows", "removed_rows", "added_rows"),
        )
    )


class _StagingUpdate:
    """A single incremental update of the staging tables, applied in dependency order."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse, self._logged = warehouse, []
        self._side_by_side = partial(run_concurrently, warehouse.spark)

    def restage(
        self,
        list_scope: KeyScope,
        old_lists: DataFrame,
        shot_scope: KeyScope,
        old_shots: DataFrame,
    ) -> None:
        read = self._warehouse.read
        matches, shots = self._side_by_side(
            lambda: materialize(
                staging.parse_match_records(
                    _union_signed_versions(list_scope, old_lists, read("base_matches"))
                )
            ),
            lambda: materialize(
                staging.parse_shot_records(
                    _union_signed_versions(shot_scope, old_shots, read("base_shots"))
                )
            ),
        )
        new_matches = matches.filter("sign = 1")
        new_shots = shots.filter("sign = 1")

        def update_matches_and_shots() -> None:
            match_changes = self._carry(
                "match", list_scope, staging.stage_match(new_matches)
            )
            self._side_by_side(
                partial(self._fixtures, match_changes),
                partial(self._shots, match_changes, shot_scope, new_shots),
            )

        self._side_by_side(
            update_matches_and_shots,
            partial(
                self._names,
                "team",
                staging.count_team_name_variants(matches, "sign"),
                staging.deduplicate_team_titles,
            ),
            partial(
                self._names,
                "player",
                staging.count_player_name_variants(shots, "sign"),
                staging.deduplicate_player_names,
            ),
            partial(
                self._carry,
                "rejected_match_value",
                list_scope,
                staging.find_rejected_values(new_matches, *_LIST),
            ),
            partial(
                self._carry,
                "rejected_shot_value",
                shot_scope,
                staging.find_rejected_values(new_shots, *_MATCH),
            ),
        )

    def write_log(self) -> DataFrame:
        if not self._logged:
            return self._warehouse.read(CHANGE_LOG_TABLE).limit(0)
        update_id = self._warehouse.marked(_UPDATES_MARKER, 0) + 1
        self._warehouse.mark(_UPDATES_MARKER, update_id)
        changes = reduce(DataFrame.union, self._logged)
        return self._warehouse.append(
            CHANGE_LOG_TABLE, changes.selectExpr(f"{update_id}L AS update", "*")
        )

    def _fixtures(self, match_changes: DataFrame) -> None:
        """Update fixtures and rejections, deduplicating changed matches across all lists, including unchanged ones."""
        read = self._warehouse.read
        id_scope = KeyScope(match_changes.select("id"))
        listings = id_scope.of(read("match"))
        _, list_scope = self._side_by_side(
            partial(
                self._carry, "fixture", id_scope, staging.select_valid_matches(listings)
            ),
            partial(
                KeyScope, listings.select(*_LIST).union(match_changes.select(*_LIST))
            ),
        )
        rejected = staging.find_rejected_matches(
            list_scope.of(read("match")), list_scope.of(read("fixture"))
        )
        self._carry("rejected_match", list_scope, rejected)

    def _shots(
        self, match_changes: DataFrame, shot_scope: KeyScope, records: DataFrame
    ) -> None:
        """Update shots and xG. A changed match's existing shots are restaged too, as their teams come from the match."""
        read = self._warehouse.read
        match_scope = KeyScope(shot_scope.keys.union(match_changes.select("id")))
        listings = match_scope.of(read("match"), "id")
        retained = (
            match_scope.of(read("shot"))
            .join(shot_scope.keys, _MATCH, "left_anti")
            .drop("team_id", "opponent_id")
        )
        records = retained.union(records.select(*retained.columns))
        shots = materialize(
            staging.stage_shot(records, staging.get_match_teams(listings))
        )

        totals = staged_match_xg(listings, shots)
        stored = match_scope.of(read("match_xg")).selectExpr(
            "match_id", "struct(home_xg, away_xg) AS old"
        )
        xg_exprs = {
            name: F.expr(
                f"if(abs({name} - old.{name}) <= {XG_TOLERANCE}, old.{name}, {name})"
            )
            for name in ("home_xg", "away_xg")
        }
        totals = totals.join(stored, _MATCH, "left").withColumns(xg_exprs).drop("old")
        self._carry_all(match_scope, {"shot": shots, "match_xg": totals})

    def _names(
        self,
        table: str,
        deltas: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> None:
        deltas = deltas.filter("mentions != 0")
        spelling_table = f"{table}_spelling"
        id_scope = KeyScope(deltas.select("id"))
        combined = id_scope.of(self._warehouse.read(spelling_table)).union(deltas)
        spellings = (
            combined.groupBy(*combined.columns[:-1])
            .agg(F.expr("sum(mentions) AS mentions"))
            .filter("mentions > 0")
        )
        self._carry_all(
            id_scope, {spelling_table: spellings, table: deduplicate(spellings)}
        )

    def _carry_all(self, scope: KeyScope, tables: dict[str, DataFrame]) -> None:
        self._side_by_side(
            *(
                partial(self._carry, table, scope, rows)
                for table, rows in tables.items()
            )
        )

    def _carry(self, table: str, scope: KeyScope, rows: DataFrame) -> DataFrame:
        """Replace the table's contents within `scope` with `rows`. Return the diff, with signed counts in `copies`."""
        stored = scope.of(self._warehouse.read(table))
        signed_rows = stored.selectExpr("*", "-1L AS copies").unionByName(
            rows.selectExpr("*", "1L AS copies")
        )
        if not scope.count:
            return signed_rows.limit(0)
        deltas = (
            signed_rows.groupBy(*stored.columns)
            .agg(F.expr("sum(copies) AS copies"))
            .filter("copies != 0")
        )
        changes = snapshot(deltas, count=F.count("*"))
        if changes.metrics["count"]:
            keys = changes.rows.select(*scope.keys.columns)
            self._warehouse.delete(table, keys)
            self._warehouse.append(
                table, rows.join(keys.distinct(), keys.columns, "left_semi")
            )
            if table in ROW_KEYS:
                self._logged.append(_build_change_log_entries(table, changes.rows))
        return changes.rows


def _append_new_names(warehouse: Warehouse, table: str) -> None:
    """Append new leagues or seasons. Both are append-only, and even a page that yields no document can add one."""
    new_rows = warehouse.read(f"base_{table}").join(
        warehouse.read(table), "id", "left_anti"
    )
    if not new_rows.isEmpty():
        warehouse.append(table, new_rows)


def _union_signed_versions(
    scope: KeyScope, old: DataFrame, new: DataFrame
) -> DataFrame:
    return (
        scope.of(old)
        .selectExpr("*", "-1 AS sign")
        .unionByName(scope.of(new).selectExpr("*", "1 AS sign"))
    )


def _build_change_log_entries(table: str, changes: DataFrame) -> DataFrame:
    row_expr = "to_json(struct(* EXCEPT (copies))) AS row"
    return changes.selectExpr(
        f"'{table}' AS table_name", _row_key_expr(ROW_KEYS[table]), row_expr, "copies"
    )


def _row_key_expr(column: str) -> str:
    return f"coalesce(string({column}), '') AS row_key"
