"""Parquet tables with atomic commits.

Plain Parquet has no transactions, but an interrupted job must not leave a partially written season or run. Spark
therefore always writes to a new folder, and a small versioned commit file records which paths make up each table.
Nothing is overwritten: a failed job leaves the last commit readable, and a DataFrame keeps seeing the snapshot that
it was read from. A warehouse supports one writer at a time; a concurrent writer's commit is rejected.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.functions.columns import quote_identifier
from pitchcast.operators.skew import fits_broadcast
from pitchcast.runtime import run_concurrently, materialize, scratch_scope
from pitchcast.sources.buckets import BucketSpec
from pitchcast.sources.folders import Folder, ScratchFolder, uri_to_path
from pitchcast.sources.pruning import bloom_filter_options, build_pruning_filter
from pitchcast.sources.schemas import (
    BLOOM_FILTER_KEYS,
    JOB_TABLES,
    TABLE_LAYOUTS,
    TABLES,
)

# One document can be megabytes long, so row groups are kept small and their size is checked at every row.
# Documents are mostly digits, which Zstandard compresses about twice as well as Snappy.
_DOCUMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_MAX_BROADCAST_PASSES = 16


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins with it can be eliminated."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


class Warehouse:
    """A transactional store of named tables and progress markers under one root folder.

    Tables in `TABLE_LAYOUTS` are clustered and sorted by key on write. A caller that already did this upstream,
    while its rows were still small, passes `in_order` to skip the shuffle. With `tidy_streams`, streaming queries call
    `drop_superseded` after each micro-batch; batch jobs must not use this instance while those queries run.
    """

    def __init__(
        self, spark: SparkSession, root: str, tidy_streams: bool = False
    ) -> None:
        self.spark = spark
        self.tidy_streams = tidy_streams
        self._commits = Folder(spark, f"{root}/_commits")
        self.root = self._commits.uri.removesuffix("/_commits")
        self._version = self._latest_version()
        self._committed: dict[str, dict[str, Any]] = {"tables": {}, "marks": {}}
        if self._version:
            self._committed = json.loads(
                self._commits.read_text(_commit_file_name(self._version))
            )
        self._pending: ContextVar[dict[str, dict[str, Any]] | None] = ContextVar(
            "pending", default=None
        )
        self._turn = threading.Lock()
        self._written: list[ScratchFolder] = []

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def names(self) -> list[str]:
        return sorted(self._state["tables"])

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. A declared table that was never written reads as empty."""
        if name in self:
            if bucket_spec := self._buckets(name):
                return bucket_spec.read(
                    self.spark, self._schema(name), self._paths(name)
                )
            return self._scan(self._schema(name), self._paths(name))
        if schema_ddl := (TABLES | JOB_TABLES).get(name):
            return empty_table(self.spark, StructType.fromDDL(schema_ddl))
        raise KeyError(f"No table {name!r} in {self.root}")

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys`, pruning row groups that cannot contain a match."""
        return self.read(name).filter(build_pruning_filter(keys))

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        self._set_table(name, schema, [])

    def adopt(self, name: str, path: str, schema: str | None = None) -> None:
        """Register existing Parquet files as a table without modifying them.

        The data is copied only if it is partitioned into `column=value` folders, as those files lack the partition
        columns.
        """
        rows = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )
        folder = Folder(self.spark, path)
        if folder.is_partitioned():
            self.replace(name, rows)
        else:
            self._set_table(name, rows.schema, [folder.uri])

    def attach(self, name: str, path: str) -> None:
        """Add an existing folder of Parquet files to a table. The files must match the table's schema."""
        self._set_table(name, self._schema(name), [*self._paths(name), path])

    def replace(self, name: str, rows: DataFrame, in_order: bool = False) -> DataFrame:
        """Replace the table's contents with `rows` and return the rows as stored."""
        path = self._write(name, rows, in_order)
        self._set_table(name, rows.schema, [path])
        return self._scan(rows.schema, [path])

    def replace_in_buckets(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Like `replace`, but bucket the table so that grouping or joining by the bucket key needs no shuffle.

        Later appends, upserts and deletes preserve the bucketing.
        """
        path = self._new_folder(name)
        bucket_spec.write(rows, path)
        self._set_table(name, rows.schema, [path], bucket_spec)
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace several tables concurrently in a single transaction."""
        with self.transaction():
            return run_concurrently(
                self.spark, *(partial(self.replace, *table) for table in tables.items())
            )

    def append(self, name: str, rows: DataFrame, in_order: bool = False) -> DataFrame:
        """Append `rows` without rewriting existing data and return the appended rows as stored."""
        if name not in self:
            return self.replace(name, rows, in_order)
        path = self._write_more(name, rows, in_order)
        self._set_paths(name, [*self._paths(name), path])
        return self._scan(self._schema(name), [path])

    def append_missing(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Append only the rows whose key is not in the table yet, making repeated loads idempotent."""
        if name not in self:
            return self.replace(name, rows)
        with scratch_scope():
            rows = materialize(rows)
            existing_keys = (
                self.read_near(name, rows.select(*key)).select(*key).distinct()
            )
            return self.append(name, rows.join(existing_keys, key, "left_anti"))

    def upsert(
        self, name: str, rows: DataFrame, key: list[str], in_order: bool = False
    ) -> DataFrame:
        """Insert `rows`, replacing all existing rows with a matching key, and return the new rows as stored."""
        if name not in self:
            return self.replace(name, rows, in_order)
        path = self._write_more(name, rows, in_order)
        written_rows = self._scan(self._schema(name), [path])
        self._set_paths(
            name, [*self._paths_without(name, written_rows.select(*key)), path]
        )
        return written_rows

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match `keys`, using all columns of `keys` as the join key."""
        if name in self:
            self._set_paths(name, self._paths_without(name, keys))

    def mark(self, name: str, value: Any) -> None:
        """Record a small JSON value, such as a job's progress, in the commit metadata."""
        self._set("marks", name, value)

    def marked(self, name: str, default: Any = None) -> Any:
        return self._state["marks"].get(name, default)

    def new_path(self, name: str) -> str:
        """Return a unique path for the files of a table or a saved model."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def drop_superseded(self) -> None:
        """Delete files written by this instance that no table references. Call only when no write is in progress.

        Adopted files and files from other processes are never deleted. Previously read DataFrames must not be reused.
        """
        if self._pending.get():
            raise RuntimeError("Files cannot be removed inside a transaction")
        with self._turn:
            referenced_by_parent = defaultdict(set)
            for table in self._committed["tables"].values():
                for parent, _, name in (
                    _normalize_path(path).rpartition("/") for path in table["paths"]
                ):
                    referenced_by_parent[parent].add(name)
            written_folders, self._written = self._written, []
            for folder in written_folders:
                path = _normalize_path(folder.uri)
                parent, _, name = path.rpartition("/")
                if name not in referenced_by_parent[parent]:
                    folder.discard(keep=referenced_by_parent[path])
                if name in referenced_by_parent[parent] or referenced_by_parent[path]:
                    self._written.append(folder)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on failure. Nested transactions join the outer one."""
        if self._pending.get():
            yield
            return
        with self._turn:
            state = {
                section: dict(entries) for section, entries in self._committed.items()
            }
            token = self._pending.set(state)
            try:
                yield
            finally:
                self._pending.reset(token)
            if state != self._committed:
                self._commits.publish_text(
                    _commit_file_name(self._version + 1), json.dumps(state)
                )
                self._committed, self._version = state, self._version + 1

    @property
    def _state(self) -> dict[str, dict[str, Any]]:
        return self._pending.get() or self._committed

    def _set(self, section: str, name: str, value: Any) -> None:
        with self.transaction():
            self._state[section][name] = value

    def _set_table(
        self,
        name: str,
        schema: StructType,
        paths: list[str],
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        layout = {"buckets": list(bucket_spec)} if bucket_spec else {}
        self._set(
            "tables", name, {"schema": schema.jsonValue(), "paths": paths, **layout}
        )

    def _set_paths(self, name: str, paths: list[str]) -> None:
        self._set_table(name, self._schema(name), paths, self._buckets(name))

    def _buckets(self, name: str) -> BucketSpec | None:
        layout = self._state["tables"][name].get("buckets")
        return BucketSpec(*layout) if layout else None

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._state["tables"][name]["schema"])

    def _paths(self, name: str) -> list[str]:
        return self._state["tables"][name]["paths"]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _write(self, name: str, rows: DataFrame, in_order: bool = False) -> str:
        cluster_expr, sort_columns = TABLE_LAYOUTS.get(name, (None, []))
        if cluster_expr and not in_order and set(sort_columns) <= set(rows.columns):
            # Rebalancing coalesces small partitions and splits skewed ones, so a large league still spans many files.
            rebalanced = rows.selectExpr("*", f"{cluster_expr} AS _together").hint(
                "rebalance", "_together"
            )
            rows = rebalanced.drop("_together").sortWithinPartitions(*sort_columns)
        options = (
            bloom_filter_options(BLOOM_FILTER_KEYS[name])
            if name in BLOOM_FILTER_KEYS
            else {}
        )
        path = self._new_folder(name)
        rows.write.options(
            **options, **(_DOCUMENT_WRITE_OPTIONS if "json" in rows.columns else {})
        ).parquet(path)
        return path

    def _write_more(self, name: str, rows: DataFrame, in_order: bool = False) -> str:
        """Write rows for an existing table, matching its column order and any bucketing."""
        rows = self._aligned(name, rows)
        bucket_spec = self._buckets(name)
        if bucket_spec is None:
            return self._write(name, rows, in_order)
        path = self._new_folder(name)
        bucket_spec.write(bucket_spec.gathered(rows), path)
        return path

    def _new_folder(self, name: str) -> str:
        folder = ScratchFolder(self.spark, f"{self.root}/{name}", "rows")
        self._written.append(folder)
        return folder.uri

    def _aligned(self, name: str, rows: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self._schema(name)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"Table {name!r} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_dtypes)

    def _paths_without(self, name: str, keys: DataFrame) -> list[str]:
        """Return the table's paths after a copy-on-write delete of the rows matching `keys`.

        The scan prunes row groups by key, only files containing a key are rewritten, and only those files' folders
        are listed. The keys found in those files are removed with a broadcast anti join, which preserves the order
        of the remaining rows. Falls back to a shuffle if that would take too many broadcast passes.
        """
        paths = self._paths(name)
        schema = self._schema(name)
        if not paths:
            return []
        pruning_filter = build_pruning_filter(keys)
        candidates = (
            self._scan(schema, paths)
            .filter(pruning_filter)
            .select(*keys.columns, "_metadata.file_path")
        )
        affected_files = (
            candidates.distinct()
            .join(keys, keys.columns, "left_semi")
            .groupBy("file_path")
            .count()
        )
        key_counts = {
            uri_to_path(file): count for file, count in affected_files.collect()
        }
        if not key_counts:
            return paths
        files_and_parents = {
            _normalize_path(path)
            for file in key_counts
            for path in (file, file.rpartition("/")[0])
        }
        affected_paths = [
            path for path in paths if _normalize_path(path) in files_and_parents
        ]
        unchanged_files = {
            uri_to_path(file)
            for file in self._scan(schema, affected_paths).inputFiles()
        } - set(key_counts)
        passes = _plan_broadcast_passes(key_counts)

        def rewrite_files(files: list[str]) -> str:
            rows = self._scan(schema, files)
            delete_keys = keys
            if passes:
                file_keys = (
                    self._scan(schema, files)
                    .filter(pruning_filter)
                    .select(*keys.columns)
                    .distinct()
                )
                delete_keys = F.broadcast(
                    file_keys.join(keys, keys.columns, "left_semi")
                )
            remaining_rows = rows.join(delete_keys, keys.columns, "left_anti").select(
                *schema.names
            )
            return self._write_more(name, remaining_rows, in_order=bool(passes))

        return [
            *sorted(set(paths) - set(affected_paths) | unchanged_files),
            *map(rewrite_files, passes or [sorted(key_counts)]),
        ]

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions having no gaps."""
        version, stride = 0, 1
        while stride:
            if _commit_file_name(version + stride) in self._commits:
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _plan_broadcast_passes(key_counts: dict[str, int]) -> list[list[str]]:
    """Group files into passes whose keys each fit in a broadcast.

    Return an empty list if this takes too many passes or a single file has too many keys.
    """
    passes, keys_in_pass = [], 0
    for file, count in sorted(key_counts.items()):
        if not passes or not fits_broadcast(keys_in_pass + count):
            passes.append([])
            keys_in_pass = 0
        passes[-1].append(file)
        keys_in_pass += count
    return (
        passes
        if len(passes) <= _MAX_BROADCAST_PASSES
        and fits_broadcast(max(key_counts.values()))
        else []
    )


def _normalize_path(path: str) -> str:
    return re.sub(r":/+", ":/", path, count=1)


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
