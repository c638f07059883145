"""Spark session, shared scratch storage and parallelism helpers used by all jobs."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchcast.sources.folders import ScratchFolder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batch and streaming jobs reuse more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit `master` when using `spark-submit`."""
    builder = SparkSession.builder.appName("pitchcast").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a scratch folder under `spark.checkpoint.dir`, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder deleted when Python exits.
    """
    sc = spark.sparkContext
    parent_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if parent_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        parent_dir = _get_local_scratch_uri()
    folder = ScratchFolder(spark, parent_dir, purpose)
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@cache
def _get_local_scratch_uri() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="pitchcast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file://{temp_dir.name}"


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in shared scratch storage, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: ScratchFolder


def snapshot(rows: DataFrame, /, **metrics: Column) -> Snapshot:
    """Materialize `rows` as Parquet in shared scratch storage.

    This truncates lineage, survives executor loss, and gives downstream steps column pruning and accurate size stats.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "snapshot")
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.parquet(folder.uri)
    snapshot_df = spark.read.schema(rows.schema).parquet(folder.uri)
    return Snapshot(snapshot_df, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Take a `snapshot` and return its DataFrame. Use for expensive results that are read more than once."""
    return snapshot(rows).rows


@contextmanager
def scratch_scope() -> Iterator[Callable[[Snapshot], Snapshot]]:
    """Delete scratch folders created in this scope on exit. DataFrames backed by them must not be used afterwards.

    Yields a function that retains a snapshot from this scope by transferring ownership to the parent scope.
    """
    scope_folders: list[ScratchFolder] = []
    parent_scope = _scope.get()

    def retain_snapshot(result: Snapshot) -> Snapshot:
        scope_folders.remove(result.folder)
        if parent_scope is not None:
            parent_scope.append(result.folder)
        return result

    token = _scope.set(scope_folders)
    try:
        yield retain_snapshot
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.discard()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for CPU-bound stages: the larger of the core count and configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def repartition_by_hash(
    rows: DataFrame, *keys: str | Column, at_least: int = 1
) -> DataFrame:
    """Hash-partition across all cores, with a minimum of `at_least` partitions, before a compute-heavy step.

    Adaptive query execution sizes partitions by bytes and would coalesce these, but it respects an explicit count.
    """
    return rows.repartition(max(get_parallelism(rows.sparkSession), at_least), *keys)


def repartition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition across all cores and sort within partitions, so subsequent writes are clustered by `keys`.

    Range boundaries are determined by sampling, so `rows` should be cheap to read twice.
    """
    return rows.repartitionByRange(
        get_parallelism(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. A Python worker holds several copies of each text batch and retains that memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
