"""Exactly-once streaming sink for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchcast.runtime import get_parallelism, scratch_scope, snapshot
from pitchcast.sources.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch inside a transaction.

    The batch id is committed with the batch's changes, so a batch that Spark replays after a restart is a no-op.
    `interval` sets a processing-time trigger, such as '1 minute'; without one, the query processes the available data
    and stops. Restarting with the same `query_name` resumes from the checkpoint.
    """
    progress_key = f"stream:{query_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marked(progress_key, -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), warehouse.transaction():
            process_batch(batch)
            warehouse.mark(progress_key, batch_id)
        if warehouse.tidy_streams:
            warehouse.drop_superseded()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(stream.sparkSession):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{query_name}"
        ).start()


def materialize_batch(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Materialize a micro-batch for repeated reads in the warehouse's session, where adaptive execution is enabled."""
    return warehouse.spark.read.schema(batch.schema).parquet(snapshot(batch).folder.uri)


def upsert_updates(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: list[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the rows that each micro-batch updates."""

    def upsert_batch(batch: DataFrame) -> None:
        warehouse.upsert(table, materialize_batch(batch, warehouse), key)

    return write_batches(aggregates, warehouse, table, upsert_batch, "update", interval)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding existing session settings.

    Duplicates can arrive arbitrarily late, so no watermark can expire the state. RocksDB keeps it on disk instead of
    on the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
