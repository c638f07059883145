"""Replay of stored tables as streams, so backfills run the same code as live streaming jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from pitchcast.sources.folders import Folder
from pitchcast.sources.tables import read_table_stream, read_table, table_path
from pitchcast.sources.warehouse import Warehouse

_BYTES_PER_FILE = 128 << 20
_MIN_BYTES_PER_FILE = 256 << 10


def replay_table(
    warehouse: Warehouse, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Stream a table's rows, unchanged and in no particular order, in about `num_batches` micro-batches.

    The source files are written once and recorded in the warehouse, so a restarted job resumes from the same source.
    """
    spark = warehouse.spark
    marker_key = f"replay:{name}"
    if warehouse.marked(marker_key) is None:
        table = read_table(spark, data_dir, name)
        batch_bytes = Folder(spark, table_path(data_dir, name)).size() / num_batches
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(batch_bytes / _MIN_BYTES_PER_FILE),
        )
        target_num_files = num_batches * max(
            parallelism, math.ceil(batch_bytes / _BYTES_PER_FILE), 1
        )
        folder = warehouse.new_path(f"{name}_feed")
        table.write.option(
            "maxRecordsPerFile", math.ceil(table.count() / target_num_files)
        ).parquet(folder)
        num_files = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
        warehouse.mark(
            marker_key,
            {"folder": folder, "files_per_batch": math.ceil(num_files / num_batches)},
        )
    return read_table_stream(spark, name=name, **warehouse.marked(marker_key))
