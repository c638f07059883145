"""Helpers that keep peak disk usage near that of the largest step in jobs that shuffle a corpus more than once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchcast.runtime import create_scratch_folder

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def low_disk_usage(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet with zstd and delete each query's shuffle files as soon as the query finishes.

    By default, stale shuffle files remain until JVM garbage collection runs. The settings are restored on exit.
    """
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_sequentially(
    spark: SparkSession, schema: StructType, dfs: Iterable[DataFrame]
) -> DataFrame:
    """Write `dfs` to shared scratch space one at a time, so none is recomputed, and return their union."""
    scratch_dir = create_scratch_folder(spark, "parts")
    paths = []
    for df in dfs:
        paths.append(f"{scratch_dir.uri}/{len(paths)}")
        df.write.parquet(paths[-1])
    return spark.read.schema(schema).parquet(*paths)
