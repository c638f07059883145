"""Read and write Parquet folders in Spark's bucketed layout, so downstream jobs avoid a shuffle on the bucket key.

Spark only supports bucketing for catalog tables, so each folder is registered as a randomly named external table
while it is being written or opened. Dropping an external table does not delete its files.

The bucket id is encoded in each file name, so an incremental write only puts the changed rows in a new sibling folder.
The active files are then read as a single table whose location is a glob pattern over those folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchcast.functions.columns import quote_identifier, sql_string_literal
from pitchcast.sources.folders import uri_to_path

# Roughly 100 MB of narrow rows.
ROWS_PER_BUCKET = 2_000_000
# Keeps the folder glob within the metastore's 4,000-character limit for a table location.
MAX_FOLDERS = 64


class BucketSpec(NamedTuple):
    """A layout that hashes rows by `key` into `count` buckets and sorts each file by `key`."""

    key: str
    count: int

    @classmethod
    def for_rows(cls, spark: SparkSession, key: str, rows: int) -> BucketSpec:
        """Size a spec for a row count, with at least one bucket per core since each bucket is read by one task."""
        return cls(
            key, max(-(-rows // ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism)
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket.

        A join on the bucket key preserves this partitioning, so `write` needs no additional shuffle.
        """
        return rows.repartition(self.count, self.key)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by bucket id, sizing partitions by data volume so small writes do not need one task per bucket."""
        with_bucket_id = rows.selectExpr(
            "*", f"pmod(hash({self.key}), {self.count}) AS _bucket"
        )
        return with_bucket_id.hint("rebalance", "_bucket").drop("_bucket")

    def write(self, rows: DataFrame, path: str) -> None:
        """Write `rows` to a new folder as bucketed Parquet.

        Partition with `dealt` or `gathered` first. Other input is written correctly but produces many more files.
        """
        with _temporary_catalog_table(rows.sparkSession) as table:
            rows.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table, "parquet", path=path
            )

    def read(
        self, spark: SparkSession, schema: StructType, paths: list[str]
    ) -> DataFrame:
        """Read sibling folders, or individual files within them, as one bucketed table.

        Above `MAX_FOLDERS` folders, falls back to plain Parquet, which gives the same rows but cannot avoid a shuffle.
        """
        unbucketed_df = spark.read.schema(schema).parquet(*paths)
        path_parts = [
            uri_to_path(file).rsplit("/", 2) for file in unbucketed_df.inputFiles()
        ]
        folders = {folder for _, folder, _ in path_parts}
        if not 0 < len(folders) <= MAX_FOLDERS:
            return unbucketed_df
        reader = spark.read
        path = f"{path_parts[0][0]}/{_build_glob_pattern(folders)}"
        if any(input_path.endswith(".parquet") for input_path in paths):
            reader = reader.option(
                "pathGlobFilter",
                _build_glob_pattern({name for _, _, name in path_parts}),
            )
        columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        bucket_ddl = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temporary_catalog_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({columns_ddl}) USING parquet {bucket_ddl} LOCATION {sql_string_literal(path)}"
            )
            return reader.table(table)


def _build_glob_pattern(names: set[str]) -> str:
    alternatives = ",".join(sorted(names))
    return alternatives if len(names) == 1 else f"{{{alternatives}}}"


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table = f"pitchcast_buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
