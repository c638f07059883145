"""Readers for a data folder that stores each input table as `NAME.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pitchcast.runtime import create_scratch_folder
from pitchcast.sources.folders import Folder
from pitchcast.sources.schemas import TABLES
from pitchcast.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def list_stored_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the declared tables that exist in `data_dir`."""
    folder = Folder(spark, data_dir)
    return [name for name in TABLES if f"{name}.parquet" in folder]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without schema inference."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the declared schema of table `name`."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def open_warehouse(
    spark: SparkSession,
    warehouse_dir: str | None,
    data_dir: str | None = None,
    seed_tables: Iterable[str] = (),
) -> Warehouse:
    """Open the warehouse at `warehouse_dir`, or create one in shared scratch space if no path is given.

    Any `seed_tables` missing from the warehouse are initialised from `data_dir`.
    """
    warehouse = Warehouse(
        spark, warehouse_dir or create_scratch_folder(spark, "warehouse").uri
    )
    with warehouse.transaction():
        for name in seed_tables:
            if name not in warehouse:
                warehouse.adopt(name, table_path(data_dir, name), TABLES[name])
    return warehouse
