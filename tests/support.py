"""Test helpers for comparing results, querying a data directory with DuckDB and injecting job failures."""

from __future__ import annotations

import contextlib
import io
import itertools
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchcast.sources.schemas import TABLES
from pitchcast.sources.tables import table_path

INPUT_TABLES = [name for name in TABLES if not name.startswith("model_")]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_on_call(target: object, name: str, call_number: int):
    """Return a context manager that patches `target.<name>` to raise `SimulatedCrash` from call `call_number` on."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) >= call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Uses null-safe equality and a float tolerance."""
    actual, expected = (
        _sort_table(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=1e-12,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = actual_col.equals(expected_col) or [
                a == b
                for a, b in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
            ]
        if not np.all(is_equal):
            index = int(np.argmin(is_equal))
            raise AssertionError(
                f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    exact_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column.cast(pa.float32(), safe=False)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
