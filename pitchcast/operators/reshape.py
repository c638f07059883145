"""Generic DataFrame reshaping: column selection, unions, pivots and series generation."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.columns import (
    ColumnOrName,
    as_column,
    quote_identifier,
    sql_string_literal,
)
from pitchcast.functions.dates import (
    DateLike,
    date_add_part,
    date_diff_part,
    timestamp_literal,
)
from pitchcast.runtime import repartition_by_hash
from pitchcast.sources.warehouse import Warehouse

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
}

# `get_column_values` collects to the driver, and raises an error above this many values unless given an explicit limit.
MAX_LISTED_VALUES = 10_000
_SERIES_CHUNK_SIZE = 1 << 16


def select_except(df: DataFrame, excluded: Collection[str]) -> DataFrame:
    """Select all columns except those in `excluded`. Unlike `drop`, matching is case-sensitive."""
    return df.selectExpr(
        *(quote_identifier(name) for name in df.columns if name not in excluded)
    )


def blank_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only in those listed in `columns`."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and (columns is None or name in columns)
    ]
    return df.withColumns(
        {
            name: F.expr(f"nullif({quote_identifier(name)}, '')")
            for name in string_columns
        }
    )


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns and cast them to their types, filling missing columns with null."""
    source_columns = {name: quote_identifier(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name, 'NULL')} AS {data_type}) AS {quote_identifier(name)}"
            for name, data_type in types.items()
        )
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    types: Mapping[str, str] | None = None,
    include: Collection[str] = (),
    exclude: Collection[str] = (),
    source_column: str = "source",
) -> DataFrame:
    """Union tables by column name, prepending a column that identifies each row's source table.

    Missing columns are filled with null. Each column is cast to its type in `types`, defaulting to the first type seen.
    """
    if include and exclude:
        raise ValueError("Give the columns to include or those to exclude, not both")
    if not relations:
        raise ValueError("There are no tables to stack")
    column_types: dict[str, str] = {}
    for df in relations.values():
        for name, data_type in df.dtypes:
            if name not in exclude and (name in include or not include):
                column_types.setdefault(name, (types or {}).get(name, data_type))
    aligned_dfs = (
        conform_to_schema(df, column_types).selectExpr(
            f"{sql_string_literal(source)} AS {quote_identifier(source_column)}", "*"
        )
        for source, df in relations.items()
    )
    return reduce(DataFrame.union, aligned_dfs)


def filter_names_like(
    names: Iterable[str], pattern: str, exclude: str | None = None
) -> list[str]:
    """Return the names that match `pattern` but not `exclude`. Both are case-insensitive SQL LIKE patterns."""

    def matches(name: str, like_pattern: str) -> bool:
        regex = re.escape(like_pattern).replace("%", ".*").replace("_", ".")
        return re.fullmatch(regex, name, re.IGNORECASE | re.DOTALL) is not None

    return [
        name
        for name in names
        if matches(name, pattern) and not (exclude and matches(name, exclude))
    ]


def union_by_pattern(
    warehouse: Warehouse, pattern: str, exclude: str | None = None
) -> DataFrame:
    """Union all warehouse tables whose names match `pattern`, such as the shards matching 'results%'."""
    return union_relations(
        {
            name: warehouse.read(name)
            for name in filter_names_like(warehouse.names(), pattern, exclude)
        }
    )


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any] | Mapping[Any, str],
    aggregate: Callable[[Column], Column] = F.sum,
    compare: str = "=",
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build one `agg` expression per value, aggregating `then` where the comparison is true and `otherwise` elsewhere.

    Unlike `GroupedData.pivot`, this supports any comparison and multiple pivots in one pass. Columns are named after
    the values, or their aliases if `values` is a mapping. Use `count_distinct` or `sum_distinct` for distinct aggregates.
    """
    if compare not in COMPARISON_OPERATORS:
        raise ValueError(
            f"Unknown comparison {compare!r}; choose from {', '.join(COMPARISON_OPERATORS)}"
        )
    aliases = (
        values if isinstance(values, Mapping) else {value: value for value in values}
    )
    predicate = partial(COMPARISON_OPERATORS[compare], as_column(column))
    return [
        aggregate(F.when(predicate(F.lit(value)), then).otherwise(otherwise)).alias(
            f"{prefix}{name}{suffix}"
        )
        for value, name in aliases.items()
    ]


def unpivot(
    df: DataFrame,
    id_columns: Collection[str] = (),
    drop_columns: Collection[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in `id_columns` or `drop_columns`, keeping null values. Matching is case-insensitive."""
    id_names, drop_names = (
        {name.lower() for name in names} for names in (id_columns, drop_columns)
    )
    identifiers = [
        quote_identifier(name) for name in df.columns if name.lower() in id_names
    ]
    measures = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in id_names | drop_names
    ]
    cast_df = df.selectExpr(
        *identifiers, *(f"CAST({name} AS {cast_to}) AS {name}" for name in measures)
    )
    return cast_df.unpivot(identifiers, measures, field_name, value_name)


def get_top_column_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> DataFrame:
    """Return each column's `limit` most frequent values as strings, breaking ties in string order with nulls last."""
    values = unpivot(
        df.selectExpr(*map(quote_identifier, columns)), field_name="column_name"
    )
    counts = values.groupBy("column_name", "value").agg(F.expr("count(*) AS row_count"))
    # Spark keeps only each partition's top rows before the window's shuffle.
    rank_sql = "row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value NULLS LAST) AS rank"
    return counts.selectExpr("column_name", rank_sql, "value", "row_count").filter(
        f"rank <= {limit}"
    )


def get_column_values(
    df: DataFrame, column: str, limit: int | None = None, default: Any = None
) -> Any:
    """Collect a column's distinct values for `pivot_columns`, most frequent first. Return `default` for an empty table."""
    counts = df.groupBy(F.col(quote_identifier(column)).alias("value")).count()
    ranked = counts.orderBy(F.desc("count"), F.asc_nulls_last("value"))
    top_rows = ranked.take(MAX_LISTED_VALUES + 1 if limit is None else limit)
    if limit is None and len(top_rows) > MAX_LISTED_VALUES:
        raise ValueError(
            f"Column {column!r} has more than {MAX_LISTED_VALUES} values; give a limit"
        )
    return [row.value for row in top_rows] or default


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame of `generated_number` values from 1 to `upper_bound` inclusive."""
    if upper_bound <= 0:
        raise ValueError("The upper bound must be positive")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def with_series(
    df: DataFrame, length: ColumnOrName, output_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row `length` times, with a zero-based index in `output_col`.

    The series is generated in chunks to avoid the array size limit. If a single row may expand to many rows,
    pass its key columns as `spread_by` to repartition its chunks across tasks.
    """
    with_length = df.withColumn("_length", as_column(length)).filter("_length > 0")
    chunks = with_length.selectExpr(
        "*", f"explode(sequence(0, _length - 1, {_SERIES_CHUNK_SIZE})) AS _start"
    )
    if spread_by:
        chunks = repartition_by_hash(chunks, *spread_by, "_start")
    series_sql = f"explode(sequence(_start, least(_start + {_SERIES_CHUNK_SIZE}, _length) - 1)) AS {quote_identifier(output_col)}"
    return chunks.selectExpr("*", series_sql).drop("_length", "_start")


def with_date_spine(
    df: DataFrame, part: str, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Repeat each row once per date `part` from `start` to `end` (exclusive), adding the timestamp column `date_PART`."""
    steps = with_series(df, date_diff_part(part, start, end), "_step")
    return steps.withColumn(
        f"date_{part}", date_add_part(part, F.col("_step"), start)
    ).drop("_step")


def date_spine(
    spark: SparkSession, part: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Return a DataFrame of `date_PART` timestamps from `start` to `end` (exclusive)."""
    start_ts = timestamp_literal(start)
    length = (
        spark.range(1)
        .select(date_diff_part(part, start_ts, timestamp_literal(end)))
        .first()[0]
    )
    return spark.range(max(length, 0)).select(
        date_add_part(part, F.col("id"), start_ts).alias(f"date_{part}")
    )
