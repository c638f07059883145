"""Find rows that violate data quality rules. `checks` declares its rules in terms of these functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pitchcast.functions.columns import quote_identifier, sql_string_literal
from pitchcast.functions.dates import (
    DateLike,
    date_add_part,
    now_utc,
    timestamp_literal,
)
from pitchcast.operators.ordering import with_next, with_previous
from pitchcast.operators.reshape import with_series

Value = str | int | float

# How a range's upper bound must compare with the next range's lower bound.
GAP_RULES = {"allowed": "<=", "not_allowed": "=", "required": "<"}

# SQL aggregates over `compare_row_counts` output that evaluate to 0 if the two tables agree.
EQUALITY_FAILURES = "2 * greatest(count_if(right_rows = 0), count_if(left_rows = 0))"
ROWCOUNT_FAILURES = "coalesce(abs(sum(left_rows) - sum(right_rows)), 0)"
CARDINALITY_FAILURES = "count_if(left_rows NOT IN (0, right_rows)) + count_if(right_rows NOT IN (0, left_rows))"


def fewer_rows_failures_sql(where: str = "true") -> str:
    """Build a `compare_row_counts` aggregate: 0 if the left has fewer rows matching `where`, else max(surplus, 1)."""
    surplus = f"coalesce(sum(left_rows - right_rows) FILTER (WHERE {where}), 0)"
    return f"if({surplus} < 0, 0, greatest({surplus}, 1))"


def compare_row_counts(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each distinct row's occurrences in both tables, as `left_rows` and `right_rows`. Nulls compare equal.

    Both set differences, the intersection and the row counts can all be derived from this single shuffle.
    """
    columns = [quote_identifier(name) for name in columns]
    combined = left.selectExpr(*columns, "true AS _left").union(
        right.selectExpr(*columns, "false AS _left")
    )
    return combined.groupBy(*columns).agg(
        F.expr("count_if(_left) AS left_rows"),
        F.expr("count_if(NOT _left) AS right_rows"),
    )


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns`, with their count as `copies`. Nulls compare equal."""
    return df.groupBy(*columns).agg(F.expr("count(*) AS copies")).filter("copies > 1")


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null `foreign_key` has no matching `parent_key` in `parents`."""
    parent_ids = parents.selectExpr(f"{parent_key} AS _parent")
    return children.filter(f"{foreign_key} IS NOT NULL").join(
        parent_ids, F.expr(f"{foreign_key} = _parent"), "left_anti"
    )


def is_in_sql(column: str, values: Sequence[Value]) -> str:
    literals = ", ".join(
        sql_string_literal(value) if isinstance(value, str) else repr(value)
        for value in values
    )
    return f"({column} IN ({literals}))"


def find_invalid_values(
    df: DataFrame,
    accepted: Mapping[str, Sequence[Value]],
    forbidden: Mapping[str, Sequence[Value]],
) -> DataFrame:
    """Count the values outside their column's accepted list or in its forbidden list, in a single scan."""
    rules = [
        ("accepted_values", column, f"NOT {is_in_sql(column, values)}")
        for column, values in accepted.items()
    ]
    rules += [
        ("not_accepted_values", column, is_in_sql(column, values))
        for column, values in forbidden.items()
    ]
    stack_args = ", ".join(
        f"'{name}', {sql_string_literal(column)}, string({column}), {is_invalid}"
        for name, column, is_invalid in rules
    )
    return (
        df.filter(" OR ".join(is_invalid for _, _, is_invalid in rules))
        .selectExpr(
            f"stack({len(rules)}, {stack_args}) AS (check_name, column_name, value, offends)"
        )
        .filter("offends")
        .groupBy("check_name", "column_name", "value")
        .agg(F.expr("count(*) AS row_count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's non-null count as `filled`, with `is_empty` and `is_constant` flags.

    A column is constant exactly when its minimum equals its maximum, so one pass without a distinct count is enough.
    """
    profiles = ", ".join(
        f"""struct({sql_string_literal(name)} AS column_name, count({column}) AS filled, count({column}) = 0 AS is_empty,
            coalesce(min({column}) = max({column}), false) AS is_constant)"""
        for name, column in ((name, quote_identifier(name)) for name in df.columns)
    )
    return df.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def with_staleness(
    df: DataFrame, part: str, interval: int, as_of: DateLike | None = None
) -> DataFrame:
    """Add `failures`: 0 if `latest` is at most `interval` date parts before `as_of` (default: now in UTC), else 1."""
    threshold = date_add_part(
        part, -interval, now_utc() if as_of is None else timestamp_literal(as_of)
    )
    return df.withColumn(
        "failures", F.when(F.col("latest") >= threshold, 0).otherwise(1)
    )


def find_sequence_breaks(
    df: DataFrame,
    column: str,
    step: int = 1,
    part: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values that do not equal the previous value plus `step`, as `value` and `previous_value`.

    If a date `part` is given, the step is in that unit. Nulls and the first value pass; a value occurring k times
    fails k - 1 times. Duplicates are aggregated before sorting, and no single task processes a whole sequence.
    """
    value_counts = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*by, F.expr(f"{column} AS value"))
        .count()
    )
    lagged = with_previous(
        value_counts,
        by,
        ["value"],
        "value",
        _build_order_buckets(value_counts, "value"),
    )
    expected = (
        date_add_part(part, step, "previous")
        if part
        else F.try_add("previous", F.lit(step))
    )
    gaps = lagged.withColumn(
        "_gap", F.col("previous").isNotNull() & ~F.col("value").eqNullSafe(expected)
    )
    return with_series(
        gaps, F.expr("count - 1 + int(_gap)"), "_failure", spread_by=[*by, "value"]
    ).selectExpr(
        *by, "value", "if(_gap AND _failure = 0, previous, value) AS previous_value"
    )


def with_next_range(
    ranges: DataFrame, lower: str, upper: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `next`, the lower bound of the following range in the same `by` group, and `is_last`.

    Bounds are SQL expressions, so an open end can be given as a `coalesce`. Ties are broken by a hash of the row.
    """
    row_hash = f"xxhash64({', '.join(map(quote_identifier, ranges.columns))})"
    order_by = [f"({lower}) IS NULL", lower, f"({upper}) IS NULL", upper, row_hash]
    buckets = [
        f"struct(({lower}) IS NULL, {bucket})"
        for bucket in _build_order_buckets(ranges, lower)
    ]
    return with_next(ranges, by, order_by, lower, buckets)


def range_violation_sql(
    lower: str, upper: str, gaps: str = "allowed", zero_length_allowed: bool = False
) -> str:
    """Build a SQL predicate over `with_next_range` output that matches malformed ranges and gap rule violations."""
    if gaps not in GAP_RULES:
        raise ValueError(
            f"Unknown rule for gaps {gaps!r}; choose from {', '.join(GAP_RULES)}"
        )
    well_formed = f"{lower} {'<=' if zero_length_allowed else '<'} {upper}"
    return (
        f"({well_formed} AND (is_last OR {upper} {GAP_RULES[gaps]} next)) IS NOT TRUE"
    )


def _build_order_buckets(df: DataFrame, value_expr: str) -> list[str]:
    """Build range buckets for a number or timestamp. For any 64-bit ids, no level has over 2^24 distinct entries."""
    if isinstance(df.selectExpr(value_expr).schema[0].dataType, NumericType):
        return [
            f"floor(({value_expr}) / {1 << 16})",
            f"floor(({value_expr}) / {1 << 40})",
        ]
    return [f"date({value_expr})"]
