"""Declarative data quality checks. Each produces a failure count (0 means it passed) and the failing rows.

Tables are referenced by name, and columns, conditions and expressions are SQL strings, so a suite is a plain list that
can be defined without a SparkSession. Every check accepts a `where` filter to restrict the rows it applies to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_string_literal
from pitchcast.functions.dates import DateLike
from pitchcast.operators import validation
from pitchcast.operators.validation import Value, is_in_sql

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table, defined by either `violation` or `offenders`.

    `violation` is a SQL predicate that is true for failing rows; all such checks on a table share one scan.
    `offenders` takes the filtered DataFrame and all tables and returns the failing rows. Each row counts as one
    failure, or as the value of its `failures` column if the check is `weighted`.
    """

    table: str
    column: str
    name: str
    where: str = "true"
    violation: str | None = None
    offenders: Callable[[DataFrame, Tables], DataFrame] | None = None
    weighted: bool = False

    def named(self, name: str) -> Check:
        return replace(self, name=name)


def not_null(table: str, column: str, where: str = "true") -> Check:
    return Check(table, column, "not_null", where, f"({column}) IS NULL")


def not_negative(table: str, column: str, where: str = "true") -> Check:
    return accepted_range(table, column, lowest=0, where=where).named("not_negative")


def between_0_and_1(table: str, column: str, where: str = "true") -> Check:
    return accepted_range(table, column, lowest=0, highest=1, where=where).named(
        "between_0_and_1"
    )


def accepted_range(
    table: str,
    column: str,
    lowest: Value | None = None,
    highest: Value | None = None,
    inclusive: bool = True,
    where: str = "true",
) -> Check:
    """Count rows outside the bounds, which are optional numbers or SQL expressions. Nulls pass."""
    operator = "<" if inclusive else "<="
    violations = [
        f"({a}) {operator} ({b})"
        for a, b in ((column, lowest), (highest, column))
        if None not in (a, b)
    ]
    return Check(
        table, column, "accepted_range", where, " OR ".join(violations) or "false"
    )


def expression_is_true(table: str, expression: str, where: str = "true") -> Check:
    """Count rows for which the expression is false. Nulls pass."""
    return Check(table, expression, "expression_is_true", where, f"NOT ({expression})")


def accepted_values(
    table: str, column: str, values: Sequence[Value], where: str = "true"
) -> Check:
    """Count distinct values that are not in `values`."""
    return _build_value_check(
        table, column, "accepted_values", f"NOT {is_in_sql(column, values)}", where
    )


def not_accepted_values(
    table: str, column: str, values: Sequence[Value], where: str = "true"
) -> Check:
    """Count distinct values that are in `values`."""
    return _build_value_check(
        table, column, "not_accepted_values", is_in_sql(column, values), where
    )


def unique(table: str, column: str, where: str = "true") -> Check:
    """Count duplicated non-null values."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        return validation.find_duplicates(df.filter(f"{column} IS NOT NULL"), [column])

    return Check(table, column, "unique", where, offenders=find_failures)


def unique_combination(
    table: str, columns: Sequence[str], where: str = "true"
) -> Check:
    """Count duplicated combinations of `columns`, treating nulls as equal."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        return validation.find_duplicates(df, columns)

    return Check(
        table, ", ".join(columns), "unique_combination", where, offenders=find_failures
    )


def relationships(
    table: str,
    column: str,
    to: str,
    field: str = "id",
    where: str = "true",
    to_where: str = "true",
) -> Check:
    """Count rows whose non-null foreign key has no match among the parent rows that satisfy `to_where`."""

    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        return validation.find_orphans(df, column, tables[to].filter(to_where), field)

    return Check(table, column, "relationships", where, offenders=find_failures)


def at_least_one(table: str, column: str, where: str = "true") -> Check:
    """Report one failure if the column has no non-null values, including when the table is empty."""
    return _build_health_check(table, column, "at_least_one", "is_empty", where)


def not_constant(table: str, column: str, where: str = "true") -> Check:
    """Report one failure if the column has exactly one distinct value."""
    return _build_health_check(table, column, "not_constant", "is_constant", where)


def recency(
    table: str,
    column: str,
    date_part: str,
    interval: int,
    as_of: DateLike | None = None,
    where: str = "true",
) -> Check:
    """Report one failure if the latest row is over `interval` units of `date_part` before `as_of` (default: now)."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        latest = df.selectExpr(f"max({column}) AS latest")
        return validation.with_staleness(latest, date_part, interval, as_of).filter(
            "failures > 0"
        )

    return Check(table, column, "recency", where, offenders=find_failures)


def sequential_values(
    table: str,
    column: str,
    step: int = 1,
    date_part: str | None = None,
    where: str = "true",
) -> Check:
    """Count gaps and duplicates in a sequence; see `validation.find_sequence_breaks`."""

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        return validation.find_sequence_breaks(df, column, step, date_part)

    return Check(table, column, "sequential_values", where, offenders=find_failures)


def exclusive_ranges(
    table: str,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
    where: str = "true",
) -> Check:
    """Count ranges that are malformed, have a null bound, overlap the next range or violate the `gaps` policy."""
    violation = validation.range_violation_sql(lower, upper, gaps, zero_length_allowed)

    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        return validation.with_next_range(df, lower, upper, partition_by).filter(
            violation
        )

    return Check(
        table, f"{lower}, {upper}", "exclusive_ranges", where, offenders=find_failures
    )


def equal_rowcount(table: str, other_table: str, where: str = "true") -> Check:
    """Report the difference between the two row counts as the failure count."""
    return _build_comparison_check(
        table, other_table, [], "equal_rowcount", validation.ROWCOUNT_FAILURES, where
    )


def fewer_rows_than(table: str, other_table: str, where: str = "true") -> Check:
    """Report one failure per excess row, or a single failure if the row counts are equal."""
    return _build_comparison_check(
        table,
        other_table,
        [],
        "fewer_rows_than",
        validation.fewer_rows_failures_sql(),
        where,
    )


def equality(
    table: str,
    other_table: str,
    columns: Sequence[str] | None = None,
    where: str = "true",
) -> Check:
    """Report twice the size of the larger set difference as the failure count. Duplicate rows are ignored."""
    return _build_comparison_check(
        table, other_table, columns, "equality", validation.EQUALITY_FAILURES, where
    )


def cardinality_equality(
    table: str, column: str, other_table: str, field: str, where: str = "true"
) -> Check:
    """Count the (value, row count) pairs that appear in only one of the two tables."""

    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        value_counts = validation.compare_row_counts(
            df, tables[other_table].selectExpr(f"{field} AS {column}"), [column]
        )
        failure_counts = value_counts.groupBy(*value_counts.columns).agg(
            F.expr(f"{validation.CARDINALITY_FAILURES} AS failures")
        )
        return failure_counts.filter("failures > 0")

    return Check(
        table,
        column,
        "cardinality_equality",
        where,
        offenders=find_failures,
        weighted=True,
    )


def find_failing_rows(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return each failing row as `check` (index in `checks`), `failures` (count) and `offender` (the row as JSON)."""
    failure_dfs = []
    for table, table_checks in _group_by_table(checks).items():
        predicates = {
            index: f"({c.where}) AND ({c.violation})"
            for index, c in table_checks.items()
            if c.violation
        }
        if predicates:
            failed_indices_sql = ", ".join(
                f"if({condition}, {index}, NULL)"
                for index, condition in predicates.items()
            )
            failing_rows = tables[table].filter(" OR ".join(predicates.values()))
            failure_dfs.append(
                failing_rows.selectExpr(
                    f"explode(array_compact(array({failed_indices_sql})))",
                    "1L",
                    "to_json(struct(*))",
                )
            )
        for index, check in table_checks.items():
            if check.offenders:
                failing_rows = check.offenders(
                    tables[table].filter(check.where), tables
                )
                failure_dfs.append(
                    failing_rows.selectExpr(
                        f"{index}",
                        "failures" if check.weighted else "1L",
                        "to_json(struct(*))",
                    )
                )
    return reduce(DataFrame.union, failure_dfs).toDF("check", "failures", "offender")


def count_checked_rows(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with its index, its table, column and check names, and the number of rows `checked`."""
    count_dfs = []
    for table, table_checks in _group_by_table(checks).items():
        entries = ", ".join(
            f"""struct({index} AS check, {sql_string_literal(table)} AS table_name, {sql_string_literal(check.column)} AS column_name,
                {sql_string_literal(check.name)} AS check_name, count_if({check.where}) AS checked)"""
            for index, check in table_checks.items()
        )
        count_dfs.append(tables[table].selectExpr(f"array({entries}) AS entries"))
    return reduce(DataFrame.union, count_dfs).selectExpr("inline(entries)")


def _group_by_table(checks: Sequence[Check]) -> dict[str, dict[int, Check]]:
    grouped: dict[str, dict[int, Check]] = {}
    for index, check in enumerate(checks):
        grouped.setdefault(check.table, {})[index] = check
    return grouped


def _build_value_check(
    table: str, column: str, name: str, violation: str, where: str
) -> Check:
    return Check(
        table,
        column,
        name,
        where,
        offenders=lambda df, _: df.filter(violation).groupBy(column).count(),
    )


def _build_health_check(
    table: str, column: str, name: str, violation: str, where: str
) -> Check:
    def find_failures(df: DataFrame, _: Tables) -> DataFrame:
        return validation.profile_columns(df.selectExpr(column)).filter(violation)

    return Check(table, column, name, where, offenders=find_failures)


def _build_comparison_check(
    table: str,
    other_table: str,
    columns: Sequence[str] | None,
    name: str,
    failures_sql: str,
    where: str,
) -> Check:
    def find_failures(df: DataFrame, tables: Tables) -> DataFrame:
        counts = validation.compare_row_counts(
            df, tables[other_table], df.columns if columns is None else columns
        )
        row_count_exprs = "sum(left_rows) AS rows", "sum(right_rows) AS other_rows"
        return counts.selectExpr(
            *row_count_exprs, f"{failures_sql} AS failures"
        ).filter("failures > 0")

    return Check(
        table,
        ", ".join(columns or ["*"]),
        name,
        where,
        offenders=find_failures,
        weighted=True,
    )
