"""Compare stored and freshly fetched match lists to see what a refresh would change."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators import validation
from pitchcast.operators.staging import parse_match_records
from pitchcast.runtime import materialize

COMPARED_COLUMNS = [
    "id",
    "kickoff",
    "is_result",
    "home_goals",
    "away_goals",
    "home_xg",
    "away_xg",
]

_SUMMARY_METRICS = {
    "stored_rows": "sum(left_rows)",
    "fresh_rows": "sum(right_rows)",
    "only_stored": "count_if(right_rows = 0)",
    "only_fresh": "count_if(left_rows = 0)",
    "in_both": "count_if(left_rows > 0 AND right_rows > 0)",
    "equality": validation.EQUALITY_FAILURES,
    "equal_rowcount": validation.ROWCOUNT_FAILURES,
    "fewer_results": validation.fewer_rows_failures_sql("is_result"),
}


class ListComparison(NamedTuple):
    """A `summary` of counts and check results per pair, and row-level `differences` tagged with their source `list`."""

    summary: DataFrame
    differences: DataFrame


def compare_match_lists(pairs: DataFrame, key: list[str]) -> ListComparison:
    """Compare the JSON match lists in each row's `stored` and `fresh` columns. Rows are identified by `key`."""
    pairs = materialize(pairs)
    stored, fresh = (
        parse_match_records(pairs.selectExpr(*key, f"{column} AS json"))
        for column in ("stored", "fresh")
    )
    row_counts = materialize(
        validation.compare_row_counts(stored, fresh, [*key, *COMPARED_COLUMNS])
    )

    metrics = (
        F.expr(f"coalesce({expr}, 0) AS {name}")
        for name, expr in _SUMMARY_METRICS.items()
    )
    totals = (
        pairs.select(*key).join(row_counts, key, "left").groupBy(*key).agg(*metrics)
    )
    cardinalities = (
        row_counts.groupBy(*key, "home_goals")
        .agg(
            F.expr("sum(left_rows) AS left_rows"),
            F.expr("sum(right_rows) AS right_rows"),
        )
        .groupBy(*key)
        .agg(F.expr(f"{validation.CARDINALITY_FAILURES} AS cardinality"))
    )
    differences = row_counts.filter("left_rows = 0 OR right_rows = 0").selectExpr(
        "if(left_rows > 0, 'stored', 'fresh') AS list", *key, *COMPARED_COLUMNS
    )
    return ListComparison(
        totals.join(cardinalities, key, "left").fillna(0, ["cardinality"]), differences
    )
