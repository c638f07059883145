"""Build pushdown predicates that skip Parquet row groups that cannot contain a batch's keys.

A join alone scans every stored key. Literal values and ranges are pushed down to the scan, where each row group is
checked against its statistics, dictionary and Bloom filter before any of its rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from pitchcast.functions.columns import quote_identifier, sql_string_literal

# Use IN lists for up to MAX_LISTED_KEYS keys. Larger batches use ranges, with _RANGE_BITS capping the count per column.
MAX_LISTED_KEYS = 512
_RANGE_BITS = 5


def build_pruning_filter(keys: DataFrame) -> Column:
    """Build a predicate matching every row whose key is in `keys`, with possible false positives. Nulls never match.

    `keys` is evaluated up to three times, so it should be cheap to read.
    """
    keys, columns = keys.dropna(), list(map(quote_identifier, keys.columns))
    # Collect values as strings, since Python would convert timestamps to its local time zone.
    key_rows = (
        keys.selectExpr(*(f"string({column})" for column in columns))
        .distinct()
        .take(MAX_LISTED_KEYS + 1)
    )
    if not key_rows:
        return F.lit(False)
    if len(key_rows) <= MAX_LISTED_KEYS:
        predicates = [
            _build_in_predicate(key, set(values))
            for key, *values in zip(keys.schema, *key_rows, strict=True)
        ]
    else:
        min_max_row = keys.selectExpr(
            *(
                f"array(string(min({column})), string(max({column})))"
                for column in columns
            )
        ).first()
        predicates = [
            _build_range_predicate(keys, key, *bounds)
            for key, bounds in zip(keys.schema, min_max_row, strict=True)
        ]
    return F.expr(" AND ".join(f"({predicate})" for predicate in predicates))


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet Bloom filter write options for a key whose cardinality is too high for dictionary encoding.

    The false positive probability must stay low across all keys in an IN list combined.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def _build_in_predicate(key: StructField, values: set[str]) -> str:
    return f"{quote_identifier(key.name)} IN ({', '.join(_to_sql_literal(key, value) for value in sorted(values))})"


def _build_range_predicate(
    keys: DataFrame, key: StructField, lowest: str, highest: str
) -> str:
    """Build a range predicate. Integer keys use multiple ranges so one late-arriving row cannot force a full scan."""
    column, ranges = quote_identifier(key.name), [(lowest, highest)]
    if (
        isinstance(key.dataType, IntegralType)
        and (span := int(highest) - int(lowest)) > MAX_LISTED_KEYS
    ):
        binned_keys = keys.groupBy(
            F.expr(f"shiftright({column}, {max(span.bit_length() - _RANGE_BITS, 0)})")
        )
        ranges = [
            row[1:] for row in binned_keys.agg(F.min(column), F.max(column)).collect()
        ]
    return " OR ".join(
        f"{column} BETWEEN {_to_sql_literal(key, lower)} AND {_to_sql_literal(key, upper)}"
        for lower, upper in ranges
    )


def _to_sql_literal(key: StructField, value: object) -> str:
    return f"CAST({sql_string_literal(str(value))} AS {key.dataType.simpleString()})"
