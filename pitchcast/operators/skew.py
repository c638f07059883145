"""Joins for skewed data, where one key, such as an open league, may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"

# Only the largest keys are salted, which bounds the broadcast size. Any other key holds under 1 / 20,000 of the
# rows, and is joined unsalted with the same result.
MAX_HOT_KEYS = 20_000
# For narrow rows, this limit keeps a broadcast to a few dozen megabytes.
MAX_BROADCAST_ROWS = 200_000
# Keys with more rows than this are salted, unless the caller overrides the threshold.
ROWS_PER_SALT = 1_000_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is within the limit. Otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Prefilter `rows` to the keys in `keys_df` where cheap, for a step that aggregates by key and then joins.

    If the keys are few enough to broadcast, unmatched rows are dropped during the scan. Otherwise all rows are
    returned, since joining before aggregation would cost a shuffle and send a hot key to a single task.
    """
    if not fits_broadcast(key_count):
        return rows
    return rows.join(F.broadcast(keys_df.select(key)), key, "left_semi")


def salt_hot_keys(
    large: DataFrame,
    small: DataFrame,
    sizes: DataFrame,
    salt_by: list[str],
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides of a join to spread the hot keys of `large` across tasks.

    `sizes` has the key columns and each key's row `count`. Rows of `large` are salted by a hash of `salt_by`,
    so the assignment is deterministic across task retries. Rows of `small` are replicated once per salt of
    their key; rows whose key is not hot are not replicated.
    """
    key = [name for name in sizes.columns if name != "count"]
    hot_keys = (
        sizes.filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), *key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.selectExpr(*key, f"ceil(count / {rows_per_salt}) AS _salts")
    )

    def with_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return rows.join(salt_counts, key, "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS {SALT}"
        )

    return (
        with_salt(large, f"pmod(xxhash64({', '.join(salt_by)}), coalesce(_salts, 1))"),
        with_salt(small, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    on: list[str],
    salt_by: list[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join after counting the rows per key in `large` and salting the hot keys.

    Adaptive query execution handles skewed joins of two plain inputs, but not when one side is an aggregate
    that is already partitioned by the join key. Use this function for that case. If each key's `count` is
    already known or cheaper to compute elsewhere, pass it as `sizes`.
    """
    sizes = large.groupBy(*on).count() if sizes is None else sizes
    large, small = salt_hot_keys(
        large, small, sizes, salt_by, rows_per_salt or ROWS_PER_SALT
    )
    return large.join(small, [*on, SALT], how).drop(SALT)


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    small_count: int,
    on: list[str],
    salt_by: list[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `small_count` allows it, else `salted_join`. Neither sends a hot key to one task."""
    if fits_broadcast(small_count):
        return large.join(F.broadcast(small), on, how)
    return salted_join(large, small, on, salt_by, how, sizes=sizes)
