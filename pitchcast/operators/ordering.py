"""Scalable `lag` and `rank` for groups of any size.

A window function sorts each entire group in a single task. These operators split a group into range buckets instead:
the window runs within each bucket, and a summary with one row per bucket propagates results across bucket boundaries.
Keys, sort orders, values and buckets are passed as SQL strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    buckets: Sequence[str],
) -> DataFrame:
    """Add `previous`: the preceding row's `value` within `keys`, sorted by `order_by` ascending; null for the first row.

    List `buckets` from finest to coarsest. Each must be non-decreasing in the sort order, and each coarser bucket must
    be a union of finer ones. With multiple levels, the bucket summary is itself bucketed recursively.
    """
    return _with_neighbour(
        df, keys, order_by, value, buckets, backwards=False
    ).selectExpr("* EXCEPT (_neighbour)", "_neighbour.value AS previous")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    buckets: Sequence[str],
) -> DataFrame:
    """Add `next`, the following row's `value`, and an `is_last` flag. See `with_previous`."""
    return _with_neighbour(
        df, keys, order_by, value, buckets, backwards=True
    ).selectExpr(
        "* EXCEPT (_neighbour)",
        "_neighbour.value AS next",
        "_neighbour IS NULL AS is_last",
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    output_col: str,
) -> DataFrame:
    """Add the rank within `keys`, sorted by `order_by` descending; ties share a rank.

    `bucket` must be non-decreasing as the `order_by` values increase.
    """
    bucketed = df.selectExpr("*", f"{_group_key_sql(keys, [bucket])} AS _group")
    offset_sql = f"sum(count) OVER ({_partition_by_sql([f'_group.{key}' for key in keys])} ORDER BY _group DESC) - count"
    offsets = (
        bucketed.groupBy("_group")
        .count()
        .selectExpr("_group", f"{offset_sql} AS _ahead")
    )
    local_rank_sql = f"rank() OVER (PARTITION BY _group ORDER BY {', '.join(f'{term} DESC' for term in order_by)})"
    return bucketed.join(offsets, "_group").selectExpr(
        "* EXCEPT (_group, _ahead)", f"int(_ahead + {local_rank_sql}) AS {output_col}"
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    buckets: Sequence[str],
    backwards: bool,
) -> DataFrame:
    """Add `_neighbour`: the adjacent row's value, wrapped in a struct to distinguish a null value from a missing row."""
    direction, boundary_agg = ("DESC", "min") if backwards else ("ASC", "max")
    struct_sql = f"named_struct('value', {value})"
    order_sql = ", ".join(f"{term} {direction}" for term in order_by)
    if not buckets:
        return df.selectExpr(
            "*",
            f"lag({struct_sql}) OVER ({_partition_by_sql(keys)} ORDER BY {order_sql}) AS _neighbour",
        )

    bucketed = df.selectExpr("*", f"{_group_key_sql(keys, buckets)} AS _group")
    boundary_sql = (
        f"{boundary_agg}({value})"
        if list(order_by) == [value]
        else f"{boundary_agg}_by({value}, struct({', '.join(order_by)}))"
    )
    boundaries = bucketed.groupBy("_group").agg(F.expr(f"{boundary_sql} AS _edge"))
    finest_bucket, *coarser_buckets = (
        f"_bucket{level}" for level in range(len(buckets))
    )
    summary = boundaries.selectExpr("_group.*", "_group AS _summarised", "_edge")
    bucket_neighbours = _with_neighbour(
        summary, keys, [finest_bucket], "_edge", coarser_buckets, backwards
    )
    local_lag_sql = f"lag({struct_sql}) OVER (PARTITION BY _group ORDER BY {order_sql})"
    return bucketed.join(
        bucket_neighbours.selectExpr("_summarised AS _group", "_neighbour AS _carried"),
        "_group",
    ).selectExpr(
        "* EXCEPT (_group, _carried)",
        f"coalesce({local_lag_sql}, _carried) AS _neighbour",
    )


def _group_key_sql(keys: Sequence[str], buckets: Sequence[str]) -> str:
    """Return SQL that combines the keys and buckets into one struct, for use as a null-safe join key."""
    bucket_fields = (
        f"{bucket} AS _bucket{level}" for level, bucket in enumerate(buckets)
    )
    return f"struct({', '.join([*keys, *bucket_fields])})"


def _partition_by_sql(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
