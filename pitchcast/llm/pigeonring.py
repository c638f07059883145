"""Pigeonring filtering (Qin and Xiao, 2018): find all pairs of 64-bit fingerprints within a Hamming distance.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a segment
from which every chain of l consecutive segments contains at most l * d / m differing bits. The prefix of such a chain
is selective enough to serve as a bucket key, and the rest of the chain prunes candidate pairs within a bucket before
their full distance is computed. The filter has no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm.batches import changes
from pitchcast.llm.components import merge_roots, compute_star_edges
from pitchcast.operators.skew import broadcast_if_small
from pitchcast.runtime import snapshot

ALL_BITS = (1 << 64) - 1
MAX_BUCKET_SIZE = 2048

_CHILDREN_TYPE = "array<array<struct<chain: int, mask: long, divisible: boolean>>>"


class Chain(NamedTuple):
    """A chain filter: a mask of the bits that must match, and the distance limits for its longer prefixes."""

    key: int
    budgets: tuple[tuple[int, int], ...]


def build_chains(max_distance: int, fixed_mask: int = 0) -> list[Chain]:
    """Build chains such that any pair within `max_distance` that matches on `fixed_mask` passes at least one.

    From each starting segment, all segments with a distance budget of 0 must match, as must all but one of those with
    a budget of 1.
    """
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_segments = min(2 * max_distance + 2, len(free_bits))
    segments = [
        sum(1 << int(bit) for bit in segment_bits)
        for segment_bits in np.array_split(free_bits, num_segments)
    ]
    limits = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    num_exact = limits.count(0)
    key_length = limits.count(0) + limits.count(1)
    chains = []
    for start in range(num_segments):
        ring = segments[start:] + segments[:start]
        prefix_lengths = [
            length
            for length in range(key_length or 1, num_segments)
            if limits[length] > limits[length - 1]
        ]
        budgets = tuple(
            (sum(ring[:length]), limits[length - 1]) for length in prefix_lengths
        )
        chains += [
            Chain(fixed_mask | sum(ring[:key_length]) - excluded, budgets)
            for excluded in ring[num_exact:key_length] or [0]
        ]
    return list(dict.fromkeys(chains))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all distinct `fingerprint` pairs within `max_distance`.

    Bucket sizes are counted first. Members of a bucket larger than `max_bucket_size` share its key bits, so it is split
    again using a smaller ring over the remaining bits. Tasks emit star edges for each component instead of all pairs.
    """
    known, parent_ids = [Chain(0, ())], [0]
    pending = fingerprints.selectExpr("0 AS parent", "fingerprint")
    bucketed_dfs = []
    while parent_ids:
        children = [[] for _ in range(parent_ids[-1] + 1)]
        for parent_id in parent_ids:
            for chain in build_chains(max_distance, known[parent_id].key):
                can_split = 64 - chain.key.bit_count() > max_distance
                children[parent_id].append(
                    {
                        "chain": len(known),
                        "mask": _to_signed_int64(chain.key),
                        "divisible": can_split,
                    }
                )
                known.append(chain)
        children_by_parent = F.from_json(F.lit(json.dumps(children)), _CHILDREN_TYPE)
        entries = pending.select(
            "fingerprint", F.inline(children_by_parent[F.col("parent")])
        ).selectExpr(
            "chain", "fingerprint & mask AS bucket", "fingerprint", "divisible"
        )
        bucket_sizes = entries.filter("divisible").groupBy("chain", "bucket").count()
        oversized = snapshot(
            bucket_sizes.filter(f"count > {max_bucket_size}").drop("count"),
            buckets=F.count("*"),
            chains=F.collect_set("chain"),
        )
        if parent_ids := sorted(oversized.metrics["chains"]):
            hot_keys = broadcast_if_small(oversized.rows, oversized.metrics["buckets"])
            pending = entries.join(
                hot_keys, ["chain", "bucket"], "left_semi"
            ).selectExpr("chain AS parent", "fingerprint")
            entries = entries.join(hot_keys, ["chain", "bucket"], "left_anti")
        bucketed_dfs.append(entries.select("chain", "bucket", "fingerprint"))

    sorted_entries = (
        reduce(DataFrame.union, bucketed_dfs)
        .repartition("chain", "bucket")
        .sortWithinPartitions("chain", "bucket")
    )
    return sorted_entries.mapInArrow(
        partial(_link_buckets, known, max_distance), "a long, b long"
    )


def _link_buckets(
    known: list[Chain], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chain_ids, buckets, fingerprints in _iter_complete_buckets(batches):
        boundaries = np.append(np.flatnonzero(changes(chain_ids)), len(chain_ids))
        roots = np.concatenate(
            [
                start
                + _link_chain(
                    known[chain_ids[start]],
                    max_distance,
                    buckets[start:end],
                    fingerprints[start:end],
                )
                for start, end in zip(boundaries[:-1], boundaries[1:], strict=True)
            ]
        )
        has_parent = roots != np.arange(len(roots))
        a, b = compute_star_edges(
            fingerprints[has_parent], fingerprints[roots[has_parent]]
        )
        yield pa.record_batch({"a": a, "b": b})


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into matrices with one row per column, so that no bucket spans two matrices."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        batch_matrix = np.stack([column.to_numpy() for column in batch.columns])
        if last_bucket_start := np.flatnonzero(
            changes(buffer[0]) | changes(buffer[1])
        ).max(initial=0):
            yield buffer[:, :last_bucket_start]
        buffer = np.hstack([buffer[:, last_bucket_start:], batch_matrix])
    if buffer.size:
        yield buffer


def _link_chain(
    chain: Chain, max_distance: int, buckets: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Link near-duplicates within each bucket and return each entry's component root.

    Iteration k compares all entries that are k positions apart.
    """
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    active, offset = np.arange(len(buckets)), 1
    while len(active := active[active + offset < bucket_ends[active]]):
        left_indices = active
        diff_bits = bits[active] ^ bits[active + offset]
        for prefix_mask, budget in (*chain.budgets, (ALL_BITS, max_distance)):
            within_budget = np.bitwise_count(diff_bits & prefix_mask) <= budget
            left_indices = left_indices[within_budget]
            diff_bits = diff_bits[within_budget]
        roots = merge_roots(roots, left_indices, left_indices + offset)
        offset += 1
    return roots


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
