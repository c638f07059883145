"""Corpus-wide lookups for every token or position, without creating a Spark row for each one.

The corpus is stored as blocks of whole documents, a few megabytes each. A block deduplicates its keys and sends each
key to the shard that owns it. A shard receives the entries for its keys from all blocks and responds to every entry.
The responses are then cogrouped with their block in request order. Entries are shuffled as packed arrays, one row per
block and shard, and responses omit the keys. Blocks are materialized before any request is sent, so a retried task
produces identical requests.

With very many blocks and shards, those rows would shrink to single entries, and the shard owning a hot key would
receive one from every block. In that case entries are routed through relays. A relay receives one key range from one
group of senders, merges duplicate keys, forwards the requests as if it were a block, and routes the responses back.
Regardless of corpus size, this limits each task's fan-in, fan-out and entries per key to roughly `MAX_FAN`.

The block size also determines the size of relays and shards. A task needs about 50 times the block size in memory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from pitchcast.llm.batches import TextBuffer, changes, slice_batches
from pitchcast.runtime import Snapshot, get_parallelism

BLOCK_BYTES = 4 << 20
# A direct shuffle to the shards handles up to about 32 GiB of text; one layer of relays handles up to about 256 TiB.
MAX_FAN = 1 << 13
_BYTES_PER_ENTRY = 4
_GROUPS_PER_TASK = 4


class ShuffleStage(NamedTuple):
    """One shuffle toward the shards, with a receiver for each of `ranges` key ranges times `groups` sender groups."""

    ranges: int
    groups: int


class MergedRequests(NamedTuple):
    """The requests a relay forwards, and a function that maps their responses back to one row per received entry."""

    keys: np.ndarray
    entries: dict[str, np.ndarray]
    hand_back: Callable[[np.ndarray], np.ndarray]


class RequestHandler(NamedTuple):
    """Callbacks for one request type: relays call `merge`, and shards call `answer` on the columns in `reads`.

    The response has a packed column for each name in `answers`, and a metric column built by `once` for each name in
    `figures`.
    """

    merge: Callable[[pa.Table], MergedRequests]
    reads: tuple[str, ...]
    answer: Callable[[pa.Table], dict]
    answers: tuple[str, ...]
    figures: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        payloads = (f"{name} binary" for name in self.answers)
        metrics = (f"{name} long" for name in self.figures)
        return ", ".join(["block long", "shard long", *payloads, *metrics])


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, kind: str | None = None
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks of about `block_bytes` of `text`, each with a globally unique id.

    Must run inside a Spark task. Rows with different values in the `kind` column go to different blocks.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffers = defaultdict(list)
    sizes = Counter()
    for batch in slice_batches(batches, size=block_bytes // 8 + 1):
        kinds = batch[kind].to_numpy() if kind else np.zeros(len(batch))
        for value in np.unique(kinds):
            buffers[value].append(batch.filter(kinds == value))
            sizes[value] += buffers[value][-1]["text"].nbytes
            if sizes[value] >= block_bytes:
                del sizes[value]
                yield next(block_ids), pa.concat_batches(buffers.pop(value))
    for remaining in buffers.values():
        yield next(block_ids), pa.concat_batches(remaining)


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of a block table as dicts, one at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def compress(values: np.ndarray) -> bytes:
    """Compress an array's byte planes with zstd. Spark's shuffle compression is too weak for text and token ids."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    )


def decompress(compressed: bytes, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Restore an array from the output of `compress`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    itemsize = np.dtype(dtype).itemsize
    return planes.reshape(itemsize, len(planes) // itemsize).T.ravel().view(dtype)


def plan_shuffle_stages(
    spark: SparkSession, blocks: int, entries: int, block_bytes: int
) -> list[ShuffleStage]:
    """Plan the fewest shuffle stages from `blocks` blocks to the shards, each the sole receiver of its key range.

    Uses at least one shard per core, and enough that each shard's share of `entries` needs about a block's memory.
    """
    num_shards = max(
        entries * _BYTES_PER_ENTRY // block_bytes + 1,
        spark.sparkContext.defaultParallelism,
    )
    max_width = max(blocks, num_shards)
    num_stages = next(depth for depth in count(1) if MAX_FAN**depth >= max_width)
    fan_out, fan_in = (
        math.ceil(width ** (1 / num_stages)) for width in (num_shards, max_width)
    )
    return [
        ShuffleStage(fan_out**stage, fan_in ** (num_stages - stage))
        for stage in range(1, num_stages + 1)
    ]


def request_schema(*entries: str) -> str:
    """Return the DDL schema of the rows that `build_requests` produces for the given entry names."""
    return ", ".join(
        [
            "block long",
            "shard long",
            "kind byte",
            *(f"{name} binary" for name in ("keys", *entries)),
        ]
    )


def build_requests(
    block: int,
    keys: np.ndarray,
    stage: ShuffleStage,
    kind: int = 0,
    **entries: np.ndarray,
) -> pa.RecordBatch:
    """Pack sorted, unsigned `keys` and their `entries` into one row per key range. Relays keep each `kind` separate."""
    shard_ids = ((keys >> 32) * stage.ranges >> 32).view(np.int64)
    starts = np.flatnonzero(changes(shard_ids))
    offsets = np.append(starts, len(keys))
    header = {
        "block": np.full(len(starts), block),
        "shard": shard_ids[starts],
        "kind": np.full(len(starts), kind, "i1"),
    }
    payload = {
        name: pack_segments(values, offsets)
        for name, values in {"keys": keys, **entries}.items()
    }
    return pa.record_batch(header | payload)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of rows in `values` into one binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return (
        TextBuffer(values.ravel().view(np.uint8), offsets * row_bytes)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack_segments(
    column: pa.ChunkedArray, dtype: np.typing.DTypeLike, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_segments` into a flat array and segment offsets, for rows of `width` values."""
    data, offsets = TextBuffer.of(column.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), offsets // (np.dtype(dtype).itemsize * width)


def ask_shards(
    asked: DataFrame, hops: list[ShuffleStage], topic: RequestHandler
) -> DataFrame:
    """Return `block`, `shard` and the handler's response for each first-stage `build_requests` row in `asked`."""

    def handle_requests(requests: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                **topic.answer(requests),
            }
        )

    def forward_requests(rows: pa.Table) -> pa.Table:
        merged = topic.merge(rows.sort_by("block"))
        relay_id = rows["relay"][0].as_py()
        kind = rows["kind"][0].as_py()
        return pa.Table.from_batches(
            [build_requests(relay_id, merged.keys, hops[1], kind, **merged.entries)]
        )

    def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        # Sorting reproduces the merge from `forward_requests` exactly, so relays can be stateless.
        rows, responses = rows.sort_by("block"), responses.sort_by("shard")
        merged, (_, offsets) = topic.merge(rows), unpack_segments(
            rows["keys"], np.uint64
        )
        columns = {"block": rows["block"], "shard": rows["shard"]}
        for name in topic.answers:
            data, _ = unpack_segments(responses[name], np.uint8)
            entry_responses = data.reshape(
                len(merged.keys), len(data) // len(merged.keys)
            )
            columns[name] = pack_segments(merged.hand_back(entry_responses), offsets)
        return pa.table(
            columns
            | {
                name: once(responses[name].to_numpy().sum(), len(rows))
                for name in topic.figures
            }
        )

    groups = hops[0].groups
    num_receivers = hops[0].ranges * hops[0].groups
    if len(hops) == 1:
        shards = _repartition_and_group(
            asked.select("block", "shard", *topic.reads), "shard", num_receivers
        )
        return shards.applyInArrow(handle_requests, topic.schema)
    routed_df = asked.selectExpr(
        f"(shard * {groups} + pmod(xxhash64(block), {groups})) * 256 + kind AS relay",
        "*",
    )
    relays = _repartition_and_group(routed_df, "relay", num_receivers)
    responses_df = ask_shards(
        relays.applyInArrow(forward_requests, asked.schema), hops[1:], topic
    )
    return relays.cogroup(
        _repartition_and_group(responses_df, "block", num_receivers)
    ).applyInArrow(route_responses, topic.schema)


def merge_counts(rows: pa.Table) -> MergedRequests:
    """Merge requests by summing `counts` per key. Only valid when equal keys get the same response."""
    keys, counts, _ = unpack_key_counts(rows)
    key_ranks = dense_rank_keys(keys)
    unique_keys = np.empty(key_ranks.max() + 1, np.uint64)
    unique_keys[key_ranks] = keys
    return MergedRequests(
        unique_keys,
        {"counts": sum_counts_by_key(key_ranks, counts)},
        lambda answers: answers[key_ranks],
    )


def unpack_key_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unpacked `keys`, `counts` and row offsets. Counts are 32-bit from blocks and 64-bit from relays."""
    keys, offsets = unpack_segments(rows["keys"], np.uint64)
    counts, _ = unpack_segments(rows["counts"], np.uint8)
    return keys, counts.view(f"i{len(counts) // len(keys)}"), offsets


def map_blocks_with_responses(
    blocks: Snapshot,
    answers: list[DataFrame],
    map_fn: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `map_fn` with each block and its response bytes from each DataFrame in `answers`.

    Each DataFrame holds `block`, `shard` and a packed response column. The snapshot must have a `blocks` count metric.
    """
    num_topics = len(answers)
    responses_df = (
        answers[0].toDF("block", "shard", "answer").selectExpr("0 AS topic", "*")
    )
    for topic in range(1, num_topics):
        responses_df = responses_df.union(answers[topic].selectExpr(str(topic), "*"))

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by([("topic", "ascending"), ("shard", "ascending")])
        data, offsets = unpack_segments(responses["answer"], np.uint8)
        topic_offsets = offsets[
            np.searchsorted(responses["topic"].to_numpy(), np.arange(1, num_topics))
        ]
        return pa.Table.from_batches(
            [map_fn(block.to_pylist()[0], *np.split(data, topic_offsets))]
        )

    block_groups, response_groups = (
        _repartition_and_group(df, "block", blocks.metrics["blocks"])
        for df in (blocks.rows, responses_df)
    )
    return block_groups.cogroup(response_groups).applyInArrow(process_block, schema)


def dense_rank_keys(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, in ascending order. Fast when the input consists of sorted runs."""
    order = np.argsort(keys, kind="stable")
    key_ranks = np.empty(len(keys), np.int64)
    key_ranks[order] = np.cumsum(changes(keys[order])) - 1
    return key_ranks


def sum_counts_by_key(key_ranks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` for each distinct key, identified by its dense rank."""
    return np.bincount(key_ranks, counts).astype(np.int64)


def once(value: int, rows: int) -> np.ndarray:
    """Build a column of `value` followed by zeros, so a shard can report a summable metric alongside its responses."""
    return np.append(value, np.zeros(rows - 1, np.int64))


def _repartition_and_group(rows: DataFrame, key: str, groups: int) -> GroupedData:
    """Group by `key`, repartitioning above the session's parallelism if needed to keep only a few `groups` per task."""
    num_partitions = groups // _GROUPS_PER_TASK
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > get_parallelism(rows.sparkSession)
        else rows
    ).groupBy(key)
