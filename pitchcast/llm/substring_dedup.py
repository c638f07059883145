"""Exact substring deduplication: remove passages that occur in an earlier document, using a sharded suffix array.

A window is the `min_bytes` bytes starting at some position. Its anchor (minimizer) is its half-length substring with
the lowest hash, so equal windows have equal anchors, and about a dozen adjacent windows share one. There are three steps:

1. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. Shuffle the remaining windows, as text excerpts, to shards by anchor. Each shard sorts their suffixes so that equal
   windows are adjacent, and flags the windows of each excerpt that also occur under a smaller id. Windows with a hot
   (very frequent) anchor are partitioned individually by their own hash, so that no passage causes shard skew.
3. Remove the bytes covered by the flagged windows.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm import blocks
from pitchcast.llm.batches import (
    TextBuffer,
    changes,
    extend_hash,
    lists,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from pitchcast.llm.corpus import select_id_and_text
from pitchcast.llm.scratch import low_disk_usage
from pitchcast.llm.suffix_array import sort_suffixes
from pitchcast.runtime import materialize, snapshot

_POSITION_BATCH_SIZE = 1 << 15
_EXCERPT_BATCH_SIZE = 1 << 17
_MAX_DOC_ID = np.iinfo(np.int64).max
_BLOCK_SCHEMA = (
    "block long, size long, doc_ids array<long>, offsets binary, text binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class _WindowParams:
    """The window length, the hot anchor threshold, and sizes derived from the window length."""

    window: int
    hot_anchor: int

    @property
    def anchor(self) -> int:
        return max(self.window // 16, 1) * 8

    @property
    def run(self) -> int:
        """The maximum number of windows that can share an anchor."""
        return self.window - self.anchor + 1

    @property
    def record(self) -> int:
        """The size of an excerpt record in bytes: the text of a maximum-length run, then the actual window count."""
        return self.window + self.run


class _Excerpts(NamedTuple):
    """A block's runs of candidate windows, and its distinct excerpts in request order. Owners are document ids."""

    starts: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    numbers: np.ndarray
    records: np.ndarray
    first_owners: np.ndarray
    routes: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    hot_anchor: int = 10_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per row of `docs`: `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets, end exclusive)
    and the `kept` bytes, in which a removal may have split a character. Passages are matched against the original
    input and never cross documents. `hot_anchor` (the count above which an anchor's windows are partitioned
    individually) and `block_bytes` affect only the execution plan.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicates within a document, or
    among rows with the same id, are kept. Null ids are unordered, so those rows are unchanged and cause no removals
    from other rows. Other columns are ignored, and empty input returns no rows. A very long text is never split
    across blocks: its block grows to fit, and needs roughly a dozen times its size in memory in one task.
    """
    if not 8 <= min_bytes <= 480:
        raise ValueError("min_bytes must be from 8 to 480")
    spark = docs.sparkSession
    shape = _WindowParams(min_bytes, max(hot_anchor, 1))
    windows_per_run = (shape.run + 1) // 2
    with low_disk_usage(spark):
        corpus = snapshot(
            select_id_and_text(docs).mapInArrow(
                partial(_build_text_blocks, block_bytes), _BLOCK_SCHEMA
            ),
            blocks=F.count("*"),
            size=F.expr("coalesce(sum(size), 0)"),
        )
        plan_stages = partial(
            blocks.plan_shuffle_stages,
            spark,
            corpus.metrics["blocks"],
            block_bytes=block_bytes,
        )
        stages = plan_stages(corpus.metrics["size"] // windows_per_run)
        anchor_counts = snapshot(
            _count_anchors(corpus.rows, shape, stages),
            repeated=F.expr("coalesce(sum(repeated), 0)"),
        )
        frequencies = anchor_counts.rows.drop("repeated")

        stages = plan_stages(anchor_counts.metrics["repeated"] * windows_per_run)
        schema = blocks.request_schema("records", "owners")
        requests = blocks.map_blocks_with_responses(
            corpus,
            [frequencies],
            partial(_build_excerpt_requests, shape, stages[0]),
            schema,
        )
        handler = blocks.RequestHandler(
            merge=partial(_merge_excerpts, shape),
            reads=("records", "owners"),
            answer=partial(_find_repeats, shape),
            answers=("repeats",),
        )
        repeats = materialize(blocks.ask_shards(requests, stages, handler))
    return blocks.map_blocks_with_responses(
        corpus,
        [frequencies, repeats],
        partial(_remove_repeats_from_block, shape),
        _RESULT_SCHEMA,
    )


def _build_text_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in blocks.split_into_blocks(batches, block_bytes):
        texts = TextBuffer.of(batch["text"])
        yield pa.record_batch(
            {
                "block": [block_id],
                "size": [len(texts.data)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "offsets": [blocks.compress(texts.offsets)],
                "text": [blocks.compress(texts.data)],
            }
        )


def _decode_text_block(block: dict) -> tuple[TextBuffer, pa.Array]:
    texts = TextBuffer(
        blocks.decompress(block["text"], np.uint8),
        blocks.decompress(block["offsets"], np.int64),
    )
    return texts, pa.array(block["doc_ids"], pa.int64())


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length`-byte substring at each offset in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = extend_hash(
            hashes, _sliding_uint64_view(data)[starts + min(offset, length - 8)]
        )
    return hashes


def _find_anchor_runs(
    texts: TextBuffer, doc_ids: pa.Array, shape: _WindowParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor hash of each run of consecutive windows sharing an anchor."""
    anchor_offsets = np.full(len(texts.data), -1, np.int32)
    for start in range(0, len(texts.data) - shape.window + 1, _POSITION_BATCH_SIZE):
        words = _sliding_uint64_view(
            texts.data[start : start + _POSITION_BATCH_SIZE + shape.window - 1]
        ).copy()
        hashes = np.zeros(len(words) - shape.anchor + 8, np.uint64)
        for offset in range(0, shape.anchor, 8):
            hashes = (
                hashes ^ words[offset : offset + len(hashes)]
            ) * 0x9E3779B97F4A7C15
        # Pack the offset into the low bits so that a sliding minimum finds each window's leftmost lowest hash.
        hashes = hashes >> 32 << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        width = 1
        while width < shape.run:
            step = min(width, shape.run - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        anchor_offsets[start : start + len(hashes)] = hashes.astype(np.int32)

    sizes = np.diff(texts.offsets)
    invalid_counts = np.where(
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        sizes,
        np.minimum(sizes, shape.window - 1),
    )
    anchor_offsets[ranges(texts.offsets[1:] - invalid_counts, invalid_counts)] = -1
    starts = np.flatnonzero(changes(anchor_offsets))
    run_lengths = np.diff(starts, append=len(anchor_offsets))
    is_valid = anchor_offsets[starts] >= 0
    return (
        starts[is_valid],
        run_lengths[is_valid],
        _hash_substrings(texts.data, anchor_offsets[starts[is_valid]], shape.anchor),
    )


def _count_anchors(
    corpus: DataFrame, shape: _WindowParams, stages: list[blocks.ShuffleStage]
) -> DataFrame:
    """Classify each block's distinct anchors by corpus frequency: 0 if unique, 2 if hot, otherwise 1."""

    def build_anchor_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches):
            keys, counts = np.unique(
                _find_anchor_runs(*_decode_text_block(block), shape)[2],
                return_counts=True,
            )
            yield blocks.build_requests(
                block["block"], keys, stages[0], counts=counts.astype(np.int32)
            )

    def classify_anchors(shard: pa.Table) -> dict:
        keys, counts, offsets = blocks.unpack_key_counts(shard)
        key_indices = blocks.dense_rank_keys(keys)
        totals = blocks.sum_counts_by_key(key_indices, counts)
        frequencies = (totals > 1).view(np.uint8) + (totals > shape.hot_anchor)
        return {
            "frequencies": blocks.pack_segments(frequencies[key_indices], offsets),
            "repeated": blocks.once(totals[totals > 1].sum(), len(shard)),
        }

    handler = blocks.RequestHandler(
        merge=blocks.merge_counts,
        reads=("keys", "counts"),
        answer=classify_anchors,
        answers=("frequencies",),
        figures=("repeated",),
    )
    return blocks.ask_shards(
        corpus.mapInArrow(build_anchor_requests, blocks.request_schema("counts")),
        stages,
        handler,
    )


def _extract_excerpts(
    texts: TextBuffer, doc_ids: pa.Array, shape: _WindowParams, frequencies: np.ndarray
) -> _Excerpts:
    starts, run_lengths, anchor_hashes = _find_anchor_runs(texts, doc_ids, shape)
    frequency = frequencies[np.unique(anchor_hashes, return_inverse=True)[1]]
    route_by_anchor = frequency == 1
    hot_starts = ranges(starts[frequency == 2], run_lengths[frequency == 2])
    routing_keys = np.append(
        anchor_hashes[route_by_anchor],
        _hash_substrings(texts.data, hot_starts, shape.window),
    )
    starts = np.append(starts[route_by_anchor], hot_starts)
    run_lengths = np.append(run_lengths[route_by_anchor], np.ones_like(hot_starts))
    owner_ids = doc_ids.fill_null(0).to_numpy()[
        np.searchsorted(texts.offsets, starts, side="right") - 1
    ]

    padded = sliding_window_view(
        np.append(texts.data, np.zeros(shape.record, np.uint8)), shape.record
    )
    byte_masks = (
        np.arange(shape.record) < np.arange(shape.run + 1)[:, None] + shape.window - 1
    )
    records = np.zeros((0, shape.record), np.uint8)
    record_indices = np.zeros(len(starts), np.int32)
    for batch_start in range(0, len(starts), _EXCERPT_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _EXCERPT_BATCH_SIZE)
        seen_count = len(records)
        batch_records = (
            padded[starts[batch_slice]] * byte_masks[run_lengths[batch_slice]]
        )
        batch_records[:, -1] = run_lengths[batch_slice]
        records, inverse = _distinct_rows(np.vstack([records, batch_records]))
        record_indices[batch_slice] = inverse[seen_count:]

    records, record_indices, routing_keys = _sort_by_routing_key(
        records, record_indices, routing_keys
    )
    return _Excerpts(
        starts,
        run_lengths,
        owner_ids,
        record_indices,
        records,
        _min_owner_per_group(owner_ids, record_indices, len(records)),
        routing_keys,
    )


def _sort_by_routing_key(
    records: np.ndarray, record_indices: np.ndarray, routing_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct `records` sorted by routing key, each occurrence's new index, and the sorted keys."""
    record_keys = np.zeros(len(records), np.uint64)
    record_keys[record_indices] = routing_keys
    order = np.argsort(record_keys, kind="stable")
    return records[order], np.argsort(order)[record_indices], record_keys[order]


def _build_excerpt_requests(
    shape: _WindowParams, hop: blocks.ShuffleStage, block: dict, frequencies: np.ndarray
) -> pa.RecordBatch:
    excerpts = _extract_excerpts(*_decode_text_block(block), shape, frequencies)
    return blocks.build_requests(
        block["block"],
        excerpts.routes,
        hop,
        records=excerpts.records,
        owners=excerpts.first_owners,
    )


def _merge_excerpts(shape: _WindowParams, rows: pa.Table) -> blocks.MergedRequests:
    """Deduplicate requests by excerpt, keeping the smallest document id. For larger ids, every window is a duplicate."""
    record_bytes, _ = blocks.unpack_segments(rows["records"], np.uint8, shape.record)
    routing_keys, _ = blocks.unpack_segments(rows["keys"], np.uint64)
    owner_ids, _ = blocks.unpack_segments(rows["owners"], np.int64)
    records, record_indices, routing_keys = _sort_by_routing_key(
        *_distinct_rows(record_bytes.reshape(-1, shape.record)), routing_keys
    )
    min_owner_ids = _min_owner_per_group(owner_ids, record_indices, len(records))
    is_later_doc = (owner_ids > min_owner_ids[record_indices])[:, None]
    payload = {"records": records, "owners": min_owner_ids}
    return blocks.MergedRequests(
        routing_keys,
        payload,
        lambda repeats: np.where(is_later_doc, np.uint8(0xFF), repeats[record_indices]),
    )


def _find_repeats(shape: _WindowParams, shard: pa.Table) -> dict:
    """Return a bitmask per excerpt marking the windows that also occur in a document with a smaller id."""
    record_bytes, offsets = blocks.unpack_segments(
        shard["records"], np.uint8, shape.record
    )
    owner_ids, _ = blocks.unpack_segments(shard["owners"], np.int64)
    records, record_indices = _distinct_rows(record_bytes.reshape(-1, shape.record))
    starts = ranges(
        np.arange(len(records)) * shape.record, records[:, -1].astype(np.int64)
    )
    suffixes, is_group_start = sort_suffixes(records.ravel(), starts, shape.window)

    suffix_records, suffix_windows = np.divmod(suffixes, shape.record)
    group_min_ids = np.minimum.reduceat(
        _min_owner_per_group(owner_ids, record_indices, len(records))[suffix_records],
        np.flatnonzero(is_group_start),
    )
    window_min_ids = np.full((len(records), shape.run), _MAX_DOC_ID)
    window_min_ids[suffix_records, suffix_windows] = group_min_ids[
        np.cumsum(is_group_start) - 1
    ]
    return {
        "repeats": blocks.pack_segments(
            np.packbits(window_min_ids[record_indices] < owner_ids[:, None], axis=1),
            offsets,
        )
    }


def _remove_repeats_from_block(
    shape: _WindowParams, block: dict, frequencies: np.ndarray, repeats: np.ndarray
) -> pa.RecordBatch:
    texts, doc_ids = _decode_text_block(block)
    starts, ends = _find_repeated_windows(
        _extract_excerpts(texts, doc_ids, shape, frequencies),
        repeats,
        shape,
        len(texts.data),
    )
    ends += shape.window - 1
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    is_span_start = changes(doc_indices)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(starts, texts.offsets)
    sizes = np.diff(texts.offsets)
    kept_texts = TextBuffer(
        texts.data[keep_mask],
        lengths_to_offsets(sizes - segment_sums(ends - starts, span_offsets)),
    ).to_arrow()
    doc_starts = texts.offsets[doc_indices[is_span_start]]
    spans = lists(
        span_offsets,
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        ),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_bytes": sizes,
            "spans": spans,
            "kept": kept_texts.cast(pa.binary()),
        }
    )


def _find_repeated_windows(
    excerpts: _Excerpts, repeats: np.ndarray, shape: _WindowParams, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of offsets at which a duplicate window starts.

    The shard's response applies to an excerpt's smallest document id in the block. For larger ids, every window of
    the excerpt is a duplicate.
    """
    repeat_flags = np.unpackbits(
        repeats.reshape(-1, (shape.run + 7) // 8), axis=1
    ).view(bool)
    is_later_doc = excerpts.owners > excerpts.first_owners[excerpts.numbers]
    is_repeated = np.zeros(n_bytes + 2, bool)
    run_indices = np.arange(len(excerpts.starts))
    for window in range(shape.run):
        run_indices = run_indices[excerpts.windows[run_indices] > window]
        is_repeated[excerpts.starts[run_indices] + window + 1] = (
            is_later_doc[run_indices]
            | repeat_flags[excerpts.numbers[run_indices], window]
        )
    boundaries = np.flatnonzero(is_repeated[1:] != is_repeated[:-1])
    return boundaries[::2], boundaries[1::2]


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in order of first occurrence, and each input row's index into them."""
    width = rows.shape[1]
    encoded = (
        TextBuffer(rows.ravel(), np.arange(len(rows) + 1) * width)
        .to_arrow()
        .dictionary_encode()
    )
    return (
        TextBuffer.of(encoded.dictionary).data.reshape(-1, width),
        encoded.indices.to_numpy(),
    )


def _min_owner_per_group(
    owner_ids: np.ndarray, group_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    min_owner_ids = np.full(n_groups, _MAX_DOC_ID)
    np.minimum.at(min_owner_ids, group_indices, owner_ids)
    return min_owner_ids
