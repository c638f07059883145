"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Each positive of an anchor has its own score range, and the ranges overlap. Their upper bounds split the scores into
disjoint buckets (*slots*), so each candidate is assigned to one slot, and each task's combiner keeps only the top k per
slot. Slots are in descending score order, so all rows within a positive's upper bound are in its own slot or a later
one. Its negatives are the first k rows of that suffix, excluding any below its lower bound.

The search is exact. Anchors are broadcast in blocks of bounded size, and each block scans all rows twice: once for
positives and once for negatives. Only the combiners' top-k rows are shuffled, regardless of label or score skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.llm.batches import changes
from pitchcast.llm.scratch import materialize_sequentially, low_disk_usage
from pitchcast.llm.vectors import QUANTIZATION_SCALE, as_matrix, is_valid_embedding
from pitchcast.runtime import snapshot

NEGATIVES_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
# Maximum number of array entries in a block of anchors plus its per-task combiner (32 MiB).
BLOCK_ENTRIES = 1 << 22
# Scores are computed in tiles of this shape (anchors, rows), which fit in the CPU cache.
_TILE = 128, 2048
_NO_ID = np.iinfo(np.int64).max
# float64 and float32 represent integers exactly below these limits.
_EXACT, _EXACT_SINGLE = 2.0**53, 2.0**24


class _VectorBatch(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, width: int, scale: int) -> _VectorBatch:
        """Quantize a batch of embeddings, dropping dimensions beyond the anchors' `width` as they affect no score.

        No partial sum of a score exceeds the larger squared norm, so small-norm vectors stay exact in faster float32.
        """
        max_dim = int(rows["embedding"].value_lengths().to_numpy().max(initial=width))
        matrix = np.floor(scale * as_matrix(rows["embedding"], max_dim)[:, :width])
        max_squared_norm = np.square(matrix).sum(axis=1).max(initial=0)
        if max_squared_norm >= _EXACT:
            raise OverflowError(
                f"Some vectors are too long to be scored exactly at a scale of {scale}"
            )
        matrix = (
            matrix.astype(np.float32) if max_squared_norm < _EXACT_SINGLE else matrix
        )
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix)

    def part(self, rows: slice | np.ndarray) -> _VectorBatch:
        return _VectorBatch(*(values[rows] for values in self))


class _SlotScoreBounds(NamedTuple):
    """Upper and lower score bounds per anchor and slot. Slots are in descending score order."""

    upper: np.ndarray
    lower: np.ndarray
    same_label: bool
    size: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = QUANTIZATION_SCALE,
) -> DataFrame:
    """For each anchor-positive pair, return the top `negatives` rows with a different label in its score range.

    `embeddings` has `vec_id`, `embedding` and an integer `label`; `is_anchor` may reference any of its columns. A score
    is the inner product of two vectors quantized as in `quantize_embedding`. Rows are ranked by descending score, then
    ascending id. An anchor's positives are the top `positives` rows with the same label and a different id. A score
    range runs from `min_percent` to `max_percent` of the positive's score, inclusive, and so is empty if that score is
    negative. The result has schema `NEGATIVES_SCHEMA`, with `rank` starting at 1.

    Rows without an id, a label or a valid embedding are ignored. Shorter vectors are zero-padded. Duplicate rows count
    once, as do candidates with the same id and score. The result is empty if the input is empty or has no anchors.
    Vectors whose scores could exceed 2**53 raise an error rather than lose precision.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent <= max_percent:
        raise ValueError(
            "Both counts must be positive, and 0 <= min_percent <= max_percent"
        )
    spark = embeddings.sparkSession
    columns = ["bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"]
    labeled = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = labeled.filter(is_valid_embedding()).selectExpr(*columns)
    anchors = (
        labeled.filter(is_anchor)
        .filter(is_valid_embedding())
        .selectExpr(*columns)
        .distinct()
    )

    with low_disk_usage(spark):
        anchor_snapshot = snapshot(
            anchors.withColumn("number", F.monotonically_increasing_id()),
            width=F.expr("coalesce(max(size(embedding)), 0)"),
        )
        width = anchor_snapshot.metrics["width"]
        anchors_per_block = max(
            BLOCK_ENTRIES // (width + 2 * positives * (negatives + 1)), 1
        )
        load_batch = partial(_VectorBatch.of, width=width, scale=scale)

        def iter_block_results() -> Iterator[DataFrame]:
            for block in map(
                load_batch, _iter_anchor_blocks(anchor_snapshot.rows, anchors_per_block)
            ):
                yield from _mine_block(
                    rows,
                    block,
                    load_batch,
                    positives,
                    negatives,
                    min_percent,
                    max_percent,
                )

        result = materialize_sequentially(
            spark, StructType.fromDDL(NEGATIVES_SCHEMA), iter_block_results()
        )
    anchor_snapshot.folder.discard()
    return result


def _iter_anchor_blocks(anchors: DataFrame, size: int) -> Iterator[pa.RecordBatch]:
    """Yield blocks of at most `size` anchors, each sorted by label. `number` has gaps, so sparse ranges are merged."""
    id_ranges = anchors.groupBy(F.expr(f"number DIV {size}")).agg(
        F.min("number"), F.max("number"), F.count("*")
    )
    blocks = []
    for _, first, last, count in sorted(id_ranges.collect()):
        if blocks and blocks[-1][2] + count <= size:
            first, _, previous_count = blocks.pop()
            count += previous_count
        blocks.append((first, last, count))
    for first, last, _ in blocks:
        block = anchors.filter(F.col("number").between(first, last)).toArrow()
        yield block.sort_by("label").combine_chunks().to_batches()[0]


def _mine_block(
    rows: DataFrame,
    anchors: _VectorBatch,
    load_batch: Callable[[pa.RecordBatch], _VectorBatch],
    positives: int,
    negatives: int,
    min_percent: int,
    max_percent: int,
) -> Iterator[DataFrame]:
    """Yield the hard negatives for one block of anchors. Its broadcasts are destroyed when the generator resumes."""
    spark = rows.sparkSession
    num_anchors = len(anchors.ids)
    broadcasts = [spark.sparkContext.broadcast(tuple(anchors))]

    def find_top_k_per_slot(bounds: _SlotScoreBounds) -> DataFrame:
        anchors_bc = broadcasts[0]
        bounds_bc = spark.sparkContext.broadcast(tuple(bounds))
        broadcasts.append(bounds_bc)
        partial_top_k = rows.mapInArrow(
            lambda batches: _top_k_per_partition(
                map(load_batch, batches),
                _VectorBatch(*anchors_bc.value),
                _SlotScoreBounds(*bounds_bc.value),
            ),
            "anchor bigint, slot bigint, score bigint, vec_id bigint",
        )
        rank_expr = "dense_rank() OVER (PARTITION BY anchor, slot ORDER BY score DESC, vec_id) AS place"
        return (
            partial_top_k.selectExpr("*", rank_expr)
            .filter(f"place <= {bounds.size}")
            .distinct()
        )

    unbounded = np.full((num_anchors, 1), np.inf)
    top_positives = find_top_k_per_slot(
        _SlotScoreBounds(unbounded, -unbounded, same_label=True, size=positives)
    ).toArrow()
    anchor_idx, rank, score = (
        top_positives[name].to_numpy() for name in ("anchor", "place", "score")
    )
    upper = np.full((num_anchors, positives), -np.inf)
    lower = np.full((num_anchors, positives), np.inf)
    upper[anchor_idx, rank - 1], lower[anchor_idx, rank - 1] = (
        max_percent * score // 100,
        -(-min_percent * score // 100),
    )

    candidates = find_top_k_per_slot(
        _SlotScoreBounds(upper, lower, same_label=False, size=negatives)
    )
    sorted_candidates = F.expr(
        "sort_array(collect_list(struct(slot, place, score, vec_id))) AS kept"
    )
    candidates_by_anchor = candidates.groupBy("anchor").agg(sorted_candidates)
    positive_pairs = spark.createDataFrame(
        top_positives.append_column("anchor_id", pa.array(anchors.ids[anchor_idx]))
    )
    top_k_expr = f"slice(filter(kept, row -> row.slot >= place - 1), 1, {negatives})"
    negatives_expr = f"posexplode(filter({top_k_expr}, row -> 100 * row.score >= {min_percent} * score)) AS (before, negative)"
    yield (
        candidates_by_anchor.join(positive_pairs, "anchor")
        .selectExpr("anchor_id", "vec_id", "score", negatives_expr)
        .selectExpr(
            "anchor_id",
            "vec_id",
            "before + 1",
            "negative.vec_id",
            "score",
            "negative.score",
        )
        .toDF(*StructType.fromDDL(NEGATIVES_SCHEMA).names)
    )
    for broadcast in broadcasts:
        broadcast.destroy()


def _top_k_per_partition(
    batches: Iterable[_VectorBatch], anchors: _VectorBatch, bounds: _SlotScoreBounds
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top-k rows for every anchor and slot."""
    combiner = _TopKCombiner(bounds.upper.size, bounds.size)
    for batch in batches:
        for first in range(0, len(anchors.ids), _TILE[0]):
            anchor_tile = anchors.part(slice(first, first + _TILE[0]))
            rows = (
                batch.part(np.isin(batch.labels, anchor_tile.labels))
                if bounds.same_label
                else batch
            )
            for start in range(0, len(rows.ids), _TILE[1]):
                _score_tile(
                    anchor_tile,
                    first,
                    rows.part(slice(start, start + _TILE[1])),
                    bounds,
                    combiner,
                )
    filled = np.nonzero(combiner.scores > -np.inf)
    anchor_idx, slot = np.divmod(filled[0], bounds.upper.shape[1])
    yield pa.record_batch(
        {
            "anchor": anchor_idx,
            "slot": slot,
            "score": combiner.scores[filled].astype(np.int64),
            "vec_id": combiner.ids[filled],
        }
    )


def _score_tile(
    anchors: _VectorBatch,
    first: int,
    rows: _VectorBatch,
    bounds: _SlotScoreBounds,
    combiner: _TopKCombiner,
) -> None:
    """Score `rows` against the anchor tile at offset `first`, and merge each candidate into its slot in `combiner`."""
    anchor_slice = slice(first, first + len(anchors.ids))
    slots_per_anchor = bounds.upper.shape[1]
    upper = bounds.upper[anchor_slice]
    lower = np.maximum(
        bounds.lower[anchor_slice],
        combiner.scores[:, -1].reshape(-1, slots_per_anchor)[anchor_slice],
    )
    scores = anchors.matrix @ rows.matrix.T
    min_score, max_score = (
        limit.astype(scores.dtype)
        for limit in (lower.min(axis=1, keepdims=True), upper[:, :1])
    )
    in_range = (scores >= min_score) & (scores <= max_score)
    anchor_idx, row_idx = np.divmod(np.flatnonzero(in_range), len(rows.ids))

    same_label = anchors.labels[anchor_idx] == rows.labels[row_idx]
    eligible = (
        same_label & (anchors.ids[anchor_idx] != rows.ids[row_idx])
        if bounds.same_label
        else ~same_label
    )
    anchor_idx = anchor_idx[eligible]
    row_idx = row_idx[eligible]
    score = scores[anchor_idx, row_idx]
    slot = (upper[anchor_idx] >= score[:, None]).sum(axis=1) - 1
    in_slot = score >= lower[anchor_idx, slot]
    combiner.offer(
        ((first + anchor_idx) * slots_per_anchor + slot)[in_slot],
        score[in_slot],
        rows.ids[row_idx[in_slot]],
    )


class _TopKCombiner:
    """Map-side combiner that keeps the top `size` distinct (score, id) pairs for each slot."""

    def __init__(self, num_slots: int, size: int) -> None:
        self.scores = np.full((num_slots, size), -np.inf)
        self.ids = np.full((num_slots, size), _NO_ID)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        kth_scores = self.scores[slots, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[slots, -1])
        )
        updated_slots = np.unique(slots[is_better])
        size = self.scores.shape[1]
        slots = np.concatenate([slots[is_better], np.repeat(updated_slots, size)])
        scores = np.concatenate([scores[is_better], self.scores[updated_slots].ravel()])
        ids = np.concatenate([ids[is_better], self.ids[updated_slots].ravel()])

        order = np.lexsort((ids, -scores, slots))
        order = order[
            changes(slots[order]) | changes(scores[order]) | changes(ids[order])
        ]
        ranks = np.arange(len(order)) - np.searchsorted(slots[order], slots[order])
        order = order[ranks < size]
        ranks = ranks[ranks < size]
        self.scores[slots[order], ranks], self.ids[slots[order], ranks] = (
            scores[order],
            ids[order],
        )
