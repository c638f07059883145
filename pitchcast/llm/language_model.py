"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_0(w) = 1 / (V + 1)
    P_n(w | context) = weight * count(context, w) / count(context) + (1 - weight) * P_n-1(w | shorter context)

Contexts whose counts have the same bit length share a weight, and an unseen context has weight 0. A subset of the
training documents is held out ("deleted") from the counts, and expectation-maximisation fits the weights that best
predict it, from the lowest order up. Scoring then uses the counts of all training documents.

N-grams are identified by 64-bit hashes. None are pruned, and their counts are never collected on a single node: they
are aggregated and looked up in shards, as described in `blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.llm import blocks
from pitchcast.llm.batches import (
    TextBuffer,
    WordBuffer,
    extend_hash,
    lengths_to_offsets,
    segment_sums,
)
from pitchcast.llm.corpus import select_id_and_text
from pitchcast.llm.scratch import low_disk_usage
from pitchcast.runtime import Snapshot, snapshot

BASE_SMOOTHING = 0.1

# All documents in a block share a role: scored only, counted, or counted but held out while the weights are fitted.
_SCORED, _RETAINED, _DELETED = range(3)
# Sentinel hashes for the end token and the start-of-document context.
_END, _START = 0, 1
_NUM_CONTEXT_BUCKETS = 65
# Held-out tokens are binned by log2 likelihood ratio, with this many steps per unit.
_LOG_RATIO_RESOLUTION = 64
_UNSEEN_NGRAM_STEP = -2000 * _LOG_RATIO_RESOLUTION

_BLOCK_SCHEMA = "block long, role long, size long, doc_ids array<long>, vocabulary binary, tokens binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_Estimates = Iterator[tuple[np.ndarray, np.ndarray]]


class _CorpusTotals(NamedTuple):
    tokens: int
    distinct: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    deleted_one_in: int = 10,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows of `docs` where `is_training` is true, and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns `doc_id`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under unigram counts plus
    `BASE_SMOOTHING`) and `score` (under the interpolated model). One in `deleted_one_in` training documents is held
    out to fit the weights, chosen by a hash of its text so that duplicates land in the same split.

    A null or empty text consists of just the end token. Duplicate rows are each counted and scored, and null ids pass
    through. Without training rows the vocabulary has only the unknown token, so both scores are 0. Other columns are
    ignored, and an empty input returns no rows. `block_bytes` affects only the execution plan. A very long text is
    never split: its block grows to fit it, and needs roughly a dozen times its size in memory in a single task.
    """
    if order < 1 or deleted_one_in < 2:
        raise ValueError(
            "Need an order of at least 1, and at most every second document deleted"
        )
    spark = docs.sparkSession
    training_role = F.when(
        F.pmod(F.xxhash64("text"), deleted_one_in) == 0, _DELETED
    ).otherwise(_RETAINED)
    texts = select_id_and_text(docs, is_training.alias("trains")).select(
        "doc_id",
        "text",
        F.when(F.col("trains"), training_role).otherwise(_SCORED).alias("role"),
    )
    with low_disk_usage(spark):
        corpus = snapshot(
            texts.mapInArrow(partial(_build_token_blocks, block_bytes), _BLOCK_SCHEMA),
            blocks=F.count("*"),
            everything=F.expr("coalesce(sum(size), 0)"),
            trained=F.expr(f"coalesce(sum(if(role != {_SCORED}, size, 0)), 0)"),
            retained=F.expr(f"coalesce(sum(if(role = {_RETAINED}, size, 0)), 0)"),
        )
        stages = blocks.plan_shuffle_stages(
            spark, corpus.metrics["blocks"], corpus.metrics["everything"], block_bytes
        )
        counts = [
            snapshot(
                _count_ngrams(corpus.rows, length, stages),
                trained=F.expr("coalesce(sum(distinct_trained), 0)"),
                retained=F.expr("coalesce(sum(distinct_retained), 0)"),
            )
            for length in range(1, order + 1)
        ]
        trained, retained = (
            _CorpusTotals(corpus.metrics[subset], counts[0].metrics[subset])
            for subset in ("trained", "retained")
        )
        weights = _learn_weights(corpus, [count.rows for count in counts], retained)

    responses = [count.rows.select("block", "shard", "trained") for count in counts]
    scores = blocks.map_blocks_with_responses(
        corpus, responses, partial(_score_block, trained, weights), _SCORE_SCHEMA
    )
    train_tokens = F.lit(trained.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def fit_mixture_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weight of each context bucket by running expectation-maximisation to convergence.

    `counts[i]` held-out tokens are in `buckets[i]` and are `ratios[i]` times as likely under the higher order as under
    the lower. A pseudocount of one for each order keeps weights inside (0, 1). Empty buckets are interpolated from
    their neighbours, and bucket 0 (unseen contexts) has weight 0.
    """
    totals = np.bincount(buckets, counts, _NUM_CONTEXT_BUCKETS)
    weights = np.full(_NUM_CONTEXT_BUCKETS, 0.5)
    max_delta = 1.0
    while max_delta > 1e-7:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_CONTEXT_BUCKETS,
        )
        weights, previous_weights = (expected_counts + 1) / (totals + 2), weights
        max_delta = np.abs(weights - previous_weights).max()
    if len(nonempty_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(_NUM_CONTEXT_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    return np.append(0.0, weights[1:])


def _build_token_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of documents encoded as indices into a vocabulary of word hashes, with the end token at index 0."""
    for block_id, batch in blocks.split_into_blocks(batches, block_bytes, kind="role"):
        words = WordBuffer.of(TextBuffer.of(batch["text"]).lowered())
        tokens = np.insert(words.ids + 1, words.bounds[1:], 0)
        yield pa.record_batch(
            {
                "block": [block_id],
                "role": [batch["role"][0].as_py()],
                "size": [len(tokens)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "vocabulary": [np.insert(words.vocabulary_hashes(), 0, _END).tobytes()],
                "tokens": [blocks.compress(tokens)],
            }
        )


def _ngram_hashes(block: dict, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's document boundaries and, for each order, the hash of the n-gram ending at every token."""
    tokens = blocks.decompress(block["tokens"], np.int32)
    bounds = np.append(0, np.flatnonzero(tokens == 0) + 1)
    hashes = [np.frombuffer(block["vocabulary"], np.uint64)[tokens]]
    while len(hashes) < order:
        hashes.append(
            extend_hash(_lag_within_documents(hashes[-1], bounds, _START), hashes[0])
        )
    return bounds, hashes


def _lag_within_documents(
    values: np.ndarray, bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[bounds[:-1]] = fill_value
    return shifted


def _count_ngrams(
    corpus: DataFrame, length: int, stages: list[blocks.ShuffleStage]
) -> DataFrame:
    """Compute the `trained` counts of each block's distinct n-grams, plus the `retained` counts for held-out blocks."""

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_blocks(batches):
            keys, counts = np.unique(
                _ngram_hashes(block, length)[1][-1], return_counts=True
            )
            yield blocks.build_requests(
                block["block"],
                keys,
                stages[0],
                block["role"],
                counts=counts.astype(np.int32),
            )

    def aggregate_shard_counts(shard: pa.Table) -> dict:
        keys, counts, offsets = blocks.unpack_key_counts(shard)
        key_ids = blocks.dense_rank_keys(keys)
        row_roles = shard["kind"].to_numpy()
        roles = np.repeat(row_roles, np.diff(offsets))
        trained = blocks.sum_counts_by_key(key_ids, counts * (roles != _SCORED))
        retained = blocks.sum_counts_by_key(key_ids, counts * (roles == _RETAINED))
        held_out_offsets = lengths_to_offsets(
            np.diff(offsets) * (row_roles == _DELETED)
        )
        return {
            "trained": blocks.pack_segments(trained[key_ids], offsets),
            "retained": blocks.pack_segments(
                retained[key_ids[roles == _DELETED]], held_out_offsets
            ),
            "distinct_trained": blocks.once(np.count_nonzero(trained), len(shard)),
            "distinct_retained": blocks.once(np.count_nonzero(retained), len(shard)),
        }

    handler = blocks.RequestHandler(
        merge=blocks.merge_counts,
        reads=("kind", "keys", "counts"),
        answer=aggregate_shard_counts,
        answers=("trained", "retained"),
        figures=("distinct_trained", "distinct_retained"),
    )
    return blocks.ask_shards(
        corpus.mapInArrow(build_count_requests, blocks.request_schema("counts")),
        stages,
        handler,
    )


def _unpack_ngram_counts(
    block: dict, answers: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a block's document boundaries and, per order, the corpus count of the n-gram ending at every token."""
    bounds, hashes = _ngram_hashes(block, len(answers))
    inverse_indices = (np.unique(keys, return_inverse=True)[1] for keys in hashes)
    return bounds, [
        response.view(np.int64)[inverse]
        for response, inverse in zip(answers, inverse_indices, strict=True)
    ]


def _iter_mle_estimates(
    bounds: np.ndarray, counts: list[np.ndarray], totals: _CorpusTotals
) -> _Estimates:
    """Yield every token's maximum-likelihood estimate and context bucket, one order at a time.

    A context is the (n-1)-gram ending at the previous token. The start-of-document context occurs once per document,
    so its count equals that of the end token.
    """
    context_counts = np.full(bounds[-1], totals.tokens)
    num_documents = counts[0][-1]
    for count in counts:
        yield count / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = _lag_within_documents(count, bounds, num_documents)


def _interpolate_estimates(
    estimates: _Estimates, weights: list[np.ndarray], totals: _CorpusTotals
) -> np.ndarray:
    """Return each token's interpolated probability, consuming one item of `estimates` per order in `weights`."""
    probability = 1 / (totals.distinct + 1)
    for bucket_weights, (estimate, buckets) in zip(weights, estimates, strict=False):
        probability = probability + bucket_weights[buckets] * (estimate - probability)
    return probability


def _learn_weights(
    corpus: Snapshot, counts: list[DataFrame], retained: _CorpusTotals
) -> list[np.ndarray]:
    """Fit the weights in one pass over the held-out blocks per order, aggregating tokens into a bounded histogram."""
    held_out = replace(corpus, rows=corpus.rows.filter(F.col("role") == _DELETED))
    responses = [
        count.select("block", "shard", "retained").filter("length(retained) > 0")
        for count in counts
    ]
    weights: list[np.ndarray] = []
    for order in range(1, len(counts) + 1):
        build_histogram = partial(_held_out_ratio_histogram, retained, [*weights])
        block_histograms = blocks.map_blocks_with_responses(
            held_out,
            responses[:order],
            build_histogram,
            "bucket long, step long, count long",
        )
        histogram = block_histograms.groupBy("bucket", "step").sum("count").toArrow()
        buckets, steps, token_counts = (
            column.to_numpy() for column in histogram.columns
        )
        sort_idx = np.lexsort((steps, buckets))
        weights.append(
            fit_mixture_weights(
                buckets[sort_idx],
                np.exp2(steps[sort_idx] / _LOG_RATIO_RESOLUTION),
                token_counts[sort_idx],
            )
        )
    return weights


def _held_out_ratio_histogram(
    retained: _CorpusTotals,
    weights: list[np.ndarray],
    block: dict,
    *answers: np.ndarray,
) -> pa.RecordBatch:
    estimates = _iter_mle_estimates(*_unpack_ngram_counts(block, answers), retained)
    lower_order_prob = _interpolate_estimates(estimates, weights, retained)
    estimate, buckets = next(estimates)
    steps = (
        np.log2(
            estimate / lower_order_prob,
            out=np.full(len(estimate), _UNSEEN_NGRAM_STEP / _LOG_RATIO_RESOLUTION),
            where=estimate > 0,
        )
        * _LOG_RATIO_RESOLUTION
    )
    bin_ids, counts = np.unique(
        (np.rint(steps).astype(np.int64) * _NUM_CONTEXT_BUCKETS + buckets)[buckets > 0],
        return_counts=True,
    )
    return pa.record_batch(
        {
            "bucket": bin_ids % _NUM_CONTEXT_BUCKETS,
            "step": bin_ids // _NUM_CONTEXT_BUCKETS,
            "count": counts,
        }
    )


def _score_block(
    trained: _CorpusTotals, weights: list[np.ndarray], block: dict, *answers: np.ndarray
) -> pa.RecordBatch:
    bounds, counts = _unpack_ngram_counts(block, answers)
    unigram_prob = (counts[0] + BASE_SMOOTHING) / (
        trained.tokens + BASE_SMOOTHING * (trained.distinct + 1)
    )
    probability = _interpolate_estimates(
        _iter_mle_estimates(bounds, counts, trained), weights, trained
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums(counts[0] > 0, bounds),
            "base_score": segment_sums(np.log10(unigram_prob), bounds, np.float64),
            "score": segment_sums(np.log10(probability), bounds, np.float64),
        }
    )
