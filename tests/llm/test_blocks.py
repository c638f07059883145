from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchcast.llm import blocks
from pitchcast.llm.language_model import score_texts
from pitchcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "gigabytes, expected_hops",
    [(0, 1), (30, 1), (1000, 2), (100_000, 2), (10_000_000, 3)],
)
def test_shuffle_plan_bounds_fan_in_and_fan_out(spark, gigabytes, expected_hops):
    total_bytes = gigabytes * 10**9
    num_senders = total_bytes // blocks.BLOCK_BYTES
    num_ranges = 1
    stages = blocks.plan_shuffle_stages(
        spark, num_senders, total_bytes // 6, blocks.BLOCK_BYTES
    )
    assert len(stages) == expected_hops and stages[-1].groups == 1
    for stage in stages:
        assert stage.ranges % num_ranges == 0
        assert (
            max(stage.ranges / num_ranges, num_senders / stage.groups) <= blocks.MAX_FAN
        )
        assert (
            total_bytes // 6 / (stage.ranges * stage.groups) <= blocks.BLOCK_BYTES / 4
        )
        num_ranges, num_senders = stage


def test_multi_stage_shuffle_preaggregates_hot_key_without_int32_overflow(spark):
    rng = np.random.default_rng(0)
    stages = [
        blocks.ShuffleStage(2, 9),
        blocks.ShuffleStage(4, 3),
        blocks.ShuffleStage(8, 1),
    ]
    key_pool = rng.integers(0, 2**64, 50, np.uint64)
    block_keys = [
        np.unique(np.append(rng.choice(key_pool, 10), key_pool[0])) for _ in range(60)
    ]
    requests = [
        blocks.build_requests(
            block_id, keys, stages[0], counts=np.full(len(keys), 2**30, np.int32)
        )
        for block_id, keys in enumerate(block_keys)
    ]

    def aggregate_shard(shard):
        keys, counts, offsets = blocks.unpack_key_counts(shard)
        key_ranks = blocks.dense_rank_keys(keys)
        return {
            "totals": blocks.pack_segments(
                blocks.sum_counts_by_key(key_ranks, counts)[key_ranks], offsets
            ),
            "arrivals": blocks.pack_segments(
                np.bincount(key_ranks)[key_ranks], offsets
            ),
            "different": blocks.once(key_ranks.max() + 1, len(shard)),
        }

    handler = blocks.RequestHandler(
        blocks.merge_counts,
        ("keys", "counts"),
        aggregate_shard,
        ("totals", "arrivals"),
        ("different",),
    )
    responses = collect_sorted_rows(
        blocks.ask_shards(
            spark.createDataFrame(pa.Table.from_batches(requests)), stages, handler
        )
    )
    _, _, totals, request_counts, distinct_counts = zip(*responses, strict=True)
    key_counts = Counter(np.concatenate(block_keys))
    assert np.frombuffer(b"".join(totals), np.int64).tolist() == [
        key_counts[key] << 30 for key in np.concatenate(block_keys)
    ]
    assert np.frombuffer(b"".join(request_counts), np.int64).max() <= 3
    assert sum(distinct_counts) == len(key_counts)


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: score_texts(
            docs, F.expr("doc_id % 5 != 0"), order=2, deleted_one_in=3, block_bytes=2000
        ),
        lambda docs: remove_repeated_passages(
            docs, hot_anchor=20, block_bytes=2000
        ).drop("spans"),
    ],
    ids=["language model", "repeated passages"],
)
def test_multi_stage_shuffle_matches_direct_shuffle(make, monkeypatch, operator):
    rows = [
        (
            n * 37 % 60,
            f"{generate_prose(n % 7, 25)} {generate_prose(100 + n, 20)} {generate_prose(99, 15)}",
        )
        for n in range(70)
    ]
    docs = documents(
        make,
        [*rows, *(row for row in make_edge_case_rows() if len(row[1] or "") < 10_000)],
    )
    expected = collect_sorted_rows(operator(docs))

    remaining_stage_counts = []
    original_ask_shards = blocks.ask_shards

    def ask_shards_spy(requests, stages, handler):
        remaining_stage_counts.append(len(stages))
        return original_ask_shards(requests, stages, handler)

    monkeypatch.setattr(blocks, "ask_shards", ask_shards_spy)
    monkeypatch.setattr(blocks, "MAX_FAN", 3)
    assert collect_sorted_rows(operator(docs)) == expected
    assert max(remaining_stage_counts) >= 3
