import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchcast.llm import queries
from pitchcast.llm.language_model import fit_mixture_weights, score_texts
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, read_table_rows
from tests.support import collect_sorted_rows


def grams(text, n):
    tokens = ["start"] * (n - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[offset:] for offset in range(n)), strict=False))


class ReferenceNgramModel:
    """Dictionary-based reference implementation of the interpolated n-gram model."""

    def __init__(self, texts, order):
        self.grams = [
            Counter(ngram for text in texts for ngram in grams(text, n + 1))
            for n in range(order)
        ]
        self.contexts = [
            Counter(ngram[:-1] for ngram in counts.elements()) for counts in self.grams
        ]

    def estimates(self, texts, n):
        ngrams = [ngram for text in texts for ngram in grams(text, n)]
        context_counts = np.array(
            [self.contexts[n - 1][ngram[:-1]] for ngram in ngrams], int
        )
        estimates = np.array(
            [self.grams[n - 1][ngram] for ngram in ngrams]
        ) / np.maximum(context_counts, 1)
        return estimates, np.array(
            [int(count).bit_length() for count in context_counts], int
        )

    def probabilities(self, texts, weights):
        interpolated = 1 / (len(self.grams[0]) + 1)
        for n, bucket_weights in enumerate(weights, 1):
            estimates, buckets = self.estimates(texts, n)
            interpolated = (
                bucket_weights[buckets] * estimates
                + (1 - bucket_weights[buckets]) * interpolated
            )
        return interpolated


def find_optimal_weights(buckets, ratios):
    """Return the weights expectation-maximisation should converge to, by bisection on the log-likelihood gradient."""
    observed_buckets = sorted(set(buckets))
    weights = []
    for bucket in observed_buckets:
        deltas = ratios[buckets == bucket] - 1
        low = 0.0
        high = 1.0
        while high - low > 1e-9:
            weight = (low + high) / 2
            is_increasing = (deltas / (1 + weight * deltas)).sum() + 1 / weight - 1 / (
                1 - weight
            ) > 0
            low, high = (weight, high) if is_increasing else (low, weight)
        weights.append(low)
    return np.append(0, np.interp(np.arange(1, 64), observed_buckets, weights))


def reference_scores(rows, is_training, order=3):
    def is_held_out(text):
        return (
            int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True)
            % 10
            == 0
        )

    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    held_out_texts = list(filter(is_held_out, training_texts))
    weights = []
    tuning_model = ReferenceNgramModel(
        [text for text in training_texts if not is_held_out(text)], order
    )
    model = ReferenceNgramModel(training_texts, order)
    for n in range(1, order + 1):
        estimates, buckets = tuning_model.estimates(held_out_texts, n)
        ratios = (estimates / tuning_model.probabilities(held_out_texts, weights))[
            buckets > 0
        ]
        weights.append(find_optimal_weights(buckets[buckets > 0], ratios))

    total_tokens = model.grams[0].total()
    scored_rows = []
    for doc_id, text in rows:
        counts = [model.grams[0][unigram] for unigram in grams(text, 1)]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(model.grams[0]) + 1)))
            for count in counts
        )
        score = np.log10(model.probabilities([text], weights)).sum()
        scored_rows.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    return [
        (*row[:4], pytest.approx(row[4], rel=1e-10), pytest.approx(row[5], rel=2e-3))
        for row in sort_rows(scored_rows)
    ]


def generate_trigram_text(seed):
    """Generate synthetic text in which most words are determined by the previous two."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(100):
        words.append(
            (words[-1] + 3 * words[-2]) % 17
            if rng.random() < 0.8
            else rng.randrange(17)
        )
    return " ".join(f"W{word}" for word in words)


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    # The two outcomes have probabilities 0.9 and 0.1 under the higher-order model, 0.2 and 0.8 under the lower-order one.
    mixture_probs = np.array([0.25 * 0.9 + 0.75 * 0.2, 0.75 * 0.9 + 0.25 * 0.2])
    counts = 1e6 * np.column_stack([mixture_probs, 1 - mixture_probs]).ravel()
    weights = fit_mixture_weights(
        np.array([2, 2, 4, 4]), np.array([4.5, 0.125] * 2), counts
    )
    assert weights[:6] == pytest.approx([0, 0.25, 0.25, 0.5, 0.75, 0.75], abs=1e-4)


@pytest.mark.parametrize("order, block_bytes", [(3, 2000), (1, 1 << 20)])
def test_scores_match_reference_on_edge_case_rows(make, order, block_bytes):
    rows = [
        *((doc_id, generate_trigram_text(doc_id)) for doc_id in range(200)),
        *make_edge_case_rows(),
        (201, "start end"),
    ]
    scores_df = score_texts(
        documents(make, rows),
        F.col("doc_id") % 4 != 0,
        order=order,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(scores_df) == reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 0, order
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(make):
    words = generate_trigram_text(999).split()
    rows = [
        (-1, " ".join(words)),
        (-2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    docs = documents(
        make, rows + [(doc_id, generate_trigram_text(doc_id)) for doc_id in range(300)]
    )
    shuffled, ordered = collect_sorted_rows(
        score_texts(docs, F.col("doc_id") >= 0), "doc_id", "base_score", "score"
    )[:2]
    assert shuffled[1] == pytest.approx(ordered[1])
    assert ordered[2] > ordered[1] / 2 and shuffled[2] < shuffled[1]


def test_partition_count_scales_with_block_count(make):
    docs = documents(
        make, [(doc_id, generate_trigram_text(doc_id)) for doc_id in range(100)]
    )
    assert (
        score_texts(docs, F.lit(True), order=1, block_bytes=300).rdd.getNumPartitions()
        == 25
    )


def test_handles_empty_training_set_and_empty_input(make):
    assert collect_sorted_rows(
        score_texts(documents(make, [(1, "a b")]), F.lit(False), order=2)
    ) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert (
        collect_sorted_rows(score_texts(documents(make, []), F.lit(True), order=2))
        == []
    )


def test_language_model_scores_query_matches_reference(spark, data_dir):
    def is_training(doc_id):
        return zlib.crc32(b"%d" % doc_id) % 10 != 0

    actual = collect_sorted_rows(queries.language_model_scores(spark, data_dir))
    assert all(row[1] != is_training(row[0]) for row in actual)
    assert [(row[0], *row[2:7]) for row in actual] == reference_scores(
        read_table_rows(data_dir), is_training
    )
