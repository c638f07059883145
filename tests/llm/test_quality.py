import math
import re
import zlib
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchcast.llm import queries
from pitchcast.llm.additive_model import fit_additive_model
from pitchcast.llm.batches import TextBuffer, WordBuffer
from pitchcast.llm.corpus import read_text_table
from pitchcast.llm.quality_classifier import (
    drop_low_quality,
    sample_by_id_hash,
    score_quality,
    train_quality_model,
)
from pitchcast.llm.quality_rules import MEASURES, apply_quality_rules, fit_log_ratios
from pitchcast.llm.text_measures import measure_texts
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_rows(rows):
    metric_rows = (
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    return sort_rows(
        (*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metric_rows
    )


def reference_boosting(rows, labels, cycles):
    """Return the selected feature pair and per-row probabilities from cyclic boosting with exhaustive split search."""
    logits = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(rows)
    all_indices = range(len(rows))
    feature_values = [sorted(set(column)) for column in zip(*rows, strict=True)]

    def fit_leaf(indices):
        probabilities = [1 / (1 + math.exp(-logits[i])) for i in indices]
        gradient = sum(labels[i] for i in indices) - sum(probabilities)
        return gradient, gradient / (sum(p * (1 - p) for p in probabilities) + 1)

    def compute_gain(leaves):
        return sum(math.prod(fit_leaf(indices)) for indices in leaves)

    def split_node(indices, feature, threshold):
        return [
            [i for i in indices if (rows[i][feature] > threshold) == is_right]
            for is_right in (False, True)
        ]

    def find_best_split(indices, feature):
        thresholds = sorted({rows[i][feature] for i in indices})[:-1]
        return max(
            (split_node(indices, feature, threshold) for threshold in thresholds),
            key=compute_gain,
            default=[indices],
        )

    def find_best_pair_split(feature_a, feature_b):
        thresholds = product(feature_values[feature_a], feature_values[feature_b])
        return max(
            (
                [
                    leaf
                    for node in split_node(all_indices, feature_a, a)
                    for leaf in split_node(node, feature_b, b)
                ]
                for a, b in thresholds
            ),
            key=compute_gain,
        )

    def update_logits(leaves):
        for indices, (_, leaf_value) in [
            (indices, fit_leaf(indices)) for indices in leaves
        ]:
            for i in indices:
                logits[i] += 0.05 * leaf_value

    for _, feature in product(range(cycles), range(len(feature_values))):
        update_logits(
            [
                leaf
                for node in find_best_split(all_indices, feature)
                for leaf in find_best_split(node, feature)
            ]
        )
    best_pair = max(
        combinations(range(len(feature_values)), 2),
        key=lambda pair: compute_gain(find_best_pair_split(*pair)),
    )
    for _ in range(cycles):
        update_logits(find_best_pair_split(*best_pair))
    return best_pair, [1 / (1 + math.exp(-logit)) for logit in logits]


def reference_log_ratios(texts, trusted_texts):
    """Return each text's mean log ratio, computed from hashed unigram and bigram counts."""

    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def get_ngram_buckets(text):
        unigram_hashes = [
            xxhash.xxh3_64_intdigest(word.encode())
            for word in WORD_PATTERN.findall(text)
        ]
        bigram_hashes = [
            mix64((first * 0x9E3779B97F4A7C15 + second) % 2**64)
            for first, second in pairwise(unigram_hashes)
        ]
        return [ngram_hash >> 46 for ngram_hash in unigram_hashes + bigram_hashes]

    buckets_by_text = {text: get_ngram_buckets(text) for text in texts}
    raw_counts, target_counts = (
        Counter(bucket for text in corpus for bucket in buckets_by_text[text])
        for corpus in (texts, trusted_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 4) / (count * scale + 4))
        for bucket, count in raw_counts.items()
    }
    return [
        sum(map(log_ratios.get, buckets_by_text[text]))
        / max(len(buckets_by_text[text]), 1)
        for text in texts
    ]


def make_mixed_corpus(count):
    return [
        (
            doc_id,
            (generate_corrupted_text if doc_id % 5 == 0 else generate_prose)(
                doc_id, 120 + doc_id % 90
            ),
        )
        for doc_id in range(count)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\rab#é") | st.text(), max_size=8))
def test_text_metrics_match_reference(strings):
    texts = TextBuffer.of(pa.array(strings, pa.string()))
    metrics = measure_texts(texts, WordBuffer.of(texts))
    assert list(zip(*(metrics[name] for name in MEASURES), strict=True)) == list(
        map(reference_quality_metrics, strings)
    )


def test_pairwise_terms_learn_interaction_missed_by_main_effects():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert (1, 3) in pairwise_model.tables and compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )


def test_additive_model_matches_reference_boosting():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 5, (150, 3)).astype(float)
    labels = (
        rng.normal(size=150)
        + features[:, 1] / 2
        + (features[:, 0] - 2) * (features[:, 2] - 2)
        > 1
    ) * 1.0
    model = fit_additive_model(features, labels, cycles=6, pairs=1)
    pair, expected = reference_boosting(features.tolist(), labels.tolist(), cycles=6)
    assert list(model.tables) == [(0,), (1,), (2,), pair]
    assert model.probabilities(features) == pytest.approx(expected, abs=1e-12)


def test_additive_model_recovers_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1.5))
    model = fit_additive_model(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


def test_classifier_generalizes_and_handles_edge_cases(make):
    rows = make_mixed_corpus(300)
    labels = [(doc_id, int(doc_id % 5 != 0)) for doc_id in range(200)]
    labels += [(None, 0), (1, None), (2, 7), (3, 1), (777, 0)]
    docs = documents(make, [*rows, *make_edge_case_rows()])
    model = train_quality_model(
        docs, make(LABELS_SCHEMA, labels), max_training_rows=150
    )
    retrained_model = train_quality_model(
        docs.repartition(3), make(LABELS_SCHEMA, labels[::-1]), max_training_rows=150
    )
    assert all(
        np.array_equal(table, retrained_model.tables[term])
        for term, table in model.tables.items()
    )

    scores = collect_sorted_rows(score_quality(docs, model))
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]
    assert all(
        (dict(scores)[doc_id] >= 0.3) == (doc_id % 5 != 0) for doc_id in range(200, 300)
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.3
    ]


def test_scores_default_to_half_without_labels(make):
    model = train_quality_model(documents(make, []), make(LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_quality(documents(make, [(1, "any text"), (2, None)]), model)
    ) == [(1, 0.5), (2, 0.5)]
    assert collect_sorted_rows(score_quality(documents(make, []), model)) == []


def test_classifier_holdout_accuracy_on_stored_documents(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels"))
    scores = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    expected_split = sorted(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, _ in read_table_rows(data_dir)
    )
    assert [row[:2] for row in scores] == expected_split
    assert {
        row.doc_id for row in queries.training_labels(spark, data_dir).collect()
    } == {
        doc_id for doc_id, held_out, *_ in scores if doc_id in labels and not held_out
    }
    assert (
        np.mean(
            [
                predicted == labels[i]
                for i, held_out, _, predicted in scores
                if held_out and i in labels
            ]
        )
        > 0.95
    )


def test_log_ratio_matches_smoothed_multinomials(make):
    raw_df = documents(make, [(1, "a b"), (2, "a c"), (3, "a")])
    trusted_df = documents(make, [(1, "a b")])
    verdicts_df = apply_quality_rules(
        raw_df,
        fit_log_ratios(raw_df, trusted_df, smoothing=1),
        min_words=2,
        min_log_ratio=0,
    )
    # The trusted text has 3 n-grams and the corpus has 7, so raw counts are scaled by 3/7.
    a_ratio, trusted_once_ratio, raw_only_ratio = np.log(
        [2 / (9 / 7 + 1), 2 / (3 / 7 + 1), 1 / (3 / 7 + 1)]
    )
    assert collect_sorted_rows(
        verdicts_df, "doc_id", "base_failed", "kept", "log_ratio"
    ) == [
        (1, False, True, pytest.approx((a_ratio + 2 * trusted_once_ratio) / 3)),
        (2, False, False, pytest.approx((a_ratio + 2 * raw_only_ratio) / 3)),
        (3, True, False, pytest.approx(a_ratio)),
    ]


def test_rules_drop_corrupted_text_keep_unseen_prose_and_handle_edge_cases(make):
    rows = [*make_mixed_corpus(3000), *make_edge_case_rows()]
    docs = documents(make, rows)
    trusted_df = documents(make, [row for row in rows[:1500] if row[0] % 5])
    verdicts = collect_sorted_rows(
        apply_quality_rules(docs, fit_log_ratios(docs, trusted_df))
    )
    assert [row[:7] for row in verdicts] == reference_quality_rows(rows)
    assert all(row[7] == (row[0] % 5 != 0) for row in verdicts if row[0] in range(3000))
    assert not any(row[6] and row[7] for row in verdicts)


def test_only_base_rules_apply_without_trusted_texts(make):
    docs = documents(
        make, [(1, generate_corrupted_text(0, 50)), (2, generate_prose(0, 49))]
    )
    empty_df = documents(make, [])
    log_ratios = fit_log_ratios(docs, empty_df)
    assert collect_sorted_rows(
        apply_quality_rules(docs, log_ratios), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert collect_sorted_rows(apply_quality_rules(empty_df, log_ratios)) == []


def test_rules_agree_with_stored_labels(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels"))
    verdicts = collect_sorted_rows(queries.quality_verdicts(spark, data_dir))
    assert [row[:7] for row in verdicts] == reference_quality_rows(
        read_table_rows(data_dir)
    )
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in verdicts
                if row[0] in labels and not row[6]
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row[7] for row in verdicts if row[0] not in labels and not row[6]])
        > 0.85
    )


def test_verdicts_match_reference_and_generalize_to_holdout_labels(
    spark, make, data_dir
):
    rows = sorted(read_table_rows(data_dir))
    labels = dict(read_table_rows(data_dir, "labels"))
    trusted_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if labels.get(doc_id) == 1 and doc_id % 5
    ]
    docs = read_text_table(spark, data_dir, "documents")
    verdicts = sorted(
        apply_quality_rules(
            docs, fit_log_ratios(docs, documents(make, trusted_rows))
        ).collect()
    )

    expected = reference_log_ratios(
        *([text for _, text in corpus] for corpus in (rows, trusted_rows))
    )
    assert [row.log_ratio for row in verdicts] == pytest.approx(expected, abs=1e-12)
    assert all(
        row.kept == (ratio >= -0.2 and not row.base_failed)
        for row, ratio in zip(verdicts, expected, strict=True)
    )
    assert (
        np.mean(
            [
                row.kept == labels[row[0]]
                for row in verdicts
                if row[0] in labels and row[0] % 5 == 0
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("count", [1, 70, 600, 2000])
def test_training_sample_matches_full_sort_by_hash(spark, count):
    ids_df = spark.range(0, 1000, 1, 7).selectExpr(
        "id AS doc_id", "xxhash64(id) AS hash"
    )
    assert (
        sample_by_id_hash(ids_df, count).collect()
        == sorted(ids_df.collect(), key=lambda row: row.hash)[:count]
    )
