"""Quality rules: filter texts by whether they resemble a trusted sample more than the overall corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial is fitted to the trusted
texts and another to the raw corpus (Xie, Santurkar, Ma and Liang, 2023). A text's score is its mean log-likelihood
ratio per n-gram. There is no random sampling: after two heuristic rules, every text is compared to the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm.batches import (
    TextBuffer,
    WordBuffer,
    extend_hash,
    offsets_to_segment_ids,
    slice_batches,
)
from pitchcast.llm.corpus import select_id_and_text
from pitchcast.llm.text_measures import measure_texts
from pitchcast.runtime import run_concurrently

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 18,
    smoothing: float = 4.0,
) -> np.ndarray:
    """Estimate ln(trusted probability / raw probability) per bucket from every `text` in both DataFrames.

    `smoothing` is added to each trusted count, and a proportional amount to each raw count, so that sparse buckets
    stay near 0. Returns all zeros if either input has no words. Counts are pre-aggregated within each task, and at
    most `buckets` rows are collected.
    """

    def count_ngrams(texts: DataFrame) -> np.ndarray:
        partial_counts = texts.select(
            F.coalesce("text", F.lit("")).alias("text")
        ).mapInArrow(partial(_count_ngram_buckets, buckets), "bucket long, count long")
        totals = partial_counts.groupBy("bucket").sum("count").toArrow()
        return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), buckets)

    raw_counts, trusted_counts = run_concurrently(
        raw.sparkSession, partial(count_ngrams, raw), partial(count_ngrams, trusted)
    )
    if not (raw_counts.any() and trusted_counts.any()):
        return np.zeros(buckets)
    return np.log(
        (trusted_counts + smoothing)
        / (raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing)
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.2,
) -> DataFrame:
    """Return `doc_id`, the `MEASURES`, `base_failed`, `kept` and `log_ratio` for each row of `docs`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts the characters
    `#*$%&|<>`, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words
    in repeated trigrams. A text fails the base rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them are repeated. Otherwise it is kept if its `log_ratio` is at least `min_log_ratio`. The
    default is negative because in a clean corpus the two multinomials agree and good texts score on either side of 0.

    A null text is treated as empty: its metrics are 0 and it fails. Duplicate rows and null ids pass through, other
    columns are ignored, and empty input returns no rows. Each text is processed in full in one task, however long,
    which takes about 30 times its size in memory.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = TextBuffer.of(batch["text"])
            words = WordBuffer.of(texts)
            metrics = measure_texts(texts, words)
            text_indices, bucket_ids = _hash_ngrams(words, len(log_ratios))
            mean_log_ratio = np.bincount(
                text_indices, log_ratios[bucket_ids], len(batch)
            ) / np.maximum(2 * metrics["n_words"] - 1, 1)
            output_metrics = {name: metrics[name] for name in MEASURES}
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **output_metrics,
                    "log_ratio": mean_log_ratio,
                }
            )

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in MEASURES), "log_ratio double"]
    )
    fails_base_rules = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passes_all_rules = ~fails_base_rules & (F.col("log_ratio") >= min_log_ratio)
    scored = select_id_and_text(docs).mapInArrow(score_batches, schema)
    return scored.select(
        "doc_id",
        *MEASURES,
        fails_base_rules.alias("base_failed"),
        passes_all_rules.alias("kept"),
        "log_ratio",
    )


def _count_ngram_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in slice_batches(batches):
        counts += np.bincount(
            _hash_ngrams(WordBuffer.of(TextBuffer.of(batch["text"])), buckets)[1],
            minlength=buckets,
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _hash_ngrams(words: WordBuffer, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Case and punctuation are preserved because they help identify low-quality text.
    """
    unigrams = words.vocabulary_hashes()[words.ids]
    text_indices = offsets_to_segment_ids(words.bounds)
    in_same_text = text_indices[:-1] == text_indices[1:]
    hashes = np.append(unigrams, extend_hash(unigrams[:-1], unigrams[1:])[in_same_text])
    return np.append(text_indices, text_indices[1:][in_same_text]), (
        (hashes >> 32) * buckets >> 32
    ).view(np.int64)
