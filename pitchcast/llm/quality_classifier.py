"""Text quality classifier: an additive model over language-agnostic, document-level features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm.additive_model import AdditiveModel, fit_additive_model
from pitchcast.llm.batches import TextBuffer, WordBuffer, lists, slice_batches
from pitchcast.llm.corpus import select_id_and_text
from pitchcast.llm.text_measures import measure_texts
from pitchcast.operators.skew import broadcast_if_small

# Each feature is a (numerator, denominator) pair of text metrics. With no denominator, the raw metric is used.
FEATURES = (
    ("n_words", None),
    ("byte_entropy", None),
    ("word_chars", "n_words"),
    ("word_chars", "n_bytes"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_non_ascii", "word_chars"),
    ("n_stops", "n_words"),
    ("n_commas", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_short_words", "n_words"),
    ("n_long_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_finished_lines", "n_lines"),
)
MIN_SCORE = 0.3


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text. Null and empty texts get all zeros."""
    texts = TextBuffer.of(column.fill_null(""))
    metrics = measure_texts(texts, WordBuffer.of(texts))
    return np.column_stack(
        [
            metrics[numerator] / np.maximum(metrics.get(denominator, 1), 1)
            for numerator, denominator in FEATURES
        ]
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 50_000
) -> AdditiveModel:
    """Train a model to predict `labels.quality` (0 or 1, keyed by `doc_id`) from the text alone.

    Uses at most `max_training_rows` labelled documents, those with the lowest id hashes, and collects only their
    features for fitting. Labels with a null id or a value other than 0 or 1 are ignored. Multiple labels for a
    document are averaged, and duplicate documents count once. With no valid labels, every score is 0.5.
    """
    valid_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_targets = sample_by_id_hash(targets, max_training_rows)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = lists(
                np.arange(len(batch) + 1) * len(FEATURES),
                extract_text_features(batch["text"]).ravel(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "features": features,
                }
            )

    examples = (
        select_id_and_text(docs)
        .join(broadcast_if_small(sampled_targets, max_training_rows), "doc_id")
        .mapInArrow(
            featurize_batches, "doc_id long, label double, features array<double>"
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy())


def sample_by_id_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest `doc_id` hashes. Ids must be unique.

    A plain limit would send that many rows from every partition to a single task. To avoid this, hashes are first
    counted by bit length and prefiltered to the shortest, leaving at most about twice `sample_size` rows.
    """
    hash_bit_length = F.expr(f"length(bin(xxhash64(doc_id) ^ {-(2**63)}))")
    max_bit_length, remaining = 0, sample_size
    for bit_length, row_count in sorted(df.groupBy(hash_bit_length).count().collect()):
        if remaining > 0:
            max_bit_length = bit_length
            remaining = remaining - row_count
    return (
        df.filter(hash_bit_length <= max_bit_length)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of high quality, for each row of `docs`.

    Null texts are scored as empty, and identical texts get the same score. Duplicate rows and null ids pass through,
    other columns are ignored, and empty input returns no rows. Each text is processed in full in one task, however
    long, which takes about 30 times its size in memory.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = model.probabilities(extract_text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to rows whose `score_quality` score is at least `min_score`, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.filter(
                model.probabilities(extract_text_features(batch["text"])) >= min_score
            )

    # Rename columns temporarily, because `mapInArrow` cannot handle names that need quoting.
    renamed = docs.toDF(
        *(
            name if name == "text" else f"column{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)
