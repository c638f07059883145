"""Convert raw documents to token ids: quality filtering, near-deduplication, decontamination, redaction, encoding.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels` and `benchmark`
tables. All stages except the last preserve the columns of `docs`, including extra ones. Each stage evaluates a row on
its own text, treats null text as empty, accepts null and duplicate ids, and returns empty output for empty input.
Texts are never truncated or split: a very long text is processed in a single task, which needs roughly a dozen times
the text's size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.byte_bpe import ByteBpe
from pitchcast.llm.corpus import read_text_table
from pitchcast.llm.decontamination import drop_contaminated
from pitchcast.llm.quality_classifier import drop_low_quality, train_quality_model
from pitchcast.llm.queries import training_labels
from pitchcast.llm.secrets import redact_secrets
from pitchcast.llm.simhash import drop_near_duplicates
from pitchcast.llm.tokenization import encode_documents
from pitchcast.runtime import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs,
        read_text_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        threshold=0.8,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many `source`s, and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs, length="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and return `doc_id`, the token `ids` and `n_tokens`."""
    return encode_documents(docs, ByteBpe.load()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in shared scratch storage, so losing an executor does not recompute
    completed stages. Once the output is written, the stage's temporary tables and the previous checkpoint are deleted.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output.uri)
        if previous_output is not None:
            previous_output.discard()
        docs = spark.read.schema(result.schema).parquet(output.uri)
        previous_output = output
    return docs
