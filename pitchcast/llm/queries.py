"""Entry points that run each operator, with its production settings, on the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.byte_bpe import ByteBpe
from pitchcast.llm.corpus import assign_fold, read_text_table, filter_texts_by_id
from pitchcast.llm.decontamination import find_benchmark_items
from pitchcast.llm.hard_negatives import mine_hard_negatives
from pitchcast.llm.language_model import score_texts
from pitchcast.llm.licenses import scan_licenses
from pitchcast.llm.merkle import fingerprint_documents
from pitchcast.llm.quality_classifier import (
    MIN_SCORE,
    score_quality,
    train_quality_model,
)
from pitchcast.llm.quality_rules import apply_quality_rules, fit_log_ratios
from pitchcast.llm.secrets import BASE_PATTERNS, find_secrets, format_spans
from pitchcast.llm.simhash import find_near_duplicate_groups
from pitchcast.llm.substring_dedup import remove_repeated_passages
from pitchcast.llm.token_shards import write_token_shards
from pitchcast.llm.tokenization import decode_documents, encode_documents
from pitchcast.llm.vectors import (
    is_valid_embedding,
    quantize_embedding,
    read_embeddings,
)
from pitchcast.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from pitchcast.runtime import create_scratch_folder

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels outside fold 0, which is held out to test the quality classifier."""
    return read_text_table(spark, sf_dir, "labels").filter(
        assign_fold(QUALITY_FOLDS) != 0
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and location of each notice."""
    return scan_licenses(read_text_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return find_near_duplicate_groups(
        read_text_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.load(ranks_path)
    encoded = encode_documents(read_text_table(spark, sf_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. Labels of `held_out` rows are excluded from training."""
    docs = read_text_table(spark, sf_dir, "documents")
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id",
        (assign_fold(QUALITY_FOLDS) == 0).alias("held_out"),
        "score",
        predicted,
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics and rule verdict, using those labelled good and not toxic as the reference."""
    docs, labels = (
        read_text_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    reference_docs = filter_texts_by_id(
        docs, labels.filter("quality = 1 AND NOT toxic <=> 1")
    )
    return apply_quality_rules(
        docs, fit_log_ratios(docs, reference_docs), min_words=50, max_repeat_percent=50
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained without `held_out` rows."""
    fold = assign_fold(LANGUAGE_MODEL_FOLDS)
    scores = score_texts(
        read_text_table(spark, sf_dir, "documents"), fold != 0, order=3
    )
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scores.select(
        "doc_id", (fold == 0).alias("held_out"), *scores.columns[1:], perplexity
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    docs, benchmark = (
        read_text_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark, shingle_words=5, threshold=0.8)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document, returning removal stats and a digest of the rest."""
    return remove_repeated_passages(
        read_text_table(spark, sf_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's secrets by kind and verdict, treating sources as owners and documents as repositories.

    `spans` lists every secret as `kind:start:end`, and `base_sha256` is the digest of that list for the base kinds only.
    """
    findings = find_secrets(
        read_text_table(spark, sf_dir, "documents"), owner="source", repository="doc_id"
    )
    count_filters = [("kind", pattern.kind) for pattern in BASE_PATTERNS] + [
        ("verdict", "live"),
        ("verdict", "example"),
    ]
    *kind_counts, live_count, example_count = (
        F.expr(
            f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"
        )
        for field, value in count_filters
    )
    base_digest = F.sha2(
        format_spans(F.expr("filter(secrets, s -> s.base)")), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id",
        *kind_counts,
        base_digest,
        format_spans(F.col("secrets")).alias("spans"),
        live_count,
        example_count,
    )


def training_shards(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 tokens, and return the location of each sequence.

    If `output_dir` is omitted, the shards are written to a new directory in shared scratch space.
    """
    shard_dir = output_dir or create_scratch_folder(spark, "shards").uri
    return write_token_shards(
        read_text_table(spark, sf_dir, "documents"), shard_dir, ByteBpe.load(ranks_path)
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each quantized vector using the top four principal components of the distinct vectors.

    `identity_error` is computed on the whitened output, also counting each distinct vector once.
    """
    embeddings = (
        read_embeddings(spark, sf_dir)
        .filter(is_valid_embedding())
        .select("vec_id", quantize_embedding())
    )
    model = fit_whitening(embeddings, components=4)
    whitened = whiten(
        embeddings.withColumns(
            {
                "deviation": scaled_squared_distance(model),
                "copy": F.xxhash64("embedding"),
            }
        ),
        model,
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(whitened.dropDuplicates(["copy"]))).alias(
            "identity_error"
        ),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each document's Merkle tree, to be stored and compared against a later crawl."""
    return fingerprint_documents(read_text_table(spark, sf_dir, "documents"))


def hard_negatives(
    spark: SparkSession, sf_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine hard negatives for every row whose id is divisible by `anchor_every`."""
    return mine_hard_negatives(
        read_embeddings(spark, sf_dir), F.col("vec_id") % anchor_every == 0
    )
