"""Text table schemas, document keys and join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.columns import quote_identifier
from pitchcast.llm.band_search import bloom_filter_signatures
from pitchcast.operators.skew import fits_broadcast
from pitchcast.sources.tables import table_path

TEXT_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a text table from `data_dir` using its schema in `TEXT_TABLE_SCHEMAS`."""
    return spark.read.schema(TEXT_TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls as "", and `extra_cols`. Drop the rest to avoid name collisions."""
    return docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a zero-based fold: the CRC-32 of `doc_id` as a string, modulo `num_folds`. Null ids get a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def document_key() -> Column:
    """Build a compact join key that distinguishes documents even when their ids are null or duplicated."""
    return F.expr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(coalesce(text, '')) AS text_hash)"
    )


def join_on_document_key(
    docs_df: DataFrame, results_df: DataFrame, num_results: int, how: str
) -> DataFrame:
    """Join `docs_df`, wrapped in a `document` struct, to `results_df` on `document_key` (inner, left, semi or anti).

    If the results are too large to broadcast, broadcast a Bloom filter of their keys and shuffle only texts passing it.
    """
    keyed_df = docs_df.select(
        F.struct(*map(quote_identifier, docs_df.columns)).alias("document"),
        document_key().alias("key"),
    )
    if fits_broadcast(num_results):
        return keyed_df.join(F.broadcast(results_df), "key", how)
    probe_df, build_df = (
        df.withColumn("band", F.xxhash64("key")) for df in (keyed_df, results_df)
    )
    joined_df = bloom_filter_signatures(probe_df, build_df, num_results).join(
        results_df, "key", how
    )
    if how in ("left", "left_anti"):
        joined_df = joined_df.unionByName(
            bloom_filter_signatures(probe_df, build_df, num_results, "left_anti"),
            allowMissingColumns=True,
        )
    return joined_df.drop("band")


def filter_texts_by_id(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join `select_id_and_text` to `ids_df`. Like `join_on_document_key`, shuffles almost no unmatched text."""
    texts_df, ids_df = select_id_and_text(docs_df), ids_df.selectExpr(
        "bigint(doc_id) AS doc_id"
    )
    if fits_broadcast(num_ids := ids_df.count()):
        return texts_df.join(F.broadcast(ids_df), "doc_id", "left_semi")
    probe_df, build_df = (
        df.withColumn("band", F.col("doc_id")) for df in (texts_df, ids_df)
    )
    return (
        bloom_filter_signatures(probe_df, build_df, num_ids)
        .drop("band")
        .join(ids_df, "doc_id", "left_semi")
    )
