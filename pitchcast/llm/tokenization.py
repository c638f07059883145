"""Encode a corpus to token ids and decode it again. Both are single passes without a shuffle.

The vocabulary is serialised in the task closure, so only the driver needs access to its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm.batches import slice_batches
from pitchcast.llm.byte_bpe import ByteBpe
from pitchcast.llm.corpus import select_id_and_text

# Larger batches have a higher proportion of duplicate words, which add no encoding cost.
ENCODE_BATCH_BYTES = 3 << 20


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and malformed UTF-8 with U+FFFD."""
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each row of `docs`, without special tokens.

    Null and empty texts have no tokens. When pairs tie in rank, the leftmost merges first. Duplicate rows and null
    ids pass through, other columns are ignored, and an empty input returns no rows. A very long text is encoded whole
    in one task (see `ByteBpe.encode` for the memory cost).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": vocabulary.encode(batch["text"])}
            )

    return sanitize_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return `doc_id`, `ids` and the `decoded` bytes, which may be invalid UTF-8 for truncated or generated ids.

    `decoded` is null where `ids` is null or contains an out-of-vocabulary id. Other columns are ignored.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column(
                "decoded", vocabulary.decode(batch["ids"]).cast(pa.binary())
            )

    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return rows.mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
