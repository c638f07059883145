"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles have similar fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.llm.batches import slice_batches
from pitchcast.llm.components import label_connected_components
from pitchcast.llm.corpus import document_key, select_id_and_text, join_on_document_key
from pitchcast.llm.pigeonring import MAX_BUCKET_SIZE, find_near_duplicate_edges
from pitchcast.operators.skew import salted_join
from pitchcast.runtime import materialize, scratch_scope, snapshot

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of UTF-8 text. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle counts. A text with
    fewer than `shingle_words` words is a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `component_size` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the smallest id in the
    connected component, and `component_size` is its row count. `max_bucket` affects only the execution plan.

    Null texts and texts with no words get fingerprint 0, which is matched like any other, and a tied bit is 0.
    Duplicate rows are each reported. Rows with a null id are still grouped, and `component_id` is null only if every
    id in the group is null. Other columns are ignored, and empty input returns no rows. Each text is fingerprinted
    whole in one task, so a very long one needs roughly a dozen times its size in memory.
    """
    fingerprints, labelled = _cluster_fingerprints(
        docs, shingle_words, max_distance, max_bucket
    )
    components = materialize(
        labelled.groupBy("label").agg(
            F.expr("min(first).key.doc_id AS component_id"),
            F.expr("sum(count) AS component_size"),
            F.expr("count(*) AS prints"),
        )
    )
    label_counts = components.selectExpr("label", "prints AS count")
    fingerprint_counts = labelled.select("fingerprint", "count")
    with_components = salted_join(
        labelled, components, ["label"], ["fingerprint"], sizes=label_counts
    )
    return salted_join(
        fingerprints,
        with_components,
        ["fingerprint"],
        ["key"],
        sizes=fingerprint_counts,
    ).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row of `docs`, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash and then by row hash.
    """
    with scratch_scope() as keep:
        fingerprints, labelled = _cluster_fingerprints(
            docs, shingle_words, max_distance, max_bucket
        )
        canonical_keys = (
            labelled.groupBy("label")
            .agg(F.expr("min(first).key AS key"))
            .selectExpr("key", "true AS stays")
        )
        key_counts = (
            fingerprints.groupBy("key").count().join(canonical_keys, "key", "left")
        )
        duplicate_keys = keep(
            snapshot(
                key_counts.filter("stays IS NULL OR count > 1"),
                keys=F.count("*"),
                repeated=F.count("stays"),
            )
        )
    deduplicated = join_on_document_key(
        docs, duplicate_keys.rows, duplicate_keys.metrics["keys"], "left_anti"
    ).select("document")
    if duplicate_keys.metrics["repeated"]:
        tied_docs = join_on_document_key(
            docs,
            duplicate_keys.rows.filter("stays"),
            duplicate_keys.metrics["repeated"],
            "left_semi",
        )
        min_hash_document = F.expr(
            "min_by(document, xxhash64(to_json(document))) AS document"
        )
        deduplicated = deduplicated.union(
            tied_docs.groupBy("key").agg(min_hash_document).select("document")
        )
    return deduplicated.select("document.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each distinct fingerprint's `count`, `first` row and `label`."""
    if shingle_words < 1 or not 0 <= max_distance < 32 or max_bucket < 1:
        raise ValueError(
            "Need shingles and buckets of at least 1, and a distance from 0 to 31"
        )
    texts = select_id_and_text(docs).select(
        document_key().alias("key"), F.col("text").cast("binary")
    )
    schema = "key struct<doc_id: long, text_hash: long>, fingerprint long"
    fingerprints = materialize(
        texts.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
    )
    with scratch_scope() as keep:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.expr("count(*) AS count"),
                F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
            )
        )
        labels = label_connected_components(
            materialize(
                find_near_duplicate_edges(
                    distinct.select("fingerprint"), max_distance, max_bucket
                )
            )
        )
        labelled = distinct.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return (
            fingerprints,
            keep(
                snapshot(
                    labelled.withColumn("label", F.coalesce("label", "fingerprint"))
                )
            ).rows,
        )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = np.array(
            [
                compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
            np.uint64,
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": fingerprints.view(np.int64)}
        )
