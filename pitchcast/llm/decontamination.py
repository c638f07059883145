"""Benchmark decontamination by size-partitioned MinHash containment search.

The MinHash collision probability equals the Jaccard similarity, which decreases with document size even when the
document fully contains an item. Following LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), documents are therefore
partitioned by size, and the bands are chosen for each partition and item from the minimum similarity that the
containment threshold allows there: c shared shingles in a union of size U. Long documents need thousands of bands.
One-permutation hashing (Li, Owen and Zhang, 2012) computes them all from one hash per shingle: the hash range is split
into B bins, and a band is the minimum hash in its bin.

A shared shingle is the union's minimum in its bin, and so causes a collision, with probability s >= 1 - U / 2B. An item
that uses a fraction f of the bins is therefore missed with probability about (1 - f * s) ** c. B is set so that the
smallest item reaches the target recall with all bins, and larger items use only as many as they need. Candidate pairs
are verified against the full shingle sets.

Benchmarks repeat their question stems, and a stem in a document would make it a candidate for every item. To avoid
this, an item's most frequent shingles are excluded from its signature, as long as any match must still contain at least
one remaining shingle (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). The item's c then counts only the
remaining shingles, which preserves recall.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal
from pitchcast.llm.band_search import find_candidates, prefilter_by_band
from pitchcast.llm.corpus import document_key, select_id_and_text, join_on_document_key
from pitchcast.llm.shingles import (
    group_by_shingle_length,
    normalized_words,
    shingle_hashes,
)
from pitchcast.operators.skew import lookup_join
from pitchcast.runtime import Snapshot, scratch_scope, snapshot

# Partition p holds documents with fewer than 4 ** p shingles; the last one covers any text that fits in a row.
_NUM_SIZE_PARTITIONS = 16
# A shingle that occurs in more items than this is considered frequent by the prefix filter.
_MAX_ITEMS_PER_SHINGLE = 3


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    min_words: int | None = None,
) -> DataFrame:
    """Return one row per document-item match: `doc_id`, `item_id`, `shared_shingles`, `item_shingles`, `containment`.

    `benchmark` has `item_id` and `text`. A document matches an item if it contains at least `threshold` of the item's
    distinct shingles, ignoring case and punctuation. Each matching pair is found with probability at least `recall`,
    and there are no false positives. Items shorter than a shingle also occur in clean text, so they are skipped with a
    warning unless `min_words` is lowered, in which case each must occur in full as a contiguous word sequence.

    Null and empty texts match nothing. Duplicate rows count once, and null ids are reported as null. Other columns are
    ignored, and an empty input on either side returns no rows. A very long text is processed within a single row, which
    needs roughly a dozen times its size in heap memory.
    """
    matches = _find_contamination(
        docs,
        group_by_shingle_length(benchmark, shingle_words, min_words),
        threshold,
        recall,
    )
    return matches.selectExpr("key.doc_id", "* EXCEPT (key)")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    min_words: int | None = None,
) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_items` finds no match, preserving all columns.

    Each row is evaluated on its own text, even when ids are null or duplicated.
    """
    with scratch_scope() as keep:
        matches = _find_contamination(
            docs,
            group_by_shingle_length(benchmark, shingle_words, min_words),
            threshold,
            recall,
        )
        contaminated = keep(
            snapshot(matches.select("key").distinct(), documents=F.count("*"))
        )
    return join_on_document_key(
        docs, contaminated.rows, contaminated.metrics["documents"], "left_anti"
    ).select("document.*")


def _find_contamination(
    docs: DataFrame,
    items_by_length: dict[int, DataFrame],
    threshold: float,
    recall: float,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1 and min(items_by_length) > 0):
        raise ValueError(
            "Need a threshold in (0, 1], a recall in (0, 1) and shingles of at least one word"
        )
    texts = select_id_and_text(docs).select(document_key().alias("key"), "text")
    matches = (
        _find_containment_matches(texts, items, length, threshold, recall)
        for length, items in items_by_length.items()
    )
    return reduce(DataFrame.union, matches)


def _find_containment_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    recall: float,
) -> DataFrame:
    shingles = shingle_hashes(normalized_words("text"), shingle_words)
    shingled_items = benchmark.selectExpr(
        "item_id", f"sort_array(array_distinct({shingles})) AS wanted"
    ).distinct()
    items = snapshot(
        shingled_items.selectExpr("xxhash64(item_id, wanted) AS item", "*"),
        shingles=F.expr("coalesce(sum(size(wanted) + 1), 0)"),
    )
    distinctive_shingles = snapshot(
        _select_distinctive_shingles(items, threshold),
        fewest=F.expr("coalesce(min(needed), 1)"),
    )
    bin_bits = _bin_bits(distinctive_shingles.metrics["fewest"], threshold, recall)
    index = snapshot(
        _item_bands(distinctive_shingles.rows, bin_bits, threshold, recall),
        entries=F.count("*"),
    )

    signatures = _document_bands(
        texts.selectExpr("key", f"sort_array({shingles}) AS hashes"), bin_bits
    )
    candidates = find_candidates(signatures, index.rows, index.metrics["entries"])
    for intermediate in (distinctive_shingles, index):
        intermediate.folder.discard()
    verified = _verified(texts, shingles, candidates, items)
    return verified.filter(F.col("containment") >= threshold).distinct()


def _select_distinctive_shingles(items: Snapshot, threshold: float) -> DataFrame:
    """Return each item's `size`, its `hashes` after prefix filtering, and how many of them are `needed` to match."""
    item_shingles = items.rows.selectExpr("item", "explode(wanted) AS hash")
    frequencies = item_shingles.groupBy("hash").count()
    with_frequency = lookup_join(
        item_shingles,
        frequencies,
        items.metrics["shingles"],
        ["hash"],
        ["item"],
        sizes=frequencies,
    )
    return (
        with_frequency.groupBy("item")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, hash))).hash AS rarest_first"
            ),
            F.expr("int(count(*)) AS size"),
            F.expr(f"count_if(count > {_MAX_ITEMS_PER_SHINGLE}) AS common"),
        )
        .selectExpr(
            "*",
            f"greatest(ceil({sql_double_literal(threshold)} * size - 1e-9), 1) AS shared",
            "int(least(common, shared - 1)) AS left_out",
        )
        .selectExpr(
            "item",
            "size",
            "shared - left_out AS needed",
            "sort_array(slice(rarest_first, 1, size - left_out)) AS hashes",
        )
    )


def _verified(
    texts: DataFrame, shingles: str, candidates: Snapshot, items: Snapshot
) -> DataFrame:
    """Compute each candidate pair's containment. Only shingles found in some item are shuffled, never the text."""
    num_pairs = candidates.metrics["pairs"]
    num_entries = items.metrics["shingles"]
    candidate_docs = prefilter_by_band(
        *(df.withColumn("band", F.xxhash64("key")) for df in (texts, candidates.rows)),
        num_pairs,
    )
    doc_shingles = candidate_docs.selectExpr(
        "key", f"explode_outer({shingles}) AS band"
    )
    filtered_shingles = prefilter_by_band(
        doc_shingles, items.rows.selectExpr("explode(wanted) AS band"), num_entries
    ).distinct()
    item_shingles = lookup_join(
        candidates.rows, items.rows, num_entries, ["item"], ["key"]
    ).selectExpr(
        "key",
        "item",
        "item_id",
        "size(wanted) AS item_shingles",
        "explode(wanted) AS band",
    )
    overlap = (
        item_shingles.join(filtered_shingles, ["key", "band"], "left_semi")
        .groupBy("key", "item", "item_id", "item_shingles")
        .count()
    )
    containment = "count / item_shingles AS containment"
    return overlap.selectExpr(
        "key", "item_id", "int(count) AS shared_shingles", "item_shingles", containment
    )


def _max_union_size(threshold: float) -> str:
    """Return SQL for the maximum shingle union size of a document in partition `part` and an item it contains."""
    return f"(pow(4, part) / {sql_double_literal(threshold)})"


def _max_miss_probability(num_shared: str, recall: float) -> str:
    """Return SQL for the maximum per-shingle miss probability at which `num_shared` shingles still achieve `recall`."""
    return f"pow({sql_double_literal(1 - recall)}, 1 / {num_shared})"


def _bin_bits(min_shared: int, threshold: float, recall: float) -> str:
    """Return SQL for the number of low-order hash bits that one bin spans in partition `part`."""
    num_bins = f"{_max_union_size(threshold)} / (2 * {_max_miss_probability(str(min_shared), recall)})"
    return f"int(greatest(64 - ceil(log2({num_bins})), 1))"


def _min_hash_per_bin(shingle_sets: DataFrame, bin_bits: str) -> DataFrame:
    """Return one row per non-empty bin of the sorted `hashes` array, with its zero-based `bin` and `band` join key."""
    exploded = shingle_sets.selectExpr("*", f"{bin_bits} AS bits").selectExpr(
        "*", "posexplode_outer(hashes) AS (place, hash)"
    )
    first_in_bin = "place = 0 OR shiftright(hash, bits) != shiftright(get(hashes, place - 1), bits)"
    return exploded.filter(first_in_bin).selectExpr(
        "*", "shiftrightunsigned(hash, bits) AS bin", "hash ^ part AS band"
    )


def _document_bands(hashed_docs: DataFrame, bin_bits: str) -> DataFrame:
    """Compute each document's full signature, using the bin width of its size partition."""
    partitioned = hashed_docs.selectExpr(
        "*", "greatest(ceil(log2(size(hashes) + 1) / 2), 1) AS part"
    )
    return _min_hash_per_bin(partitioned, bin_bits).select("key", "band")


def _item_bands(
    items: DataFrame, bin_bits: str, threshold: float, recall: float
) -> DataFrame:
    """Compute each item's signature per size partition that could contain it, keeping only the bands `recall` needs."""
    partitioned = items.selectExpr(
        "*", f"explode(sequence(1L, {_NUM_SIZE_PARTITIONS}L)) AS part"
    )
    num_bins = "pow(2, 64 - bits)"
    union_size = _max_union_size(threshold)
    num_bands = f"{num_bins} * (1 - {_max_miss_probability('needed', recall)}) / (1 - {union_size} / (2 * {num_bins}))"
    signatures = _min_hash_per_bin(
        partitioned.filter(f"size <= {union_size}"), bin_bits
    )
    return signatures.filter(f"bin < {num_bands}").select("item", "band")
