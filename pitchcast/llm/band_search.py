"""Matching the MinHash bands of a corpus against an index of any size, with SQL functions only.

A corpus has about as many bands as words, or more, and hardly any of them are in the index. So they must not be
shuffled to find that out. A small index is broadcast. A large one is first reduced to a blocked Bloom filter (Putze,
Sanders and Singler, 2007) of bounded size, and only the bands that pass it go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.skew import fits_broadcast, lookup_join
from pitchcast.runtime import Snapshot, materialize, scratch_scope, snapshot

# The filter is broadcast as pages of 64-bit words, 32 MiB at most. Up to 16 million entries it passes under 1 % of
# the bands that are not in the index. Beyond that it passes more of them, and still every one that is.
MAX_PAGES = 1 << 13
_WORDS_PER_PAGE = 512
_ENTRIES_PER_WORD = 4
_BITS_PER_ENTRY = 4


def find_candidates(signatures: DataFrame, index: DataFrame, entries: int) -> Snapshot:
    """The distinct, counted `pairs` of a document's `key` and a row of `index` that have a `band` in common.

    `signatures` has `key` and `band`. `index` has at most `entries` rows of `band` and the columns to be retrieved.
    """
    with scratch_scope() as keep:
        if not fits_broadcast(entries):
            signatures = materialize(
                bloom_filter_signatures(signatures, index, entries).distinct()
            )
        collisions = lookup_join(signatures, index, entries, ["band"], ["key"])
        return keep(snapshot(collisions.drop("band").distinct(), pairs=F.count("*")))


def bloom_filter_signatures(
    signatures: DataFrame, index: DataFrame, entries: int, how: str = "left_semi"
) -> DataFrame:
    """Without shuffling them: all rows of `signatures` whose `band` is in `index`, and a few others.

    With `how` as 'left_anti', the rest.
    """
    words = (
        min(entries // (_ENTRIES_PER_WORD * _WORDS_PER_PAGE) + 1, MAX_PAGES)
        * _WORDS_PER_PAGE
    )
    blank = index.sparkSession.range(words).selectExpr("id AS word", "0L AS bits")
    filled = _with_bloom_positions(index, words).select("word", "bits").union(blank)
    pages = (
        filled.groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy(F.expr(f"word DIV {_WORDS_PER_PAGE} AS page"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS contents"))
    )
    passes = f"page = word DIV {_WORDS_PER_PAGE} AND (contents[int(word % {_WORDS_PER_PAGE})] & bits) = bits"
    return (
        _with_bloom_positions(signatures, words)
        .join(F.broadcast(pages), F.expr(passes), how)
        .drop("word", "bits")
    )


def prefilter_by_band(rows: DataFrame, index: DataFrame, entries: int) -> DataFrame:
    """Like `possible_members`, but an index that is small enough is broadcast itself."""
    if fits_broadcast(entries):
        return rows.join(F.broadcast(index.select("band")), "band", "left_semi")
    return bloom_filter_signatures(rows, index, entries)


def _with_bloom_positions(bands: DataFrame, words: int) -> DataFrame:
    """Add the `word` of the filter that stands for each band, and the `bits` in it. A minimum is rehashed first."""
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(mixed, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_ENTRY)
    )
    return bands.selectExpr("*", "xxhash64(band) AS mixed").selectExpr(
        "* EXCEPT (mixed)",
        f"shiftrightunsigned(mixed, {6 * _BITS_PER_ENTRY}) % {words} AS word",
        f"{bits} AS bits",
    )
