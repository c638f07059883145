"""SQL expressions for word tokenization and shingling, for operators that run entirely in the JVM."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from pitchcast.functions.columns import sql_string_literal

logger = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Normalized words are runs of letters, marks and digits, so matching ignores case, punctuation, comment markers and
# line breaks. In scripts written without spaces, each character counts as a word.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
NORMALIZED_WORD_PATTERN = (
    rf"[{_CJK_RANGES}]|[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+"
)


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def normalized_words(text_sql: str) -> str:
    """Build SQL that extracts the lowercase `NORMALIZED_WORD_PATTERN` matches of a text. Null gives an empty array."""
    return f"regexp_extract_all(lower(coalesce({text_sql}, '')), {sql_string_literal(NORMALIZED_WORD_PATTERN)}, 0)"


def shingle_hashes(words_sql: str, length: int) -> str:
    """Build SQL for the 64-bit hash of each `length`-word shingle, in order. Too few words give an empty array."""
    hash_args_sql = ", ".join(
        ["_first", *(f"_words[_place + {offset}]" for offset in range(1, length))]
    )
    first_words_sql = f"slice(_words, 1, greatest(size(_words) - {length - 1}, 0))"
    return sql_let(
        "_words",
        words_sql,
        f"transform({first_words_sql}, (_first, _place) -> xxhash64({hash_args_sql}))",
    )


def find_short_patterns(patterns: DataFrame, min_words: int) -> DataFrame:
    """Return the benchmark items or license templates that a search skips for having fewer than `min_words` words."""
    return patterns.filter(f"size({normalized_words('text')}) < {max(min_words, 1)}")


def group_by_shingle_length(
    patterns: DataFrame, shingle_words: int, min_words: int | None
) -> dict[int, DataFrame]:
    """Group search patterns by shingle length in words. A `text` shorter than `shingle_words` is a single shingle.

    Patterns under `min_words` (default `shingle_words`) are skipped with a warning; `find_short_patterns` lists them.
    """
    min_words = shingle_words if min_words is None else max(min_words, 1)
    word_count_sql = f"size({normalized_words('text')})"
    length_sql = sql_let(
        "_count",
        word_count_sql,
        f"if(_count < {min_words}, 0, least(_count, {shingle_words}))",
    )
    counts = dict(
        patterns.selectExpr(f"{length_sql} AS length")
        .groupBy("length")
        .count()
        .collect()
    )
    if skipped_count := counts.pop(0, 0):
        logger.warning(
            "%d texts have fewer than min_words = %d words and are not searched for",
            skipped_count,
            min_words,
        )
    return {
        length: patterns.filter(f"{length_sql} = {length}")
        for length in sorted(counts or [shingle_words])
    }
