"""String functions. Positions are 1-based and count code points. Search strings are literals, not patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.columns import ColumnOrName, as_column


def str_concat(*values: ColumnOrName) -> Column:
    """Concatenate the values as strings. Nulls are skipped, so the result is never null."""
    return F.concat_ws("", *(as_column(value).cast("string") for value in values))


def str_length(value: ColumnOrName) -> Column:
    """Return the number of characters in the value cast to a string."""
    return F.length(as_column(value).cast("string"))


def str_position(text: ColumnOrName, substring: str | Column) -> Column:
    """Return the position of the first occurrence of `substring`, or 0 if it is not found."""
    return F.position(F.lit(substring), text)


def str_replace(text: ColumnOrName, old: str | Column, new: str | Column) -> Column:
    """Replace every occurrence of `old` with `new`."""
    return F.replace(text, F.lit(old), F.lit(new))


def str_right(text: ColumnOrName, length: int | Column) -> Column:
    """Return the last `length` characters. A negative length drops that many from the start instead."""
    length = F.lit(length)
    return F.when(length < 0, F.substr(text, 1 - length)).otherwise(
        F.right(text, length)
    )


def str_split_part(
    text: ColumnOrName, delimiter: str | Column, part: int | Column
) -> Column:
    """Split on `delimiter` and return field number `part`, or '' if it is out of range."""
    return F.split_part(text, F.lit(delimiter), F.lit(part))


def hash_md5(value: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the value as a UTF-8 string, preserving nulls."""
    return F.md5(as_column(value).cast("string"))


def surrogate_key(*values: ColumnOrName) -> Column:
    """Generate a surrogate key as the MD5 of the values joined by '-', treating null as ''.

    Keys match those from other databases for integers, strings and dates, but not doubles, whose formatting differs.
    """
    string_cols = (
        F.coalesce(as_column(value).cast("string"), F.lit("")) for value in values
    )
    return hash_md5(F.concat_ws("-", *string_cols))
