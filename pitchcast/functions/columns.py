"""Column expression helpers and safe casts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote text as a SQL string literal. Braces are escaped to prevent Spark's `${variable}` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def sql_double_literal(number: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"{float(number)!r}D"


def safe_cast(value: ColumnOrName, data_type: str) -> Column:
    """Cast to `data_type`, returning null if the value cannot be converted."""
    return as_column(value).try_cast(data_type)


def bool_to_text(value: ColumnOrName) -> Column:
    """Convert a boolean to 'true' or 'false', preserving nulls."""
    return as_column(value).cast("boolean").cast("string")


def lexicographic_min(*names: str) -> Column:
    """Aggregate to a struct of the named columns from the first row when ordered by those columns, nulls last."""
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in names)
    return F.expr(f"min_by(struct({', '.join(names)}), struct({sort_keys}))")
