"""URL parsing by string splitting. The scheme is optional, nothing is percent-decoded and fragments are kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.columns import ColumnOrName
from pitchcast.functions.text import str_replace, str_split_part


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text after the scheme and before the first '/' or '?'."""
    return F.regexp_extract(_strip_scheme(url), r"^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first '/' and the next '?'. A bare host with no query returns the host itself."""
    schemeless_url = _strip_scheme(url)
    return F.when(
        schemeless_url.rlike("[/?]"), F.regexp_extract(schemeless_url, r"/([^?]*)", 1)
    ).otherwise(schemeless_url)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value between the first `name=` and the next '&', or null if it is empty or missing.

    This also matches longer parameter names that end in `name`.
    """
    return F.nullif(
        F.substring_index(str_split_part(url, f"{name}=", 2), "&", 1), F.lit("")
    )


def _strip_scheme(url: ColumnOrName) -> Column:
    return str_replace(str_replace(url, "http://", ""), "https://", "")
