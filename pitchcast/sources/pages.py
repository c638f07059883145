"""Extract JSON documents from stored web pages.

A league page, `/league/NAME/YEAR`, contains the season's match list. A match page, `/match/ID`, contains its shots.
Both are embedded in a script element as `var NAME = JSON.parse('...')`.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_string_literal
from pitchcast.runtime import limit_arrow_batch_size

MATCHES, SHOTS = "matches", "shots"
STATUSES = OK, NO_DATA, BAD_JSON, OTHER_PAGE = "ok", "no_data", "bad_json", "other_page"

# URL path suffix, JavaScript variable name and expected JSON type for each document kind.
_URL_PATH_PATTERNS = {MATCHES: r"/league/([^/?#]+/[0-9]+)", SHOTS: r"/match/([0-9]+)"}
_SCRIPT_VARIABLES = {MATCHES: "datesData", SHOTS: "shotsData"}
_JSON_TYPES = {MATCHES: list, SHOTS: dict}


def with_page_keys(pages: DataFrame) -> DataFrame:
    """Add `kind` and `doc_key` ('LEAGUE/SEASON' or the match id) parsed from the URL. Both are null for other pages."""
    key_exprs = {
        kind: rf"nullif(regexp_extract(url, r'^[^?#]*{path_pattern}/?(?:[?#]|\z)'), '')"
        for kind, path_pattern in _URL_PATH_PATTERNS.items()
    }
    when_clauses = " ".join(
        f"WHEN {key} IS NOT NULL THEN '{kind}'" for kind, key in key_exprs.items()
    )
    return pages.selectExpr(
        "*",
        f"CASE {when_clauses} END AS kind",
        f"coalesce({', '.join(key_exprs.values())}) AS doc_key",
    )


def filter_season_pages(keyed_pages: DataFrame) -> DataFrame:
    """Filter to league pages and add the `league` and `season` names parsed from `doc_key`."""
    return with_season_names(keyed_pages.filter(f"kind = '{MATCHES}'"))


def with_season_names(keyed_pages: DataFrame) -> DataFrame:
    """Add `league` and `season` parsed from `doc_key`. They are only meaningful for league pages."""
    return keyed_pages.selectExpr(
        "*",
        "substring_index(doc_key, '/', 1) AS league",
        "substring_index(doc_key, '/', -1) AS season",
    )


def extract_documents(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with `kind`, `doc_key`, `status` and `payload` (null unless the status is 'ok').

    Invalid pages get an error status and never fail the job. Also supports streaming DataFrames.
    The HTML stays in the JVM. Only the extracted string literal goes to an Arrow UDF, since Spark has no built-in to
    decode JavaScript escapes or strictly validate JSON. `limit_arrow_batch_size` caps the session's Arrow batch size.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def decode(kinds: pa.Array, literals: pa.Array) -> pa.Array:
        results = [
            _decode_payload(kind.as_py(), literal.as_py())
            for kind, literal in zip(kinds, literals, strict=True)
        ]
        return pa.array(
            results, pa.struct({"status": pa.string(), "payload": pa.string()})
        )

    # Marked nondeterministic only to stop a downstream filter on status from evaluating the UDF twice.
    decode_udf = F.arrow_udf(
        decode, "struct<status: string, payload: string>"
    ).asNondeterministic()
    when_clauses = (
        f"WHEN '{kind}' THEN regexp_extract(html, {sql_string_literal(_literal_pattern(kind))})"
        for kind in _SCRIPT_VARIABLES
    )
    # A plain projection would be collapsed into the UDF operator, which would then buffer entire pages.
    literal_expr = (
        f"explode_outer(array(CASE kind {' '.join(when_clauses)} END)) AS literal"
    )
    literals_df = with_page_keys(pages).selectExpr("* EXCEPT (html)", literal_expr)
    return literals_df.withColumn("found", decode_udf("kind", "literal")).selectExpr(
        "* EXCEPT (literal, found)", "found.*"
    )


def get_latest_pages(documents: DataFrame, *key: str) -> DataFrame:
    """Return the latest row per key by `fetched_at`, breaking ties by the highest `fetch_id`.

    Spark keeps only the top row per key in each partition before the shuffle, so frequent fetches do not cause skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY fetched_at DESC, fetch_id DESC)"
    return (
        documents.selectExpr("*", f"{row_number_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )


def filter_valid_pages(documents: DataFrame) -> DataFrame:
    return documents.filter(f"status = '{OK}'")


def get_rejected_pages(documents: DataFrame) -> DataFrame:
    """Return one row per fetch that produced no document, with its status as the `reason`."""
    rejected_df = documents.filter(f"status != '{OK}'")
    return rejected_df.selectExpr(
        "fetch_id", "url", "fetched_at", "status AS reason"
    ).distinct()


def _decode_payload(kind: str | None, literal: str | None) -> tuple[str, str | None]:
    if kind is None:
        return OTHER_PAGE, None
    if not literal:
        return NO_DATA, None
    try:
        text = _collapse_whitespace(_unescape(literal[1:-1]))
        document = json.loads(text, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return BAD_JSON, None
    return (OK, text) if isinstance(document, _JSON_TYPES[kind]) else (BAD_JSON, None)


def _literal_pattern(kind: str) -> str:
    """Build a regex capturing the first literal assigned to the kind's variable in a script element, including quotes.

    Possessive quantifiers prevent backtracking, so matching takes linear time and a shallow stack for any page size.
    """
    assignment_pattern = rf"var\s+{_SCRIPT_VARIABLES[kind]}\s+=\s+JSON\.parse\((?=')"
    prefix_pattern = rf"(?:[^<v]++|(?!(?i:</?script\b)|{assignment_pattern})[<v])*+"
    return rf"(?U)<(?i:script)\b[^>]*+>{prefix_pattern}{assignment_pattern}('(?:[^']++|'(?!\)))*+')\)"


def _unescape(literal: str) -> str:
    """Decode one level of backslash escapes. Non-Latin-1 characters are preserved by escaping them first."""
    text = literal.encode("latin-1", "backslashreplace").decode("unicode_escape")
    # JavaScript escapes characters above U+FFFF as surrogate pairs, which a UTF-16 round trip recombines.
    return (
        text
        if text.isascii()
        else text.encode("utf-16", "surrogatepass").decode("utf-16")
    )


def _collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space. Sentinel dots stop `split` from trimming the ends."""
    return " ".join(f".{text}.".split())[1:-1]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
