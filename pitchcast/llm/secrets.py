"""Secret scanning that uses corpus-wide counts to distinguish copied examples from real credentials.

Regex patterns find candidates, and the distinct repositories and owners are counted for each candidate's hash. A value
shared by many owners is a copied example, while a random-looking value with a single owner is probably live.
Raw credentials are never shuffled or stored, only their SHA-256 hashes.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import quote_identifier, sql_string_literal
from pitchcast.llm.corpus import document_key, select_id_and_text, join_on_document_key
from pitchcast.llm.shingles import sql_let
from pitchcast.operators.skew import salted_join
from pitchcast.runtime import materialize, scratch_scope, snapshot


@dataclass(frozen=True)
class SecretPattern:
    """A regular expression whose leftmost, non-overlapping matches are candidate secrets.

    A span covers the whole match, and capture group `group` is the credential. Matches whose credential is shorter
    than `min_length` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Always reported. Pattern order breaks ties between spans with the same start offset.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Broader patterns, reported unless the match is a copied example or placeholder: vendor-prefixed tokens, JSON web
# tokens, passwords in URLs, and any long string that mixes uppercase, lowercase and digits.
EXTENDED_PATTERNS = (
    SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    SecretPattern(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 8),
    SecretPattern("opaque", r"[A-Za-z0-9+/_-]{24,}={0,2}"),
)
_PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|0{8}|12345678"


def find_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return `doc_id` and a `secrets` array for each row of `docs`, with secrets ordered by start and then kind.

    Each element has `start` and `end` (code points, end exclusive), `kind`, `base` (whether it matched one of the
    `BASE_PATTERNS`), `secret_sha256`, the number of `owners` and `repositories` it appears in, and a `verdict`:

    - `example`: appears in at least `example_owners` owners and `example_repositories` repositories;
    - `placeholder`: otherwise, if it does not look random;
    - `live`: otherwise, if it has a single owner;
    - `shared`: anything else, such as a secret in a forked repository.

    `owner` and `repository` are column names in `docs`; null counts as a distinct value. Null or empty text has no
    secrets. Duplicate rows are each reported but counted once. Other columns are ignored, and empty input returns
    no rows. Each text is scanned whole, so a very long one needs a few times its size in heap memory.
    """
    doc_keys, findings = _scan(
        docs, owner, repository, example_owners, example_repositories
    )
    fields = "start, end, kind, base, secret_sha256, owners, repositories, verdict"
    secrets_by_row = findings.groupBy("row").agg(
        F.expr(f"sort_array(collect_list(struct(start, rank, struct({fields}) AS s)))")
    )
    return doc_keys.join(
        secrets_by_row.toDF("row", "ordered"), "row", "left"
    ).selectExpr("key.doc_id", "coalesce(ordered.s, array()) AS secrets")


def format_spans(secrets: Column) -> Column:
    """Format secrets as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
        ",",
    )


def redact_secrets(
    docs: DataFrame,
    *,
    verdicts: Collection[str] = ("live", "shared", "placeholder"),
    marker: str = "[REDACTED]",
    length: str | None = None,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return all rows and columns of `docs`, redacting spans whose `find_secrets` verdict is in `verdicts`.

    Widely copied examples are not real secrets, so they are kept by default. Overlapping spans share one `marker`.
    Rows without secrets, including those with null text, are unchanged. `length` optionally names a character count
    column to update after redaction. Redacting a text uses about 60 bytes of heap memory per character.
    """
    with scratch_scope() as keep:
        _, findings = _scan(
            docs, owner, repository, example_owners, example_repositories
        )
        preceding_window = "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        spans = (
            findings.filter(F.col("verdict").isin(*verdicts))
            .select("key", "start", "end")
            .distinct()
        )
        spans = spans.selectExpr(
            "*", f"coalesce(max(end) OVER ({preceding_window}), 0) AS resume"
        )
        edits = spans.groupBy("key").agg(
            F.expr(
                "sort_array(collect_list(struct(resume, start)) FILTER (WHERE start >= resume)) AS gaps"
            ),
            F.expr("max(end) AS tail"),
        )
        edits_snapshot = keep(
            snapshot(edits, gaps=F.expr("coalesce(sum(size(gaps)), 0)"))
        )

    slices_sql = "transform(gaps, gap -> array_join(slice(chars, gap.resume + 1, gap.start - gap.resume), ''))"
    segments_sql = sql_let("chars", "split(document.text, '')", slices_sql)
    redacted_sql = f"array_join(array_append({segments_sql}, substr(document.text, tail + 1)), {sql_string_literal(marker)})"
    redacted_docs = join_on_document_key(
        docs, edits_snapshot.rows, edits_snapshot.metrics["gaps"], "left"
    ).selectExpr("document", f"if(gaps IS NULL, NULL, {redacted_sql}) AS text")
    updated_document = F.col("document").withField("text", F.col("text"))
    if length is not None:
        updated_document = updated_document.withField(
            quote_identifier(length),
            F.length("text").cast(docs.schema[length].dataType),
        )
    document = F.when(F.isnull("text"), F.col("document")).otherwise(updated_document)
    return redacted_docs.select(document.alias("document")).select("document.*")


def _scan(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int,
    example_repositories: int,
) -> tuple[DataFrame, DataFrame]:
    """Scan the texts once, returning each document's `row` id and key, and one finding per reported span."""
    ownership_cols = F.col(quote_identifier(owner)).alias("owner"), F.col(
        quote_identifier(repository)
    ).alias("repository")
    scanned = materialize(
        select_id_and_text(docs, *ownership_cols).select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("key"),
            "owner",
            "repository",
            F.concat(
                *(
                    F.expr(_extract_matches(pattern, rank))
                    for rank, pattern in enumerate(_PATTERNS)
                )
            ).alias("matches"),
        )
    )
    matches = scanned.selectExpr("* EXCEPT (matches)", "inline(matches)")
    end_sql = "int(sum(gap + length) OVER (PARTITION BY row, rank ORDER BY place))"
    with_offsets = matches.selectExpr("*", f"{end_sql} AS end").filter(
        "secret_sha256 IS NOT NULL"
    )
    candidates = materialize(
        with_offsets.selectExpr(
            "* EXCEPT (gap, length, place)", "end - length AS start"
        )
    )

    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("secret_sha256", "owner").count()
    ownership_counts = repos_per_owner.groupBy("secret_sha256").agg(
        F.expr("count(*) AS owners"), F.expr("sum(count) AS repositories")
    )
    verdict_sql = f"""CASE WHEN owners >= {example_owners} AND repositories >= {example_repositories} THEN 'example'
        WHEN NOT looks_random THEN 'placeholder' WHEN owners = 1 THEN 'live' ELSE 'shared' END"""
    classified = salted_join(
        candidates, ownership_counts, ["secret_sha256"], ["row"]
    ).selectExpr(
        "*", f"rank < {len(BASE_PATTERNS)} AS base", f"{verdict_sql} AS verdict"
    )
    return scanned.select("row", "key"), classified.filter(
        "base OR verdict IN ('live', 'shared')"
    )


def _extract_matches(pattern: SecretPattern, rank: int) -> str:
    """Build SQL that extracts all matches in `text`, each with the `gap` since the previous match.

    Matches that fail `min_length` get a null hash, but are included so that later offsets stay correct.
    """
    regex = sql_string_literal(pattern.regex)
    match_sql = f"""struct(
        {rank} AS rank, {sql_string_literal(pattern.kind)} AS kind, place, length(gaps[place]) AS gap, length(hit) AS length,
        if(length(value) >= {pattern.min_length}, sha2(value, 256), NULL) AS secret_sha256,
        {_looks_random("value", both_cases=pattern.kind == "opaque")} AS looks_random)"""
    value_sql = (
        f"regexp_extract(hit, {regex}, {pattern.group})" if pattern.group else "hit"
    )
    match_array_sql = sql_let(
        "gaps",
        f"split(text, {regex})",
        f"transform(hits, (hit, place) -> {sql_let('value', value_sql, match_sql)})",
    )
    return sql_let(
        "hits",
        f"regexp_extract_all(text, {regex}, 0)",
        f"if(size(hits) = 0, array(), {match_array_sql})",
    )


def _looks_random(value_sql: str, both_cases: bool) -> str:
    """Build SQL that checks a value mixes letters and digits, has 6+ distinct characters and is not a placeholder."""
    required_classes = (
        ("[0-9]", "[a-z]", "[A-Z]") if both_cases else ("[0-9]", "[A-Za-z]")
    )
    has_classes_sql = " AND ".join(
        f"{value_sql} RLIKE '{char_class}'" for char_class in required_classes
    )
    return f"({has_classes_sql} AND size(array_distinct(split({value_sql}, ''))) >= 6 AND {value_sql} NOT RLIKE {sql_string_literal(_PLACEHOLDER_PATTERN)})"
