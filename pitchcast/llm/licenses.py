"""License detection: retrieve templates with MinHash LSH over sliding windows, then verify by shingle containment.

Recall guarantee: a passage that matches a template of m shingles shares c >= threshold * m of them. The union of the
template and the windows containing those c shingles has at most m + c * (window - 1) shingles. If the minimum of that
union under a hash function is a shared shingle, it is the MinHash of both the template and a window, so the band
collides. The collision probability is at least 1 / (window - 1 + 1 / threshold), regardless of template size or edit
distribution, and `compute_num_bands` picks enough independent bands to reach the target recall. Each band is a single
MinHash, because a three-word notice is too small a fraction of any window to collide reliably on two.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal, sql_string_literal
from pitchcast.llm.band_search import find_candidates
from pitchcast.llm.corpus import document_key, select_id_and_text, join_on_document_key
from pitchcast.llm.license_notices import EXTENDED_BY, NOTICES, DISTINCTIVE_PHRASES
from pitchcast.llm.shingles import (
    group_by_shingle_length,
    sql_let,
    normalized_words,
    shingle_hashes,
)
from pitchcast.operators.skew import lookup_join
from pitchcast.runtime import Snapshot, snapshot

# A clause extends a notice if it starts within _MAX_CLAUSE_DISTANCE words of the notice's start. Templates with fewer
# than _TAG_SHINGLES shingles are tags that only name a license, and can neither extend nor be extended.
_MAX_CLAUSE_DISTANCE = 150
_TAG_SHINGLES = 10


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in license notices as a DataFrame with `license` and `text` columns."""
    rows = ", ".join(
        f"({sql_string_literal(name)}, {sql_string_literal(text)})"
        for name, text in NOTICES
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS notices(license, text)")


def compute_num_bands(window: int, threshold: float, recall: float) -> int:
    """Return the number of bands needed to retrieve a worst-case match with probability `recall`."""
    collision_probability = 1 / (window - 1 + 1 / threshold)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    *,
    shingle_words: int = 3,
    threshold: float = 0.8,
    window: int = 8,
    stride: int = 6,
    recall: float = 0.9999,
    min_words: int | None = None,
    distinctive_phrases: Sequence[str] = DISTINCTIVE_PHRASES,
    extended_by: Mapping[str, str] = EXTENDED_BY,
) -> DataFrame:
    """Return one row per document and detected license: `doc_id`, `license`, `containment` and `first_word`.

    `templates` has `license` and `text` columns. A template matches any passage of similar length that contains at
    least `threshold` of its distinct shingles, including all those from `distinctive_phrases`. When passages mostly
    overlap, as with two versions of the same notice, only the best match is kept, including ties. A notice is also
    dropped if it is followed by its `extended_by` clause. A license's remaining passages are ranked by containment,
    then position. The top one provides `containment` (the fraction of template shingles found) and `first_word`
    (zero-based). Windows contain `window` shingles and start every `stride` shingles. Templates shorter than one
    shingle are skipped with a warning, unless `min_words` is lowered to match them in full.

    Null and empty texts match nothing. Duplicate rows count once, and a null id or license is reported as null. Other
    columns are ignored, and empty input returns no rows. Each text is scanned in full within its row, however long,
    which takes roughly a dozen times its size in heap memory.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall < 1
        and 0 < stride < window
        and shingle_words > 0
    ):
        raise ValueError(
            "Need a threshold in (0, 1], a recall in (0, 1), overlapping windows and positive shingles"
        )
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    texts = select_id_and_text(docs)
    matches = []
    search_radius = _MAX_CLAUSE_DISTANCE
    for shingle_length, template_group in group_by_shingle_length(
        templates, shingle_words, min_words
    ).items():
        shingles_sql = shingle_hashes(normalized_words("text"), shingle_length)
        prepared = _prepare_templates(template_group, shingles_sql, distinctive_phrases)
        candidates = _retrieve_candidates(
            texts,
            shingles_sql,
            prepared,
            compute_num_bands(window, threshold, recall),
            window,
            stride,
        )
        matches.append(
            _verified(_pairs(texts, shingles_sql, prepared, candidates), threshold)
        )
        search_radius = max(search_radius, prepared.metrics["longest"])
    return _resolve_overlapping_matches(
        reduce(DataFrame.union, matches), search_radius, extended_by
    )


def _prepare_templates(
    templates: DataFrame, shingles_sql: str, distinctive_phrases: Sequence[str]
) -> Snapshot:
    """Snapshot each distinct `template` with its `license`, its shingles (`wanted`) and their `required` subset."""
    phrase_shingles = f"flatten(transform(array({', '.join(map(sql_string_literal, ['', *distinctive_phrases]))}), text -> {shingles_sql}))"
    shingled = templates.selectExpr(
        "license", f"array_sort(array_distinct({shingles_sql})) AS wanted"
    ).distinct()
    required_shingles = f"array_intersect(wanted, {phrase_shingles}) AS required"
    return snapshot(
        shingled.selectExpr(
            "xxhash64(license, wanted) AS template", "*", required_shingles
        ),
        count=F.count("*"),
        longest=F.expr("coalesce(max(size(wanted)), 0)"),
        shingles=F.expr("coalesce(sum(size(wanted) + size(required) + 1), 0)"),
    )


def _retrieve_candidates(
    texts: DataFrame,
    shingles_sql: str,
    templates: Snapshot,
    num_bands: int,
    window: int,
    stride: int,
) -> Snapshot:
    band_seeds = f"explode(sequence(1L, {num_bands}L)) AS seed"
    index = templates.rows.selectExpr("template", "wanted", band_seeds).selectExpr(
        "template",
        "array_min(transform(wanted, shingle -> xxhash64(shingle ^ seed))) AS band",
    )
    shingle_cols = [f"member{offset}" for offset in range(window)]
    signatures = (
        _build_sliding_windows(
            texts.select(
                document_key().alias("key"), F.expr(f"{shingles_sql} AS shingles")
            ),
            shingle_cols,
            stride,
        )
        .selectExpr("*", band_seeds)
        .selectExpr(
            "key",
            f"least({', '.join(f'xxhash64({name} ^ seed)' for name in shingle_cols)}) AS band",
        )
    )
    return find_candidates(signatures, index, templates.metrics["count"] * num_bands)


def _pairs(
    texts: DataFrame, shingles_sql: str, templates: Snapshot, candidates: Snapshot
) -> DataFrame:
    """Join each candidate template to the `shingles` of its document."""
    templates_per_doc = candidates.rows.groupBy("key").agg(
        F.collect_list("template").alias("templates")
    )
    pairs = (
        join_on_document_key(
            texts, templates_per_doc, candidates.metrics["pairs"], "inner"
        )
        .select("key", "templates", "document.text")
        .selectExpr("key", "templates", f"{shingles_sql} AS shingles")
        .selectExpr("key", "shingles", "explode_outer(templates) AS template")
    )
    template_counts = candidates.rows.groupBy("template").count()
    return lookup_join(
        pairs,
        templates.rows,
        templates.metrics["shingles"],
        ["template"],
        ["key"],
        sizes=template_counts,
    )


def _build_sliding_windows(
    shingled: DataFrame, shingle_cols: list[str], stride: int
) -> DataFrame:
    """Return one row per window, with its shingles in `shingle_cols`. Pad partial windows with the last shingle."""
    starts = f"explode_outer(if(size(shingles) > 0, sequence(0, size(shingles) - 1, {stride}), NULL)) AS start"
    columns = [
        f"shingles[least(start + {offset}, size(shingles) - 1)] AS {name}"
        for offset, name in enumerate(shingle_cols)
    ]
    return (
        shingled.selectExpr("*", starts)
        .filter("start IS NOT NULL")
        .selectExpr("key", *columns)
    )


def _verified(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return every passage that meets the containment threshold, per document and candidate template.

    A passage starts at a shared shingle and spans up to the template length divided by `threshold`.
    """
    starts = "filter(sequence(0, size(shingles) - 1), place -> array_contains(shared, shingles[place]))"
    matched_shingles = f"array_intersect(wanted, slice(shingles, place + 1, int(ceil(size(wanted) / {sql_double_literal(threshold)}))))"
    containment = sql_let(
        "held",
        matched_shingles,
        "if(size(array_except(required, held)) = 0, size(held) / size(wanted), 0)",
    )
    passages = f"transform({starts}, place -> struct({containment} AS containment, place AS first_word))"
    matching_passages = f"filter({passages}, passage -> passage.containment >= {sql_double_literal(threshold)})"
    meets_threshold = f"size(shared) / size(wanted) >= {sql_double_literal(threshold)}"
    matches_sql = sql_let(
        "shared",
        "array_intersect(shingles, wanted)",
        f"if({meets_threshold}, {matching_passages}, NULL)",
    )
    matches = pairs.selectExpr(
        "key", "license", "size(wanted) AS length", f"inline_outer({matches_sql})"
    )
    return matches.filter("first_word IS NOT NULL")


def _resolve_overlapping_matches(
    matches: DataFrame, search_radius: int, extended_by: Mapping[str, str]
) -> DataFrame:
    """Return the best match per document and license after dropping superseded matches.

    A match is superseded if another extends it or a better one covers more than half of it. Only matches that start
    within `search_radius` words of each other are compared.
    """
    overlap = "least(first_word + length, b.first_word + b.length) - greatest(first_word, b.first_word)"
    drop_conditions = [f"b.containment > containment AND 2 * ({overlap}) > length"] + [
        f"license = {sql_string_literal(base_license)} AND b.license = {sql_string_literal(extended_license)}"
        f" AND b.first_word - first_word BETWEEN length AND {_MAX_CLAUSE_DISTANCE}"
        f" AND least(length, b.length) >= {_TAG_SHINGLES}"
        for base_license, extended_license in extended_by.items()
    ]
    window_spec = f"(PARTITION BY key ORDER BY first_word RANGE BETWEEN {search_radius} PRECEDING AND {search_radius} FOLLOWING)"
    return (
        matches.distinct()
        .selectExpr(
            "*",
            f"collect_list(struct(license, length, containment, first_word)) OVER {window_spec} AS nearby",
        )
        .filter(f"exists(nearby, b -> {' OR '.join(drop_conditions)}) IS NOT TRUE")
        .groupBy("key", "license")
        .agg(F.expr("max(struct(containment, -first_word AS ahead)) AS best"))
        .selectExpr(
            "key.doc_id", "license", "best.containment", "-best.ahead AS first_word"
        )
    )
