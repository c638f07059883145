"""Document fingerprints as Merkle trees over paragraphs and sections, built with SQL functions only.

Paragraphs are delimited by newlines, and the SHA-256 of each is a leaf. A section ends after an empty paragraph, and
also after one in eight other paragraphs, selected by hash. With this content-defined chunking, texts without blank
lines still have sections, and inserting a paragraph shifts no later boundary. A section hashes its leaves and the root
hashes the sections. Equal roots mean equal texts; otherwise only the differing subtrees need to be traversed.
Comparisons need only the trees, not the texts.

A text with one long paragraph has a single leaf, which changes on any edit. For such texts, a tree can also store
64-bit hashes of each paragraph's *sentences*, so comparisons go one level deeper. This does not affect the root hash.

Each tree is built within its row, in time linear in the text length. It uses about three times the text's size during
construction, and about 100 bytes per paragraph and 30 per sentence afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import quote_identifier, sql_string_literal
from pitchcast.llm.band_search import prefilter_by_band
from pitchcast.llm.corpus import select_id_and_text
from pitchcast.llm.shingles import sql_let
from pitchcast.runtime import snapshot

# A paragraph ends its section if its hex digest sorts below this value.
_SECTION_END = "2"
# A sentence ends after a full stop, question or exclamation mark followed by a space, or after their CJK equivalents.
_SENTENCE_ENDS = (". ", "? ", "! ", "。", "？", "！")


def merkle_tree(text_col: str = "text", sentences: bool = False) -> Column:
    """Build the Merkle tree of a text column: `root`, `n_chars` and `sections`, each with a `hash` and `paragraphs`.

    Each paragraph has a `hash` and `n_chars`. Hashes are lower-case hex digests. Each level uses its own prefix letter
    for domain separation, so no text can be mistaken for an internal node. Null is treated as an empty text, which has
    one empty paragraph. If requested, each paragraph also has `sentences` that cover it without gaps, each with a
    `hash` and `n_chars`.
    """
    leaf_fields = "sha2('P' || _line, 256) AS hash, length(_line) AS n_chars"
    if sentences:
        sentence_struct = (
            "struct(xxhash64(_sentence) AS hash, length(_sentence) AS n_chars)"
        )
        leaf_fields += f", transform({_split_sentences('_line')}, _sentence -> {sentence_struct}) AS sentences"
    leaves = f"transform(split(_text, '\\n'), _line -> struct({leaf_fields}))"
    is_section_end = f"_leaves[_end - 1].n_chars = 0 OR _leaves[_end - 1].hash < '{_SECTION_END}' OR _end = size(_leaves)"
    ends = f"filter(sequence(1, size(_leaves)), _end -> {is_section_end})"
    start = "coalesce(get(_ends, _number - 1), 0)"
    leaf_groups = f"transform(_ends, (_end, _number) -> slice(_leaves, {start} + 1, _end - {start}))"
    sections = f"transform({leaf_groups}, _part -> struct({_parent_hash('S', '_part')} AS hash, _part AS paragraphs))"
    tree = f"struct({_parent_hash('D', '_sections')} AS root, bigint(length(_text)) AS n_chars, _sections AS sections)"
    tree = sql_let(
        "_leaves", leaves, sql_let("_ends", ends, sql_let("_sections", sections, tree))
    )
    return F.expr(sql_let("_text", f"coalesce({quote_identifier(text_col)}, '')", tree))


def fingerprint_documents(docs: DataFrame, sentences: bool = False) -> DataFrame:
    """Return each row's `doc_id` and the `merkle_tree` of its full text as `tree`, without a shuffle.

    Null ids, duplicate ids and duplicate rows are kept. Other columns are ignored, and empty input returns no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", merkle_tree(sentences=sentences).alias("tree")
    )


def tree_similarity(left_col: str, right_col: str, sentences: bool = False) -> Column:
    """Return the fraction (0 to 1) of two texts' characters that are in paragraphs shared by both trees.

    Shared paragraphs are counted as a multiset intersection. Newlines only count as shared when the roots are equal,
    so only identical texts score 1. With `sentences`, which both trees must include, sentences are compared instead
    of paragraphs, so the unchanged sentences of an edited paragraph still count.
    """
    left_col, right_col = quote_identifier(left_col), quote_identifier(right_col)
    leaves = ", ".join(
        f"transform({_leaves(name, sentences)}, _leaf -> struct(_leaf.hash, {side} AS side, _leaf.n_chars))"
        for side, name in enumerate((left_col, right_col))
    )
    # For each hash, left leaves sort first, and each right leaf then consumes one unmatched left leaf.
    unmatched_count = "if(_leaf.hash = _seen.hash, _seen.spare, 0)"
    shared_chars = f"""aggregate(
        sort_array(concat({leaves})),
        struct({'bigint' if sentences else 'string'}(NULL) AS hash, 0 AS spare, 0L AS shared),
        (_seen, _leaf) -> struct(
            _leaf.hash AS hash,
            {unmatched_count} + 1 - 2 * _leaf.side AS spare,
            _seen.shared + if(_leaf.side = 1 AND {unmatched_count} > 0, _leaf.n_chars, 0) AS shared)).shared"""
    return F.expr(
        f"if({left_col}.root = {right_col}.root, 1D, 2 * {shared_chars} / ({left_col}.n_chars + {right_col}.n_chars))"
    )


def compare_crawls(
    before: DataFrame, after: DataFrame, sentences: bool = False
) -> DataFrame:
    """Compare two stored `fingerprint_documents` results and return the `status` and `likeness` of each `doc_id`.

    The status is 'added', 'removed', 'unchanged' or 'changed', and is determined from the root hashes alone. Added and
    removed documents have a `likeness` of 0. Only the trees of changed documents are shuffled, and they are returned
    as `before` and `after` for `locate_edits`; these are null in other rows. `sentences` is passed to `tree_similarity`.

    Rows with a null id or tree are skipped. Duplicate ids within a crawl resolve to the smallest root, so joins never
    fan out. Other columns are ignored. If one crawl is empty, every document is reported as added or removed.
    """
    crawls = {
        side: crawl.selectExpr(
            "doc_id", f"tree.root AS {side}_root", f"tree AS {side}"
        ).filter(f"doc_id IS NOT NULL AND {side}_root IS NOT NULL")
        for side, crawl in (("before", before), ("after", after))
    }
    roots = (
        crawls["before"]
        .drop("before")
        .unionByName(crawls["after"].drop("after"), allowMissingColumns=True)
    )
    status = """CASE WHEN before_root IS NULL THEN 'added' WHEN after_root IS NULL THEN 'removed'
        WHEN before_root = after_root THEN 'unchanged' ELSE 'changed' END AS status"""
    roots_per_doc = roots.groupBy("doc_id").agg(
        *(F.expr(f"min({side}_root) AS {side}_root") for side in crawls)
    )
    statuses = snapshot(
        roots_per_doc.selectExpr("*", status),
        changed=F.expr("count_if(status = 'changed')"),
    )

    changed = with_trees = statuses.rows.filter("status = 'changed'")
    for side, crawl in crawls.items():
        join_keys = ["doc_id", f"{side}_root"]
        trees, changed_keys = (
            df.withColumn("band", F.xxhash64(*join_keys)) for df in (crawl, changed)
        )
        with_trees = with_trees.join(
            prefilter_by_band(trees, changed_keys, statuses.metrics["changed"])
            .drop("band")
            .dropDuplicates(join_keys),
            join_keys,
        )
    similarity = tree_similarity("before", "after", sentences).alias("likeness")
    with_trees = with_trees.select("doc_id", "status", similarity, "before", "after")
    without_trees = statuses.rows.filter("status != 'changed'")
    without_trees = without_trees.selectExpr(
        "doc_id", "status", "if(status = 'unchanged', 1D, 0D) AS likeness"
    )
    return with_trees.unionByName(without_trees, allowMissingColumns=True)


def locate_edits(
    versions: DataFrame,
    before_col: str = "before",
    after_col: str = "after",
    sentences: bool = False,
) -> DataFrame:
    """Diff the trees in `before_col` and `after_col`, returning paragraphs with a `change` of 'removed' or 'added'.

    Each row has the `doc_id`, zero-based `section` and `paragraph` indices, and `start` and `end` code point offsets
    within its own version. Equal roots are pruned first, then equal sections, so only hashes of changed documents are
    shuffled. Moved content is not an edit. Among identical paragraphs, the last occurrences are reported as the edits.
    A null tree has no paragraphs. Rows are deduplicated by id and both roots; null ids are kept and other columns are
    ignored.

    With `sentences`, which both trees must include, differing paragraphs are compared by sentence, and each row is a
    sentence with no match in the other version's differing paragraphs.
    """
    changed = versions.selectExpr(
        "doc_id",
        f"{quote_identifier(before_col)} AS before",
        f"{quote_identifier(after_col)} AS after",
    )
    changed = changed.filter("NOT before.root <=> after.root")
    changed = changed.selectExpr(
        "struct(doc_id, before.root AS old, after.root AS new) AS pair",
        "before",
        "after",
    )
    sections = (
        changed.dropDuplicates(["pair"])
        .selectExpr(
            "pair",
            "stack(2, 'removed', before.sections, 'added', after.sections) AS (change, sections)",
        )
        .selectExpr("pair", "change", "posexplode(sections) AS (section, node)")
        .selectExpr(
            "*",
            "aggregate(node.paragraphs, 0L, (total, leaf) -> total + leaf.n_chars + 1) AS length",
        )
    )
    preceding_window = "(PARTITION BY pair, change ORDER BY section ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sections = sections.selectExpr(
        "*",
        f"zeroifnull(sum(length) OVER {preceding_window}) AS start",
        f"zeroifnull(sum(size(node.paragraphs)) OVER {preceding_window}) AS paragraph",
    )
    leaves = _explode_children(sections.drop("length"), "paragraphs")
    offset = "sum(node.n_chars + 1) OVER (PARTITION BY pair, change, section ORDER BY place) - node.n_chars - 1"
    leaves = leaves.withColumns(
        {
            "start": F.expr(f"start + {offset}"),
            "paragraph": F.expr("int(paragraph + place)"),
        }
    )
    if sentences:
        offset = "sum(node.n_chars) OVER (PARTITION BY pair, change, paragraph ORDER BY place) - node.n_chars"
        leaves = _explode_children(leaves.drop("place"), "sentences").withColumn(
            "start", F.expr(f"start + {offset}")
        )
    return _find_unmatched_nodes(leaves).selectExpr(
        "pair.doc_id",
        "change",
        "section",
        "paragraph",
        "start",
        "start + node.n_chars AS end",
    )


def _parent_hash(level_prefix: str, children: str) -> str:
    return f"sha2('{level_prefix}' || array_join({children}.hash, ''), 256)"


def _split_sentences(paragraph: str) -> str:
    """Build SQL that splits a paragraph into sentences.

    Boundaries are marked with newlines, which paragraphs never contain. This is much faster than a regex lookbehind.
    """
    delimited = paragraph
    for terminator in map(sql_string_literal, _SENTENCE_ENDS):
        delimited = f"replace({delimited}, {terminator}, {terminator} || '\\n')"
    return (
        f"if({paragraph} = '', array(''), array_remove(split({delimited}, '\\n'), ''))"
    )


def _leaves(tree_col: str, sentences: bool) -> str:
    paragraphs = f"flatten({tree_col}.sections.paragraphs)"
    return f"flatten({paragraphs}.sentences)" if sentences else paragraphs


def _explode_children(nodes: DataFrame, children_field: str) -> DataFrame:
    """Explode `children_field` of the unmatched nodes, with each child's index in its parent as `place`."""
    return _find_unmatched_nodes(nodes).selectExpr(
        "* EXCEPT (node)", f"posexplode(node.{children_field}) AS (place, node)"
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Match nodes one-to-one by hash between the two versions, in document order, and return the unmatched ones."""
    return (
        nodes.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY pair, node.hash, change ORDER BY start) AS copy",
            "count(*) OVER (PARTITION BY pair, node.hash) AS in_both",
            "count(*) OVER (PARTITION BY pair, node.hash, change) AS in_own",
        )
        .filter("copy > in_both - in_own")
        .select(*nodes.columns)
    )
