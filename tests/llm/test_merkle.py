import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from pitchcast.llm import queries
from pitchcast.llm.merkle import (
    compare_crawls,
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

VERSIONS_SCHEMA = "doc_id bigint, old string, new string, pair string, node string, _text string, _leaf string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_sections(text: str | None) -> list[list[str]]:
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(paragraph)
        if not paragraph or digest("P" + paragraph)[0] in "01":
            sections.append([])
    return [section for section in sections if section]


def reference_root_hash(text: str | None) -> str:
    branches = (
        "".join(digest("P" + paragraph) for paragraph in section)
        for section in reference_sections(text)
    )
    return digest("D" + "".join(digest("S" + leaves) for leaves in branches))


def reference_similarity(left: str | None, right: str | None) -> float:
    left, right = left or "", right or ""
    shared = Counter(left.split("\n")) & Counter(right.split("\n"))
    return (
        1.0
        if left == right
        else 2 * sum(map(len, shared.elements())) / (len(left) + len(right))
    )


def reference_sentence_counts(text: str | None) -> Counter:
    pattern = r".*?(?:[.?!] |[。？！])|.+"
    return Counter(
        sentence
        for paragraph in (text or "").split("\n")
        for sentence in re.findall(pattern, paragraph) or [""]
    )


def reference_sentence_similarity(left: str | None, right: str | None) -> float:
    left, right = left or "", right or ""
    shared = reference_sentence_counts(left) & reference_sentence_counts(right)
    return (
        1.0
        if left == right
        else 2 * sum(map(len, shared.elements())) / (len(left) + len(right))
    )


def build_merkle_trees(make, rows, sentences=False):
    versions_df = make(
        VERSIONS_SCHEMA, [(*row, "noise", "noise", "noise", "noise") for row in rows]
    )
    return versions_df.withColumns(
        {
            "before": merkle_tree("old", sentences),
            "after": merkle_tree("new", sentences),
        }
    )


def generate_random_versions(count: int) -> list[tuple]:
    rng, rows = random.Random(3), []
    for doc_id in range(count):
        paragraphs = [
            generate_prose(seed, rng.randint(1, 9)) + " 😀" for seed in range(40)
        ] + ["", "", "again"]
        old = rng.choices(paragraphs, k=rng.randint(1, 60))
        new = list(old)
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(new))
            new[start : start + rng.randint(0, 2)] = rng.choices(
                paragraphs, k=rng.randint(1, 2)
            )
        rows.append((doc_id, "\n".join(old), "\n".join(new)))
    return rows


def test_document_fingerprints_query_matches_reference_root_hashes(spark, data_dir):
    expected = sorted(
        (doc_id, reference_root_hash(text))
        for doc_id, text in read_table_rows(data_dir)
    )
    assert (
        collect_sorted_rows(
            queries.document_fingerprints(spark, data_dir), "doc_id", "tree.root"
        )
        == expected
    )


def test_distinct_texts_have_distinct_root_hashes(make):
    similar_texts = [
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "b\na",
        "a\r\nb",
        "\n",
        "\n\n",
        "A\nb",
        digest("Pa"),
    ]
    rows = make_edge_case_rows() + list(enumerate(similar_texts))
    fingerprints_df = fingerprint_documents(documents(make, rows))
    expected = [
        (doc_id, reference_root_hash(text), len(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        fingerprints_df, "doc_id", "tree.root", "tree.n_chars"
    ) == sort_rows(expected)
    assert len({root for _, root, _ in expected}) == len(
        {text or "" for _, text in rows}
    )
    assert not any(
        operator in get_physical_plan(fingerprints_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(make):
    text_pairs = [
        (None, ""),
        ("", "a"),
        ("ab\ncd", "cd\nab"),
        ("x\nx\nx", "x"),
        ("abcd\nef", "abcd\ngh"),
        ("\n", ""),
    ]
    rows = [
        (-1 - i, *texts) for i, texts in enumerate(text_pairs)
    ] + generate_random_versions(100)
    actual = dict(
        build_merkle_trees(make, rows)
        .select("doc_id", tree_similarity("before", "after"))
        .collect()
    )
    assert [actual[-1 - i] for i in range(6)] == pytest.approx(
        [1, 0, 0.8, 1 / 3, 4 / 7, 0]
    )
    assert actual == pytest.approx(
        {doc_id: reference_similarity(old, new) for doc_id, old, new in rows}
    )


def test_locate_edits_returns_added_and_removed_paragraphs_with_offsets(make):
    rows = generate_random_versions(150)
    actual = {
        (doc_id, change): Counter()
        for doc_id, _, _ in rows
        for change in ("removed", "added")
    }
    for edit in locate_edits(build_merkle_trees(make, rows)).collect():
        text = rows[edit.doc_id][1 if edit.change == "removed" else 2]
        assert text[edit.start : edit.end] == text.split("\n")[edit.paragraph]
        assert text[: edit.start].count("\n") == edit.paragraph
        assert text[edit.start : edit.end] in reference_sections(text)[edit.section]
        actual[edit.doc_id, edit.change][text[edit.start : edit.end]] += 1
    for doc_id, *texts in rows:
        old, new = (Counter(text.split("\n")) for text in texts)
        assert (actual[doc_id, "removed"], actual[doc_id, "added"]) == (
            old - new,
            new - old,
        )


def test_insertion_into_long_text_changes_one_section_hash(make):
    paragraphs = [
        f"Paragraph number {i} of a text of several megabytes." for i in range(100_000)
    ]
    old = "\n".join(paragraphs)
    new = "\n".join([*paragraphs[:5], "Inserted.", *paragraphs[5:]])
    versions_df = build_merkle_trees(make, [(1, old, new)])
    changed_count_expr = "size(array_except(after.sections.hash, before.sections.hash))"
    assert versions_df.selectExpr(
        changed_count_expr, "size(before.sections) > 10000"
    ).first()[:] == (1, True)
    start = new.index("Inserted.")
    assert collect_sorted_rows(locate_edits(versions_df).drop("section")) == [
        (1, "added", 5, start, start + 9)
    ]


def test_locate_edits_handles_duplicate_rows_null_ids_moved_paragraphs_and_null_trees(
    make,
):
    rows = [(None, "a", "b")] * 3 + [(1, "a\nb", "b\na"), (2, None, "")]
    rows += [(3, "c", "c\nd"), (3, "c", "c\ne"), (4, "f", "")]
    versions_df = build_merkle_trees(make, rows).selectExpr(
        "* EXCEPT (after)", "if(doc_id <=> 4, NULL, after) AS after"
    )
    assert collect_sorted_rows(
        locate_edits(versions_df), "doc_id", "change", "start", "end"
    ) == [
        (3, "added", 2, 3),
        (3, "added", 2, 3),
        (4, "removed", 0, 1),
        (None, "added", 0, 1),
        (None, "removed", 0, 1),
    ]
    assert (
        locate_edits(build_merkle_trees(make, [])).isEmpty()
        and fingerprint_documents(documents(make, [])).isEmpty()
    )


@pytest.mark.parametrize("large", [False, True])
def test_compare_crawls_uses_root_hashes_and_diffs_only_changed_trees(
    make, request, large
):
    if large:
        request.getfixturevalue("no_broadcasts")
    rows = generate_random_versions(60)
    old = [(doc_id, text) for doc_id, text, _ in rows] + [
        (-1, "gone"),
        (-3, None),
        (None, "a"),
        *30 * [(-4, "x")],
    ]
    new = [(doc_id, text) for doc_id, _, text in rows] + [
        (-2, "new"),
        (-3, ""),
        (None, "b"),
        (-4, "x\ny"),
        (-4, "z"),
    ]
    before_df, after_df, empty_df = (
        fingerprint_documents(documents(make, crawl)) for crawl in (old, new, [])
    )
    diff_df = compare_crawls(
        before_df.selectExpr("*", "1 AS status", "2 AS band"), after_df
    )

    rows += [(-3, "", ""), (-4, "x", min("x\ny", "z", key=reference_root_hash))]
    expected = [
        (
            n,
            "unchanged" if a == b else "changed",
            pytest.approx(reference_similarity(a, b)),
        )
        for n, a, b in rows
    ]
    expected += [(-1, "removed", 0), (-2, "added", 0)]
    assert collect_sorted_rows(diff_df, "doc_id", "status", "likeness") == sorted(
        expected
    )
    assert diff_df.filter(
        "(status = 'changed') != (before IS NOT NULL AND after IS NOT NULL)"
    ).isEmpty()
    assert collect_sorted_rows(locate_edits(diff_df)) == collect_sorted_rows(
        locate_edits(build_merkle_trees(make, rows))
    )
    assert collect_sorted_rows(
        compare_crawls(empty_df, after_df).select("status").distinct()
    ) == [("added",)]
    assert compare_crawls(empty_df, empty_df).isEmpty()


def test_sentence_granularity_refines_similarity_and_edits_without_changing_root_hashes(
    make,
):
    rng = random.Random(5)
    fragments = ["a. ", "b? ", "😀! ", "好。", "c", ". ", ".", " ", "\r", "\n", "v1.2 "]
    rows = [
        (-1, None, ""),
        (-2, "", "a. "),
        (-3, "One. Two. ", "One. Six. "),
        (-4, "a. b. ", "b. a. "),
    ]
    for i in range(150):
        old = rng.choices(fragments, k=rng.randint(1, 60))
        new = [
            rng.choice(fragments) if rng.random() < 0.1 else fragment
            for fragment in old
        ]
        rows.append((i, "".join(old), "".join(new)))
    versions_df = build_merkle_trees(make, rows, sentences=True).withColumn(
        "alike", tree_similarity("before", "after", sentences=True)
    )
    expected = [
        (
            n,
            reference_root_hash(old),
            pytest.approx(reference_sentence_similarity(old, new)),
        )
        for n, old, new in rows
    ]
    assert collect_sorted_rows(versions_df, "doc_id", "before.root", "alike") == sorted(
        expected
    )

    texts = {
        (n, change): text or ""
        for n, old, new in rows
        for change, text in (("removed", old), ("added", new))
    }
    actual = {key: Counter() for key in texts}
    for edit in locate_edits(versions_df.union(versions_df), sentences=True).collect():
        text = texts[edit.doc_id, edit.change]
        assert text[: edit.start].count("\n") == edit.paragraph
        actual[edit.doc_id, edit.change][text[edit.start : edit.end]] += 1
    for doc_id, *text_pair in rows:
        old, new = map(reference_sentence_counts, text_pair)
        assert (actual[doc_id, "removed"], actual[doc_id, "added"]) == (
            old - new,
            new - old,
        )


def test_locates_edited_sentence_in_long_paragraph(make):
    old = " ".join(
        f"Sentence number {i} of a text without any line feed." for i in range(40_000)
    )
    new = old.replace("number 777 ", "number seven ")
    before_df, after_df = (
        fingerprint_documents(documents(make, [(1, text)]), sentences=True)
        for text in (old, new)
    )
    diff_df = compare_crawls(before_df, after_df, sentences=True)
    sentence_similarity, paragraph_similarity = diff_df.select(
        "likeness", tree_similarity("before", "after")
    ).first()
    assert paragraph_similarity == 0 and 0.9999 < sentence_similarity < 1
    start = old.index("Sentence number 777 ")
    end = old.index("Sentence number 778 ")
    edits_df = locate_edits(diff_df, sentences=True)
    assert collect_sorted_rows(edits_df, "change", "start", "end") == [
        ("added", start, end + 2),
        ("removed", start, end),
    ]
