import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchcast.llm import queries
from pitchcast.llm.substring_dedup import remove_repeated_passages
from pitchcast.llm.suffix_array import sort_suffixes
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows, min_bytes=50):
    """Deduplicate substrings across documents by indexing every byte window in a single dictionary."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in sort_rows(rows)]
    first_doc_by_window = {}
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1) if doc_id is not None else ():
            if (
                first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 30, b"ab" * 20, b"0123456789"]),
        max_size=60,
    ).map(b"".join),
    st.integers(8, 70),
    st.integers(1, 40),
)
def test_suffix_order_matches_builtin_sort(data, depth, shallow_depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, shallow_depth
    )
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        i == 0 or prefix != prefixes[i - 1] for i, prefix in enumerate(prefixes)
    ]


def test_dedup_boundary_conditions(make):
    passage_a = "".join(map(chr, range(33, 83)))
    passage_b = "".join(map(chr, range(126, 76, -1)))
    short_passage = generate_prose(5, 30)[:40]
    rows = [
        (5, f"é{passage_a}é"),
        (2, passage_a),
        (3, passage_b),
        (6, f"é{passage_a[:49]}è"),
        (7, passage_a + passage_b),
        (8, f"{passage_a} {passage_b}"),
        (10, short_passage),
        (11, short_passage),
        (12, short_passage + short_passage),
        (20, "ab" * 100),
    ]
    results_by_id = {
        row[0]: row[2:]
        for row in collect_sorted_rows(
            remove_repeated_passages(documents(make, rows).coalesce(1))
        )
    }
    assert results_by_id[5] == ([(2, 52)], "éé".encode())
    assert results_by_id[6] == ([(0, 51)], "è".encode())
    assert results_by_id[7] == ([(0, 100)], b"")
    assert results_by_id[8] == ([(0, 50), (51, 101)], b" ")
    assert all(results_by_id[doc_id][0] == [] for doc_id in (2, 3, 10, 11, 12, 20))


@pytest.mark.parametrize(
    "min_bytes, hot_anchor, block_bytes",
    [(50, 10_000, 1 << 20), (50, 5, 3000), (13, 50, 3000)],
)
def test_dedup_matches_reference_on_random_fragments_and_edge_cases(
    make, min_bytes, hot_anchor, block_bytes
):
    rng = random.Random(0)
    source = generate_prose(0, 400) + "z" * 200 + "na" * 100

    def sample_fragment():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.randint(1, 150)],
                source[:80],
                generate_prose(start, 5),
            ]
        )

    rows = [
        (
            rng.randrange(150),
            "".join(sample_fragment() for _ in range(rng.randint(0, 8))),
        )
        for _ in range(200)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, source),
        *((500 + i, source) for i in range(40)),
    ]
    options = {
        "min_bytes": min_bytes,
        "hot_anchor": hot_anchor,
        "block_bytes": block_bytes,
    }
    assert collect_sorted_rows(
        remove_repeated_passages(documents(make, rows), **options)
    ) == sort_rows(reference_substring_dedup(rows, min_bytes))


def test_handles_empty_input_and_null_text(make):
    assert collect_sorted_rows(remove_repeated_passages(documents(make, []))) == []
    assert collect_sorted_rows(
        remove_repeated_passages(documents(make, [(1, None)]))
    ) == [(1, 0, [], b"")]


def test_dedup_matches_reference_on_stored_documents(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(
            read_table_rows(data_dir)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected
