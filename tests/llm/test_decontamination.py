from unittest import mock

import duckdb
import regex

from pitchcast.llm import decontamination, queries, queries_sql
from pitchcast.llm.decontamination import drop_contaminated, find_benchmark_items
from pitchcast.llm.shingles import find_short_patterns
from pitchcast.sources.tables import table_path
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_contamination(rows, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    overlaps = (
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
    )
    return sort_rows(
        {
            (*row, row[2] / row[3])
            for row in overlaps
            if row[3] and row[2] / row[3] >= 0.8
        }
    )


def test_finds_benchmark_items_across_item_and_document_sizes(make):
    items = [
        (size, generate_prose(500 + size, size)) for size in (5, 6, 9, 14, 24, 60, 400)
    ]
    rows = [
        (
            1000 * length + size,
            f"{generate_prose(size, length // 2)} {text.upper()} {generate_prose(length, length // 2)}",
        )
        for size, text in items
        for length in (0, 10, 100, 1000, 20_000)
    ]
    items += [
        (1, None),
        (2, ""),
        (3, "the of and to"),
        (None, generate_prose(9010, 90)),
        items[0],
    ]
    rows += make_edge_case_rows()
    actual = collect_sorted_rows(
        find_benchmark_items(documents(make, rows), make(ITEMS_SCHEMA, items))
    )
    assert actual == reference_contamination(rows, items)
    assert len(actual) == 7 * 5 + 1


def test_containment_threshold_is_exact_and_counts_noncontiguous_shingles(
    make, no_broadcasts
):
    words = [f"word{i}" for i in range(24)]
    rows = [
        (1, f"{generate_prose(1, 3000)} {' '.join(words[:20])}"),
        (2, f"{generate_prose(2, 3000)} {' '.join(words[:19])}"),
        (
            3,
            f" {generate_prose(3, 500)} ".join(
                " ".join(words[i : i + 5]) for i in range(20)
            ),
        ),
    ]
    matches_df = find_benchmark_items(
        documents(make, rows), make(ITEMS_SCHEMA, [(7, " ".join(words))])
    )
    assert collect_sorted_rows(matches_df) == [(1, 7, 16, 20, 0.8), (3, 7, 20, 20, 1.0)]


def test_meets_target_recall_at_threshold_for_largest_documents_in_partition(make):
    items = [
        (item_id, [f"i{item_id}w{i}" for i in range(9 + 5 * (item_id % 4))])
        for item_id in range(1000)
    ]
    prefixes = [
        (item_id, words[: 4 + (len(words) - 4) * 4 // 5]) for item_id, words in items
    ]
    rows = [
        (n, " ".join(words + [f"d{n}w{i}" for i in range(259 - len(words))]))
        for n, words in prefixes
    ]
    docs = documents(make, rows)
    benchmark = make(
        ITEMS_SCHEMA, [(item_id, " ".join(words)) for item_id, words in items]
    )
    assert 870 < find_benchmark_items(docs, benchmark, recall=0.9).count() < 1000
    assert find_benchmark_items(docs, benchmark).count() == 1000


def test_drop_contaminated_filters_rows_by_text_and_preserves_schema(make):
    docs = documents(make, make_edge_case_rows())
    clean_df = drop_contaminated(
        docs,
        make(
            ITEMS_SCHEMA, [(1, generate_prose(9009, 70)), (2, generate_prose(9010, 90))]
        ),
    )
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df) == [
        row
        for row in collect_sorted_rows(docs)
        if row[1] not in (generate_prose(9009, 70), generate_prose(9010, 90))
    ]


def test_shared_boilerplate_produces_no_false_candidates(make):
    boilerplate = "Read the passage below and answer the following question"
    items = [
        (n, f"{boilerplate} {' '.join(f'q{n}w{i}' for i in range(2 + n % 20))}")
        for n in range(800)
    ]
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 30)} {boilerplate} {generate_prose(-doc_id, 30)}",
        )
        for doc_id in range(800)
    ]
    rows += [
        (1000 + item_id, f"{generate_prose(item_id, 50)} {text.removeprefix('Read')}")
        for item_id, text in items[:100]
    ]
    with mock.patch.object(
        decontamination, "_verified", wraps=decontamination._verified
    ) as verify_spy:
        actual = collect_sorted_rows(
            find_benchmark_items(documents(make, rows), make(ITEMS_SCHEMA, items))
        )
    assert actual == reference_contamination(rows, items)
    assert len(actual) == verify_spy.call_args.args[2].metrics["pairs"] == 100


def test_short_items_are_reported_or_matched_as_exact_sequences(make, caplog):
    docs = documents(
        make,
        [
            (1, "The capital: Lima, Peru."),
            (2, "Peru Lima"),
            (3, "capital"),
            (4, generate_prose(1, 9)),
        ],
    )
    items = [
        (10, "lima peru"),
        (11, "Capital"),
        (12, "the capital lima chile"),
        (13, generate_prose(1, 9)),
        (14, None),
    ]
    benchmark = make(ITEMS_SCHEMA, items)
    assert collect_sorted_rows(
        find_benchmark_items(docs, benchmark), "doc_id", "item_id"
    ) == [(4, 13)]
    assert "4 texts have fewer than min_words = 5" in caplog.text
    assert collect_sorted_rows(
        find_benchmark_items(docs, benchmark, min_words=2), "doc_id", "item_id"
    ) == [(1, 10), (4, 13)]
    assert collect_sorted_rows(find_short_patterns(benchmark, 2), "item_id") == [
        (11,),
        (14,),
    ]


def test_empty_tables(make):
    rows = [(1, generate_prose(1, 30))]
    assert (
        collect_sorted_rows(
            find_benchmark_items(documents(make, []), make(ITEMS_SCHEMA, rows))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(documents(make, rows), make(ITEMS_SCHEMA, [])),
            "doc_id",
            "text",
        )
        == rows
    )


def test_benchmark_leaks_query_matches_exhaustive_shingle_join(spark, data_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(table_path(data_dir, table)).create_view(table)
    expected = conn.sql(queries_sql.BENCHMARK_LEAKS).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(queries.benchmark_leaks(spark, data_dir), expected)
