import pytest

import corpus_pipeline
from pitchcast.llm.corpus import TEXT_TABLE_SCHEMAS
from pitchcast.llm.tokenization import decode_documents
from pitchcast.runtime import materialize
from pitchcast.sources.tables import table_path
from tests.llm.corpora import (
    documents,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_prose(5000, 30)
CLEAN_DOCS = [
    (doc_id, generate_prose(doc_id, 55 + 2 * doc_id)) for doc_id in range(100)
]
CORRUPTED_DOCS = [
    (doc_id, generate_corrupted_text(doc_id, 2 * doc_id - 145))
    for doc_id in range(100, 180)
]
# Fake credential, used only for testing.
TEXT_WITH_SECRET = (
    f"{generate_prose(300, 150)} password=n0tReal4Test {generate_prose(301, 150)}"
)


@pytest.fixture(scope="module")
def folder(make, tmp_path_factory):
    injected_rows = [
        (200, CLEAN_DOCS[7][1]),
        (201, f"  {CLEAN_DOCS[8][1]}"),
        (202, f"{generate_prose(202, 110)} {BENCHMARK_ITEM}"),
        (203, TEXT_WITH_SECRET),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)}
        for doc_id in (*range(80), *range(100, 160))
    ]
    tables = {
        "documents": documents(make, [*CLEAN_DOCS, *CORRUPTED_DOCS, *injected_rows]),
        "labels": make(TEXT_TABLE_SCHEMAS["labels"], labels),
        "benchmark": make(TEXT_TABLE_SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]),
    }
    path = str(tmp_path_factory.mktemp("corpus"))
    for name, df in tables.items():
        df.write.parquet(table_path(path, name))
    return path


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, vocabulary
):
    decoded_df = decode_documents(corpus_pipeline.run(spark, folder), vocabulary)
    expected = [
        *CLEAN_DOCS,
        (203, TEXT_WITH_SECRET.replace("password=n0tReal4Test", "[REDACTED]")),
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, text.encode()) for doc_id, text in expected
    ]


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, make, folder, name, stage):
    docs = documents(
        make, [*make_edge_case_rows(), *CLEAN_DOCS[:20], *CORRUPTED_DOCS[:20]]
    )
    result_df = materialize(stage(spark, docs, folder))
    assert set(range(20)) <= {
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    }
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result_df)) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(stage(spark, documents(make, []), folder)) == []
