import re

import pytest

from pitchcast.llm import band_search
from pitchcast.llm.corpus import document_key, join_on_document_key
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def index(spark):
    return spark.range(20_000).selectExpr("id % 50 AS item", "id * 10 - 1000 AS band")


@pytest.fixture(scope="module")
def signatures(spark):
    """Skewed signatures: a third of the rows share one indexed band, and a tenth of the rest match the index."""
    return spark.range(150_000).selectExpr(
        "id DIV 6 AS key", "if(id % 3 = 0, 0, id - 1000) AS band"
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    signatures, index, no_broadcasts
):
    filtered_df = band_search.bloom_filter_signatures(signatures, index, 20_000)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.filter("band % 10 = 0"), signatures.filter("band % 10 = 0")
    )
    assert (
        filtered_df.filter("band % 10 != 0").count()
        < 0.01 * signatures.filter("band % 10 != 0").count()
    )


@pytest.mark.parametrize("max_pages", [1, band_search.MAX_PAGES])
def test_candidates_are_exact_when_bloom_filter_is_saturated(
    signatures, index, no_broadcasts, monkeypatch, max_pages
):
    monkeypatch.setattr(band_search, "MAX_PAGES", max_pages)
    candidates = band_search.find_candidates(signatures, index, 20_000)
    expected = signatures.join(index, "band").select("key", "item").distinct().toArrow()
    assert_same_rows(candidates.rows, expected)
    assert candidates.metrics["pairs"] == len(expected)


def test_empty_index_returns_no_candidates(signatures, index, no_broadcasts):
    assert band_search.find_candidates(signatures, index.limit(0), 0).rows.count() == 0


@pytest.mark.parametrize(
    "how, rows",
    [("inner", 200), ("left_semi", 200), ("left", 20_000), ("left_anti", 19_800)],
)
def test_document_key_join_shuffles_only_potential_matches(
    spark, no_broadcasts, how, rows
):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 9) AS text"
    )
    lookup_df = docs.filter("doc_id % 100 = 0").select(
        document_key().alias("key"), "doc_id"
    )
    joined_df = join_on_document_key(
        docs, spark.createDataFrame(lookup_df.toArrow()), 200, how
    )
    assert (
        len({row.document.doc_id for row in joined_df.collect()})
        == joined_df.count()
        == rows
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(joined_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 2000
