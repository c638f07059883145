"""Test that each operator fully processes a text larger than any default slice or block size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchcast.llm.additive_model import AdditiveModel
from pitchcast.llm.decontamination import drop_contaminated
from pitchcast.llm.language_model import score_texts
from pitchcast.llm.licenses import scan_licenses
from pitchcast.llm.quality_classifier import FEATURES, drop_low_quality
from pitchcast.llm.quality_rules import apply_quality_rules
from pitchcast.llm.secrets import redact_secrets
from pitchcast.llm.simhash import drop_near_duplicates
from pitchcast.llm.substring_dedup import remove_repeated_passages
from pitchcast.llm.token_shards import write_token_shards
from pitchcast.llm.tokenization import encode_documents
from pitchcast.runtime import materialize
from tests.llm.corpora import documents, generate_prose
from tests.llm.test_tokenization import load_tiktoken_encoder
from tests.support import collect_sorted_rows

WORD_COUNT = 1_000_000
# Fake credential, used only for testing.
TEXT_SUFFIX = (
    "All rights reserved password=n0tReal4Test which river runs through the old town"
)


@pytest.fixture(scope="module")
def text():
    return f"{generate_prose(1, WORD_COUNT)} {TEXT_SUFFIX}"


@pytest.fixture(scope="module")
def docs(make, text):
    assert len(text) > 4 << 20
    return materialize(documents(make, [(1, TEXT_SUFFIX, "one"), (2, text, "other")]))


def test_sql_searches_find_matches_at_end_of_text(make, docs):
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "first_word") == [
        (1, 0),
        (2, WORD_COUNT),
    ]
    assert drop_contaminated(
        docs, make("item_id int, text string", [(1, TEXT_SUFFIX[-37:])])
    ).isEmpty()
    redacted_suffix = TEXT_SUFFIX.replace("password=n0tReal4Test", "[REDACTED]")
    assert (
        redact_secrets(docs).filter(F.col("text").endswith(redacted_suffix)).count()
        == 2
    )


def test_quality_metrics_and_scores_cover_every_word(docs):
    expected_counts = [(1, 11), (2, WORD_COUNT + 11)]
    assert (
        collect_sorted_rows(apply_quality_rules(docs, np.zeros(8)), "doc_id", "n_words")
        == expected_counts
    )
    assert (
        collect_sorted_rows(
            score_texts(docs, F.lit(True), order=2).selectExpr("doc_id", "n_known - 1")
        )
        == expected_counts
    )
    assert (
        drop_low_quality(
            docs, AdditiveModel(0.0, [np.zeros(0)] * len(FEATURES), {})
        ).count()
        == 2
    )


def test_removes_duplicates_and_repeated_passages(docs):
    duplicated_df = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 10))
    assert collect_sorted_rows(drop_near_duplicates(duplicated_df), "doc_id") == [
        (1,),
        (2,),
    ]
    removed_bytes_df = remove_repeated_passages(docs).selectExpr(
        "doc_id", "n_bytes - length(kept)"
    )
    assert collect_sorted_rows(removed_bytes_df) == [(1, 0), (2, len(TEXT_SUFFIX))]


def test_every_token_is_encoded_and_written(docs, text, vocabulary, tmp_path):
    expected = load_tiktoken_encoder()(text)
    long_doc_df = docs.filter("doc_id = 2")
    assert encode_documents(long_doc_df, vocabulary).toArrow()["ids"].to_pylist() == [
        expected
    ]
    index_df = write_token_shards(long_doc_df, str(tmp_path), vocabulary, passes=1)
    assert index_df.agg(F.sum("n_tokens")).first()[0] == len(expected) + 1
