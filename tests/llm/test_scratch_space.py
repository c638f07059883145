"""Tests for scratch space cleanup by the filtering operators and pre-shuffle filtering of texts by ID."""

from pathlib import Path

import pytest

from pitchcast.llm.corpus import filter_texts_by_id
from pitchcast.llm.decontamination import drop_contaminated
from pitchcast.llm.secrets import redact_secrets
from pitchcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import documents, generate_prose
from tests.support import get_physical_plan, collect_sorted_rows


def decontaminate_against_first_doc(docs):
    return drop_contaminated(
        docs, docs.filter("doc_id = 0").selectExpr("doc_id AS item_id", "text")
    )


@pytest.mark.parametrize(
    "operator",
    [
        find_near_duplicate_groups,
        drop_near_duplicates,
        decontaminate_against_first_doc,
        redact_secrets,
    ],
)
def test_retains_only_snapshots_referenced_by_result(spark, make, operator):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_snapshots = set(scratch_dir.glob("pitchcast-*"))
    # The password is a fake test value.
    result_df = operator(
        documents(
            make,
            [(n, f"{generate_prose(n % 3, 80)} password=Zq81xLp0Vr") for n in range(6)],
        )
    )
    retained_snapshots = {
        folder.name
        for folder in set(scratch_dir.glob("pitchcast-*")) - existing_snapshots
    }
    assert retained_snapshots == {
        Path(file).parent.name for file in result_df.inputFiles()
    }
    assert result_df.collect()


def test_filter_by_id_prefilters_texts_before_shuffle_join(make, no_broadcasts):
    docs = documents(make, [(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")])
    filtered_df = filter_texts_by_id(
        docs,
        make(
            "doc_id int, text string",
            [(1, "x"), (1, "x"), (3, "x"), (9, "x"), (None, "x")],
        ),
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(1, "a"), (1, "b"), (3, "")]
