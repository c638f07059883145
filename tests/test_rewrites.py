"""Tests for the rewrite and shuffle cost of deleting rows from a document table."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from pitchcast.operators import skew
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_rows", "passes", "shuffled"),
    [(100, 1, False), (10, 2, False), (4, 1, True)],
)
def test_delete_shuffles_remaining_documents_only_when_file_keys_exceed_broadcast_limit(
    spark, warehouse, no_broadcasts, monkeypatch, broadcast_rows, passes, shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    documents = spark.range(0, 40, 1, 4).selectExpr("id AS match_id", "'{}' AS json")
    warehouse.replace("base_shots", documents, in_order=True)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        warehouse.delete("base_shots", spark.range(0, 1000, 2).toDF("match_id"))

    assert collect_sorted_rows(warehouse.read("base_shots")) == [
        (match_id, "{}") for match_id in range(1, 40, 2)
    ]
    plans = [get_physical_plan(call.args[0]._df) for call in write_spy.call_args_list]
    assert [
        "REBALANCE" in plan or "SortMergeJoin LeftAnti" in plan for plan in plans
    ] == [shuffled] * passes
