"""Tests for row group pruning when small batches read large tables, and for shuffle avoidance on bucketed shots."""

import datetime as dt
import re
from unittest import mock

import pytest

from pitchcast.operators import resimulation, selection
from pitchcast.queries import staging
from pitchcast.sources import buckets, pruning
from pitchcast.sources.landing import assign_ids, land_documents
from pitchcast.sources.pruning import bloom_filter_options, build_pruning_filter
from pitchcast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ROWS, ROW_GROUP = 400_000, 10_000


def count_scanned_rows(df) -> int:
    """Run the query and count the rows the Parquet scan outputs after row group pruning but before filtering."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create two tables of even keys in 40 row groups: one sorted, one where each group spans the full key range."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("large")))
    for name, key_expr in {
        "ordered": "2 * id",
        "scattered": f"2 * (id * 7919 % {ROWS})",
    }.items():
        options = {
            "parquet.block.row.count.limit": ROW_GROUP,
            **bloom_filter_options("match_id"),
        }
        path = warehouse.new_path(name)
        spark.range(0, ROWS, 1, 4).selectExpr(f"{key_expr} AS match_id").write.options(
            **options
        ).parquet(path)
        warehouse.adopt(name, path)
    return warehouse


def test_small_key_set_prunes_row_groups_by_bloom_filter(make, tables):
    keys_df = make(
        "match_id bigint",
        [
            (10,),
            (500_000,),
            (None,),
            *((missing_key,) for missing_key in range(1, 2 * ROWS, 8000)),
        ],
    )
    pruned_df = tables.read_near("scattered", keys_df)
    assert collect_sorted_rows(pruned_df) == [(10,), (500_000,)]
    assert count_scanned_rows(tables.read_near("scattered", keys_df)) <= 3 * ROW_GROUP


def test_large_key_set_with_late_key_prunes_row_groups_by_range(spark, make, tables):
    keys_df = (
        spark.range(2 * ROWS - 2000, 2 * ROWS + 2000)
        .toDF("match_id")
        .union(make("match_id bigint", [(4,)]))
    )
    assert count_scanned_rows(tables.read_near("ordered", keys_df)) <= 2 * ROW_GROUP
    with mock.patch.object(
        tables, "read_near", wraps=tables.read_near
    ) as read_near_spy:
        assert tables.append_missing("ordered", keys_df, ["match_id"]).count() == 3000
    assert (
        read_near_spy.call_count == 1 and tables.read("ordered").count() == ROWS + 3000
    )


def test_warehouse_writes_bloom_filters_for_lookup_keys(spark, make, warehouse):
    warehouse.replace("rejected_page", spark.range(0, 100_000, 2, 1).toDF("fetch_id"))
    assert (
        count_scanned_rows(
            warehouse.read_near(
                "rejected_page", make("fetch_id bigint", [(1,), (50_001,)])
            )
        )
        == 0
    )


@pytest.mark.parametrize("listed", [0, 99])
def test_pruning_filter_keeps_matching_rows_across_key_types(make, monkeypatch, listed):
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", listed)
    dst_gap_timestamp = dt.datetime(2018, 3, 25, 2, 30, 0, 1)
    rows = [(-(2**63), "it's ${a} \\", dt.date(2018, 1, 1), dst_gap_timestamp)]
    rows += [(2**63 - 1, "", dt.date(1999, 1, 1), dst_gap_timestamp)]
    keys_df = make("id bigint, name string, date date, at timestamp_ntz", rows)
    assert collect_sorted_rows(keys_df.filter(build_pruning_filter(keys_df))) == rows
    assert (
        collect_sorted_rows(
            keys_df.filter(build_pruning_filter(keys_df.filter("id < 0")))
        )
        == rows[:1]
    )
    assert keys_df.filter(build_pruning_filter(keys_df.limit(0))).isEmpty()


def test_staged_shots_are_not_shuffled_for_aggregation_or_resimulation(
    spark, data_dir, warehouse, no_broadcasts
):
    staging.stage_shot(spark, data_dir, warehouse.root)
    warehouse = Warehouse(spark, warehouse.root)
    bucketed_df = warehouse.read("shot")
    unbucketed_df = spark.read.parquet(*warehouse._paths("shot"))
    matches_df = spark.createDataFrame(
        unbucketed_df.select("match_id").distinct().toArrow()
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]

    def count_shuffles(df):
        return len(
            re.findall(
                "Exchange hashpartitioning",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )

    for job in (selection.match_xg, resimulation.resimulate_matches):
        assert (
            count_shuffles(job(matches_df, bucketed_df)) == 1
            and count_shuffles(job(matches_df, unbucketed_df)) == 2
        )
        assert_same_rows(job(matches_df, bucketed_df), job(matches_df, unbucketed_df))

    warehouse.append("shot", unbucketed_df.limit(3))
    assert (
        warehouse.read("shot").groupBy("match_id").count().count() == matches_df.count()
    )


def test_bucketing_is_preserved_across_appends_upserts_and_deletes(
    spark, warehouse, monkeypatch
):
    def make_shots_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", "nullif(id DIV 10, 99) AS match_id"
        )

    def count_shots_per_match():
        return Warehouse(spark, warehouse.root).read("shot").groupBy("match_id").count()

    bucket_spec = buckets.BucketSpec("match_id", 8)
    original_files = set(
        warehouse.replace_in_buckets(
            "shot", bucket_spec.dealt(make_shots_df(0, 1000)), bucket_spec
        ).inputFiles()
    )
    warehouse.upsert("shot", make_shots_df(70, 73), ["match_id"])
    assert len(original_files - set(warehouse.read("shot").inputFiles())) == 1
    warehouse.append("shot", make_shots_df(980, 1005))
    warehouse.append_missing("shot", make_shots_df(1000, 1012), ["match_id"])
    warehouse.append("shot", make_shots_df(0, 0))
    warehouse.delete("shot", make_shots_df(0, 1).select("match_id"))

    expected = dict.fromkeys(range(1, 98), 10) | {
        7: 3,
        98: 20,
        None: 20,
        100: 5,
        101: 2,
    }
    for cleanup in (lambda: None, warehouse.drop_superseded):
        cleanup()
        assert "Exchange" not in get_physical_plan(count_shots_per_match())
        assert dict(
            counts := collect_sorted_rows(count_shots_per_match())
        ) == expected and len(counts) == len(expected)
        assert warehouse.read("shot").filter("match_id IN (7, 98)").count() == 23

    monkeypatch.setattr(buckets, "MAX_FOLDERS", 2)
    assert (
        "Exchange" in get_physical_plan(count_shots_per_match())
        and dict(collect_sorted_rows(count_shots_per_match())) == expected
    )


def test_assign_ids_avoids_full_scan_of_existing_documents(spark, make, warehouse):
    def make_documents_df(start, end):
        return spark.range(start, end).selectExpr(
            "id", "id AS match_id", "'{}' AS json"
        )

    def get_ids_and_pushed_filters():
        with_ids_df = assign_ids(
            warehouse, "base_shots", make("match_id bigint", [(5,), (10**6,)])
        )
        return dict(collect_sorted_rows(with_ids_df, "match_id", "id")), re.findall(
            r"PushedFilters: \[(.*)\]", get_physical_plan(with_ids_df)
        )

    land_documents(warehouse, "base_shots", make_documents_df(1, 5001), refresh=False)
    land_documents(warehouse, "base_shots", make_documents_df(1, 3), refresh=True)
    ids, pushed_filters = get_ids_and_pushed_filters()
    assert ids[5] == 5 and ids[10**6] > 5000
    assert any(
        "GreaterThan(id,5000)" in scan_filters for scan_filters in pushed_filters
    )
    assert any(
        "In(match_id, [1000000,5])" in scan_filters for scan_filters in pushed_filters
    )

    warehouse.append(
        "base_shots",
        make_documents_df(90_000, 90_001).selectExpr(
            "*", "'another writer' AS version"
        ),
    )
    assert get_ids_and_pushed_filters()[0][10**6] > 90_000
