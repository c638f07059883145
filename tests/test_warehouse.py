import contextlib
from functools import partial
from pathlib import Path

import pytest

from pitchcast.runtime import run_concurrently, materialize, scratch_scope, snapshot
from pitchcast.sources.folders import uri_to_path
from pitchcast.sources.landing import (
    assign_ids,
    lookup_ids_by_name,
    register_names,
    validate_unique_keys,
)
from pitchcast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_sorted_rows

KEY_VALUE_SCHEMA = "key int, value string"


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def get_local_files(df):
    return [Path(uri_to_path(file).removeprefix("file://")) for file in df.inputFiles()]


def test_upsert_rewrites_only_files_with_matching_keys(make, warehouse):
    untouched_df = warehouse.append("t", make(KEY_VALUE_SCHEMA, [(1, "a")]).coalesce(1))
    warehouse.append(
        "t",
        make(KEY_VALUE_SCHEMA, [(2, "b"), (2, "b"), (3, "c"), (None, "d")]).coalesce(1),
    )
    before_df = warehouse.read("t")
    warehouse.upsert("t", make(KEY_VALUE_SCHEMA, [(2, "new"), (4, "e")]), ["key"])

    after_df = reopen_warehouse(warehouse).read("t")
    assert collect_sorted_rows(after_df) == [
        (1, "a"),
        (2, "new"),
        (3, "c"),
        (4, "e"),
        (None, "d"),
    ]
    assert set(get_local_files(untouched_df)) < set(get_local_files(after_df))
    assert before_df.count() == 5


@pytest.fixture
def small_files(spark):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    for setting in size_settings:
        spark.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    yield
    for setting in size_settings:
        spark.conf.unset(f"spark.sql.adaptive.{setting}")


def test_upserting_one_league_and_model_leaves_most_files_unchanged(
    spark, warehouse, small_files
):
    scorelines_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id % 41) AS league_id",
        "concat('model ', id % 4) AS model",
        "date_from_unix_date(int(id % 97)) AS date",
        "id AS match_id",
    )
    before_df = warehouse.replace("backtest_scoreline", scorelines_df)
    assert (
        before_df.filter("league_id = 1 AND model = 'model 0'")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 1
    )

    updates_df = scorelines_df.filter("league_id = 7 AND model = 'model 2'")
    warehouse.upsert("backtest_scoreline", updates_df, ["league_id", "model", "date"])
    after_df = warehouse.read("backtest_scoreline")
    assert len(
        set(get_local_files(before_df)) & set(get_local_files(after_df))
    ) > 0.7 * len(get_local_files(before_df))
    assert_same_rows(after_df, scorelines_df)


def test_small_upsert_rewrites_only_files_in_its_key_range(
    spark, warehouse, small_files
):
    totals_df = (
        spark.range(30_000).selectExpr("id AS match_id", "0 AS shots").repartition(8)
    )
    original_files = set(get_local_files(warehouse.replace("live_match_xg", totals_df)))
    warehouse.upsert(
        "live_match_xg", totals_df.filter("match_id > 29900"), ["match_id"]
    )
    assert (
        len(original_files - set(get_local_files(warehouse.read("live_match_xg"))))
        < len(original_files) / 3
    )


def test_drop_superseded_deletes_only_unreferenced_managed_files(
    make, warehouse, tmp_path
):
    make(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]).coalesce(1).write.parquet(
        source_path := str(tmp_path / "source")
    )
    warehouse.adopt("t", source_path)
    external_files = get_local_files(warehouse.read("t"))
    managed_files = get_local_files(
        warehouse.append(
            "t",
            make(KEY_VALUE_SCHEMA, [(3, "c"), (4, "d")]).repartitionByRange(2, "key"),
        )
    )
    replaced_files = get_local_files(
        warehouse.replace("other", make(KEY_VALUE_SCHEMA, [(1, "old")]))
    )
    warehouse.replace("other", make(KEY_VALUE_SCHEMA, [(1, "new")]))
    warehouse.delete("t", make("key int", [(1,), (3,)]))
    warehouse.drop_superseded()
    assert [
        sum(file.exists() for file in files)
        for files in (external_files, managed_files, replaced_files)
    ] == [1, 1, 0]
    assert collect_sorted_rows(warehouse.read("t").union(warehouse.read("other"))) == [
        (1, "new"),
        (2, "b"),
        (4, "d"),
    ]


@pytest.mark.parametrize("partitions", [[], ["value"]])
def test_external_files_are_never_modified(make, warehouse, tmp_path, partitions):
    source_path = str(tmp_path / "source")
    make(KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]).coalesce(1).write.partitionBy(
        *partitions
    ).parquet(source_path)
    warehouse.adopt("t", source_path)
    warehouse.delete("t", make("key int", [(1,)]))
    warehouse.append_missing(
        "t", make(KEY_VALUE_SCHEMA, [(2, "again"), (3, "c")]), ["key"]
    )
    assert collect_sorted_rows(warehouse.read("t")) == [(2, "b"), (3, "c")]
    assert collect_sorted_rows(warehouse.spark.read.parquet(source_path)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_failed_write_rolls_back_all_tables_in_transaction(make, warehouse):
    warehouse.replace("t", make(KEY_VALUE_SCHEMA, [(1, "old")]))
    new_df = make(KEY_VALUE_SCHEMA, [(1, "new")])
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_all(
            t=new_df,
            other=warehouse.read("t").selectExpr(
                "string(raise_error('disk full')) AS x"
            ),
        )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert reader.names() == ["t"]
        assert collect_sorted_rows(reader.read("t")) == [(1, "old")]


def test_commit_from_stale_writer_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.mark("step", 1)
    with pytest.raises(FileExistsError):
        stale_writer.mark("step", 2)
    assert reopen_warehouse(warehouse).marked("step") == 1


def test_exactly_one_concurrent_writer_commits(spark, warehouse):
    def try_commit(writer, writer_id):
        with contextlib.suppress(FileExistsError):
            writer.mark("winner", writer_id)
            return writer_id

    results = run_concurrently(
        spark,
        *(
            partial(try_commit, reopen_warehouse(warehouse), writer_id)
            for writer_id in range(8)
        ),
    )
    assert [writer_id for writer_id in results if writer_id is not None] == [
        reopen_warehouse(warehouse).marked("winner")
    ]


def test_commits_on_shared_warehouse_are_thread_safe(spark, warehouse):
    run_concurrently(
        spark, *(lambda i=i: warehouse.mark(f"mark {i}", i) for i in range(11))
    )
    reopened_warehouse = reopen_warehouse(warehouse)
    assert [reopened_warehouse.marked(f"mark {i}") for i in range(11)] == list(
        range(11)
    )


def test_schema_mismatch_and_unknown_table_raise_errors(make, warehouse):
    warehouse.replace("t", make(KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="has columns"):
        warehouse.append("t", make("key bigint, value string", [(1, "a")]))
    with pytest.raises(KeyError):
        warehouse.read("unheard_of")
    assert warehouse.read("base_shots").count() == 0


def test_scratch_scope_removes_only_its_own_snapshots(spark, make):
    unscoped_df = materialize(make(KEY_VALUE_SCHEMA, [(1, "a")]))
    with scratch_scope():
        scoped_df = materialize(unscoped_df)
    assert spark.conf.get("spark.checkpoint.dir") in scoped_df.inputFiles()[0]
    assert not any(file.exists() for file in get_local_files(scoped_df))
    assert unscoped_df.count() == 1


def test_retained_snapshot_exists_until_enclosing_scope_exits(make):
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate_df = materialize(make(KEY_VALUE_SCHEMA, [(1, "a")]))
            result_df = retain(snapshot(intermediate_df)).rows
        assert result_df.count() == 1 and not any(
            file.exists() for file in get_local_files(intermediate_df)
        )
    assert not any(file.exists() for file in get_local_files(result_df))


def test_new_names_get_unique_ids_above_max_id_in_use(make, warehouse):
    warehouse.replace("base_league", make("base_league", [(7, "known")]))
    warehouse.replace("base_matches", make("base_matches", [(1, 5000, 1, "[]", "v")]))
    names_df = make(
        "name string",
        [("known",), ("Known",), *((f"league {i % 3000}",) for i in range(4000))],
    )
    ids = [
        row.id for row in register_names(warehouse, "base_league", names_df).collect()
    ]
    assert len(ids) == len(set(ids)) == 3001
    assert min(ids) > 5000
    assert register_names(warehouse, "base_league", names_df).count() == 0
    assert lookup_ids_by_name(warehouse, "base_league", ["known"]) == [7]


def test_assigned_ids_are_independent_of_partitioning(make, warehouse):
    keys_df = make("match_id bigint", [(match_id,) for match_id in range(3000)])
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            assign_ids(warehouse, "base_shots", keys_df.repartition(num_partitions))
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


def test_duplicate_landing_key_fails_validation(make, warehouse):
    warehouse.replace(
        "base_shots", make("base_shots", [(1, 5, "{}", "v"), (2, 5, "{}", "v")])
    )
    with pytest.raises(ValueError, match="exactly once"):
        validate_unique_keys(warehouse, "base_shots", make("match_id bigint", [(5,)]))
