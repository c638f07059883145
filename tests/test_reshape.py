import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchcast.operators import reshape
from tests.support import collect_sorted_rows


def test_drops_columns_by_exact_name_and_converts_only_empty_strings_to_null(make):
    df = make("`a.b` string, Name string, n int", [("", " ", 0)])
    assert reshape.select_except(df, ["name", "n"]).columns == ["a.b", "Name"]
    assert collect_sorted_rows(reshape.blank_to_null(df)) == [(None, " ", 0)]
    assert collect_sorted_rows(reshape.blank_to_null(df, ["Name"])) == [("", " ", 0)]


def test_union_matches_columns_by_name_and_casts_to_first_seen_type(make):
    tables = {
        "one": make("id int, lucky string", [(1, "pi")]),
        "two": make("lucky int, colour string", [(7, "red")]),
    }
    assert collect_sorted_rows(reshape.union_relations(tables)) == [
        ("one", 1, "pi", None),
        ("two", None, "7", "red"),
    ]
    assert collect_sorted_rows(
        reshape.union_relations(tables, {"id": "string"}, include=["id"])
    ) == [("one", "1"), ("two", None)]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_relations(tables, include=["id"], exclude=["lucky"])


def test_matches_sharded_tables_by_like_pattern(make, warehouse):
    table_names = "Events_1", "events_2", "events_2_old", "my_events_3"
    warehouse.replace_all(
        **{name: make("n int", [(i,)]) for i, name in enumerate(table_names)}
    )
    assert collect_sorted_rows(
        reshape.union_by_pattern(warehouse, "EVENTS%", "%OLD")
    ) == [("Events_1", 0), ("events_2", 1)]
    assert reshape.filter_names_like(["a.c", "abc", "ac"], "a.c") == ["a.c"]
    assert reshape.filter_names_like(["a.c", "abc", "ac"], "a_c") == ["a.c", "abc"]


def test_dynamic_pivot_fills_empty_cells_with_zero(make):
    df = make(
        "size string, colour string, n int",
        [("S", "red", 1), ("S", "red", 1), ("M", "blue", 5)],
    )
    pivoted = df.groupBy("size").agg(
        *reshape.pivot_columns(
            "colour", reshape.get_column_values(df, "colour"), suffix="s"
        ),
        *reshape.pivot_columns(
            "colour", {"r%": "r"}, F.sum_distinct, compare="like", then=F.col("n")
        ),
    )
    assert pivoted.columns == ["size", "reds", "blues", "r"]
    assert collect_sorted_rows(pivoted) == [("M", 0, 1, 0), ("S", 2, 0, 1)]


def test_value_lists_are_bounded_and_break_ties_by_value(spark, make):
    df = make("v string", [(None,), ("b",), ("",), ("c",), ("c",)])
    assert reshape.get_column_values(df, "v") == ["c", "", "b", None]
    assert collect_sorted_rows(reshape.get_top_column_values(df, ["v"], 2)) == [
        ("v", 1, "c", 2),
        ("v", 2, "", 1),
    ]
    assert reshape.get_column_values(df.limit(0), "v", default=["none"]) == ["none"]
    with pytest.raises(ValueError, match="give a limit"):
        reshape.get_column_values(spark.range(reshape.MAX_LISTED_VALUES + 1), "id")


def test_unpivot_keeps_nulls_and_ignores_case(make):
    df = make("Id int, noise int, status string, updated boolean", [(1, 0, None, True)])
    assert collect_sorted_rows(reshape.unpivot(df, ["id"], ["NOISE"])) == [
        (1, "status", None),
        (1, "updated", "true"),
    ]


def test_series_and_date_spine_bounds(spark, make):
    assert collect_sorted_rows(reshape.generate_series(spark, 3)) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="positive"):
        reshape.generate_series(spark, 0)
    months = reshape.date_spine(spark, "month", "2018-01-31", "2018-04-01")
    assert collect_sorted_rows(months, "date_month") == [
        (dt.datetime(2018, *month_end),) for month_end in ((1, 31), (2, 28), (3, 31))
    ]
    assert reshape.date_spine(spark, "day", "2018-01-10", "2018-01-01").count() == 0

    exploded = reshape.with_series(
        make("length int", [(0,), (None,), (1,), (150_000,)]), "length", "n"
    )
    series_stats = exploded.groupBy("length").agg(F.count_distinct("n"), F.max("n"))
    assert collect_sorted_rows(series_stats) == [(1, 1, 0), (150_000, 150_000, 149_999)]
