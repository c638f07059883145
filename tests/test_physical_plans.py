"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from pitchcast.queries import landing, leagues, resimulation, saved_runs, scoring, shots
from tests.support import get_physical_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        saved_runs.predict_scorelines,
        scoring.model_head_to_head,
        leagues.team_form,
        leagues.rest_periods,
        shots.xg_timeline,
    ],
)
def test_plan_avoids_keyless_joins_and_single_partition_shuffles(
    spark, data_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        get_physical_plan(query(spark, data_dir)),
    )


def test_matchday_cross_join_broadcasts_model_names(spark, data_dir):
    operators = get_plan_operators(saved_runs.select_backtest(spark, data_dir))
    assert (
        operators.count("BroadcastNestedLoopJoin") == 1
        and "CartesianProduct" not in operators
    )


def test_resimulation_reads_three_shot_columns_and_shuffles_each_table_once(
    spark, data_dir
):
    outcomes = resimulation.resimulated_outcomes(spark, data_dir)
    assert (
        "ReadSchema: struct<match_id:bigint,xg:double,is_home:boolean>"
        in get_physical_plan(outcomes)
    )
    assert "EqualTo(is_result,true)" in get_physical_plan(outcomes)
    assert get_plan_operators(outcomes).count("Exchange") == 2


def test_pages_and_documents_are_parsed_once_and_only_where_needed(spark, data_dir):
    documents = landing.extract_embedded_json(spark, data_dir)
    assert get_plan_operators(documents).count("ArrowEvalPython") == 1
    arrow_eval_node = re.search(
        r"\(\d+\) ArrowEvalPython\n.*\n.*", get_physical_plan(documents)
    )[0]
    assert "literal" in arrow_eval_node and "html" not in arrow_eval_node
    assert (
        get_physical_plan(resimulation.select_resimulations(spark, data_dir)).count(
            "columnNameOfCorruptRecord"
        )
        == 1
    )
    assert "html" not in get_physical_plan(landing.url_parts(spark, data_dir))


def test_top_values_limit_is_applied_before_shuffle(spark, data_dir):
    assert (
        get_plan_operators(shots.top_column_values(spark, data_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )
