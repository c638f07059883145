"""Tests for loading model runs and resimulations. All documents, including malformed ones, are synthetic."""

import json

import pytest

from pitchcast import cli
from pitchcast.plans import model_output
from pitchcast.plans.build import DERIVED_TABLES
from pitchcast.plans.model_output import FLATTENED_TABLES, update_model_output
from pitchcast.sources.schemas import RUN_KEY
from pitchcast.sources.warehouse import Warehouse
from tests.samples import day
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    crash_on_call,
)
from tests.test_incremental import get_table_files


def scorelines(*probabilities):
    return [
        {"home_goals": goals, "away_goals": 0, "probability": probability}
        for goals, probability in enumerate(probabilities)
    ]


def run(run_id, league_id, *probabilities):
    document = {
        "predictions": [{"match_id": 7, "scorelines": scorelines(*probabilities)}]
    }
    return run_id, league_id, "model", day(1), json.dumps(document), "elsewhere"


def assert_matches_full_build(warehouse, table):
    for flattened_table in FLATTENED_TABLES[table]:
        sources, build_table = DERIVED_TABLES[flattened_table]
        assert_same_rows(
            warehouse.read(flattened_table), build_table(*map(warehouse.read, sources))
        )


def test_incremental_update_matches_full_build_after_crash_and_is_idempotent(
    make, warehouse
):
    def load_batch(rows, withdrawn=None):
        actions = update_model_output(
            warehouse, "base_backtest", make("base_backtest", rows), withdrawn
        )
        return dict(collect_sorted_rows(actions, "league_id", "action"))

    warehouse.replace("base_backtest", make("base_backtest", [run(50, 9, 1.0)]))
    assert load_batch([]) == {}
    initial_files = get_table_files(warehouse)
    load_batch([run(1, league_id, 0.5, 0.5) for league_id in range(1, 6)])
    warehouse.replace(
        "backtest_report", warehouse.read("base_backtest").select(*RUN_KEY)
    )
    ids_before = dict(
        collect_sorted_rows(warehouse.read("base_backtest"), "league_id", "id")
    )
    files_before = get_table_files(warehouse)

    truncated_rows = [
        (9, league_id, "model", day(1), '{"predictions": [', "elsewhere")
        for league_id in (2, 4)
    ]
    second_batch = [
        run(1, 1, 0.5, 0.5),
        run(2, 2, 0.9),
        *2 * [run(3, 2, 0.2, 0.3, 0.5)],
        run(1, 3),
        *truncated_rows,
    ]
    second_batch += [run(1, 5, 1.0), run(None, 6, 1.0), run(1, None, 1.0)]
    withdrawn = make("base_backtest", [run(1, 5)])
    with crash_on_call(model_output, "land_documents", 1), pytest.raises(
        SimulatedCrash
    ):
        load_batch(second_batch, withdrawn)
    assert get_table_files(warehouse) == files_before

    actions = load_batch(second_batch, withdrawn)
    assert actions == {
        1: "kept",
        2: "replaced",
        3: "replaced",
        4: "rejected",
        5: "withdrawn",
        6: "inserted",
    }
    assert_matches_full_build(warehouse, "base_backtest")
    outcomes = warehouse.read("backtest_outcome").filter("league_id IN (2, 3, 5)")
    assert collect_sorted_rows(outcomes, "outcome", "probability") == [
        ("Draw", 0.2),
        ("Home win", 0.8),
    ]
    assert collect_sorted_rows(warehouse.read("backtest_report"), "league_id") == [
        (1,),
        (4,),
        (9,),
    ]
    ids_after = dict(
        collect_sorted_rows(warehouse.read("base_backtest"), "league_id", "id")
    )
    assert (
        ids_after.pop(6) > max(ids_before.values())
        and ids_after | {5: ids_before[5]} == ids_before
        and 5 not in ids_after
    )

    files_after = get_table_files(warehouse)
    assert all(files <= files_after[name] for name, files in initial_files.items())
    assert set(load_batch(second_batch, withdrawn).values()) == {
        "kept",
        "rejected",
        "withdrawn",
    }
    assert get_table_files(warehouse) == files_after


def test_cli_loads_resimulations(spark, make, warehouse, tmp_path):
    for folder, probabilities in (("first", [0.5, 0.5]), ("second", [1.0])):
        rows = [
            (1, 10, json.dumps(scorelines(*probabilities)), "v"),
            (2, 11, json.dumps(scorelines(0.25)), "v"),
        ]
        make("base_resimulation", rows).write.parquet(path := str(tmp_path / folder))
        assert (
            cli.main(
                ["--warehouse", warehouse.root, "load", "base_resimulation", path],
                spark,
            )
            == 0
        )
    warehouse = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(
        warehouse.read("resimulation"), "match_id", "probability"
    ) == [(10, 1.0), (11, 0.25)]
    assert_matches_full_build(warehouse, "base_resimulation")
