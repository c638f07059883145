"""Tests for season projections, forecasts from saved runs, and jointly trained league groups."""

import itertools
import math

import numpy as np
import pytest

from pitchcast.models.benchmark import Benchmark
from pitchcast.models.definitions import DixonColes, Ensemble, RhoTransplant
from pitchcast.models.evidence import TrainingData
from pitchcast.operators.components import find_league_groups
from pitchcast.operators.projection import simulate_season_odds, project_season_points
from pitchcast.plans.backtest import TableRunStore
from pitchcast.plans.groups import backtest_groups
from pitchcast.plans.saved_forecasts import forecast_from_saved
from tests.samples import day, make_fixture
from tests.support import assert_same_rows, collect_sorted_rows

FORECASTS_SCHEMA = "match_id bigint, p_home double, p_draw double, p_away double"


def make_unplayed_fixture(match_id, day_offset, home_team, away_team, **overrides):
    return make_fixture(
        match_id,
        day_offset,
        home_team,
        away_team,
        (None, None),
        is_result=False,
        **overrides
    )


# After the completed matches, teams 1 to 4 have 4, 1, 3 and 0 points.
SEASON_FIXTURES = [
    *(
        make_fixture(1, 0, 1, 4, (2, 0)),
        make_fixture(2, 0, 1, 2, (1, 1)),
        make_fixture(3, 0, 4, 3, (0, 1)),
    ),
    make_fixture(4, 0, 2, 3, (-1, 0)),
    *(
        make_unplayed_fixture(5, 9, 2, 1),
        make_unplayed_fixture(6, 9, 3, 2),
        make_unplayed_fixture(7, 0, 4, 1),
        make_fixture(8, 0, 1, 2, season_id=2),
    ),
]
OUTCOME_PROBABILITIES = [(5, 0.5, 0.3, 0.2), (6, 0.6, 0.5, -0.1)]


def test_projection_adds_expected_points_from_remaining_fixtures(make):
    projected = project_season_points(
        make("fixtures", SEASON_FIXTURES), make(FORECASTS_SCHEMA, OUTCOME_PROBABILITIES)
    ).filter("season_id = 1")
    assert [row[2:] for row in collect_sorted_rows(projected)] == [
        (1, 2, 1, 1, 4, pytest.approx(4 + 0.6 + 0.3)),
        (2, 1, 2, 1, 1, pytest.approx(1 + 1.5 + 0.3 - 0.3 + 0.5)),
        (3, 1, 1, 1, 3, pytest.approx(3 + 1.8 + 0.5)),
        (4, 2, 0, 1, 0, 0),
    ]


def test_season_odds_match_exact_enumeration_regardless_of_partitioning(make):
    expected = np.zeros((4, 3))
    match_outcomes = [
        zip(((3, 0), (1, 1), (0, 3)), np.maximum(row[1:], 0), strict=True)
        for row in OUTCOME_PROBABILITIES
    ]
    for (first_points, first_prob), (second_points, second_prob) in itertools.product(
        *match_outcomes
    ):
        points = [
            4 + first_points[1],
            1 + first_points[0] + second_points[1],
            3 + second_points[0],
            0,
        ]
        for tiebreak_order in itertools.permutations(range(4)):
            for position, team in enumerate(
                sorted(tiebreak_order, key=lambda team: -points[team]), 1
            ):
                expected[team] += (
                    np.array([position == 1, position == 4, position])
                    * first_prob
                    * second_prob
                    / 1.1
                    / 24
                )

    season_odds = (
        simulate_season_odds(
            make("fixtures", SEASON_FIXTURES),
            make(FORECASTS_SCHEMA, OUTCOME_PROBABILITIES),
        )
        .toArrow()
        .sort_by("team_id")
    )
    actual = np.column_stack(season_odds.columns[4:])
    assert season_odds["season_id"].to_pylist() == 4 * [1] and season_odds[
        "teams"
    ].to_pylist() == 4 * [4]
    assert (
        actual == pytest.approx(expected, abs=0.03)
        and ((actual == 0) == (expected == 0)).all()
    )
    assert actual.sum(axis=0) == pytest.approx([1, 1, 10])
    assert_same_rows(
        simulate_season_odds(
            make("fixtures", SEASON_FIXTURES[::-1]),
            make(FORECASTS_SCHEMA, OUTCOME_PROBABILITIES),
            teams_per_task=1,
        ),
        season_odds,
    )


def test_forecasts_use_latest_saved_or_derived_run_without_falling_back_to_older_runs(
    make, warehouse
):
    def make_parameter_rows(model, day_offset, base_rate, rho=0.0):
        shared_params = [
            ("base", "", math.log(base_rate)),
            ("home", "", 0.0),
            ("rho", "", rho),
        ]
        team_params = [("offence", "1", math.log(2)), ("defence", "1", 0.0)]
        other_team_params = [
            (kind, "Other team", 0.0) for kind in ("offence", "defence")
        ]
        return [
            (1, model, day(day_offset), *parameter)
            for parameter in (*shared_params, *team_params, *other_team_params)
        ]

    parameter_rows = [
        *make_parameter_rows("a", 10, 1),
        *make_parameter_rows("b", 10, 3, -0.1),
        *make_parameter_rows("a", 20, 0.5),
        *make_parameter_rows("b", 20, 1, None),
    ]
    parameter_rows += make_parameter_rows("mix", 20, 0.25)
    warehouse.replace("model_parameter", make("model_parameter", parameter_rows))
    models = {
        "a": DixonColes(),
        "b": DixonColes(),
        "mix": Ensemble((("a", 1), ("b", 1))),
    }
    models["rho"] = RhoTransplant("a", "b")
    # Team 1 plays its fifth match on the day of the first runs, too late for RhoTransplant to rate it individually.
    history = make(
        "fixtures",
        [make_fixture(100 + day_offset, day_offset) for day_offset in range(6, 11)],
    )
    fixtures = make(
        "fixtures",
        [make_fixture(1, 9), make_unplayed_fixture(2, 19, 1, 2), make_fixture(3, 20)],
    )
    forecasts = forecast_from_saved(
        TableRunStore(warehouse), fixtures, history=history, registry=models
    )
    assert collect_sorted_rows(
        forecasts.selectExpr(
            "match_id", "model", "date", "round(home_rate, 9)", "rho < 0"
        )
    ) == [
        (2, "a", day(10), 2, False),
        (2, "b", day(10), 6, True),
        (2, "mix", day(10), 4, True),
        (2, "rho", day(10), 1, True),
        (3, "a", day(20), 1, False),
        (3, "mix", day(20), 0.5, False),
    ]
    assert warehouse.names() == ["model_parameter", "saved_forecast"]


LINKED_LEAGUE_FIXTURES = [
    *(
        make_fixture(1, 0, 1, 2, league_id=7),
        make_unplayed_fixture(2, 0, 2, 3, league_id=5),
        make_fixture(3, 1, 3, 4, league_id=9),
    ),
    *(make_fixture(4, 0, 8, 9, league_id=6), make_fixture(5, 2, 8, 9, league_id=6)),
]


def test_shared_teams_link_leagues_transitively_including_unplayed_fixtures(make):
    assert collect_sorted_rows(
        find_league_groups(make("fixtures", LINKED_LEAGUE_FIXTURES))
    ) == [(5, 5), (5, 7), (5, 9), (6, 6)]


def test_custom_groups_are_stored_separately_and_recomputed_only_on_membership_change(
    make, warehouse
):
    def run_group_backtest(*members):
        groups = make("group_id int, league_id int", members)
        backtest_groups(
            warehouse,
            TrainingData(make("fixtures", LINKED_LEAGUE_FIXTURES)),
            groups,
            registry={"naive": Benchmark()},
        )
        return collect_sorted_rows(
            warehouse.read("model_group_run"), "league_id", "date", "matches"
        )

    assert run_group_backtest((1, 7), (1, 9)) == [(1, day(1), 1)]
    files = warehouse.read("model_group_run").inputFiles()
    assert (
        run_group_backtest((1, 7), (1, 9))
        and warehouse.read("model_group_run").inputFiles() == files
    )
    assert run_group_backtest((1, 6), (1, 7), (1, 9)) == [
        (1, day(1), 2),
        (1, day(2), 3),
    ]
    assert collect_sorted_rows(warehouse.read("model_group_member")) == [
        (1, 6),
        (1, 7),
        (1, 9),
    ]
    assert "model_run" not in warehouse
    with pytest.raises(ValueError, match="more than one group"):
        run_group_backtest((1, 7), (2, 7))
