"""Tests for selecting models by past performance and choosing between per-league and joint training."""

import math

import pytest

from pitchcast.models.evidence import TrainingData
from pitchcast.models.registry import GOALS_MODEL, REGISTRY
from pitchcast.operators.scoring import compute_wide_outcome_probabilities
from pitchcast.plans.groups import tune_groups
from tests import brute_force
from tests.samples import to_reference_matches, day, make_fixture, simulate_league
from tests.support import collect_sorted_rows


def test_groups_are_evaluated_on_matches_of_teams_that_changed_league(make, warehouse):
    def simulate_season(league_id, team_id_offset):
        rows = simulate_league(4, 8, league_id)
        return [
            row
            | {
                side: row[side] + team_id_offset
                for side in ("home_team_id", "away_team_id")
            }
            for row in rows
        ]

    # Team 11 moves from league 2 to league 1, team 99 is new, and league 3 shares no teams with the others.
    pairings = {
        1: (11, 1, 1),
        2: (2, 11, 1),
        3: (1, 2, 1),
        4: (99, 3, 1),
        5: (21, 22, 3),
    }
    holdout_fixtures = [
        make_fixture(n, 400, home_team, away_team, (n, 2), league_id, season_id=0)
        for n, (home_team, away_team, league_id) in pairings.items()
    ]
    linking_fixtures = [
        make_fixture(-n, 380, 11, n, (n % 3, n // 2), season_id=0) for n in (1, 2, 3, 4)
    ]
    rows = (
        simulate_season(1, 0)
        + simulate_season(2, 10)
        + simulate_season(3, 20)
        + linking_fixtures
        + holdout_fixtures
    )
    seasons = make("base_season", [(1, "2015"), (0, "2016")])
    actual = sorted(
        tune_groups(
            warehouse, TrainingData(make("fixtures", rows)), seasons, start=day(400)
        ).collect()
    )

    def compute_outcome_probability(row, league_ids):
        window = brute_force.window(
            to_reference_matches([r for r in rows if r["league_id"] in league_ids]),
            day(400),
            730,
        )
        parameters = brute_force.fit(window, day(400), REGISTRY[GOALS_MODEL].epsilon)
        outcomes = brute_force.get_outcome_probabilities(
            brute_force.forecast_scorelines(
                parameters, row["home_team_id"], row["away_team_id"]
            )
        )
        return outcomes[(row["home_goals"] <= 2) + (row["home_goals"] < 2)]

    per_league_probs = [
        compute_outcome_probability(row, [row["league_id"]]) for row in holdout_fixtures
    ]
    joint_probs = [
        compute_outcome_probability(row, [1, 2]) for row in holdout_fixtures[:4]
    ] + per_league_probs[4:]
    assert [(row.group_id, row.moved) for row in actual] == [
        (1, True),
        (1, True),
        (1, False),
        (1, False),
        (3, False),
    ]
    assert [row.p_alone for row in actual] == pytest.approx(per_league_probs, abs=1e-6)
    assert [row.p_together for row in actual] == pytest.approx(joint_probs, abs=1e-6)
    assert actual[4].p_alone == actual[4].p_together

    losses = [
        -math.log(probs[0] * probs[1]) / 2 for probs in (per_league_probs, joint_probs)
    ]
    expected_selection = pytest.approx(
        (*losses, "together" if losses[1] < losses[0] else "alone")
    )
    assert [row[-3:] for row in actual] == [expected_selection] * 4 + [
        (None, None, "alone")
    ]
    assert collect_sorted_rows(
        warehouse.read("group_choice"), "group_id", "league_ids"
    ) == [(1, [1, 2]), (3, [3])]
