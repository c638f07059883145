import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from pitchcast.operators import selection, standings, windows
from tests.samples import day, make_fixture, shots
from tests.support import collect_sorted_rows


def test_window_contains_results_within_lookback_excluding_run_date(make):
    midnight = dt.datetime.combine(day(11), dt.time())
    rows = [
        make_fixture(1, 0),
        make_fixture(2, 1),
        make_fixture(3, 0, kickoff=midnight - dt.timedelta(microseconds=1)),
        make_fixture(4, 0, kickoff=midnight),
        make_fixture(5, 5, score=(-1, 0)),
        make_fixture(6, 5, score=(1, None)),
        make_fixture(7, 5, is_result=False),
        make_fixture(8, 5, league_id=2),
    ]
    window_matches_df = windows.build_matchday_windows(
        make("fixtures", rows), 10, start=day(11)
    ).matches()
    assert collect_sorted_rows(
        window_matches_df, "date", "match_id", "days_ago", "window_matches"
    ) == [(day(11), 2, 10, 2), (day(11), 3, 1, 2)]


def test_salting_skewed_league_preserves_window_matches_and_team_totals(make):
    rng = np.random.default_rng(4)
    rows = [
        make_fixture(
            match_id,
            int(rng.integers(-17_000, -16_400)),
            *rng.integers(1, 9, 2),
            rng.integers(0, 3, 2),
        )
        | {"league_id": 1 if match_id % 5 else 2}
        for match_id in range(300)
    ]
    expected_matches = []
    appearances = Counter()
    goals = Counter()
    for run_key in {(row["league_id"], row["kickoff"].date()) for row in rows}:
        for row in rows:
            if (
                row["league_id"] == run_key[0]
                and 1 <= (run_key[1] - row["kickoff"].date()).days <= 90
            ):
                expected_matches.append((*run_key, row["id"]))
                for side in ("home", "away"):
                    appearances[*run_key, row[f"{side}_team_id"]] += 1
                    goals[*run_key, row[f"{side}_team_id"]] += row[f"{side}_goals"]

    results_df = selection.select_match_results(make("fixtures", rows))
    salted_windows = windows.TrainingWindows(
        windows.select_runs_with_history(results_df, results_df, 90),
        results_df,
        90,
        rows_per_salt=15,
    )
    assert collect_sorted_rows(
        salted_windows.matches(), "league_id", "date", "match_id"
    ) == sorted(expected_matches)
    assert collect_sorted_rows(
        salted_windows.team_totals(),
        "league_id",
        "date",
        "team_id",
        "matches",
        "goals_for",
    ) == sorted((*key, count, goals[key]) for key, count in appearances.items())


def test_teams_with_fewer_than_five_appearances_are_grouped_as_other(make):
    rows = [
        *(make_fixture(i, i) for i in range(4)),
        make_fixture(4, 4, 3, 1),
        make_fixture(5, 9, 1, 4),
    ]
    fixtures_df = make("fixtures", rows)
    last_window = windows.build_matchday_windows(fixtures_df, 30, start=day(9))
    team_labels_df = windows.group_rare_teams(
        last_window, selection.select_finished_matches(fixtures_df)
    )
    assert collect_sorted_rows(team_labels_df, "team_id", "matches", "label") == [
        (1, 5, "1"),
        (2, 4, "Other team"),
        (3, 1, "Other team"),
        (4, 0, "Other team"),
    ]


def test_every_match_filter_is_optional(make):
    rows = [
        make_fixture(1, 0),
        make_fixture(2, 1, league_id=2),
        make_fixture(3, 2, season_id=2),
        make_fixture(4, 0, guest=99),
    ]
    tables = (
        make("fixtures", rows),
        make("teams", [{"id": 1}, {"id": 2}]),
        make("shots", []),
    )

    def collect_matches(**filters):
        return collect_sorted_rows(
            selection.select_matches(*tables, **filters), "match_id", "days_ago"
        )

    assert collect_matches(league_ids=[None]) == [(1, None), (2, None), (3, None)]
    assert collect_matches(start=day(1), end=day(2)) == [(2, 1)]
    assert collect_matches(league_ids=[1], season_ids=[2]) == [(3, None)]
    assert collect_matches(league_ids=[]) == []


def test_team_form_stays_finite_over_large_date_ranges(make):
    offset_days = 2_000_000
    rows = [
        make_fixture(1, 0),
        make_fixture(2, offset_days),
        make_fixture(3, offset_days + 300),
        make_fixture(4, offset_days + 360, is_result=False),
    ]
    shot_rows = [*shots(1, home=[0.9]), *shots(2, home=[0.2]), *shots(3, home=[0.6])]
    form_df = standings.compute_team_form(
        make("fixtures", rows), make("shots", shot_rows), 360, -0.0065
    ).filter("is_home")
    decay_weight = math.exp(-0.0065 * 300)
    assert collect_sorted_rows(form_df, "match_id", "matches", "xg_for") == [
        (1, 0, None),
        (2, 0, None),
        (3, 1, pytest.approx(0.2)),
        (4, 2, pytest.approx((0.2 * decay_weight + 0.6) / (decay_weight + 1))),
    ]
