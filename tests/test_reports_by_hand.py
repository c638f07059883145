"""Tests for reports and their side-output tables, using a small synthetic dataset with hand-computed results."""

import datetime as dt
import json
from math import exp, log

import pytest
from pytest import approx

from pitchcast.queries import (
    landing,
    leagues,
    quality,
    resimulation,
    saved_runs,
    scoring,
    shots,
    staging,
)
from pitchcast.sources.tables import table_path
from pitchcast.sources.warehouse import Warehouse
from tests.samples import (
    day,
    make_fixture,
    make_match_listing,
    make_page_row,
    make_shot_document,
)
from tests.support import collect_sorted_rows

MAX_LOG_LOSS = -log(1e-15)
THRESHOLD_SCORELINES = [
    {"home_goals": goals, "away_goals": 0, "probability": p}
    for goals, p in enumerate((0.01, 0.0099))
]


def make_shot(
    shot_id, match_id, is_home, xg, minute, result, player_id=None, team_id=None
):
    columns = (
        "id",
        "match_id",
        "is_home",
        "xg",
        "minute",
        "result",
        "player_id",
        "team_id",
    )
    return dict(
        zip(
            columns,
            (shot_id, match_id, is_home, xg, minute, result, player_id, team_id),
            strict=True,
        )
    )


def make_backtest_row(run_id, model, day_offset, strengths):
    kinds = "Offence", "Defence"
    pairs = [
        [[kind, team], value]
        for team, team_strengths in strengths.items()
        for kind, value in zip(kinds, team_strengths, strict=True)
    ]
    document = {
        "parameters": {"time_window": 9, "params": pairs},
        "predictions": [{"match_id": 1}] * day_offset,
    }
    return run_id, 1, model, day(day_offset), json.dumps(document), "v"


TABLES = {
    "base_league": [(1, "North")],
    "base_season": [(1, "2015"), (2, "2016")],
    "teams": [{"id": 1, "title": "One"}],
    "fixtures": [
        make_fixture(1, 0, 1, 2, (1, 0)),
        make_fixture(2, 2, 3, 4, (1, 1)),
        make_fixture(3, 2, 1, 3, (None, 2)),
        make_fixture(5, 3, 1, 5, (None, None), is_result=False, season_id=2),
    ],
    "shots": [
        *2 * [make_shot(1, 1, True, 0.5, 4, "Goal", player_id=7, team_id=1)],
        make_shot(2, 1, None, 0.2, 5, "Saved"),
        make_shot(3, 2, True, 1.0, 5, "Goal", player_id=7, team_id=3),
        make_shot(4, 2, True, 0.0, 95, "OwnGoal"),
        make_shot(5, 5, False, None, None, "Saved", player_id=7, team_id=1),
        make_shot(6, 5, False, 0.25, 93, "Saved"),
    ],
    "backtest_scoreline": [
        *2 * [(1, "a", day(0), 1, 1, 0, 0.15)],
        *(
            (1, "a", day(0), 1, *scoreline)
            for scoreline in [(2, 0, 0.2), (0, 0, 0.1), (0, 1, None)]
        ),
        (1, "a", day(2), 2, 1, 0, 1.0),
        (1, "a", day(2), 3, 1, 0, 1.0),
        (1, "b", day(0), 1, 2, 0, 0.5),
        (1, "c", day(0), 1, 1, 0, 0.5),
    ],
    "base_backtest": [
        make_backtest_row(
            1, "a", 0, {1: (0.5, 0.25), 2: (0.25, 0), 3: (0, 0), "Other team": (9, 0)}
        ),
        make_backtest_row(2, "a", 1, {1: (0, 0), 3: (1, 0), 4: (None, 0)}),
        make_backtest_row(3, "z", 2, {}),
    ],
    "base_resimulation": [
        (match_id, match_id, json.dumps(THRESHOLD_SCORELINES), "v")
        for match_id in (1, 5, 99)
    ],
    "base_matches": [
        (1, 1, 1, json.dumps([make_match_listing(1), make_match_listing(2)]), "v")
    ],
    "base_shots": [(1, 1, json.dumps(make_shot_document("n/a")), "v")],
    "site_pages": [
        *2 * [make_page_row(1, "league/North/2015", [make_match_listing(1)], hour=1)],
        make_page_row(2, "match/1", None, hour=3),
    ],
}


@pytest.fixture(scope="module")
def folder(make, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by hand"))
    for name, rows in TABLES.items():
        make(name, rows).coalesce(1).write.parquet(table_path(path, name))
    return path


@pytest.fixture
def written(spark, folder, tmp_path):
    """Return a function that runs a query and reads one of its output tables."""

    def run_and_read_table(query, table):
        query(spark, folder, str(tmp_path))
        return Warehouse(spark, str(tmp_path)).read(table)

    return run_and_read_table


def test_log_loss_sums_duplicate_rows_and_uses_probability_floor_for_missing_scorelines(
    spark, folder
):
    assert collect_sorted_rows(
        scoring.nll_scoreline(spark, folder), "model", "match_id", "probability", "loss"
    ) == [
        ("a", 1, 0.3, approx(-log(0.3))),
        ("a", 2, 0, approx(MAX_LOG_LOSS)),
        ("b", 1, 0, approx(MAX_LOG_LOSS)),
        ("c", 1, 0.5, approx(log(2))),
    ]
    assert collect_sorted_rows(
        scoring.nll_outcome(spark, folder), "model", "outcome", "probability", "loss"
    ) == [
        ("a", "Draw", 0, approx(MAX_LOG_LOSS)),
        *((model, "Home win", 0.5, approx(log(2))) for model in "abc"),
    ]


def test_tied_models_share_a_rank_and_have_no_head_to_head_wins(spark, folder):
    expected_leaderboard = [
        (
            "a",
            2,
            approx((log(2) + MAX_LOG_LOSS) / 2),
            approx((MAX_LOG_LOSS - log(0.3)) / 2),
            3,
        ),
        ("b", 1, approx(log(2)), approx(MAX_LOG_LOSS), 1),
        ("c", 1, approx(log(2)), approx(log(2)), 1),
    ]
    assert collect_sorted_rows(scoring.model_leaderboard(spark, folder)) == [
        (s, *row) for s in ("1", "all") for row in expected_leaderboard
    ]
    tied_metrics = 1, approx(log(2)), approx(log(2)), 0, 0
    assert collect_sorted_rows(scoring.model_head_to_head(spark, folder)) == [
        (*pair, *tied_metrics) for pair in ("ab", "ac", "bc")
    ]


def test_calibration_assigns_boundary_probability_to_upper_bin(spark, folder):
    assert collect_sorted_rows(
        scoring.forecast_calibration(spark, folder).filter("model = 'a'").drop("model")
    ) == [
        ("Away win", 1, 2, 0, 0, 0),
        ("Draw", 1, 1, 0, 1, 1),
        ("Draw", 2, 1, 0.1, 0, 0),
        ("Home win", 6, 1, 0.5, 1, 1),
        ("Home win", 10, 1, 1, 0, 0),
    ]


def test_expected_points(spark, folder):
    # In match 1 the home team has two 0.5 xG shots, and a 0.2 xG shot with null is_home counts for the away team.
    p_draw = 0.25 * 0.8 + 0.5 * 0.2
    p_away = 0.25 * 0.2
    standings = leagues.expected_points_table(spark, folder)
    assert collect_sorted_rows(
        standings, "team_id", "played", "points", "expected_points", "position"
    ) == [
        (1, 1, 3, approx(3 * (1 - p_draw - p_away) + p_draw), 1),
        (2, 1, 0, approx(3 * p_away + p_draw), 4),
        (3, 1, 1, approx(3), 2),
        (4, 1, 1, 0, 2),
    ]


def test_strength_rankings_allow_ties_and_include_previous_rank(spark, folder):
    assert [
        row[2:]
        for row in collect_sorted_rows(saved_runs.team_strength_rankings(spark, folder))
    ] == [
        (day(0), 1, "One", approx(exp(0.25)), 1, None),
        (day(0), 2, None, approx(exp(0.25)), 1, None),
        (day(0), 3, None, 1, 3, None),
        (day(1), 1, "One", 1, 2, 1),
        (day(1), 3, None, approx(exp(1)), 1, 3),
    ]


def test_turnover_and_calendars(spark, folder):
    statuses = ["stayed", "left", "left", "left", "joined"]
    assert collect_sorted_rows(leagues.league_turnover(spark, folder)) == [
        (1, 2016, *row) for row in enumerate(statuses, 1)
    ]
    daily_counts = [(1, 1, 1), (0, 0, 0), (2, 2, 4), (1, 0, 0)]
    assert collect_sorted_rows(leagues.league_calendar(spark, folder)) == [
        (1, day(n), *row) for n, row in enumerate(daily_counts)
    ]
    hourly_counts = [
        (dt.datetime(2018, 1, 1, hour), fetches)
        for hour, fetches in ((1, 1), (2, 0), (3, 1))
    ]
    assert collect_sorted_rows(landing.crawl_calendar(spark, folder)) == hourly_counts


def test_xg_timeline_and_goals_by_minute(spark, folder):
    timeline = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(shots.xg_timeline(spark, folder))
    }
    assert len(timeline) == 3 * 18
    assert timeline[1, 1] == timeline[1, 18] == timeline[2, 2] == (1, 0)
    assert timeline[2, 1] == timeline[3, 18] == (0, 0)
    minute_rows = collect_sorted_rows(shots.goals_by_minute(spark, folder))
    assert len(minute_rows) == 90
    assert [row for row in minute_rows if row[1]] == [
        (5, 2, 2, 1),
        (6, 2, 1, 1.2),
        (90, 1, 0, 0.25),
    ]


def test_match_xg_totals_and_goal_reconciliation(spark, folder):
    totals = [(1, 2, 0, 1, 0), (2, 2, 0, 1, 0), (3, 0, 0, 0, 0), (5, 0, 2, 0, 0.25)]
    assert collect_sorted_rows(staging.match_xg(spark, folder)) == totals
    discrepancies = [(1, 1, 0, 2, 0, 3, "mismatch"), (3, None, 2, 0, 0, 0, "no_score")]
    assert collect_sorted_rows(quality.reconcile_goals(spark, folder)) == discrepancies


def test_saved_runs_are_matched_by_exact_key(spark, folder):
    assert collect_sorted_rows(saved_runs.select_backtest(spark, folder)) == [
        (1, "a", day(0), 1, "v", 9, None, 0),
        (1, "a", day(2), *5 * [None]),
        (1, "z", day(0), *5 * [None]),
        (1, "z", day(2), 3, "v", 9, None, 2),
    ]
    assert collect_sorted_rows(
        saved_runs.backtest_coverage(spark, folder), "stored", "model", "date"
    ) == [
        ("both", "a", day(0)),
        *(
            ("document", model, day(day_offset))
            for model, day_offset in (("a", 1), ("z", 2))
        ),
        *(
            ("rows", model, day(day_offset))
            for model, day_offset in (("a", 2), ("b", 0), ("c", 0))
        ),
    ]


def test_scoreline_probability_threshold_is_inclusive(spark, folder):
    assert collect_sorted_rows(resimulation.select_resimulations(spark, folder)) == [
        (1, 0, 0, 0.01, 1, 2)
    ]


def test_rejections_are_written_with_their_reasons(written):
    assert collect_sorted_rows(
        written(resimulation.goal_distributions, "rejected_side")
    ) == [(5, False, 1, 0)]
    assert collect_sorted_rows(written(staging.stage_shot, "rejected_shot_value")) == [
        (1, 1, "xg", "n/a")
    ]


def test_quality_checks_write_result_tables(written):
    report = written(quality.check_sequential_values, "sequence_report")
    assert collect_sorted_rows(report) == [
        ("match_ids", 1),
        ("match_weeks", 0),
        ("shot_ids", 1),
    ]
    # The player has three spells of one day each, with gaps between them.
    failing_spells = written(quality.check_exclusive_ranges, "failing_spell")
    assert failing_spells.filter("NOT zero_length_allowed").count() == 3 * 3
    gap_violations = [("not_allowed", day(0)), ("not_allowed", day(2))]
    assert (
        collect_sorted_rows(
            failing_spells.filter("zero_length_allowed"), "gaps", "lower"
        )
        == gap_violations
    )
    difference = written(quality.check_refresh_equality, "list_difference")
    assert collect_sorted_rows(difference, "league", "season", "id") == [
        ("North", "2015", 2)
    ]


def test_export_sets_loaded_at_to_current_utc_time(written):
    start_time = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    ((loaded_at,),) = set(
        collect_sorted_rows(
            written(staging.clean_shot_export, "shot_export"), "loaded_at"
        )
    )
    assert start_time <= loaded_at <= dt.datetime.now(dt.UTC).replace(tzinfo=None)
