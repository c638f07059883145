import math

import numpy as np
import pytest

from pitchcast.models import fitting
from pitchcast.models.definitions import DixonColes, TrainingTarget
from pitchcast.models.evidence import TrainingData
from pitchcast.models.fitting import MAX_TASK_MATCHES, RunPlan, fit_strengths, plan_runs
from pitchcast.models.newton import SolverConfig
from pitchcast.models.pooled import fit_pooled
from tests import brute_force
from tests.samples import (
    to_reference_matches,
    day,
    make_fixture,
    simulate_league,
    shots,
    true_parameters,
)
from tests.support import assert_same_rows, collect_sorted_rows

EPSILON = -0.004


def run_fits(
    make,
    fixture_rows,
    runs,
    models=None,
    shot_rows=(),
    max_task_matches=MAX_TASK_MATCHES,
    search=SolverConfig(),
):
    """Fit the models and return their parameters and fit reports, each keyed by (league_id, model, date)."""
    models = models or {"goals": DixonColes(time_window=730, epsilon=EPSILON)}
    training_data = TrainingData(
        make("fixtures", fixture_rows), make("shots", shot_rows)
    )
    plan = plan_runs(
        training_data.fixtures, make("league_id bigint, date date", runs), models
    )
    fits = fit_strengths(training_data, plan, models, max_task_matches, search)
    parameters = {}
    for *run_key, kind, team, value in fits.parameters.collect():
        parameters.setdefault(tuple(run_key), {})[kind, team] = value
    return parameters, {tuple(row[:3]): row for row in fits.runs.collect()}


def test_fit_recovers_true_strengths_from_large_sample(make):
    models = {"flat": DixonColes(time_window=2000, epsilon=0.0)}
    parameters, _ = run_fits(
        make, simulate_league(6, 1000, days_apart=1), [(1, day(1000))], models
    )
    unused_parameters = {(kind, "Other team"): 0 for kind in ("offence", "defence")}
    assert parameters[1, "flat", day(1000)] == pytest.approx(
        true_parameters(6) | unused_parameters, abs=0.03
    )


def test_small_random_leagues_converge_to_mle_or_stay_finite_and_valid(make):
    rng, leagues = np.random.default_rng(6), {}
    for league_id in range(300):
        team_count, goal_rate = rng.integers(2, 8), rng.choice([0.4, 1.3, 2.5])
        leagues[league_id] = [
            make_fixture(
                league_id * 100 + i,
                int(rng.integers(0, 700)),
                *rng.choice(team_count, 2, replace=False),
                rng.poisson(goal_rate, 2),
                league_id,
            )
            for i in range(rng.integers(1, 60))
        ]
    leagues[300] = [
        make_fixture(-i, i, score=(0, 0), league_id=300) for i in range(1, 9)
    ]
    parameters, reports = run_fits(
        make,
        sum(leagues.values(), []),
        [(league_id, day(700)) for league_id in leagues],
    )

    mle_count = 0
    for league_id, rows in leagues.items():
        actual = parameters[league_id, "goals", day(700)]
        report = reports[league_id, "goals", day(700)]
        assert report.matches == len(rows)
        assert all(map(math.isfinite, actual.values()))
        assert (
            brute_force.forecast_scorelines(
                actual, rows[0]["home_team_id"], rows[0]["away_team_id"]
            ).min()
            >= 0
        )
        if expected := brute_force.fit(to_reference_matches(rows), day(700), EPSILON):
            mle_count += 1
            assert actual == pytest.approx(expected, abs=1e-5)
            assert report.converged and not report.constrained
    assert 50 < mle_count < 250


def test_infinite_mle_is_flagged_and_constrained(make):
    # Both teams score and concede, but the away team never scores, so the home advantage MLE is infinite.
    rows = [make_fixture(i, i, 1 + i % 2, 2 - i % 2, (2 + i % 3, 0)) for i in range(10)]
    parameters, reports = run_fits(make, rows, [(1, day(10))])
    assert reports[1, "goals", day(10)].constrained
    assert 3 < parameters[1, "goals", day(10)]["home", ""] < 5


def test_match_without_valid_shots_counts_as_appearance_but_not_training_data(make):
    rows = [make_fixture(i, i, *((1, 2) if i % 2 else (2, 1))) for i in range(5)]
    rows.append(make_fixture(9, 0, league_id=2))
    shot_rows = [*shots(0, home=[None]), *shots(9, home=[None])]
    shot_rows += [
        shot
        for i in range(1, 5)
        for shot in shots(i, home=[0.5, 0.3], away=[0.1 * i, 0.4])
    ]
    parameters, reports = run_fits(
        make,
        rows,
        [(1, day(5)), (2, day(5))],
        {"xg": DixonColes(TrainingTarget.SHOTS)},
        shot_rows,
    )
    assert ("offence", "1") in parameters[1, "xg", day(5)]
    assert reports[1, "xg", day(5)].matches == 5
    assert set(parameters[2, "xg", day(5)].values()) == {0}
    assert not reports[2, "xg", day(5)].converged


def test_future_results_do_not_leak_into_earlier_fits(make):
    rows = simulate_league(4, 8)
    modified_rows = [
        row | {"home_goals": 9} if row["kickoff"].date() >= day(21) else row
        for row in rows
    ]
    runs = [(1, day(7 * week)) for week in range(1, 8)]
    (before, _), (after, _) = run_fits(make, rows, runs), run_fits(
        make, modified_rows, runs
    )
    assert {run_key[2] for run_key in before if before[run_key] == after[run_key]} == {
        day(7),
        day(14),
        day(21),
    }


def test_distributed_fit_of_oversized_windows_matches_reference(make):
    large_league = simulate_league(8, 6) + [
        make_fixture(-team, 3, 100 + team, team, (1, 2)) for team in (1, 2, 3)
    ]
    small_league = simulate_league(4, 6, 2)
    models = {
        "long": DixonColes(time_window=730, epsilon=0.0),
        "short": DixonColes(time_window=30, epsilon=-0.02),
    }
    runs = [(1, day(35)), (1, day(36)), (2, day(36))]
    parameters, reports = run_fits(
        make, large_league + small_league, runs, models, max_task_matches=100
    )

    assert len(parameters) == len(reports) == 6
    for (league_id, name, date), actual in parameters.items():
        window = brute_force.window(
            to_reference_matches(large_league if league_id == 1 else small_league),
            date,
            models[name].time_window,
        )
        assert actual == pytest.approx(
            brute_force.fit(window, date, models[name].epsilon), abs=1e-5
        )
        assert reports[league_id, name, date].converged


def test_single_task_and_distributed_fits_agree_on_edge_cases(make):
    def make_two_team_league(league_id, scores):
        pairings = [(1, 2), (2, 1)]
        return [
            make_fixture(10_000 * league_id + i, 0, *pairings[i % 2], score, league_id)
            for i, score in enumerate(scores)
        ]

    well_posed = make_two_team_league(
        1, [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1), (1, 2), (3, 1), (0, 2)]
    )
    no_low_scores = make_two_team_league(
        2, [(2, 0), (0, 3), (3, 0), (0, 2), (2, 0), (0, 2)]
    )
    no_away_goals = make_two_team_league(3, [(2 + i % 3, 0) for i in range(6)])
    # Nearly all low-scoring matches are draws, pushing rho so close to its bound that a tau factor falls below 0.01.
    near_bound = make_two_team_league(
        4, sorted(500 * [(0, 0), (1, 1), (2, 2)] + 2 * [(1, 0), (0, 1)])
    )
    rows = well_posed + no_low_scores + no_away_goals + near_bound
    runs = [(league_id, day(60)) for league_id in range(1, 5)]
    # Both paths take identical solver steps, so they agree far more closely than the loose solver tolerance.
    single_task_fits, reports = run_fits(make, rows, runs, search=SolverConfig(1e-2))
    distributed_fits, distributed_reports = run_fits(
        make, rows, runs, max_task_matches=1, search=SolverConfig(1e-2)
    )

    for run_key, parameters in single_task_fits.items():
        assert distributed_fits[run_key] == pytest.approx(parameters, abs=1e-7)
        assert (
            distributed_reports[run_key][:-1] == reports[run_key][:-1]
            and reports[run_key].converged
        )
    assert [reports[run_key].constrained for run_key in sorted(reports)] == [
        False,
        True,
        True,
        False,
    ]
    grid = brute_force.forecast_scorelines(distributed_fits[4, "goals", day(60)], 1, 2)
    assert (
        0
        < grid[1, 0]
        / brute_force.forecast_scorelines(
            distributed_fits[4, "goals", day(60)] | {("rho", ""): 0}, 1, 2
        )[1, 0]
        < 0.01
    )


def test_date_batches_include_each_run_exactly_once(make):
    runs_df = make("date date", [(day(offset),) for offset in (0, 1, 3, 4, 9)])
    plan = RunPlan(
        runs_df,
        count=5,
        earliest=day(0),
        latest=day(9),
        largest=0,
        work=3 * fitting._WORK_PER_BATCH,
    )
    batches = [
        collect_sorted_rows(batch_df) for batch_df in fitting._batch_runs_by_date(plan)
    ]
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(runs_df)


def test_pooled_fit_matches_when_distributed_and_raises_if_solver_stalls(
    make, no_broadcasts
):
    fixtures_df = make(
        "fixtures",
        simulate_league(2, 6) + [make_fixture(i, i, 50, 2, (0, 1)) for i in range(6)],
    )
    loose_config = SolverConfig(1e-2, stand_ins=False)
    single_task_fit, distributed_fit = (
        fit_pooled(fixtures_df, 730, EPSILON, loose_config, limit)
        for limit in (MAX_TASK_MATCHES, 1)
    )
    assert_same_rows(distributed_fit.rates, single_task_fit.rates, tolerance=1e-7)
    assert_same_rows(distributed_fit.report, single_task_fit.report, tolerance=1e-5)
    with pytest.raises(ArithmeticError, match="stalled"):
        fit_pooled(fixtures_df, 730, EPSILON, SolverConfig(0.0, stand_ins=False))
