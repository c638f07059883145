"""Tests for sharded model fitting, running sums over large windows, and warm starts."""

import math
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pitchcast.models import blocks, distributed
from pitchcast.models.definitions import DixonColes
from pitchcast.models.newton import SolverConfig
from pitchcast.models.pooled import fit_pooled
from pitchcast.models.registry import GOALS_MODELS
from pitchcast.operators.components import find_bounded_clusters
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.windows import TrainingWindows, select_runs_with_history
from pitchcast.sources.tables import read_table
from tests import brute_force
from tests.samples import to_reference_matches, day, make_fixture, simulate_league
from tests.support import get_physical_plan, collect_sorted_rows
from tests.test_fitting import EPSILON, run_fits


def simulate_random_matches(
    num_teams: int,
    num_matches: int,
    league_id: int = 1,
    days: int = 60,
    hub_share: float = 0.0,
) -> list[dict]:
    """Simulate matches with random pairings and strengths. Team 0 replaces about `hub_share` of the home teams."""
    rng = np.random.default_rng(league_id)
    offence, defence = rng.normal(0, 0.2, (2, num_teams))
    rows = []
    for i in range(num_matches):
        home_team, away_team = rng.choice(num_teams, 2, replace=False)
        home_team = 0 if away_team and rng.random() < hub_share else home_team
        score = rng.poisson(
            np.exp(
                [
                    0.35 + offence[home_team] + defence[away_team],
                    0.1 + offence[away_team] + defence[home_team],
                ]
            )
        )
        rows.append(
            make_fixture(
                league_id * 1_000_000 + i,
                int(rng.integers(days)),
                home_team,
                away_team,
                score,
                league_id,
            )
        )
    return rows


def test_sharded_fit_matches_single_task_parameters_and_flags(make, monkeypatch):
    rare_team_matches = [
        make_fixture(-team, 3, 900 + team, team, (1, 2)) for team in range(6)
    ]
    skewed_matches = (
        simulate_random_matches(60, 700, hub_share=1 / 3) + rare_team_matches
    )
    with_goalless_team = [
        row | {"home_goals": 0} if row["home_team_id"] == 1 else row
        for row in simulate_random_matches(40, 400, 2)
    ]
    with_goalless_team = [
        row | {"away_goals": 0} if row["away_team_id"] == 1 else row
        for row in with_goalless_team
    ]
    # With almost no 1-0 or 0-1 results, the unconstrained optimum for rho would make their probabilities negative.
    infeasible_rho_matches = [
        r
        for r in simulate_random_matches(40, 500, 3)
        if r["home_goals"] + r["away_goals"] != 1 or r["id"] % 20 == 0
    ]
    rows = skewed_matches + with_goalless_team + infeasible_rho_matches
    runs = [(league_id, day(60)) for league_id in (1, 2, 3)]
    single_task_params, single_task_reports = run_fits(make, rows, runs)

    monkeypatch.setattr(distributed, "MIN_SHARD_PAIRINGS", 0)
    with mock.patch.object(
        distributed, "_Course", wraps=distributed._Course
    ) as solver_spy:
        sharded_params, sharded_reports = run_fits(
            make, rows, runs, max_task_matches=120
        )
    assert (
        all(call.args[1].shards > 4 for call in solver_spy.call_args_list)
        and solver_spy.call_count == 4
    )
    assert ["0", "Other team"] in [call.args[2] for call in solver_spy.call_args_list]

    expected = brute_force.fit(to_reference_matches(skewed_matches), day(60), EPSILON)
    assert sharded_params[1, "goals", day(60)] == pytest.approx(expected, abs=1e-5)
    assert [
        single_task_reports[run].constrained for run in sorted(single_task_reports)
    ] == [False, True, True]
    for run, report in sharded_reports.items():
        assert sharded_params[run] == pytest.approx(single_task_params[run], abs=1e-5)
        assert (
            report.converged
            and report.constrained == single_task_reports[run].constrained
            and report.iterations < 30
        )


def test_pooled_fit_takes_few_iterations_without_shuffling_pairings(spark, data_dir):
    fixtures = read_table(spark, data_dir.replace("sf0.01", "sf0.1"), "fixtures")
    with mock.patch.object(distributed, "_solve_in_shards", return_value=([], set())):
        single_task_fit = fit_pooled(
            fixtures, 730, EPSILON, SolverConfig(1e-9, stand_ins=False)
        )
    with (
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
        mock.patch.object(
            distributed, "snapshot", wraps=distributed.snapshot
        ) as snapshot_spy,
    ):
        plans = []
        snapshot_spy.side_effect = (
            lambda df, **_: plans.append(get_physical_plan(df)) or mock.DEFAULT
        )
        sharded_fit = fit_pooled(fixtures, 730, EPSILON, max_task_matches=0)

    actual, expected = (
        np.array(collect_sorted_rows(fit.rates))
        for fit in (sharded_fit, single_task_fit)
    )
    assert actual == pytest.approx(expected, abs=1e-5)
    assert 1 < sharded_fit.report.first().iterations < 20 and write_spy.call_count < 40
    # There must be no shuffle between the plan root and the cached pairings, which are the first in-memory scan.
    assert "Exchange" not in plans[-1][: plans[-1].index("InMemoryTableScan")]


def test_clusters_preserve_components_that_fit_and_respect_size_limit(
    make, no_broadcasts
):
    chain = [(n, n + 1) for n in range(9)]
    star = [(100, n) for n in range(101, 130)]
    edges = chain + star + [(200, 201), (200, 0), (300, 5)]
    sizes = {node: 1 for edge in chain + star for node in edge} | {200: 11, 201: 1}
    assignments = find_bounded_clusters(
        make("a int, b int", edges),
        make("node int, size bigint", list(sizes.items())),
        10,
    )
    members = defaultdict(set)
    for node, cluster in assignments.collect():
        members[cluster].add(node)
    assert set(range(10)) in members.values()
    assert (
        max(sum(sizes[node] for node in cluster) for cluster in members.values()) == 10
    )


@pytest.mark.parametrize("days", [1, 7, 30])
def test_running_sums_match_window_sums_with_at_most_two_rows_per_pairing(make, days):
    rows = simulate_random_matches(3, 900, days=90) + [
        make_fixture(-i, 11 * i, 7, 1, (0, i)) for i in range(1, 9)
    ]
    results = select_match_results(make("fixtures", rows))
    dates = make(
        "league_id bigint, date date",
        [(1, day(day_offset)) for day_offset in range(125)],
    )
    windows = TrainingWindows(
        select_runs_with_history(dates, results, days), results, days, rows_per_salt=100
    )
    partial_sums = windows.decayed_pairings(
        ["1", "home_goals"], [(0, 0.0), (0, -0.3), (1, -0.01)]
    )

    expected = defaultdict(lambda: np.zeros(3))
    for date in map(day, range(125)):
        window = brute_force.window(to_reference_matches(rows), date, days)
        appearances = Counter(
            team for match in window for team in (match.host, match.guest)
        )
        for match in window:
            labels = (
                str(team) if appearances[team] >= 5 else brute_force.OTHER_TEAM
                for team in (match.host, match.guest)
            )
            age = (date - match.date).days
            goals = match.scorelines[0][0]
            expected[date, *labels] += (
                1,
                math.exp(-0.3 * age),
                goals * math.exp(-0.01 * age),
            )
    actual = (
        partial_sums.groupBy("date", "host", "guest")
        .agg(F.count("*"), *map(F.sum, partial_sums.columns[4:]))
        .collect()
    )
    assert {row[:3] for row in actual} == expected.keys()
    for row in actual:
        assert row[4:] == pytest.approx(expected[row[:3]], rel=1e-12, abs=0)
        assert row[3] <= 2 or brute_force.OTHER_TEAM in row[:3]
    assert days < 30 or 20 * sum(row[3] for row in actual) < sum(
        sums[0] for sums in expected.values()
    )


def test_warm_starts_reduce_iterations_without_changing_results(make, monkeypatch):
    disjoint_team_matches = [
        row | {side: row[side] + 10 for side in ("home_team_id", "away_team_id")}
        for row in simulate_league(3, 5, 3)
    ]
    disconnected_league = simulate_league(3, 5, 2) + [
        row | {"league_id": 2} for row in disjoint_team_matches
    ]
    no_away_goals_league = [row | {"away_goals": 0} for row in simulate_league(3, 5, 4)]
    rows = (
        simulate_random_matches(20, 700, days=730)
        + disconnected_league
        + no_away_goals_league
    )
    runs = [
        (league_id, day(day_offset))
        for league_id in (1, 2, 4)
        for day_offset in (300, 400, 500, 600, 700)
    ]
    models = GOALS_MODELS | dict.fromkeys(
        ["flat", "twin"], DixonColes(time_window=730, epsilon=0.0)
    )
    warm_params, warm_reports = run_fits(make, rows, runs, models)
    later_run_params, _ = run_fits(
        make, rows, [run for run in runs if run[1] > day(400)], models
    )
    monkeypatch.setattr(blocks._TrainingWindow, "is_linked", lambda window: False)
    cold_params, cold_reports = run_fits(make, rows, runs, models)

    assert later_run_params == {
        run: values for run, values in warm_params.items() if run[2] > day(400)
    }
    for run, values in cold_params.items():
        assert warm_params[run] == (
            pytest.approx(values, abs=1e-6) if run[0] == 1 else values
        )
        assert warm_reports[run].constrained == cold_reports[run].constrained
    total_iterations = [
        sum(reports[run].iterations for run in cold_params if run[0] == 1)
        for reports in (warm_reports, cold_reports)
    ]
    assert total_iterations[0] < 0.6 * total_iterations[1]
