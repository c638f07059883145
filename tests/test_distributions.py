import json
import math
import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from pitchcast.operators import distributions, folding, resimulation, shooting
from pitchcast.queries.resimulation import goal_distributions
from tests import brute_force
from tests.samples import shots
from tests.support import get_physical_plan, collect_sorted_rows

TRIALS_SCHEMA = "team int, chance double"


def assert_exact_distributions(df, groups):
    results = df.toPandas().sort_values("successes")
    assert set(results.team) == set(groups)
    for team, probabilities in groups.items():
        team_rows = results[results.team == team]
        pmf = brute_force.poisson_binomial_pmf(probabilities)
        assert list(team_rows.successes) == list(range(len(probabilities) + 1))
        for actual, expected in (
            (team_rows.pmf, pmf),
            (team_rows.cdf, pmf.cumsum()),
            (team_rows.p_value, pmf[::-1].cumsum()[::-1]),
        ):
            np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-305)


def make_trial_rows(groups):
    return [
        (team, probability)
        for team, probabilities in groups.items()
        for probability in probabilities
    ]


def test_distributions_are_exact_in_both_extreme_tails(make):
    rng = np.random.default_rng(1)
    groups = {size: list(rng.beta(0.5, 4, size)) for size in (1, 2, 3, 9, 64, 200)}
    groups |= {-1: [0.0, 1.0, 1.0], -2: [1e-10] * 30, -3: [1 - 1e-10] * 30}
    invalid_groups = {-4: [0.5, None], -5: [1.01], -6: [-0.1, 0.2], -7: [float("nan")]}
    trials_df = make(TRIALS_SCHEMA, make_trial_rows(groups | invalid_groups))
    assert_exact_distributions(
        distributions.compute_success_probabilities(trials_df, ["team"], "chance"),
        groups,
    )
    assert collect_sorted_rows(
        distributions.find_invalid_groups(trials_df, ["team"], "chance")
    ) == [
        (-7, 0, 1),
        (-6, 0, 1),
        (-5, 0, 1),
        (-4, 1, 0),
    ]


def test_splitting_large_groups_and_repeated_probabilities_preserves_results(make):
    rng = np.random.default_rng(2)
    groups = {
        1: [*rng.beta(0.5, 4, 17_000), *[0.76] * 1003, 0.0, 1.0],
        2: [0.3] * 70,
        3: [0.1, 0.2],
    }
    trials_df = make(TRIALS_SCHEMA, make_trial_rows(groups | {4: [0.5] * 100 + [None]}))
    assert_exact_distributions(
        distributions.compute_success_probabilities(
            trials_df, ["team"], "chance", max_trials_per_row=50
        ),
        groups,
    )


def test_groups_spanning_partitions_and_arrow_batches_are_merged_exactly(spark, make):
    rng = np.random.default_rng(4)
    groups = {
        team: list(rng.beta(0.5, 4, 900 if team == 7 else team + 1))
        for team in range(60)
    }
    trials_df = make(
        TRIALS_SCHEMA, [*make_trial_rows(groups), (None, 0.5)]
    ).repartition(13)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        assert_exact_distributions(
            distributions.compute_success_probabilities(trials_df, ["team"], "chance"),
            groups,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert folding.compute_group_pmfs(
        make(TRIALS_SCHEMA, []), ["team"], "chance"
    ).isEmpty()


def test_goal_distributions_scan_shots_once_without_joins(spark, data_dir):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result_df = goal_distributions(spark, data_dir)
    dfs = [result_df, *(call.args[0]._df for call in write_spy.call_args_list)]
    (aggregated_df,) = (
        df for df in dfs if any("shots.parquet" in file for file in df.inputFiles())
    )
    assert re.findall(
        r"^\(\d+\) (Scan|Exchange|\w*Join)",
        get_physical_plan(aggregated_df),
        re.MULTILINE,
    ) == ["Scan", "Exchange"]


def test_very_large_group_returns_one_row_per_success_count(spark):
    num_trials, probability = 200_000, 0.3277
    trials_df = spark.range(num_trials).selectExpr(
        "1 AS team", f"{probability}D AS chance"
    )
    actual = (
        distributions.compute_success_probabilities(trials_df, ["team"], "chance")
        .toPandas()
        .sort_values("successes")
    )
    assert list(actual.successes) == list(range(num_trials + 1))
    assert actual.pmf @ actual.successes == pytest.approx(
        num_trials * probability, rel=1e-9
    )
    np.testing.assert_allclose(actual.cdf, actual.pmf.cumsum(), atol=1e-9)
    np.testing.assert_allclose(actual.cdf + actual.p_value - actual.pmf, 1, atol=1e-9)


@pytest.fixture(scope="module")
def resimulated(make):
    shot_rows = [
        *shots(1, home=[0.1]),
        *shots(2, away=[0.03, 0.02, 0.01, 0.06]),
        *shots(4, home=[0.0], away=[-1.0]),
        *shots(5, home=[0.9] * 30),
        *shots(6, home=[0.5, None]),
        *shots(7, away=[1.5]),
        {"match_id": 8, "xg": 0.25},
        *shots(9, home=[0.001] * 3000, away=[0.5]),
        *shots(99, home=[0.5]),
    ]
    matches_df = make(
        "match_id bigint, note string",
        [(match_id, "kept") for match_id in range(1, 10)],
    )
    return resimulation.with_goal_distributions(
        matches_df, make("shots", shot_rows)
    ).cache()


def test_resimulation_handles_typical_matches_and_edge_cases(resimulated):
    grids = {}
    for row in (
        resimulation.explode_scorelines(resimulated).where("note = 'kept'").collect()
    ):
        grids.setdefault(row.match_id, {})[
            row.home_goals, row.away_goals
        ] = row.probability

    assert sorted(grids) == [1, 2, 3, 4, 5, 8, 9]
    assert grids[1][1, 0] == pytest.approx(0.1)
    assert grids[2][0, 4] == pytest.approx(0.03 * 0.02 * 0.01 * 0.06)
    assert grids[3] == {
        (home, away): float(home == away == 0) for home in range(5) for away in range(5)
    }
    assert grids[4][1, 1] == pytest.approx(1e-8)
    assert max(grids[5]) == (25, 0)
    assert sum(grids[5].values()) == pytest.approx(
        brute_force.poisson_binomial_pmf([0.9] * 30)[:26].sum()
    )
    assert grids[8][0, 1] == 0.25
    assert grids[9][25, 1] == pytest.approx(
        math.comb(3000, 25) * 0.001**25 * 0.999**2975 / 2, rel=1e-9, abs=0
    )


def test_packed_documents_match_exploded_scorelines(resimulated):
    packed = resimulation.pack_resimulations(resimulated).collect()
    unpacked = [
        (row.match_id, row.note, *scoreline.values())
        for row in packed
        for scoreline in json.loads(row.json)
    ]
    assert sorted(unpacked) == collect_sorted_rows(
        resimulation.explode_scorelines(resimulated)
    )


def test_threshold_is_inclusive_for_soft_labels_and_exclusive_for_poisson_scorelines(
    make,
):
    matches_df = make("match_id bigint", [(1,), (2,), (3,)])
    shots_df = make("shots", [*shots(1, home=[0.25]), *shots(3, home=[-0.5, None])])
    labels_df = resimulation.build_soft_label_rows(matches_df, shots_df, 0.25)
    assert collect_sorted_rows(labels_df) == [
        (1, 0, 0, 0.75),
        (1, 1, 0, 0.25),
        (2, 0, 0, 1),
    ]
    assert (
        resimulation.compute_poisson_scorelines(matches_df, shots_df, 1.0).count() == 0
    )
    assert collect_sorted_rows(
        resimulation.compute_poisson_scorelines(matches_df, shots_df, 0.5)
    ) == [
        (1, 0, 0, pytest.approx(math.exp(-0.25))),
        (2, 0, 0, 1),
    ]


def test_goal_tail_probabilities_are_exact_for_small_and_large_shot_counts(make):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for player, num_shots in enumerate([1, 12, 3000, 6500, 9000]):
        xg_values = rng.beta(0.6, 5, num_shots)
        is_goal = rng.random(num_shots) < xg_values
        rows += [
            (player, xg, "Goal" if goal else None)
            for xg, goal in zip(xg_values, is_goal, strict=True)
        ]
        expected[player] = brute_force.poisson_binomial_pmf(xg_values)[
            is_goal.sum() :
        ].sum()
    rows += [(0, 0.0, "OwnGoal"), (0, 1.2, "Goal"), (0, None, "Goal")]
    result_df = shooting.compute_goal_tail_probabilities(
        shooting.select_valid_attempts(
            make("player int, xg double, result string", rows)
        ),
        ["player"],
    )
    assert dict(
        collect_sorted_rows(result_df, "player", "p_at_least")
    ) == pytest.approx(expected, abs=1e-10)
