"""Validate approximate, learned and JSON results against exact values, held-out data or a round trip."""

import json
import math

import numpy as np
import pytest

from pitchcast.operators.scoring import compute_bootstrap_intervals
from pitchcast.operators.staging import stage_backtest_scoreline, stage_resimulation
from pitchcast.queries import (
    resimulation,
    resimulation_sql,
    saved_runs,
    scoring,
    scoring_sql,
    shots,
)
from pitchcast.sources.tables import read_table, table_path
from pitchcast.sources.warehouse import Warehouse
from tests import brute_force
from tests.samples import day, make_fixture
from tests.support import assert_same_rows, collect_sorted_rows


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    grouped_xg_sql = """SELECT coalesce(situation, '(none)'), coalesce(body_part, '(none)'), list(xg ORDER BY xg)
        FROM shots WHERE xg BETWEEN 0 AND 1 GROUP BY ALL"""
    xg_by_group = {row[:2]: row[2] for row in duck.sql(grouped_xg_sql).fetchall()}
    rows = shots.approx_xg_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.shots for row in rows} == {
        key: len(values) for key, values in xg_by_group.items()
    }
    for row in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = np.flatnonzero(np.equal(xg_by_group[row[:2]], value)) + 1
            assert np.abs(ranks - quantile * row.shots).min() <= 0.005 * row.shots + 1


def test_approx_distinct_shooters_is_within_tolerance_at_each_rollup_level(
    spark, data_dir, duck
):
    rollup_sql = """SELECT coalesce(league_id || '/' || season_id, league_id::VARCHAR, 'all'), count(*),
        count(DISTINCT player_id) FROM shots JOIN fixtures ON fixtures.id = match_id WHERE player_id IS NOT NULL
        GROUP BY ROLLUP (league_id, season_id) ORDER BY ALL"""
    expected = [
        (scope, row_count, pytest.approx(player_count, rel=0.02))
        for scope, row_count, player_count in duck.sql(rollup_sql).fetchall()
    ]
    assert (
        collect_sorted_rows(shots.approx_distinct_shooters(spark, data_dir)) == expected
    )


def test_approx_distinct_shooters_ignores_order_and_duplicates_at_high_cardinality(
    spark, make, tmp_path
):
    shots_df = spark.range(100_000).selectExpr(
        "id", "id % 3 AS match_id", "id AS player_id"
    )
    fixtures_df = make("fixtures", [make_fixture(i, 0, season_id=i) for i in range(3)])
    estimates = []
    for name, df in (
        ("once", shots_df),
        ("shuffled", shots_df.union(shots_df).repartition(5)),
    ):
        input_dir = str(tmp_path / name)
        df.write.parquet(table_path(input_dir, "shots"))
        fixtures_df.write.parquet(table_path(input_dir, "fixtures"))
        estimates.append(
            dict(
                collect_sorted_rows(
                    shots.approx_distinct_shooters(spark, input_dir),
                    "scope",
                    "shooters",
                )
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0]["all"] == pytest.approx(100_000, rel=0.03)


def test_player_finishing_matches_exact_poisson_binomial_tail(spark, data_dir, duck):
    players_sql = """SELECT player_id, name, count(*) FILTER (result = 'Goal'), list(xg)
        FROM shots LEFT JOIN players ON players.id = player_id
        WHERE player_id IS NOT NULL AND xg BETWEEN 0 AND 1 AND result IS DISTINCT FROM 'OwnGoal'
        GROUP BY ALL ORDER BY player_id"""
    actual = collect_sorted_rows(shots.player_finishing(spark, data_dir))
    for row, (player_id, name, goals, xg_values) in zip(
        actual, duck.sql(players_sql).fetchall(), strict=True
    ):
        assert row[:5] == (
            player_id,
            name,
            len(xg_values),
            goals,
            pytest.approx(sum(xg_values)),
        )
        assert 0 <= row[5] <= 1
        assert row[5] == pytest.approx(
            brute_force.poisson_binomial_pmf(xg_values)[goals:].sum(), abs=1e-10
        )


def assert_matches_reference_bootstrap(row, losses):
    means = np.random.default_rng(7).choice(losses, (10_000, len(losses))).mean(axis=1)
    low, high = np.quantile(means, [[0.01, 0.95], [0.05, 0.99]]) + [[-1e-12], [1e-12]]
    assert (row.forecasts, row.mean_loss) == (
        len(losses),
        pytest.approx(np.mean(losses)),
    )
    assert np.all((low <= [row.lower, row.upper]) & ([row.lower, row.upper] <= high))


def test_leaderboard_intervals(spark, data_dir, duck):
    losses_by_model = dict(
        duck.sql(
            f"SELECT model, list(loss) FROM ({scoring_sql.NLL_OUTCOME}) GROUP BY ALL"
        ).fetchall()
    )
    rows = scoring.leaderboard_intervals(spark, data_dir).collect()
    assert {row.model for row in rows} == losses_by_model.keys()
    for row in rows:
        assert_matches_reference_bootstrap(row, losses_by_model[row.model])


def test_bootstrap_intervals_handle_edge_cases_and_are_independent_of_partitioning(
    make,
):
    skewed_losses = [*np.random.default_rng(8).exponential(1, 3000), 34.5, 34.5]
    losses_by_model = {
        "one": [0.7],
        "two": [0.0, 1.0],
        "same": [1.5] * 40,
        "skewed": skewed_losses,
    }
    rows = [
        (1, model, day(0), match_id, loss)
        for model, losses in losses_by_model.items()
        for match_id, loss in enumerate(losses)
    ]
    losses_df = make(
        "league_id bigint, model string, date date, match_id bigint, loss double", rows
    )
    intervals_df = compute_bootstrap_intervals(losses_df)
    for row in intervals_df.collect():
        assert_matches_reference_bootstrap(row, losses_by_model[row.model])
    assert_same_rows(
        compute_bootstrap_intervals(losses_df.repartition(3)),
        intervals_df,
        tolerance=1e-12,
    )


def test_pack_backtest_round_trips_through_staging(spark, data_dir, duck, tmp_path):
    packed_df = saved_runs.pack_backtest(spark, data_dir, str(tmp_path))
    landed_df = Warehouse(spark, str(tmp_path)).read("base_backtest")
    for documents_df in (packed_df, landed_df):
        assert_same_rows(
            stage_backtest_scoreline(documents_df),
            read_table(spark, data_dir, "backtest_scoreline"),
            0,
        )

    stored_rows = duck.sql(
        "SELECT league_id, model, date, json FROM base_backtest"
    ).fetchall()
    parameters = {row[:3]: json.loads(row[3])["parameters"] for row in stored_rows}
    for row in packed_df.collect():
        document = json.loads(row.json)
        scoreline_counts = [
            len(prediction["scorelines"]) for prediction in document["predictions"]
        ]
        assert (document["model"], document["parameters"]) == (
            row.model,
            parameters.get(row[:3]),
        )
        assert (row.matches, row.scorelines) == (
            len(scoreline_counts),
            sum(scoreline_counts),
        )


def test_pack_resimulation_round_trips_through_staging(spark, data_dir, duck):
    flattened_df = stage_resimulation(resimulation.pack_resimulation(spark, data_dir))
    assert_same_rows(
        flattened_df,
        duck.sql(resimulation_sql.RESIMULATE_MATCHES)
        .to_arrow_table()
        .select(flattened_df.columns),
    )
