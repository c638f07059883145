"""Check that skew-aware operators match the naive versions, which process each group in a single task."""

import itertools

import numpy as np
import pytest

from pitchcast.models import forecasts
from pitchcast.operators import components, ordering, scoring, skew
from pitchcast.operators.selection import select_finished_matches
from tests.samples import day, make_fixture
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(id % 7, 6)) AS key",
        "pmod(hash(id), 500) - 250 AS level",
        "nullif(id % 4, 0) AS value",
    )


@pytest.mark.parametrize(
    "buckets", [["floor(level / 10)"], ["floor(level / 4)", "floor(level / 64)"]]
)
def test_bucketed_lag_and_lead_match_window_functions(rows, buckets):
    window_clause = "OVER (PARTITION BY key ORDER BY level, id)"
    assert_same_rows(
        ordering.with_previous(rows, ["key"], ["level", "id"], "value", buckets),
        rows.selectExpr("*", f"lag(value) {window_clause} AS previous"),
    )
    assert_same_rows(
        ordering.with_next(rows, ["key"], ["level", "id"], "value", buckets),
        rows.selectExpr(
            "*",
            f"lead(value) {window_clause} AS next",
            f"lead(id) {window_clause} IS NULL AS is_last",
        ),
    )


def test_bucketed_rank_matches_window_function(rows):
    assert_same_rows(
        ordering.with_rank(
            rows, ["key"], ["level", "value"], "floor(level / 10)", "place"
        ),
        rows.selectExpr(
            "*",
            "rank() OVER (PARTITION BY key ORDER BY level DESC, value DESC) AS place",
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, make, how):
    lookup_df = make(
        "key bigint, name string",
        [(0, "hot"), (0, "hot again"), (1, "cold"), (99, "unused")],
    )
    assert_same_rows(
        skew.salted_join(rows, lookup_df, ["key"], ["id"], how, 400),
        rows.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "small_count, salted", [(3, False), (skew.MAX_BROADCAST_ROWS + 1, True)]
)
def test_lookup_join_is_salted_above_broadcast_threshold(
    rows, make, monkeypatch, small_count, salted
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 400)
    lookup_df = make(
        "key bigint, name string", [(0, "hot"), (1, "cold"), (99, "unused")]
    )
    joined_df = skew.lookup_join(rows, lookup_df, small_count, ["key"], ["id"], "left")
    assert (skew.SALT in get_physical_plan(joined_df)) == salted
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))


def test_score_forecasts_uses_salting_to_handle_skewed_matches(make, no_broadcasts):
    fixtures_df = make(
        "fixtures", [make_fixture(match_id, 0, score=(1, 0)) for match_id in (1, 2)]
    )
    grid = [
        (1, "any", day(0), 1, home, away, 1 / 16)
        for home in range(4)
        for away in range(4)
    ]
    scored_df = scoring.score_forecasts(
        make("backtest_scoreline", [*grid, (1, "any", day(0), 2, 2, 0, 1.0)]),
        fixtures_df,
    )
    assert skew.SALT in get_physical_plan(scored_df)
    assert collect_sorted_rows(
        scored_df, "match_id", "probability", "outcome_probability"
    ) == [(1, 1 / 16, 6 / 16), (2, 0.0, 1.0)]


def test_only_hot_keys_are_salted(rows):
    key_counts_df = rows.groupBy("key").count()
    large_df, small_df = skew.salt_hot_keys(
        rows, key_counts_df.select("key"), key_counts_df, ["id"], rows_per_salt=400
    )
    assert (
        max(
            row["count"] for row in large_df.groupBy("key", skew.SALT).count().collect()
        )
        < 450
    )
    assert collect_sorted_rows(small_df.groupBy("key").count().filter("count > 1")) == [
        (0, 4)
    ]


def test_skewed_matchday_joins_to_correct_run_when_salted(make, monkeypatch):
    monkeypatch.setattr(forecasts, "FIXTURES_PER_SALT", 10)
    played = [
        make_fixture(match_id, match_id // 95, 1, 100 + match_id)
        for match_id in range(100)
    ]
    matches_df = select_finished_matches(make("fixtures", played))
    values = [
        ("base", "", 1.0),
        ("home", "", 2.0),
        ("rho", "", 0.0),
        ("offence", "1", 4.0),
        ("defence", "1", 8.0),
    ]
    values += [("offence", "Other team", 16.0), ("defence", "Other team", 32.0)]
    parameters_df = make(
        "league_id bigint, model string, date date, kind string, team string, value double",
        [(1, "any", day(offset), *value) for offset in (0, 1) for value in values],
    )
    rates_df = forecasts.compute_fixture_rates(parameters_df, matches_df)
    log_rates_df = rates_df.selectExpr(
        "match_id", "round(ln(home_rate))", "round(ln(away_rate))"
    )
    assert collect_sorted_rows(log_rates_df) == [
        (match_id, 1 + 2 + 4 + 32, 1 + 16 + 8) for match_id in range(100)
    ]

    runs_df = make(
        "league_id bigint, date date, run int",
        [(1, day(0), 0), (1, day(1), 1), (2, day(0), 2)],
    )
    joined_df = forecasts.join_run_values(matches_df, runs_df)
    assert collect_sorted_rows(joined_df, "match_id", "run") == [
        (match_id, match_id // 95) for match_id in range(100)
    ]


def test_connected_components_of_long_chain_star_and_singleton(make):
    chain = [
        int(team)
        for team in np.random.default_rng(5).permutation(np.arange(1000, 1200))
    ]
    edges = [
        *itertools.pairwise(chain),
        *((team, 2**40) for team in range(-5, 300)),
        (777, 777),
    ]
    played = [
        make_fixture(match_id, 0, *edge, league_id=match_id % 3)
        for match_id, edge in enumerate(edges)
    ]
    unplayed = make_fixture(-1, 0, 1000, 777, is_result=False)
    components_df = components.find_schedule_components(
        select_finished_matches(make("fixtures", [*played, unplayed]))
    )
    assert {team: tuple(rest) for team, *rest in components_df.collect()} == (
        dict.fromkeys(chain, (1000, 200, 3))
        | dict.fromkeys([*range(-5, 300), 2**40], (-5, 306, 3))
        | {777: (777, 1, 1)}
    )
