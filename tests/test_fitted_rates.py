"""Check that fixture rates computed during fitting match those derived from the saved parameters."""

import pytest

from pitchcast.models import forecasts
from pitchcast.models.definitions import DixonColes
from pitchcast.models.evidence import TrainingData
from pitchcast.models.fitting import plan_runs
from pitchcast.models.walk_forward import train_and_forecast
from pitchcast.operators.selection import select_finished_matches
from tests.samples import day, make_fixture, simulate_league
from tests.support import get_physical_plan, collect_sorted_rows

MODELS = {"slow": DixonColes(epsilon=-0.001), "short": DixonColes(time_window=60)}


@pytest.mark.parametrize("crowded", [False, True])
def test_parameter_join_is_used_only_for_skewed_matchdays(make, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(forecasts, "FIXTURES_PER_SALT", 32)
    new_team_fixtures = [make_fixture(-i, 70, i, 100 + i) for i in range(1, 10)]
    fixtures_df = make("fixtures", [*simulate_league(6, 12), *new_team_fixtures])
    finished_df = select_finished_matches(fixtures_df, day(40))
    plan = plan_runs(fixtures_df, finished_df, MODELS)
    null_home_team_df = select_finished_matches(
        make("fixtures", [make_fixture(-99, 70, None, 2)])
    )
    targets_df = finished_df.union(null_home_team_df)

    result = train_and_forecast(TrainingData(fixtures_df), plan, MODELS, targets_df)
    expected_df = forecasts.compute_fixture_rates(result.parameters, targets_df)
    actual = collect_sorted_rows(result.forecasts, *expected_df.columns)
    assert (
        actual == collect_sorted_rows(expected_df)
        and len(actual) == len(MODELS) * targets_df.count()
    )
    assert ("Join" in get_physical_plan(result.forecasts)) == crowded
