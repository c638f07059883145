"""Test that forecasts computed from parent model rows are consistent with the derived model's saved parameters."""

import datetime as dt
import random
import re
from itertools import permutations, product

import pytest

from pitchcast.models import forecasts
from pitchcast.models.definitions import Ensemble, RhoTransplant
from pitchcast.models.parameters import SHARED_KINDS, TEAM_KINDS
from pitchcast.models.walk_forward import derive_and_forecast
from pitchcast.operators.windows import OTHER_TEAM
from tests.support import get_physical_plan, collect_sorted_rows

DATES = [dt.date(2017, 1, day) for day in range(1, 21)]
MODELS = {
    "pair": Ensemble((("a", 1), ("b", 3))),
    "trio": Ensemble((("a", 1), ("b", 1), ("c", 2))),
    "transplant": RhoTransplant("c", "a", time_window=None),
}


@pytest.mark.parametrize("large", [False, True])
def test_forecasts_match_derived_parameters_and_cover_only_requested_runs(
    make, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(forecasts, "FIXTURES_PER_SALT", 3)
    rng = random.Random(1)
    keys = [
        *product(SHARED_KINDS, [""]),
        *product(TEAM_KINDS, ["1", "2", "3", OTHER_TEAM]),
    ]
    parent_params = [
        (1, model, date, *key, None if rng.random() < 0.03 else rng.uniform(-0.2, 0.2))
        for model, date, key in product("abc", DATES, keys)
        if rng.random() > 0.04
    ]
    pairings = enumerate(product(DATES, permutations([1, 2, 3, 4], 2)))
    fixtures_df = make(
        "league_id bigint, date date, match_id bigint, home_team_id bigint, away_team_id bigint",
        [(1, date, match_id, *teams) for match_id, (date, teams) in pairings],
    )
    runs = rng.sample([(1, model, date) for model, date in product(MODELS, DATES)], 40)
    requested_runs_df = make("league_id bigint, model string, date date", runs)

    derived = derive_and_forecast(
        make("model_parameter", parent_params), requested_runs_df, MODELS, fixtures_df
    )
    expected_df = forecasts.compute_fixture_rates(derived.parameters, fixtures_df)
    actual = collect_sorted_rows(derived.forecasts, *expected_df.columns)
    assert actual == collect_sorted_rows(expected_df)
    assert 100 < len(actual) < 12 * len(runs)


def test_parameters_fan_out_to_derived_models_only_after_last_shuffle(
    make, no_broadcasts
):
    parent_params_df = make(
        "model_parameter", [(1, model, DATES[0], "rho", "", 0.0) for model in "abc"]
    )
    requested_runs_df = make(
        "league_id bigint, model string, date date",
        [(1, "pair", DATES[0]), (1, "trio", DATES[0])],
    )
    derived_params_df = derive_and_forecast(
        parent_params_df, requested_runs_df, MODELS
    ).parameters
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput.*", get_physical_plan(derived_params_df)
    )
    assert exchanges and not [
        exchange for exchange in exchanges if "value#" in exchange
    ]
    assert collect_sorted_rows(derived_params_df, "model", "value") == [
        ("pair", 0.0),
        ("trio", 0.0),
    ]
