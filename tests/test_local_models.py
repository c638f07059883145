"""Tests for local models, which are written in plain Python and fit one run at a time."""

import datetime as dt
import json

import numpy as np
import pytest

from pitchcast.models.definitions import LocalModelAdapter
from pitchcast.models.evidence import TrainingData
from pitchcast.plans.backtest import (
    DocumentRunStore,
    TableRunStore,
    backtest,
    forecast_upcoming,
)
from tests.samples import day, make_fixture
from tests.support import SimulatedCrash, collect_sorted_rows, crash_on_call


def make_spy_model(forecasts_per_fixture=1):
    """Return a model that records and reports its inputs. The class is local so it is pickled by value with the task."""

    class SpyModel:
        time_window = 3

        def __init__(self):
            self.seen, self.asked = [], []

        def fit(self, matches):
            self.seen += [(match.match_id, match.days_ago) for match in matches]

        def predict(self, fixtures):
            self.asked += fixtures
            return [
                [(0, 0, 0.25), (len(self.seen), 0, 0.5)]
                for _ in fixtures * forecasts_per_fixture
            ]

        def describe(self):
            return vars(self)

    return SpyModel()


def test_backtest_trains_each_run_on_its_ordered_history_and_resumes_after_crash(
    make, warehouse
):
    morning = dt.datetime.combine(day(0), dt.time(9))
    rows = [
        make_fixture(2, 0),
        make_fixture(1, 0),
        make_fixture(3, 0, kickoff=morning),
        make_fixture(4, 1, score=(None, 2)),
    ]
    rows += [make_fixture(5, 3, 7, 8), make_fixture(6, 4), make_fixture(7, 9)]
    rows += [make_fixture(8, 2, league_id=2), make_fixture(9, 2, is_result=False)]
    store = TableRunStore(warehouse)
    history = TrainingData(make("fixtures", rows))
    models = {"witness": LocalModelAdapter(make_spy_model())}
    with crash_on_call(store, "save", 2), pytest.raises(SimulatedCrash):
        backtest(store, history, registry=models, work_per_commit=4)
    assert collect_sorted_rows(backtest(store, history, registry=models), "date") == [
        (day(3),),
        (day(4),),
    ]

    assert {
        date: json.loads(settings_json)
        for date, settings_json in collect_sorted_rows(
            warehouse.read("model_run"), "date", "settings"
        )
    } == {
        day(1): {"seen": [[3, 1], [1, 1], [2, 1]], "asked": [[4, 1, 2]]},
        day(3): {"seen": [[3, 3], [1, 3], [2, 3]], "asked": [[5, 7, 8]]},
        day(4): {"seen": [[5, 1]], "asked": [[6, 1, 2]]},
    }
    forecasts = warehouse.read("model_forecast").selectExpr(
        "match_id", "scorelines[1].home_goals", "p_home", "p_draw"
    )
    assert collect_sorted_rows(forecasts) == [
        (4, 3, 0.5, 0.25),
        (5, 3, 0.5, 0.25),
        (6, 1, 0.5, 0.25),
    ]
