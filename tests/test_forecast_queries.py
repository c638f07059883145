"""Test queries that use fitted or saved parameters against per-run reference fits and forecasts."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from pitchcast.models import registry
from pitchcast.models.definitions import DixonColes, Ensemble, TrainingTarget
from pitchcast.operators.scoring import build_leaderboard, score_forecasts
from pitchcast.queries import resimulation_sql, saved_runs, saved_runs_sql
from pitchcast.queries.scoring_sql import VALID_RESULTS
from pitchcast.queries.staging_sql import STAGE_BACKTEST_SCORELINE
from pitchcast.sources.tables import read_table
from tests import brute_force

# Dense reference fits are slow, so only every Nth result is checked against one.
STRIDE = 11


class ReferenceForecaster:
    """Compute reference parameters and forecasts for registered models from DuckDB's `fixtures` and `shots`."""

    def __init__(self, duck):
        rows = duck.sql(
            "SELECT id, league_id, kickoff::DATE, home_team_id, away_team_id FROM fixtures"
        ).fetchall()
        self.fixtures = {row[0]: row[1:] for row in rows}
        results = duck.sql(
            f"SELECT match_id, home_goals, away_goals FROM ({VALID_RESULTS})"
        )
        self.scores = {row[0]: row[1:] for row in results.fetchall()}
        self.matches = defaultdict(list)
        for target, sql in {
            TrainingTarget.GOALS: f"SELECT *, 1 AS probability FROM ({VALID_RESULTS})",
            TrainingTarget.SHOTS: resimulation_sql.SOFT_LABEL_ROWS,
            TrainingTarget.XG_TOTALS: resimulation_sql.POISSON_SCORELINES,
        }.items():
            scorelines_sql = f"SELECT match_id, list((home_goals, away_goals, probability)) FROM ({sql}) GROUP BY ALL"
            scorelines = dict(duck.sql(scorelines_sql).fetchall())
            for match_id in self.scores:
                league_id, *match = self.fixtures[match_id]
                self.matches[target, league_id].append(
                    brute_force.Match(*match, scorelines.get(match_id, []))
                )
        self.parameters = cache(self._parameters)

    def window(self, league_id, date, days=730, evidence=TrainingTarget.GOALS):
        return brute_force.window(self.matches[evidence, league_id], date, days)

    def chances(self, model, match_id, as_of=None):
        league_id, date, *teams = self.fixtures[match_id]
        parameters = self.parameters(model, league_id, as_of or date)
        window = self.window(league_id, as_of or date, model.time_window or 730)
        appearances = Counter(
            team for match in window for team in (match.host, match.guest)
        )
        labels = (
            team if appearances[team] >= 5 else brute_force.OTHER_TEAM for team in teams
        )
        return parameters and brute_force.get_outcome_probabilities(
            brute_force.forecast_scorelines(parameters, *labels)
        )

    def _parameters(self, model, league_id, date):
        if isinstance(model, DixonColes):
            return brute_force.fit(
                self.window(league_id, date, evidence=model.evidence),
                date,
                model.epsilon,
            )
        first, second = (
            self.parameters(registry.REGISTRY[name], league_id, date)
            for name in model.parents
        )
        if not (first and second):
            return None
        if isinstance(model, Ensemble):
            return brute_force.blend_parameters(first, second, model.members[1][1])
        return first | {("rho", ""): second["rho", ""]}


@pytest.fixture(scope="module")
def slow(duck):
    return ReferenceForecaster(duck)


@pytest.fixture(scope="module")
def sweep_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("sweep"))


def assert_close_where_mle_exists(pairs):
    """Assert that (actual, expected) pairs are close, skipping those where expected is None (no valid MLE)."""
    comparable = [(actual, expected) for actual, expected in pairs if expected]
    assert len(comparable) > len(pairs) / 2
    for actual, expected in comparable:
        assert actual == pytest.approx(expected, abs=1e-5)


def test_learned_ensemble_weight_minimizes_loss(spark, data_dir, duck, slow):
    saved_parameters = defaultdict(dict)
    for *run_key, kind, team, value in duck.sql(saved_runs_sql.MODEL_PARAMS).fetchall():
        saved_parameters[tuple(run_key)][kind, team] = (
            math.nan if value is None else value
        )

    def compute_losses(league_id: int, xg_weight: float) -> list[float]:
        probabilities = []
        for match_id, score in slow.scores.items():
            league, date, *teams = slow.fixtures[match_id]
            parents = [
                saved_parameters.get((league, name, date))
                for name in (registry.GOALS_MODEL, registry.XG_MODEL)
            ]
            if league == league_id and all(parents):
                blended = defaultdict(
                    lambda: math.nan, brute_force.blend_parameters(*parents, xg_weight)
                )
                grid = brute_force.forecast_scorelines(blended, *teams)
                probabilities += [] if np.isnan(grid).any() else [grid[score]]
        return [-math.log(max(probability, 1e-15)) for probability in probabilities]

    rows = saved_runs.learn_ensemble_weight(spark, data_dir).collect()
    assert {row.league_id for row in rows} == {
        league
        for league in {run_key[0] for run_key in saved_parameters}
        if compute_losses(league, 0)
    }
    for row in rows:
        assert row.matches == len(compute_losses(row.league_id, 0))
        reported_losses = [row.goals_loss, row.xg_loss, row.loss]
        assert reported_losses == pytest.approx(
            [
                np.mean(compute_losses(row.league_id, weight))
                for weight in (0, 1, row.xg_weight)
            ]
        )
        assert (
            row.loss
            <= min(
                np.mean(compute_losses(row.league_id, weight))
                for weight in np.linspace(0, 1, 71)
            )
            + 1e-6
        )
