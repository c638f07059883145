"""Fit one block within a task. A block is a league's runs on nearby dates plus the matches in their windows.

Models that differ only in decay rate share a training window, and their maxima lie on a smooth curve. The decay rates
are therefore fitted sequentially, each initialised by polynomial extrapolation from the previous solutions, which saves
40 % of the iterations. This warm start is used only where the maximum is unique and valid, so it changes a result by no
more than the solver tolerance. It never uses another date, so a sweep resumed at a later date exactly reproduces a
fresh sweep.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchcast.models.in_task import Problem, Solution, solve
from pitchcast.models.likelihood import SufficientStats
from pitchcast.models.newton import SolverConfig
from pitchcast.operators.windows import MIN_APPEARANCES, OTHER_TEAM

# Runs are batched until they reach this many pairings, which keeps the arrays in the CPU cache.
_BATCH_PAIRINGS = 12_000
# A warm start extrapolates from up to this many earlier solutions, unless the absolute weights sum to more than
# `_MAX_MAGNIFICATION`.
_WARM_START_POINTS = 7
_MAX_MAGNIFICATION = 1e6

# The fallback for a run whose training matches have no usable scoreline.
NO_DATA_SOLUTION = Solution(
    0.0,
    0.0,
    0.0,
    np.zeros((0, 2)),
    converged=False,
    constrained=True,
    iterations=0,
    gap=0.0,
)

FIT_SCHEMA = pa.schema(
    {
        "league_id": pa.int64(),
        "model": pa.string(),
        "date": pa.date32(),
        "matches": pa.int64(),
        "base": pa.float64(),
        "home": pa.float64(),
        "rho": pa.float64(),
        "converged": pa.bool_(),
        "constrained": pa.bool_(),
        "iterations": pa.int32(),
        "gap": pa.float64(),
        "team": pa.list_(pa.string()),
        "offence": pa.list_(pa.float64()),
        "defence": pa.list_(pa.float64()),
    }
)
FIT_WITH_RATES_SCHEMA = pa.schema(
    [
        *FIT_SCHEMA,
        ("match_id", pa.list_(pa.int64())),
        ("log_home_rate", pa.list_(pa.float64())),
        ("log_away_rate", pa.list_(pa.float64())),
    ]
)


class ModelSpec(NamedTuple):
    """A model's window length, decay rate and the offset of its seven sufficient statistics in a match row."""

    days: int
    epsilon: float
    first_sum: int


class _MatchArrays(NamedTuple):
    """A block's matches in date order. `sides` has one row each for home and away teams, as indices into `labels`."""

    day: np.ndarray
    sides: np.ndarray
    sums: np.ndarray
    labels: np.ndarray


class _TrainingWindow:
    """One date's training matches, grouped by (home, away) pairing, with rare teams pooled as `OTHER_TEAM`."""

    def __init__(
        self, matches: _MatchArrays, day: int, days: int, stats_offset: int
    ) -> None:
        start, stop = np.searchsorted(matches.day, [day - days, day])
        other_team = len(matches.labels) - 1
        appearances = np.bincount(
            matches.sides[:, start:stop].ravel(), minlength=other_team
        )
        team_mapping = np.where(
            appearances >= MIN_APPEARANCES, np.arange(other_team), other_team
        )

        rows = start + np.flatnonzero(matches.sums[stats_offset, start:stop] > 0)
        sides = team_mapping[matches.sides[:, rows]]
        is_rated = np.bincount(sides.ravel(), minlength=len(matches.labels)) > 0
        home_idx, away_idx = (is_rated.cumsum() - 1)[sides]
        pairing_keys = home_idx * len(is_rated) + away_idx
        order = np.argsort(pairing_keys, kind="stable")
        self._firsts = np.flatnonzero(np.diff(pairing_keys[order], prepend=-1))
        self._host, self._guest = (
            home_idx[order[self._firsts]],
            away_idx[order[self._firsts]],
        )
        self._sums = matches.sums[
            stats_offset : stats_offset + len(SufficientStats._fields), rows[order]
        ]
        self._days_ago = day - matches.day[rows[order]]
        self.teams, self.pairings, self.days = (
            matches.labels[is_rated].tolist(),
            len(self._host),
            days,
        )

    def problem(self, epsilon: float) -> Problem:
        weighted = self._sums * np.exp(epsilon * self._days_ago)
        return Problem(
            len(self.teams),
            self._host,
            self._guest,
            np.add.reduceat(weighted, self._firsts, axis=1),
        )

    def is_linked(self) -> bool:
        """Return whether the pairings form a connected graph of offences and defences, as a unique maximum requires."""
        attackers = np.append(self._host, self._guest)
        defenders = np.append(self._guest, self._host)
        visited_offences = np.arange(len(self.teams)) == 0
        visited_defences = np.zeros(len(self.teams), bool)
        while not visited_offences.all():
            visited_defences[defenders[visited_offences[attackers]]] = True
            if visited_offences[
                reached := attackers[visited_defences[defenders]]
            ].all():
                return False
            visited_offences[reached] = True
        return True


class _RunGroup:
    """Runs that share a training window, slowest decay first, with their valid maxima cached for warm starts."""

    def __init__(
        self, window: _TrainingWindow, runs: list[dict], specs: Mapping[str, ModelSpec]
    ) -> None:
        self.window = window
        self.runs = sorted(
            ((specs[run["model"]].epsilon, run) for run in runs),
            key=lambda r: (-r[0], r[1]["model"]),
        )
        self._maxima: dict[float, np.ndarray] = {}
        self._is_curve = len(runs) > 1 and window.is_linked()

    def warm_start(self, epsilon: float) -> np.ndarray | None:
        nodes = list(self._maxima)[-_WARM_START_POINTS:]
        target = self._position(epsilon)
        weights = [
            math.prod((target - b) / (a - b) for b in nodes if b != a) for a in nodes
        ]
        # Extrapolating far from closely spaced decay rates amplifies rounding error, so reuse the latest solution.
        if sum(map(abs, weights)) > _MAX_MAGNIFICATION:
            return self._maxima[nodes[-1]]
        return (
            np.dot(weights, [self._maxima[node] for node in nodes]) if nodes else None
        )

    def record(self, epsilon: float, solution: Solution) -> None:
        if self._is_curve and _is_valid(solution):
            self._maxima[self._position(epsilon)] = solution.point()

    def _position(self, epsilon: float) -> float:
        """Map a decay rate to its extrapolation coordinate.

        Once the oldest matches have negligible weight, faster decay changes the fit less. The arctangent compensates.
        """
        return math.atan(epsilon * self.window.days / (2 * math.pi))


def fit_block(
    matches: pa.Table,
    runs: pa.Table,
    specs: Mapping[str, ModelSpec],
    config: SolverConfig,
) -> pa.Table:
    """Fit every run in the block and return one `FIT_SCHEMA` row per run."""
    fits = []
    for batch in _batch_run_groups(
        _group_runs_by_window(_to_match_arrays(matches), runs, specs)
    ):
        fits += (
            _build_fit_row(run, [], NO_DATA_SOLUTION)
            for group in batch
            if not group.window.teams
            for _, run in group.runs
        )
        for run_idx in range(max((len(group.runs) for group in batch), default=0)):
            pending = [
                (group, *group.runs[run_idx])
                for group in batch
                if group.window.teams and run_idx < len(group.runs)
            ]
            problems = [group.window.problem(epsilon) for group, epsilon, _ in pending]
            starts = [group.warm_start(epsilon) for group, epsilon, _ in pending]
            for (group, epsilon, run), solution in zip(
                pending, _solve_with_warm_start(starts, problems, config), strict=True
            ):
                group.record(epsilon, solution)
                fits.append(_build_fit_row(run, group.window.teams, solution))
    return pa.Table.from_pylist(fits, FIT_SCHEMA)


def with_log_rates(fits: pa.Table, fixtures: pa.Table) -> pa.Table:
    """Extend `fits` to `FIT_WITH_RATES_SCHEMA` with log scoring rates for the `fixtures` on each fit's date.

    Unrated teams fall back to the 'Other team' ratings.
    """
    fixtures = fixtures.sort_by([("date", "ascending"), ("match_id", "ascending")])
    fixture_dates = fixtures["date"].to_numpy()
    fit_dates = fits["date"].to_numpy()
    starts = np.searchsorted(fixture_dates, fit_dates)
    counts = np.searchsorted(fixture_dates, fit_dates, "right") - starts
    offsets = np.append(0, counts.cumsum())
    fit_idx = np.repeat(np.arange(len(fits)), counts)
    fixture_idx = np.arange(offsets[-1]) + (starts - offsets[:-1])[fit_idx]

    teams = fits["team"].combine_chunks()
    labels = teams.flatten().dictionary_encode()
    num_labels = len(labels.dictionary)
    other_team = labels.dictionary.index(OTHER_TEAM).as_py()
    lookup_keys = pa.array(
        teams.value_parent_indices().to_numpy() * num_labels + labels.indices.to_numpy()
    )
    fallback_idx = np.flatnonzero(labels.indices.to_numpy() == other_team)[fit_idx]

    def find_team_indices(team_col: str) -> np.ndarray:
        codes = (
            pc.index_in(fixtures[team_col].cast(pa.string()), labels.dictionary)
            .fill_null(other_team)
            .to_numpy()
        )
        team_idx = (
            pc.index_in(fit_idx * num_labels + codes[fixture_idx], lookup_keys)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(team_idx < 0, fallback_idx, team_idx)

    home_idx = find_team_indices("home_team_id")
    away_idx = find_team_indices("away_team_id")
    base, home_advantage = (fits[name].to_numpy()[fit_idx] for name in ("base", "home"))
    offence, defence = (
        fits[name].combine_chunks().flatten().to_numpy()
        for name in ("offence", "defence")
    )
    columns = (
        fixtures["match_id"].combine_chunks().take(fixture_idx),
        base + home_advantage + offence[home_idx] + defence[away_idx],
        base + offence[away_idx] + defence[home_idx],
    )
    list_columns = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), values) for values in columns
    )
    return pa.Table.from_arrays(
        [*fits.columns, *list_columns], schema=FIT_WITH_RATES_SCHEMA
    )


def _solve_with_warm_start(
    starts: list[np.ndarray | None], problems: list[Problem], config: SolverConfig
) -> list[Solution]:
    """Solve from warm starts where available, retrying from a cold start if no valid maximum is found.

    The retry is needed because a fallback solution depends on the path the solver took.
    """
    warm_indices = [i for i, start in enumerate(starts) if start is not None]
    warm_solutions = solve(
        [problems[i] for i in warm_indices], config, [starts[i] for i in warm_indices]
    )
    solutions = {
        i: solution
        for i, solution in zip(warm_indices, warm_solutions, strict=True)
        if _is_valid(solution)
    }
    cold_indices = [i for i in range(len(problems)) if i not in solutions]
    solutions.update(
        zip(
            cold_indices,
            solve([problems[i] for i in cold_indices], config),
            strict=True,
        )
    )
    return [solutions[i] for i in range(len(problems))]


def _is_valid(solution: Solution) -> bool:
    return solution.converged and not solution.constrained


def _to_match_arrays(matches: pa.Table) -> _MatchArrays:
    matches = matches.sort_by([("day", "ascending"), ("match_id", "ascending")])
    team_ids = [
        matches[team_col].to_numpy() for team_col in ("home_team_id", "away_team_id")
    ]
    distinct_ids, sides = np.unique(team_ids, return_inverse=True)
    sums = (
        matches["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(matches), -1)
        .T
    )
    return _MatchArrays(
        matches["day"].to_numpy(),
        sides,
        sums,
        np.array([*map(str, distinct_ids), OTHER_TEAM], object),
    )


def _group_runs_by_window(
    matches: _MatchArrays, runs: pa.Table, specs: Mapping[str, ModelSpec]
) -> Iterator[_RunGroup]:
    def get_window_key(run: dict) -> tuple[int, int, int]:
        spec = specs[run["model"]]
        return run["day"], spec.days, spec.first_sum

    for window_key, window_runs in groupby(
        sorted(runs.to_pylist(), key=get_window_key), get_window_key
    ):
        yield _RunGroup(_TrainingWindow(matches, *window_key), list(window_runs), specs)


def _batch_run_groups(groups: Iterable[_RunGroup]) -> Iterator[list[_RunGroup]]:
    batch, num_pairings = [], 0
    for group in groups:
        batch.append(group)
        num_pairings += group.window.pairings
        if num_pairings >= _BATCH_PAIRINGS:
            yield batch
            batch, num_pairings = [], 0
    yield batch


def _build_fit_row(run: dict, teams: list[str], solution: Solution) -> dict:
    fallback_teams = [] if OTHER_TEAM in teams else [OTHER_TEAM]
    offence, defence = np.vstack(
        [solution.strengths, np.zeros((len(fallback_teams), 2))]
    ).T.copy()
    return (
        run
        | solution._asdict()
        | {"team": teams + fallback_teams, "offence": offence, "defence": defence}
    )
