"""The kinds of model that a backtest can run. A model is a description; the work is done for all runs at once."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame

from pitchcast.operators.resimulation import MIN_PROBABILITY
from pitchcast.operators.windows import TrainingWindows

# Unless a model says otherwise it looks back this many days, and a match loses weight at this daily rate.
DEFAULT_WINDOW = 360
DEFAULT_EPSILON = -0.0065


class Forecaster(ABC):
    """A model with fit and predict code of its own. Subclass it to backtest your own model.

    Both methods are called once for all runs together and tell them apart by `league_id` and `date`, so a model
    is written as ordinary DataFrame code and scales like any other.
    """

    time_window: int = DEFAULT_WINDOW

    @abstractmethod
    def fit(self, windows: TrainingWindows) -> DataFrame:
        """Whatever `predict` needs to know about each run."""

    @abstractmethod
    def predict(self, fitted: DataFrame, fixtures: DataFrame) -> DataFrame:
        """One row per fixture, as `poisson_forecasts` or `listed_forecasts` give them.

        `fixtures` has `league_id`, `date`, `match_id`, `home_team_id` and `away_team_id`, and no goals.
        """

    def describe(self) -> dict[str, Any]:
        """The settings to save with each run."""
        return {"time_window": self.time_window}


class MatchResult(NamedTuple):
    """A match that a `PlainModel` may learn from. The xG are the provider's totals, and may be None."""

    match_id: int
    kickoff: dt.datetime
    home_team_id: int
    away_team_id: int
    home_goals: int
    away_goals: int
    home_xg: float | None
    away_xg: float | None
    days_ago: int


class Fixture(NamedTuple):
    """A match that a `PlainModel` is to forecast."""

    match_id: int
    home_team_id: int
    away_team_id: int


class PlainModel(Protocol):
    """Ordinary code for one run. It need not inherit from anything, but executors must be able to unpickle it."""

    time_window: int

    def fit(self, matches: list[MatchResult]) -> None:
        """Learn from the run's whole window, which is never empty and is ordered by kickoff, then id."""

    def predict(
        self, fixtures: list[Fixture]
    ) -> Iterable[Iterable[tuple[int, int, float]]]:
        """For each fixture in turn, its scorelines as home goals, away goals and probability."""

    def describe(self) -> dict[str, Any]:
        """What to save with the run, as JSON values. It is asked after fitting, so it may hold parameters."""


@dataclass(frozen=True)
class LocalModelAdapter:
    """Puts a `PlainModel` in a registry. Every run works on a fresh copy of it, inside a task.

    Such code cannot be split, so a backtest with a window of over `max_matches` is refused. Each takes some 500 bytes.
    """

    model: PlainModel
    max_matches: int = 1_000_000

    @property
    def time_window(self) -> int:
        return self.model.time_window

    def describe(self) -> dict[str, Any]:
        return {"time_window": self.time_window}


class TrainingTarget(Enum):
    """What stands for a match's score when team strengths are fitted."""

    GOALS = "goals"
    SHOTS = "shots"
    XG_TOTALS = "xg_totals"


@dataclass(frozen=True)
class DixonColes:
    """Team strengths fitted by time-weighted maximum likelihood (Dixon and Coles, 1997).

    With `Evidence.SHOTS` a match counts as the scorelines that its resimulation made likely, each weighted by
    its probability; with `Evidence.XG_TOTALS`, as those of Poisson goals at each side's summed xG.
    """

    evidence: TrainingTarget = TrainingTarget.GOALS
    time_window: int = DEFAULT_WINDOW
    epsilon: float = DEFAULT_EPSILON
    min_probability: float = MIN_PROBABILITY

    def describe(self) -> dict[str, Any]:
        settings = {"time_window": self.time_window, "epsilon": self.epsilon}
        return (
            settings
            if self.evidence is TrainingTarget.GOALS
            else settings | {"min_probability": self.min_probability}
        )


@dataclass(frozen=True)
class Ensemble:
    """A weighted blend of other models' saved parameters, given as pairs of name and weight.

    It rates the teams that all members rate; with a `time_window`, only if they also played enough within it.
    """

    members: tuple[tuple[str, float], ...]
    time_window: int | None = None

    def __post_init__(self) -> None:
        weights = [weight for _, weight in self.members]
        if sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(
                "An ensemble needs weights that are not negative and not all 0"
            )

    @property
    def parents(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.members)

    def describe(self) -> dict[str, Any]:
        return {"time_window": self.time_window, "models": self.members}


@dataclass(frozen=True)
class RhoTransplant:
    """One model's saved parameters with another's low-score correction.

    Shots are resimulated as independent, so a model fitted to them cannot learn that correction itself.
    A team that played too little within `time_window` is not rated, even if the primary model rates it.
    """

    primary_model: str
    rho_model: str
    time_window: int | None = DEFAULT_WINDOW

    @property
    def parents(self) -> tuple[str, ...]:
        return self.primary_model, self.rho_model

    def describe(self) -> dict[str, Any]:
        return {
            "time_window": self.time_window,
            "primary_model": self.primary_model,
            "rho_model": self.rho_model,
        }


TrainedModel = Forecaster | LocalModelAdapter | DixonColes
DerivedModel = Ensemble | RhoTransplant
Model = TrainedModel | DerivedModel
