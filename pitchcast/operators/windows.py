"""Training windows: the point-in-time data available to a league's model on a given date.

A *run* is a league and a date. Its window holds the league's results from 1 to `days` days earlier, so the
run date itself is always excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal
from pitchcast.functions.dates import DateLike
from pitchcast.operators.selection import (
    HAS_SCORE,
    select_finished_matches,
    select_match_results,
    explode_match_sides,
)
from pitchcast.operators.skew import SALT, salt_hot_keys
from pitchcast.runtime import materialize, repartition_by_hash

# Teams with fewer appearances in a window share the parameters of a single placeholder team.
MIN_APPEARANCES = 5
OTHER_TEAM = "Other team"

# Each row of a range join fans out to as many as a few hundred runs, so tasks get far fewer rows than in a plain join.
ROWS_PER_SALT = 5_000

_ROLES = {"host": "home_team_id", "guest": "away_team_id"}
_PAIRING_KEY = ["league_id", *_ROLES.values()]


def trailing_window_sql(days: int, *keys: str) -> str:
    """Build a SQL window spec covering the 1 to `days` days before each row's `date`.

    Intended for rows already aggregated per day, so that the number of dates bounds the partition size.
    """
    return f"(PARTITION BY {', '.join(keys)} ORDER BY unix_date(date) RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def select_runs_with_history(
    dates: DataFrame, results: DataFrame, days: int
) -> DataFrame:
    """Return the distinct leagues and dates in `dates` that have a non-empty window, with its size as `matches`."""
    run_dates = dates.selectExpr("league_id", "date", "true AS wanted", "0 AS played")
    result_dates = results.selectExpr(
        "league_id", "date", "false AS wanted", "1 AS played"
    )
    daily = run_dates.unionByName(result_dates).groupBy("league_id", "date")
    return (
        daily.agg(F.expr("bool_or(wanted) AS wanted"), F.expr("sum(played) AS played"))
        .selectExpr(
            "*", f"sum(played) OVER {trailing_window_sql(days, 'league_id')} AS matches"
        )
        .filter("wanted AND matches > 0")
        .drop("wanted", "played")
    )


class TrainingWindows:
    """The results that each run may train on, as individual rows or rolling aggregates.

    `runs` has `league_id`, `date` and `matches`, as returned by `select_runs_with_history`. Every view has the
    run's `league_id` and `date`, and its window's size as `window_matches`.
    """

    def __init__(
        self,
        runs: DataFrame,
        results: DataFrame,
        days: int,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> None:
        self.runs = runs
        self.days = days
        self._results = results
        self._rows_per_salt = rows_per_salt

    def matches(self) -> DataFrame:
        """Return one row per run and match in its window, with the match's columns and its age as `days_ago`."""
        spans = self._results.selectExpr(
            "* EXCEPT (date)",
            "unix_date(date) + 1 AS first_day",
            f"unix_date(date) + {self.days} AS last_day",
        )
        return self._meet_runs(spans, ["match_id"]).selectExpr(
            "* EXCEPT (first_day, last_day)",
            "unix_date(date) - first_day + 1 AS days_ago",
        )

    def scoreline_counts(self) -> DataFrame:
        """Count the `matches` in each run's window by `home_goals` and `away_goals`."""
        return self._totals(self._results, ["home_goals", "away_goals"])

    def team_totals(self) -> DataFrame:
        """Return `matches`, `goals_for` and `goals_against` per run and `team_id` in its window."""
        return self._totals(
            explode_match_sides(self._results, "goals"),
            ["team_id"],
            ["goals_for", "goals_against"],
        )

    def decayed_pairings(
        self, measures: Sequence[str], series: Sequence[tuple[int, float]]
    ) -> DataFrame:
        """Return time-weighted partial sums per run, `host` and `guest`, which the caller must still add up.

        Each entry of `series` is an index into the SQL `measures` and a daily decay rate, and produces a column
        `sum_N`. Teams are identified by label. Each pairing yields at most two rows per window, regardless of the
        number of matches or series, and individual matches are never joined to runs.

        Dates are bucketed into epochs of one window length, so a window is a suffix of one epoch plus a prefix of the
        next. Running sums in both directions give those two parts. Nothing is subtracted, so a sum of zeros stays 0.
        Weights are relative to the epoch midpoint, and a single factor rescales each partial sum to its run's date.
        """
        daily = self._results.groupBy(
            *_PAIRING_KEY, F.expr("unix_date(date) + 1 AS enters")
        ).agg(
            *(
                F.expr(f"sum({measure}) AS measure_{measure_idx}")
                for measure_idx, measure in enumerate(measures)
            )
        )
        day_bounds = self.runs.selectExpr(
            "unix_date(min(date))", "unix_date(max(date))"
        ).first()
        spans = _clip_spans(
            self._running_sums(self._with_rare_spells(daily, *day_bounds), series),
            *day_bounds,
        )
        is_rare = "spell -> unix_date(date) BETWEEN spell.first_day AND spell.last_day"
        label_exprs = (
            f"if(exists({role}_spells, {is_rare}), '{OTHER_TEAM}', string({team_column})) AS {role}"
            for role, team_column in _ROLES.items()
        )
        sum_exprs = (
            f"sum_{series_idx} * exp((unix_date(date) - middle) * {sql_double_literal(decay)}) AS sum_{series_idx}"
            for series_idx, (_, decay) in enumerate(series)
        )
        return self._meet_runs(spans, _PAIRING_KEY).selectExpr(
            "league_id", "date", *label_exprs, *sum_exprs
        )

    def _with_rare_spells(
        self, pairings: DataFrame, first_day: int, last_day: int
    ) -> DataFrame:
        """Add `host_spells` and `guest_spells`: the few spans of run dates when a team is below `MIN_APPEARANCES`."""
        rare_spans = self._spans(
            explode_match_sides(self._results), ["team_id"]
        ).filter(f"matches < {MIN_APPEARANCES}")
        span_list = F.expr("collect_list(struct(first_day, last_day)) AS spells")
        rare_teams = materialize(
            _clip_spans(rare_spans, first_day, last_day)
            .groupBy("league_id", "team_id")
            .agg(span_list)
        )
        for role, team_column in _ROLES.items():
            pairings = pairings.join(
                rare_teams.toDF("league_id", team_column, f"{role}_spells"),
                ["league_id", team_column],
                "left",
            )
        return pairings

    def _running_sums(
        self, daily: DataFrame, series: Sequence[tuple[int, float]]
    ) -> DataFrame:
        """Return spans of each epoch's prefix sums, valid in that epoch, and suffix sums, valid in the next."""
        days = self.days
        window = f"(PARTITION BY {', '.join(_PAIRING_KEY)}, epoch, heading ORDER BY heading * enters)"
        adjacent_day = f"lead(enters) OVER {window}"
        epoch_expr = f"int(floor(enters / {days}) * {days}) AS epoch"
        return daily.selectExpr(
            "*", epoch_expr, "explode(array(1, -1)) AS heading"
        ).selectExpr(
            *_PAIRING_KEY,
            *(f"{role}_spells" for role in _ROLES),
            f"epoch + {days // 2} AS middle",
            f"if(heading = 1, enters, coalesce({adjacent_day}, epoch) + {days}) AS first_day",
            f"if(heading = 1, coalesce({adjacent_day}, epoch + {days}), enters + {days}) - 1 AS last_day",
            *(
                f"sum(measure_{measure_idx} * exp((epoch + {days // 2 + 1} - enters) * {sql_double_literal(decay)})) OVER {window}"
                f" AS sum_{series_idx}"
                for series_idx, (measure_idx, decay) in enumerate(series)
            ),
        )

    def _totals(
        self, events: DataFrame, group_keys: Sequence[str], measures: Sequence[str] = ()
    ) -> DataFrame:
        """Return integer totals per run and group, without joining runs to individual matches."""
        spans = self._spans(events, group_keys, measures)
        return self._meet_runs(spans, [*group_keys, "first_day"]).drop(
            "first_day", "last_day"
        )

    def _spans(
        self, events: DataFrame, group_keys: Sequence[str], measures: Sequence[str] = ()
    ) -> DataFrame:
        """Return each group's non-empty window totals, valid for run dates from `first_day` to `last_day`.

        An event is added on the day after it occurs and subtracted when it leaves the window. The running sum is
        constant between consecutive changes.
        """
        measures = ["matches", *measures]
        deltas = events.selectExpr(
            "*",
            "1 AS matches",
            f"stack(2, unix_date(date) + 1, 1L, unix_date(date) + {self.days + 1}, -1L) AS (first_day, sign)",
        )
        daily = deltas.groupBy("league_id", *group_keys, "first_day").agg(
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in measures)
        )
        window = f"(PARTITION BY league_id, {', '.join(group_keys)} ORDER BY first_day)"
        spans = daily.selectExpr(
            "league_id",
            *group_keys,
            "first_day",
            f"lead(first_day) OVER {window} - 1 AS last_day",
            *(f"sum({name}) OVER {window} AS {name}" for name in measures),
        )
        return spans.filter("matches > 0")

    def _meet_runs(self, spans: DataFrame, salt_by: list[str]) -> DataFrame:
        """Range join each span to its league's runs dated from `first_day` to `last_day`.

        Dates are binned to turn this into an equi-join with few false candidates, and large leagues are salted.
        """
        bin_size = max(self.days // 4, 1)
        sizes = self.runs.groupBy("league_id").agg(F.expr("max(matches) AS count"))
        runs = self.runs.selectExpr(
            "league_id",
            "date",
            "matches AS window_matches",
            f"floor(unix_date(date) / {bin_size}) AS slot",
        )
        spans = spans.selectExpr(
            "*",
            f"explode(sequence(floor(first_day / {bin_size}), floor(last_day / {bin_size}))) AS slot",
        )
        spans, runs = salt_hot_keys(spans, runs, sizes, salt_by, self._rows_per_salt)
        key = ["league_id", "slot", SALT]
        # The output is far larger than both inputs. Broadcasting one would cap parallelism at the other's few partitions.
        candidates = repartition_by_hash(spans, *key).join(
            repartition_by_hash(runs, *key).hint("shuffle_hash"), key
        )
        return candidates.filter("unix_date(date) BETWEEN first_day AND last_day").drop(
            "slot", SALT
        )


def build_matchday_windows(
    fixtures: DataFrame, days: int, start: DateLike | None = None
) -> TrainingWindows:
    """Build training windows for all matchdays from `start` that have any history."""
    results = select_match_results(fixtures)
    return TrainingWindows(
        select_runs_with_history(
            select_finished_matches(fixtures, start), results, days
        ),
        results,
        days,
    )


def count_recent_appearances(finished_matches: DataFrame, days: int) -> DataFrame:
    """Count the `matches` in the trailing window for each league, date and `team_id` playing on that date."""
    daily = repartition_by_hash(
        explode_match_sides(finished_matches), "league_id", "team_id"
    ).groupBy("league_id", "team_id", "date")
    count_expr = f"coalesce(sum(played) OVER {trailing_window_sql(days, 'league_id', 'team_id')}, 0) AS matches"
    return daily.agg(F.expr(f"count_if({HAS_SCORE}) AS played")).selectExpr(
        "league_id", "date", "team_id", count_expr
    )


def team_label(team_id: str = "team_id", appearances: str = "matches") -> Column:
    """Return the label for a team's parameters: its id, or `OTHER_TEAM` if it has too few appearances."""
    return F.expr(
        f"if({appearances} >= {MIN_APPEARANCES}, string({team_id}), '{OTHER_TEAM}')"
    )


def with_team_labels(window_matches: DataFrame, key: list[str]) -> DataFrame:
    """Add `host` and `guest`: each team's id, or 'Other team' if it has too few appearances in its `key` group."""
    appearances = explode_match_sides(window_matches).groupBy(*key, "team_id").count()
    labels = materialize(
        appearances.select(
            *key, "team_id", team_label(appearances="count").alias("label")
        )
    )
    for team_column, role in (("home_team_id", "host"), ("away_team_id", "guest")):
        window_matches = window_matches.join(
            labels.toDF(*key, team_column, role), [*key, team_column]
        )
    return window_matches


def group_rare_teams(
    windows: TrainingWindows, finished_matches: DataFrame
) -> DataFrame:
    """Return the window's `matches` count and the `label` per run and team playing in its window or on its date."""
    known_teams = windows.team_totals().select(
        "league_id", "date", "team_id", "matches"
    )
    new_teams = count_recent_appearances(finished_matches, windows.days).filter(
        "matches = 0"
    )
    teams = known_teams.unionByName(
        new_teams.join(windows.runs, ["league_id", "date"], "left_semi")
    )
    return teams.withColumn("label", team_label())


def _clip_spans(
    spans: DataFrame, first_day: int | None, last_day: int | None
) -> DataFrame:
    """Clip spans to the given day range, dropping those entirely outside it. None means unbounded."""
    bounds = {
        "first_day": F.greatest("first_day", F.lit(first_day)),
        "last_day": F.least("last_day", F.lit(last_day)),
    }
    return spans.withColumns(bounds).filter("first_day <= last_day")
