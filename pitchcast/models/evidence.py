"""Training data preparation: reduce each finished match to the likelihood's seven sufficient statistics.

A match's dozens of likely scorelines are aggregated before the join to training windows, so fitting to shots
costs no more than fitting to goals.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.models.definitions import TrainingTarget
from pitchcast.models.likelihood import SufficientStats
from pitchcast.operators.resimulation import (
    compute_poisson_scorelines,
    build_soft_label_rows,
)
from pitchcast.operators.selection import with_match_id_and_date
from pitchcast.operators.skew import prefilter_by_keys

# SQL expressions for a scoreline's contribution to each statistic, before weighting by probability.
SCORELINE_TERMS = SufficientStats(
    weight="1D",
    home_goals="double(home_goals)",
    away_goals="double(away_goals)",
    nil_nil="double(home_goals = 0 AND away_goals = 0)",
    nil_one="double(home_goals = 0 AND away_goals = 1)",
    one_nil="double(home_goals = 1 AND away_goals = 0)",
    one_one="double(home_goals = 1 AND away_goals = 1)",
)


@dataclass(frozen=True)
class TrainingData:
    """Input tables for model training.

    Models fitted to goals need only `fixtures`. Models fitted to shots use the precomputed `resimulation` table if
    provided, and otherwise resimulate `shots` on the fly.
    """

    fixtures: DataFrame
    shots: DataFrame | None = None
    resimulation: DataFrame | None = None

    def of_leagues(self, league_ids: Collection[int]) -> TrainingData:
        fixtures = self.fixtures.filter(F.col("league_id").isin(*league_ids))
        matches = with_match_id_and_date(fixtures)
        match_count = fixtures.count()
        shots, resimulation = (
            (
                None
                if df is None
                else prefilter_by_keys(df, matches, "match_id", match_count)
            )
            for df in (self.shots, self.resimulation)
        )
        return TrainingData(fixtures, shots, resimulation)


def build_training_matches(
    results: DataFrame,
    training_data: TrainingData,
    sources: Sequence[tuple[TrainingTarget, float]],
) -> DataFrame:
    """Return the matches in `results` with a `sums` array holding seven sufficient statistics per source.

    Each source is a (training target, minimum probability) pair. A match with no scorelines for a source gets zeros
    for that source, so it still counts as an appearance.
    """
    matches, stats_exprs = results, []
    for index, (target, min_probability) in enumerate(sources):
        if target is TrainingTarget.GOALS:
            stats_exprs.append(f"array({', '.join(SCORELINE_TERMS)})")
            continue
        scorelines = _get_likely_scorelines(
            training_data, results.select("match_id"), target, min_probability
        )
        agg_expr = f"array({', '.join(f'sum(probability * {term})' for term in SCORELINE_TERMS)}) AS sums_{index}"
        matches = matches.join(
            scorelines.groupBy("match_id").agg(F.expr(agg_expr)), "match_id", "left"
        )
        stats_exprs.append(
            f"coalesce(sums_{index}, array_repeat(0D, {len(SCORELINE_TERMS)}))"
        )
    return matches.selectExpr(
        "league_id",
        "date",
        "match_id",
        "home_team_id",
        "away_team_id",
        f"concat({', '.join(stats_exprs)}) AS sums",
    )


def _get_likely_scorelines(
    training_data: TrainingData,
    matches: DataFrame,
    target: TrainingTarget,
    min_probability: float,
) -> DataFrame:
    if target is TrainingTarget.SHOTS and training_data.resimulation is not None:
        return training_data.resimulation.filter(
            F.col("probability") >= min_probability
        )
    if training_data.shots is None:
        raise ValueError(f"A model fitted to {target.value} needs the shot table")
    build_scorelines = (
        build_soft_label_rows
        if target is TrainingTarget.SHOTS
        else compute_poisson_scorelines
    )
    return build_scorelines(matches, training_data.shots, min_probability)
