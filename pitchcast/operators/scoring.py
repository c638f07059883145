"""Score stored forecasts against results and compare models by loss.

A forecast consists of the scoreline rows for one run and match. Probabilities are used as is: duplicate rows are
summed, nulls are ignored and nothing is normalized, so data quality issues show up in the scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.scorelines import (
    OUTCOME_COLUMNS,
    outcome_probability,
    log_loss,
    scoreline_to_outcome,
)
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.skew import lookup_join, salted_join
from pitchcast.runtime import materialize, repartition_by_hash
from pitchcast.sources.schemas import FORECAST_KEY

# Differences beyond this many decimal places are floating-point noise.
SIGNIFICANT_PLACES = 9

_LOSSES_PER_BLOCK = 1024


def compute_outcome_probabilities(scorelines: DataFrame) -> DataFrame:
    """Build the `backtest_outcome` table: total probability per forecast and outcome with at least one scoreline."""
    outcomes = scorelines.withColumn("outcome", scoreline_to_outcome()).filter(
        "outcome IS NOT NULL"
    )
    return outcomes.groupBy(*FORECAST_KEY, "outcome").agg(
        F.expr("sum(probability) AS probability")
    )


def compute_wide_outcome_probabilities(
    scorelines: DataFrame, key: list[str] = FORECAST_KEY
) -> DataFrame:
    """Return one row per `key` with its `scorelines` count and summed probabilities `p_home`, `p_draw` and `p_away`."""
    outcomes = scorelines.withColumn("outcome", scoreline_to_outcome())
    return pivot_outcomes(outcomes, key, F.expr("count(*) AS scorelines"))


def pivot_outcomes(
    outcomes: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot on `outcome`, summing `probability` into `p_home`, `p_draw` and `p_away` per `key`. Missing outcomes are 0."""
    probability_aggs = (
        F.expr(
            f"coalesce(sum(probability) FILTER (WHERE outcome = '{label}'), 0) AS {name}"
        )
        for label, name in OUTCOME_COLUMNS.items()
    )
    return outcomes.groupBy(*key).agg(*extra_aggs, *probability_aggs)


def with_outcome_loss(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add the actual `outcome`, its forecast `probability` and the `loss`. Matches without a result are dropped."""
    outcomes = select_match_results(fixtures).select(
        "match_id", scoreline_to_outcome().alias("outcome")
    )
    probability = outcome_probability("outcome")
    return forecasts.join(outcomes, "match_id").withColumns(
        {"probability": probability, "loss": log_loss(probability)}
    )


def compute_outcome_losses(scorelines: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute each forecast's log loss on the actual outcome. Scorelines are aggregated before the join to results."""
    return with_outcome_loss(compute_wide_outcome_probabilities(scorelines), fixtures)


def score_forecasts(scorelines: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each forecast with the actual score, its `probability` and `loss`, and the `outcome_loss`.

    A score that the model omitted gets probability 0 and the full penalty instead of being dropped. Skewed matches are
    salted: the aggregation could reuse the join's partitioning, so by default Spark would not split their partitions.
    """
    predicted = scorelines.withColumnsRenamed(
        {"home_goals": "home", "away_goals": "away"}
    )
    results = select_match_results(fixtures).select(
        "match_id", "home_goals", "away_goals"
    )
    joined = lookup_join(
        predicted,
        results,
        fixtures.count(),
        ["match_id"],
        [*FORECAST_KEY, "home", "away"],
    )
    conditions = {
        "probability": F.expr("home = home_goals AND away = away_goals"),
        "outcome_probability": scoreline_to_outcome("home", "away")
        == scoreline_to_outcome(),
    }
    probabilities = joined.groupBy(*FORECAST_KEY, "home_goals", "away_goals").agg(
        *(
            F.coalesce(
                F.sum(F.when(is_correct, F.col("probability"))), F.lit(0.0)
            ).alias(name)
            for name, is_correct in conditions.items()
        )
    )
    return probabilities.withColumns(
        {
            "loss": log_loss("probability"),
            "outcome_loss": log_loss("outcome_probability"),
        }
    )


def build_leaderboard(scored: DataFrame) -> DataFrame:
    """Average the `score_forecasts` losses per model, and rank models within each league and overall (scope 'all')."""
    scoped = scored.selectExpr("*", "explode(array(string(league_id), 'all')) AS scope")
    mean_losses = scoped.groupBy("scope", "model").agg(
        F.expr("count(*) AS forecasts"),
        F.expr("avg(outcome_loss) AS outcome_loss"),
        F.expr("avg(loss) AS scoreline_loss"),
    )
    rank_sql = f"rank() OVER (PARTITION BY scope ORDER BY round(outcome_loss, {SIGNIFICANT_PLACES}))"
    return mean_losses.selectExpr("*", f"{rank_sql} AS rank")


def compute_calibration(losses: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean probability and observed hit rate per model, outcome and bin from `compute_outcome_losses` output."""
    stack_args = ", ".join(
        f"'{label}', {name}" for label, name in OUTCOME_COLUMNS.items()
    )
    binned = losses.selectExpr(
        "model", "outcome AS actual", f"stack(3, {stack_args}) AS (outcome, chance)"
    ).selectExpr(
        "*",
        f"least(greatest(round(chance, {SIGNIFICANT_PLACES}), 0), 1) AS p",
        f"int(least(floor({bins} * p) + 1, {bins})) AS bin",
    )
    return binned.groupBy("model", "outcome", "bin").agg(
        F.expr("count(*) AS forecasts"),
        F.expr("avg(p) AS mean_probability"),
        F.expr("count_if(outcome = actual) AS hits"),
        F.expr("count_if(outcome = actual) / count(*) AS hit_rate"),
    )


def compare_models_pairwise(losses: DataFrame) -> DataFrame:
    """Compute mean losses and win counts for each pair of models, using only the matches that both forecast.

    Each match's per-model losses are collected into one row. The pairs generated from it are partially aggregated
    within each partition, so individual pairs are never shuffled.
    """
    matches = losses.groupBy("league_id", "date", "match_id").agg(
        F.expr("sort_array(collect_list(struct(model, loss))) AS entries")
    )
    comparisons = matches.selectExpr(
        "entries", "posexplode(entries) AS (place, a)"
    ).selectExpr(
        "a.model AS model_a",
        "a.loss AS loss_a",
        "inline(slice(entries, place + 2, size(entries))) AS (model_b, loss_b)",
    )
    return comparisons.groupBy("model_a", "model_b").agg(
        F.expr("count(*) AS matches"),
        F.expr("avg(loss_a) AS loss_a"),
        F.expr("avg(loss_b) AS loss_b"),
        F.expr(f"count_if(loss_b - loss_a > 1e-{SIGNIFICANT_PLACES}) AS a_better"),
        F.expr(f"count_if(loss_a - loss_b > 1e-{SIGNIFICANT_PLACES}) AS b_better"),
    )


def compute_bootstrap_intervals(
    losses: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each model's `forecasts` count and `mean_loss`, with `lower` and `upper` bootstrap confidence bounds.

    A model's losses are hashed into blocks of about a thousand, each block is resampled independently, and the
    block totals are summed. With one block this is the standard bootstrap. With many, each is a random sample
    of the same losses, so the variance differs from the standard bootstrap's by about one part in the block size.
    """

    def compute_resampled_totals(
        block_ids: pa.Array, block_losses: pa.Array
    ) -> pa.Array:
        totals = []
        for block_id, loss_list in zip(
            block_ids.to_pylist(), block_losses, strict=True
        ):
            values = loss_list.values.to_numpy()
            sample_indices = np.random.default_rng([seed, block_id]).integers(
                len(values), size=(num_resamples, len(values))
            )
            totals.append(values[sample_indices].sum(axis=1))
        return pa.array(totals, pa.list_(pa.float64()))

    losses = materialize(
        losses.selectExpr("model", "loss", "xxhash64(league_id, date, match_id) AS lot")
    )
    mean_losses = losses.groupBy("model").agg(
        F.expr("count(*) AS forecasts"), F.expr("avg(loss) AS mean_loss")
    )
    bucketed_losses = salted_join(losses, mean_losses, ["model"], ["lot"]).selectExpr(
        "model", "loss", f"pmod(lot, ceil(forecasts / {_LOSSES_PER_BLOCK})) AS block"
    )
    block_key = ["model", "block"]
    blocks = (
        repartition_by_hash(bucketed_losses, *block_key)
        .groupBy(*block_key)
        .agg(F.expr("sort_array(collect_list(loss)) AS losses"))
    )
    totals = F.arrow_udf(compute_resampled_totals, "array<double>")("block", "losses")
    resampled = blocks.select(
        "model", F.posexplode_outer(totals).alias("resample", "total")
    )
    bounds = (
        resampled.groupBy("model", "resample")
        .agg(F.expr("sum(total) AS total"))
        .groupBy("model")
        .agg(
            F.percentile(
                "total", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
            ).alias("ends")
        )
    )
    return mean_losses.join(bounds, "model").selectExpr(
        "* EXCEPT (ends)",
        "ends[0] / forecasts AS lower",
        "ends[1] / forecasts AS upper",
    )
