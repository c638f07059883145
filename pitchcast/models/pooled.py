"""Fit a single set of team strengths to matches pooled across all leagues."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.scorelines import decay_weight
from pitchcast.models.distributed import solve_distributed
from pitchcast.models.fitting import MAX_TASK_MATCHES, REPORT_COLUMNS
from pitchcast.models.forecasts import RATE_EXPRS
from pitchcast.models.likelihood import SufficientStats
from pitchcast.models.newton import SolverConfig
from pitchcast.models.parameters import build_parameter_rows
from pitchcast.operators.selection import select_match_results
from pitchcast.operators.skew import salted_join
from pitchcast.operators.windows import with_team_labels
from pitchcast.runtime import materialize

# Fit until every team's expected and actual weighted goals, for and against, match, even when the actual total is 0.
POOLED_SOLVER_CONFIG = SolverConfig(tolerance=1e-6, stand_ins=False)


class PooledFit(NamedTuple):
    """The convergence `report`, the long-format `parameters` table, and each training match's weight and `rates`."""

    report: DataFrame
    parameters: DataFrame
    rates: DataFrame


def fit_pooled(
    fixtures: DataFrame,
    days: int,
    epsilon: float,
    config: SolverConfig = POOLED_SOLVER_CONFIG,
    max_task_matches: int = MAX_TASK_MATCHES,
) -> PooledFit:
    """Fit an independent Poisson model to the last `days` of results, as of the day after the latest result.

    Teams are partitioned into one shard per core, or more if a shard would exceed `max_task_matches` pairings. Raises
    `ArithmeticError` if the solver stalls, rather than returning unconverged rates.
    """
    results = select_match_results(fixtures)
    as_of = results.selectExpr("date_add(max(date), 1)").first()[0]
    recent_results = (
        results.withColumns(
            {
                "days_ago": F.datediff(F.lit(as_of), "date"),
                "date": F.lit(as_of).cast("date"),
            }
        )
        .filter(f"days_ago <= {days}")
        .withColumn("weight", decay_weight("days_ago", epsilon))
    )
    labelled = with_team_labels(recent_results, []).select(
        "match_id", "date", "host", "guest", *SufficientStats._fields[:3]
    )
    matches = materialize(labelled)
    pairings = matches.groupBy("date", "host", "guest").agg(
        F.expr("sum(weight) AS weight"),
        *(
            F.expr(f"sum(weight * {name}) AS {name}")
            for name in SufficientStats._fields[1:3]
        ),
        *(F.expr(f"0D AS {name}") for name in SufficientStats._fields[3:]),
    )
    spark = fixtures.sparkSession
    run = spark.range(1).select(F.lit(as_of).cast("date").alias("date"))
    fit, strengths = solve_distributed(
        pairings, run, config, max_task_matches, spark.sparkContext.defaultParallelism
    )
    if (fit_row := fit.first()) and not fit_row.converged:
        raise ArithmeticError(
            f"The pooled fit stalled after {fit_row.iterations} steps, at a gap of {fit_row.gap:.3g}"
        )

    match_terms = matches.withColumns(
        {name: F.lit(fit_row[name] if fit_row else 0.0) for name in ("base", "home")}
    )
    for role in ("host", "guest"):
        role_strengths = strengths.drop("date").toDF(
            role, f"{role}_offence", f"{role}_defence"
        )
        match_terms = salted_join(
            match_terms,
            role_strengths,
            [role],
            ["match_id"],
            sizes=matches.groupBy(role).count(),
        )
    rates = match_terms.selectExpr("match_id", "weight", *RATE_EXPRS)
    return PooledFit(
        fit.select("date", *REPORT_COLUMNS),
        build_parameter_rows(fit, strengths, ["date"]),
        rates,
    )
