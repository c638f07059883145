"""Exact distributions of the number of successes in groups of independent trials (Poisson-binomial).

Full distributions, which grow with group size, are computed by `folding`. Truncated distributions, which are used for
forecasts, must be bitwise identical regardless of partitioning and row order. For those, group sizes are computed
first. A small group is collected into one row and reduced in sorted order. A group too large for one row is split by
value into chunks, which are reduced independently and then convolved in a tree aggregation with one shuffle per level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.pmf import (
    poisson_binomial_pmf,
    convolve_repeated_pmfs,
    with_tail_probabilities,
)
from pitchcast.operators.folding import TRIALS_PER_CHUNK, compute_group_pmfs
from pitchcast.runtime import Snapshot, snapshot, repartition_by_hash

# Groups up to this size are reduced in a single row, without chunking.
MAX_TRIALS_PER_ROW = 2048
_TRIALS_PER_CHUNK = 256
_CHUNKS_PER_MERGE = 64
_COUNTS_PER_TASK = 1 << 16


def compute_success_distributions(
    trials: DataFrame,
    keys: list[str],
    probability_cols: Sequence[str],
    agg_exprs: Sequence[str],
    pmf_length: int,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its non-null `keys`, its number of `trials`, and a PMF per probability column.

    Each column in `probability_cols` is a separate series, such as one side's shots, and is replaced by its PMF for
    counts below `pmf_length`, without renormalizing. Values must be in [0, 1]; nulls are excluded from that series.
    `agg_exprs` are additional SQL aggregates computed in the same pass. If `onto` is given, the groups are left-joined
    onto it; rows without trials get zero successes with probability 1, and null aggregates.
    """
    aggregator = _DistributionAggregator(
        trials, keys, probability_cols, agg_exprs, pmf_length
    )
    return aggregator.distributions(aggregator.large_groups(MAX_TRIALS_PER_ROW), onto)


def compute_success_probabilities(
    trials: DataFrame,
    keys: list[str],
    probability_col: str,
    max_trials_per_row: int = TRIALS_PER_CHUNK,
) -> DataFrame:
    """Return `pmf`, `cdf` and `p_value` for each group and number of `successes` from 0 to the group size.

    These are the probabilities of exactly, at most and at least that many successes. Groups reported by
    `find_invalid_groups` are excluded.
    """
    return compute_probabilities_and_rejects(
        trials, keys, probability_col, max_trials_per_row
    )[0]


def compute_probabilities_and_rejects(
    trials: DataFrame,
    keys: list[str],
    probability_col: str,
    max_trials_per_row: int = TRIALS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `compute_success_probabilities` and `find_invalid_groups` from one scan of `trials`."""
    group_pmfs = compute_group_pmfs(
        trials, keys, probability_col, piece=max_trials_per_row
    )
    groups = snapshot(group_pmfs, largest=F.expr("coalesce(max(trials), 0)"))
    is_valid = F.expr("missing + out_of_range = 0")
    rejects = groups.rows.filter(~is_valid).select(*keys, "missing", "out_of_range")
    return (
        _explode_distributions(
            groups.rows.filter(is_valid), keys, groups.metrics["largest"]
        ),
        rejects,
    )


def find_invalid_groups(
    trials: DataFrame, keys: list[str], probability_col: str
) -> DataFrame:
    """Return the groups with invalid probabilities, with counts of `missing` and `out_of_range` values."""
    invalid = trials.filter(f"({probability_col} BETWEEN 0 AND 1) IS NOT TRUE")
    return invalid.groupBy(*keys).agg(
        F.expr(f"count_if({probability_col} IS NULL) AS missing"),
        F.expr(f"count({probability_col}) AS out_of_range"),
    )


def _explode_distributions(
    groups: DataFrame, keys: list[str], max_group_size: int
) -> DataFrame:
    distributions = groups.select(
        *keys, "trials", "first", with_tail_probabilities("pmf").alias("tails")
    )

    # A large group explodes into as many rows as it has trials, so split its range of counts across tasks.
    step = _COUNTS_PER_TASK
    ranges = distributions.selectExpr(
        "*", f"explode(sequence(0, trials, {step})) AS start"
    ).selectExpr(
        *keys,
        "start",
        f"least(start + {step - 1}, trials) AS stop",
        "greatest(first, start) AS first",
        f"if(first < start + {step}, slice(tails, int(greatest(start - first, 0)) + 1, {step}), array()) AS tails",
    )
    if max_group_size > step:
        ranges = repartition_by_hash(ranges, *keys, "start")
    entry_sql = "get(tails, int(successes - first))"
    return ranges.selectExpr(
        "*", "explode(sequence(start, stop)) AS successes"
    ).selectExpr(
        *keys,
        "successes",
        f"coalesce({entry_sql}.pmf, 0) AS pmf",
        f"coalesce({entry_sql}.cdf, if(successes < first, 0, 1)) AS cdf",
        f"coalesce({entry_sql}.p_value, if(successes < first, 1, 0)) AS p_value",
    )


@dataclass(frozen=True)
class _DistributionAggregator:
    """Single-row and chunked aggregation strategies for `compute_success_distributions`, bound to its arguments."""

    trials: DataFrame
    keys: list[str]
    chances: Sequence[str]
    totals: Sequence[str]
    up_to: int

    def large_groups(self, max_trials_per_row: int) -> Snapshot:
        """Snapshot the aggregates of groups too large for one row, with the `largest` size (0 if none) as a metric."""
        groups = self.trials.groupBy(*self.keys).agg(
            *map(F.expr, ["count(*) AS trials", *self.totals])
        )
        return snapshot(
            groups.filter(f"trials > {max_trials_per_row}"),
            largest=F.expr("coalesce(max(trials), 0)"),
        )

    def distributions(
        self, large_groups: Snapshot, onto: DataFrame | None = None
    ) -> DataFrame:
        trials = self.trials
        keys = self.keys
        agg_exprs = ["count(*) AS trials", *self.totals]
        large_totals = large_groups.rows
        max_group_size = large_groups.metrics["largest"]
        if not max_group_size:
            return self._fold_whole(trials, keys, agg_exprs, onto)
        large_trials = trials.select(*keys, *self.chances).join(
            large_totals.select(*keys, "trials"), keys
        )
        large_pmfs = self._fold_in_pieces(large_trials, max_group_size).join(
            large_totals, keys
        )
        if onto is not None:
            large_pmfs = onto.join(large_pmfs, keys)
            onto = onto.join(large_totals, keys, "left_anti")
        return self._fold_whole(
            trials.join(large_totals, keys, "left_anti"), keys, agg_exprs, onto
        ).unionByName(large_pmfs)

    def _fold_whole(
        self,
        trials: DataFrame,
        keys: list[str],
        agg_exprs: Sequence[str] = (),
        onto: DataFrame | None = None,
    ) -> DataFrame:
        # Sorting makes the floating-point result independent of how the rows were partitioned.
        collect_exprs = (
            f"sort_array(collect_list({name})) AS {name}" for name in self.chances
        )
        groups = trials.groupBy(*keys).agg(*map(F.expr, [*agg_exprs, *collect_exprs]))
        if onto is not None:
            # Use a sort-merge join: the groups are already partitioned by key and far larger than Spark estimates.
            groups = onto.join(groups.hint("merge"), keys, "left")
        return groups.withColumns(
            {name: poisson_binomial_pmf(name, self.up_to) for name in self.chances}
        )

    def _fold_in_pieces(
        self, large_trials: DataFrame, max_group_size: int
    ) -> DataFrame:
        """Aggregate large groups in chunks, assigned by hashing the probability so task retries are deterministic.

        Equal probabilities would all hash to one chunk, so they are counted first and the count is split into powers
        of two. A probability that occurs 13 times is added once each to chunks with multiplicities 8, 4 and 1.
        """
        keys, probability_cols = self.keys, self.chances
        value_counts = large_trials.groupBy(*keys, "trials", *probability_cols).count()
        chunked_trials = value_counts.selectExpr(
            *keys,
            *probability_cols,
            f"pmod(xxhash64({', '.join(probability_cols)}), ceil(trials / {_TRIALS_PER_CHUNK})) AS piece",
            "explode(filter(sequence(0, length(bin(count)) - 1), bit -> bit_get(count, bit) = 1)) AS doublings",
        )
        chunk_pmfs = self._fold_whole(chunked_trials, [*keys, "piece", "doublings"])
        num_chunks = max(math.ceil(max_group_size / _TRIALS_PER_CHUNK), 2)
        while num_chunks > 1:
            num_chunks = math.ceil(num_chunks / _CHUNKS_PER_MERGE)
            grouped_chunks = chunk_pmfs.groupBy(
                *keys, F.expr(f"piece DIV {_CHUNKS_PER_MERGE} AS piece")
            ).agg(
                *(
                    F.expr(
                        f"sort_array(collect_list(struct({name} AS pmf, doublings))) AS {name}"
                    )
                    for name in probability_cols
                )
            )
            convolutions = {
                name: convolve_repeated_pmfs(name, self.up_to)
                for name in probability_cols
            }
            chunk_pmfs = grouped_chunks.withColumns(
                convolutions | {"doublings": F.lit(0)}
            )
        return chunk_pmfs.drop("piece", "doublings")
