"""Distributed solver for problems whose pairings and teams do not fit in one task.

Pairings are partitioned once into shards that co-locate closely connected teams. In each iteration, every shard
solves for its own teams with all others held fixed, and `acceleration` mixes the steps of recent iterations. Only the
strengths of teams with opponents in other shards are shuffled, and the driver collects just a few aggregates per
problem. Each iteration is checkpointed to shared scratch storage, so losing an executor costs at most its share of
the current iteration.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchcast.functions.columns import sql_double_literal
from pitchcast.models import shards
from pitchcast.models.acceleration import (
    IterateHistory,
    solve_mixing_coefficients,
    last_iterate_coefficients,
)
from pitchcast.models.in_task import Problem, solve
from pitchcast.models.likelihood import MIN_GOAL_RATE, SufficientStats
from pitchcast.models.newton import (
    MAX_STEP_SIZE,
    OptimisationProblems,
    SolverConfig,
    is_no_worse,
    maximise,
    init_progress,
    should_continue,
)
from pitchcast.operators.components import find_bounded_clusters
from pitchcast.operators.skew import broadcast_if_small, lookup_join
from pitchcast.operators.windows import OTHER_TEAM
from pitchcast.runtime import (
    Snapshot,
    materialize,
    create_scratch_folder,
    scratch_scope,
    snapshot,
    repartition_by_hash,
)

# Below this shard size, task overhead outweighs the memory saved.
MIN_SHARD_PAIRINGS = 4096
# A candidate iterate is accepted if its log-likelihood is no lower than the minimum of this many recent iterates.
_LOG_LIKELIHOOD_HISTORY_SIZE = 4

_SHARD_KEY = ["problem", "shard"]
_STRENGTHS_SCHEMA = "problem int, team string, offence double, defence double"
_FIT_SCHEMA = "base double, home double, rho double, converged boolean, constrained boolean, iterations int, gap double"
_SHARDS, _STATES, _MAIL = map(
    from_arrow_schema, (shards.SHARD_SCHEMA, shards.STATE_SCHEMA, shards.MESSAGE_SCHEMA)
)


class _ProblemStats(NamedTuple):
    """A problem's pairing count, total weight, goal totals and shard count."""

    pairings: int
    weight: float
    home_goals: float
    away_goals: float
    shards: int


def solve_distributed(
    pairings: DataFrame,
    problems: DataFrame,
    search: SolverConfig,
    pairings_per_shard: int,
    min_shards: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Fit every problem that has at least one pairing.

    `pairings` has the key columns of `problems`, plus `host`, `guest` and the seven `SufficientStats` columns.
    Designed for up to a few thousand problems of any size. Each is partitioned into at least `min_shards` shards of
    about `pairings_per_shard` pairings; a problem that ends up in a single shard is solved in one task.

    Returns two DataFrames: one row per problem (`base`, `home`, `rho`, `converged`, `constrained`, `iterations`,
    `gap`), and one row per problem and `team` (centred `offence` and `defence`).
    """
    spark = pairings.sparkSession
    capacity = max(pairings_per_shard, MIN_SHARD_PAIRINGS)
    keys = problems.toArrow()
    problem_ids = spark.createDataFrame(
        keys.append_column("problem", pa.array(range(len(keys)), pa.int32()))
    )
    problem_ids = broadcast_if_small(problem_ids, len(keys))
    output_folder = create_scratch_folder(spark, "fits")
    with scratch_scope():
        indexed = pairings.where("weight > 0").join(problem_ids, problems.columns)
        indexed = materialize(
            indexed.select("problem", "host", "guest", *SufficientStats._fields)
        )
        sizes, parts, sharded_ids = _sizes(indexed, capacity, min_shards), [], set()
        if multi_shard := {
            problem: size for problem, size in sizes.items() if size.shards > 1
        }:
            parts, sharded_ids = _solve_in_shards(
                _filter_by_problems(indexed, multi_shard), multi_shard, capacity, search
            )
        parts.append(_solve_unsharded(indexed, sizes.keys() - sharded_ids, search))
        solutions = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parts
        )
        solutions.write.parquet(output_folder.uri)
    solutions = (
        spark.read.schema(solutions.schema)
        .parquet(output_folder.uri)
        .join(problem_ids, "problem")
        .drop("problem")
    )
    fits = solutions.where("team IS NULL").drop("team", "offence", "defence")
    return fits, solutions.where("team IS NOT NULL").select(
        *problems.columns, "team", "offence", "defence"
    )


def _sizes(
    pairings: DataFrame, capacity: int, min_shards: int
) -> dict[int, _ProblemStats]:
    aggregates = pairings.groupBy("problem").agg(
        F.count("*"), *map(F.sum, SufficientStats._fields[:3])
    )
    sizes = {}
    for problem, count, *totals in aggregates.collect():
        # A cross-shard pairing is replicated to both shards.
        required_shards = 1 if count <= capacity else math.ceil(2 * count / capacity)
        sizes[problem] = _ProblemStats(count, *totals, max(required_shards, min_shards))
    return sizes


def _solve_unsharded(
    pairings: DataFrame, problem_ids: set[int], search: SolverConfig
) -> DataFrame:
    """Solve each problem in one task, returning a row per team and a null-team row with the problem-level results."""

    def fit_problem(pairings: pa.Table) -> pa.Table:
        pairings = pairings.sort_by([("host", "ascending"), ("guest", "ascending")])
        (teams, team_indices), problem_id = (
            shards.index_teams(pairings),
            pairings["problem"][0],
        )
        stats = np.array(
            [pairings[name].to_numpy() for name in SufficientStats._fields]
        )
        solution = solve([Problem(len(teams), *team_indices, stats)], search)[
            0
        ]._asdict()
        offence, defence = solution.pop("strengths").T
        strengths = {
            "problem": pa.repeat(problem_id, len(teams)),
            "team": teams,
            "offence": offence,
            "defence": defence,
        }
        summary = {
            name: [value]
            for name, value in (solution | {"problem": problem_id}).items()
        }
        return pa.concat_tables(
            [pa.table(strengths), pa.table(summary)], promote_options="default"
        )

    partitioned = repartition_by_hash(
        _filter_by_problems(pairings, problem_ids), "problem", at_least=len(problem_ids)
    )
    solutions = partitioned.groupBy("problem").applyInArrow(
        fit_problem, f"{_STRENGTHS_SCHEMA}, {_FIT_SCHEMA}"
    )
    return solutions if problem_ids else solutions.limit(0)


def _solve_in_shards(
    pairings: DataFrame,
    sizes: dict[int, _ProblemStats],
    capacity: int,
    search: SolverConfig,
) -> tuple[list[DataFrame], set[int]]:
    """Solve the problems that span multiple shards or exceed `capacity`.

    Returns their results in the row format of `_solve_unsharded`, and their problem ids.
    """
    teams = _assign_teams_to_shards(pairings, sizes, capacity)
    layouts = teams.rows.groupBy("problem").agg(
        F.expr("(min(owner) FILTER (WHERE owner >= 0) < max(owner)) IS TRUE"),
        F.expr("sort_array(collect_list(team) FILTER (WHERE owner < 0))"),
        F.expr(f"{search.stand_ins} AND bool_or(never_scored OR never_conceded)"),
    )
    solver_states = [
        _Course(problem, sizes[problem], hubs, has_pseudo_goals)
        for problem, spans_shards, hubs, has_pseudo_goals in layouts.collect()
        if spans_shards or sizes[problem].pairings > capacity
    ]
    if not solver_states:
        return [], set()
    sharded_ids = {state.problem for state in solver_states}
    # Over-partition so that few shards hash to the same task. Empty partitions cost almost nothing.
    num_partitions = 3 * sum(state.size.shards for state in solver_states)
    partitioned = _assign_pairings_to_shards(
        _filter_by_problems(pairings, sharded_ids), teams, search
    ).repartition(num_partitions, *_SHARD_KEY)
    packed = materialize(
        partitioned.groupBy(*_SHARD_KEY).applyInArrow(shards.pack_shard, _SHARDS)
    )
    cached_shards = (
        packed.drop("teams")
        .repartition(num_partitions, *_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
        .persist()
    )
    try:
        cached_shards.count()
        problems = _ShardedProblems(cached_shards, num_partitions, solver_states)
        report = maximise(problems, search)
    finally:
        cached_shards.unpersist()
    return problems.results(packed, report), sharded_ids


def _assign_teams_to_shards(
    pairings: DataFrame, sizes: dict[int, _ProblemStats], capacity: int
) -> Snapshot:
    """Assign each problem's teams an `owner`: a shard id, or `-1 - i` for the hub (high-degree team) at index `i`.

    The pooled `OTHER_TEAM` has opponents across shards and is always a hub. The remaining teams are clustered once
    for all problems.
    """
    unpivot_sides = "stack(2, host, home_goals, away_goals, guest, away_goals, home_goals) AS (team, scored, conceded)"
    agg_exprs = (
        "count(*) AS count",
        "sum(scored) = 0 AS never_scored",
        "sum(conceded) = 0 AS never_conceded",
    )
    teams = materialize(
        pairings.selectExpr("problem", unpivot_sides)
        .groupBy("problem", "team")
        .agg(*map(F.expr, agg_exprs))
    )
    max_cluster_size = capacity // 2
    nodes = (
        teams.where(f"team != '{OTHER_TEAM}'")
        .groupBy(F.expr("team AS node"))
        .agg(F.expr("max(count) AS size"))
    )
    clusters = find_bounded_clusters(
        pairings.selectExpr("host AS a", "guest AS b"), nodes, max_cluster_size
    )
    shard_counts = pa.table(
        {"problem": list(sizes), "shards": [size.shards for size in sizes.values()]}
    )
    teams = teams.join(
        broadcast_if_small(
            pairings.sparkSession.createDataFrame(shard_counts), len(shard_counts)
        ),
        "problem",
    )

    is_hub = F.expr(f"count > {max_cluster_size} OR team = '{OTHER_TEAM}'")
    hubs = teams.where(is_hub).selectExpr(
        "*", "-row_number() OVER (PARTITION BY problem ORDER BY team) AS owner"
    )
    shard_teams = teams.where(~is_hub).join(
        clusters.withColumnRenamed("node", "team"), "team", "left"
    )
    shard_teams = shard_teams.selectExpr(
        *teams.columns, "int(pmod(coalesce(cluster, xxhash64(team)), shards)) AS owner"
    )
    return snapshot(shard_teams.union(hubs), teams=F.count("*"))


def _assign_pairings_to_shards(
    pairings: DataFrame, teams: Snapshot, search: SolverConfig
) -> DataFrame:
    """Replicate each pairing to every `shard` that owns one of its teams.

    If `search.stand_ins` is set, add pseudo-goals for teams that never scored or never conceded.
    """
    for role, opponent_role in (("host", "guest"), ("guest", "host")):
        assignments = teams.rows.selectExpr(
            "problem",
            f"team AS {role}",
            f"struct(* EXCEPT (problem, team)) AS of_{role}",
        )
        key_counts = teams.rows.selectExpr("problem", f"team AS {role}", "count")
        pairings = lookup_join(
            pairings,
            assignments,
            teams.metrics["teams"],
            ["problem", role],
            [opponent_role],
            sizes=key_counts,
        )
    pseudo_goals = f"{sql_double_literal(MIN_GOAL_RATE * search.stand_ins)} * weight"
    owner_shards = (
        "filter(array_distinct(array(host_owner, guest_owner)), owner -> owner >= 0)"
    )
    hub_pairing_shard = "array(int(pmod(xxhash64(host, guest), of_host.shards)))"
    return pairings.selectExpr(
        "* EXCEPT (home_goals, away_goals)",
        f"home_goals + if(of_host.never_scored OR of_guest.never_conceded, {pseudo_goals}, 0) AS home_goals",
        f"away_goals + if(of_guest.never_scored OR of_host.never_conceded, {pseudo_goals}, 0) AS away_goals",
        *(f"of_{role}.owner AS {role}_owner" for role in ("host", "guest")),
    ).selectExpr(
        "* EXCEPT (of_host, of_guest)",
        f"explode(if(host_owner < 0 AND guest_owner < 0, {hub_pairing_shard}, {owner_shards})) AS shard",
    )


class _Course:
    """Driver-side solver state for one problem. The driver updates home advantage, rho and the strengths of `hubs`."""

    def __init__(
        self,
        problem: int,
        size: _ProblemStats,
        hubs: list[str],
        has_pseudo_goals: bool,
        tamed: bool = False,
    ) -> None:
        self.problem = problem
        self.size = size
        self.hubs = hubs
        self.credited = has_pseudo_goals
        self.tamed = tamed
        mean_goal_rate = max(
            (size.home_goals + size.away_goals) / (2 * size.weight), MIN_GOAL_RATE
        )
        self.first_level = math.log(mean_goal_rate) / 2
        home = (size.home_goals - size.away_goals) / (size.weight * mean_goal_rate)
        self.shared = self._tried = np.array(
            [home, 0, *[self.first_level] * (2 * len(hubs))]
        )
        self._trail = IterateHistory.empty(len(self.shared))
        self._mix = None
        self._levels = deque(maxlen=_LOG_LIKELIHOOD_HISTORY_SIZE)
        # The attributes below describe the last accepted iterate.
        self.saved: Snapshot | None = None
        self.gap = math.inf
        self.stride = 0.0
        self.top_rates = np.zeros(2)
        self.means = np.zeros(2)

    def order(self, tolerance: float) -> shards.ShardCommand:
        return shards.ShardCommand(self._mix, self._tried, self.tamed, tolerance)

    def judge(self, totals: np.ndarray, peaks: np.ndarray, saved: Snapshot) -> None:
        """Accept the evaluated iterate and compute the next, or backtrack to the last accepted one and halve the step."""
        (log_likelihood, num_teams), strength_sums, shared_terms, products = np.split(
            totals, [2, 4, 4 + 3 * len(self.shared)]
        )
        if self._levels and not is_no_worse(log_likelihood, min(self._levels)):
            self._mix = last_iterate_coefficients(self._trail, self._mix.share / 2)
        else:
            gradient, scale, curvature = shared_terms.reshape(3, -1)
            step = np.clip(
                gradient / (curvature + 1e-12), -MAX_STEP_SIZE, MAX_STEP_SIZE
            )
            self.saved, self.shared, self.top_rates = saved, self._tried, peaks[2:]
            self._levels.append(log_likelihood)
            self._trail = self._trail.extended(self.shared, gradient, step)
            self.gap = max(peaks[0], np.abs(gradient / (1 + scale)).max())
            self.stride = max(peaks[1], self._trail.stride())
            self.means = (
                strength_sums + self.shared[2:].reshape(-1, 2).sum(axis=0)
            ) / (num_teams + len(self.hubs))
            self._mix = solve_mixing_coefficients(products + self._trail.products())
        self._tried = self._trail.mixed(self._mix)


class _ShardedProblems(OptimisationProblems):
    """Optimisation problems whose shards stay cached in fixed partitions while messages are shuffled to them."""

    def __init__(
        self,
        cached_shards: DataFrame,
        num_partitions: int,
        solver_states: Sequence[_Course],
    ) -> None:
        self._resident = cached_shards
        self._partitions = num_partitions
        self._courses = np.array(solver_states, object)
        self.credited = np.array([state.credited for state in solver_states])

    @property
    def rho(self) -> np.ndarray:
        return np.array([state.shared[1] for state in self._courses])

    @rho.setter
    def rho(self, rho: np.ndarray) -> None:
        for state, value in zip(self._courses, rho, strict=True):
            state.shared[1] = value

    def climb(self, tolerance: float) -> np.ndarray:
        progress = init_progress(len(self._courses))
        active = np.ones(len(self._courses), bool)
        while active.any():
            self._pass(self._courses[active], tolerance)
            progress["iterations"] += active
            progress["gap"] = [state.gap for state in self._courses]
            progress["last_step"] = [state.stride for state in self._courses]
            active = should_continue(self, active, progress, tolerance)
        return progress

    def top_rates(self) -> tuple[np.ndarray, np.ndarray]:
        max_rate, max_product = np.array([state.top_rates for state in self._courses]).T
        return max_rate, max_product

    def tamed(self, mask: np.ndarray) -> _ShardedProblems:
        new_states = [
            _Course(state.problem, state.size, state.hubs, False, tamed=True)
            for state in self._courses[mask]
        ]
        return _ShardedProblems(self._resident, self._partitions, new_states)

    def update(self, mask: np.ndarray, solved: _ShardedProblems) -> None:
        self._courses[mask] = solved._courses

    def results(
        self, packed: DataFrame, report: Iterable[np.ndarray]
    ) -> list[DataFrame]:
        """Return the centred strengths of shard-owned teams, those of hubs, and the problem-level results."""
        fits, hub_strengths, means = [], [], []
        for state, *diagnostics in zip(
            self._courses, *(values.tolist() for values in report), strict=True
        ):
            (home, rho), mean = state.shared[:2].tolist(), state.means.tolist()
            fits.append((state.problem, sum(mean) - home / 2, home, rho, *diagnostics))
            centred = (state.shared[2:].reshape(-1, 2) - mean).tolist()
            hub_strengths += [
                (state.problem, hub, *strengths)
                for hub, strengths in zip(state.hubs, centred, strict=True)
            ]
            means.append((state.problem, mean))
        create_df = packed.sparkSession.createDataFrame
        shard_strengths = (
            _get_accepted_states(self._courses)
            .join(packed.drop("pairings"), _SHARD_KEY)
            .join(
                broadcast_if_small(
                    create_df(means, "problem int, mean array<double>"), len(means)
                ),
                "problem",
            )
            .selectExpr(
                "problem", "point", "mean", "posexplode(teams) AS (place, team)"
            )
            .selectExpr(
                "problem",
                "team",
                "point[2 * place] - mean[0] AS offence",
                "point[2 * place + 1] - mean[1] AS defence",
            )
        )
        return [
            shard_strengths,
            create_df(hub_strengths, _STRENGTHS_SCHEMA),
            create_df(fits, f"problem int, {_FIT_SCHEMA}"),
        ]

    def _pass(self, solver_states: Sequence[_Course], tolerance: float) -> None:
        commands = {state.problem: state.order(tolerance) for state in solver_states}
        active_shards = _filter_by_problems(self._resident, commands)
        if solver_states[0].saved:
            shard_states = _get_accepted_states(solver_states).select(
                *_SHARD_KEY, "memory"
            )
        else:
            initial_strengths = {
                state.problem: state.first_level for state in solver_states
            }
            shard_states = active_shards.mapInArrow(
                partial(shards.init_states, commands, initial_strengths), _STATES
            )
        messages = shard_states.mapInArrow(
            partial(shards.update_and_send_strengths, commands), _MAIL
        )
        cogrouped = active_shards.groupBy(*_SHARD_KEY).cogroup(
            messages.repartition(self._partitions, *_SHARD_KEY).groupBy(*_SHARD_KEY)
        )
        checkpoint = snapshot(
            cogrouped.applyInArrow(
                lambda packed, messages: shards.solve_shard(commands, packed, messages),
                _STATES,
            )
        )

        metrics = checkpoint.rows.selectExpr(
            "problem", "posexplode(concat(peaks, totals)) AS (place, value)"
        )
        metrics = metrics.groupBy("problem", "place").agg(
            F.sum("value"), F.max("value")
        )
        metrics_by_problem = defaultdict(list)
        for problem, _, *values in sorted(metrics.collect()):
            metrics_by_problem[problem].append(values)
        checkpoint_folders = {
            state.saved.folder for state in solver_states if state.saved
        } | {checkpoint.folder}
        for state in solver_states:
            totals, maxima = np.array(metrics_by_problem[state.problem]).T
            state.judge(
                totals[shards.NUM_MAX_METRICS :],
                maxima[: shards.NUM_MAX_METRICS],
                checkpoint,
            )
        for folder in checkpoint_folders - {
            state.saved.folder for state in self._courses
        }:
            folder.discard()


def _get_accepted_states(solver_states: Iterable[_Course]) -> DataFrame:
    """Return each problem's shard states from the checkpoint of its last accepted iterate."""
    by_checkpoint = defaultdict(list)
    for state in solver_states:
        by_checkpoint[state.saved.folder].append(state)
    parts = (
        _filter_by_problems(group[0].saved.rows, [state.problem for state in group])
        for group in by_checkpoint.values()
    )
    return reduce(DataFrame.union, parts)


def _filter_by_problems(rows: DataFrame, problem_ids: Iterable[int]) -> DataFrame:
    return rows.where(f"problem IN ({', '.join(map(str, [-1, *sorted(problem_ids)]))})")
