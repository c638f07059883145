"""Backtests that pool several leagues for training, so that a promoted or relegated team keeps its history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.dates import DateLike
from pitchcast.functions.numeric import clamp
from pitchcast.functions.scorelines import log_loss
from pitchcast.models.definitions import Model
from pitchcast.models.evidence import TrainingData
from pitchcast.models.parameters import filter_by_models
from pitchcast.models.registry import (
    BACKTEST_START,
    GOALS_MODEL,
    REGISTRY,
    resolve_model_stages,
)
from pitchcast.operators.components import find_league_groups
from pitchcast.operators.scoring import with_outcome_loss
from pitchcast.operators.selection import with_match_id_and_date
from pitchcast.operators.skew import salted_join
from pitchcast.operators.standings import find_matches_of_moved_teams
from pitchcast.operators.validation import find_duplicates, compare_row_counts
from pitchcast.plans.backtest import TableRunStore, backtest
from pitchcast.runtime import materialize
from pitchcast.sources.warehouse import Warehouse

GROUP_MEMBER_TABLE = "model_group_member"


def get_group_store(warehouse: Warehouse) -> TableRunStore:
    """Return the store for group runs, kept separate from single-league runs. Its `league_id` columns hold the group id."""
    return TableRunStore(warehouse, prefix="model_group")


def backtest_groups(
    warehouse: Warehouse,
    history: TrainingData,
    groups: DataFrame | None = None,
    models: Iterable[str] | None = None,
    start: DateLike | None = BACKTEST_START,
    end: DateLike | None = None,
    refresh: bool = False,
    registry: Mapping[str, Model] = REGISTRY,
) -> DataFrame:
    """Run `backtest` treating each group as a single league, and save the runs to the store from `get_group_store`.

    `groups` has `group_id` and `league_id` columns; by default, leagues that share a team are grouped. Membership is
    saved in `model_group_member`. If a saved group's membership has changed, its runs are deleted and recomputed.
    Returns the grouped fixtures, with the group id in `league_id` and the original league id in `member_id`.
    """
    models = list(registry if models is None else models)
    resolve_model_stages(models, registry)
    members = (
        find_league_groups(history.fixtures) if groups is None else groups.distinct()
    )
    members = materialize(
        members.selectExpr(
            "bigint(group_id) AS group_id", "bigint(league_id) AS league_id"
        )
    )
    if groups is not None and (
        duplicate := find_duplicates(members, ["league_id"]).first()
    ):
        raise ValueError(f"League {duplicate.league_id} is in more than one group")

    store = get_group_store(warehouse)
    with warehouse.transaction():
        if GROUP_MEMBER_TABLE in warehouse:
            saved_members = warehouse.read(GROUP_MEMBER_TABLE).join(
                members, "group_id", "left_semi"
            )
            changed_members = compare_row_counts(
                saved_members, members, members.columns
            ).filter("left_rows != right_rows")
            store.retire(changed_members.selectExpr("group_id AS league_id"))
        warehouse.upsert(GROUP_MEMBER_TABLE, members, ["group_id"])

    grouped_fixtures = salted_join(history.fixtures, members, ["league_id"], ["id"])
    fixtures = materialize(
        grouped_fixtures.selectExpr(
            "* EXCEPT (league_id, group_id)",
            "league_id AS member_id",
            "group_id AS league_id",
        )
    )
    backtest(
        store,
        replace(history, fixtures=fixtures),
        models,
        None,
        start,
        end,
        refresh,
        registry,
    )
    return fixtures


def tune_groups(
    warehouse: Warehouse,
    history: TrainingData,
    seasons: DataFrame,
    model: str = GOALS_MODEL,
    groups: DataFrame | None = None,
    start: DateLike | None = BACKTEST_START,
) -> DataFrame:
    """Backtest per-league and pooled training, and choose one per group by log loss on matches of teams that changed league.

    Writes `group_trial` with the probability each backtest gave a match's actual outcome, and whether a team had `moved`.
    Writes `group_choice` with each group's leagues, both mean losses over the `moved` matches, and the `choice`, which is
    'together' only if the pooled loss is lower. Returns `group_trial` joined with each group's losses and choice.
    Both backtests reuse saved runs.
    """
    league_store = TableRunStore(warehouse)
    group_store = get_group_store(warehouse)
    backtest(league_store, history, [model], start=start)
    grouped_fixtures = backtest_groups(warehouse, history, groups, [model], start)

    def with_outcome_probability(
        matches: DataFrame, store: TableRunStore, id_col: str, output_col: str
    ) -> DataFrame:
        scored = with_outcome_loss(
            filter_by_models(warehouse.read(store.forecasts), [model]), history.fixtures
        )
        probabilities = scored.select(
            "match_id", "league_id", "date", clamp("probability", 0.0, 1.0)
        )
        join_keys = ["match_id", id_col, "date"]
        return matches.join(probabilities.toDF(*join_keys, output_col), join_keys)

    match_keys = with_match_id_and_date(grouped_fixtures).selectExpr(
        "match_id", "member_id AS league_id", "league_id AS group_id", "date"
    )
    trials = (
        match_keys.transform(
            with_outcome_probability, league_store, "league_id", "p_alone"
        )
        .transform(with_outcome_probability, group_store, "group_id", "p_together")
        .join(
            find_matches_of_moved_teams(history.fixtures, seasons).selectExpr(
                "*", "true AS moved"
            ),
            "match_id",
            "left",
        )
        .selectExpr(
            *match_keys.columns, "moved IS TRUE AS moved", "p_alone", "p_together"
        )
    )
    loss_exprs = [
        F.avg(F.when(F.col("moved"), log_loss(f"p_{strategy}"))).alias(
            f"loss_{strategy}"
        )
        for strategy in ("alone", "together")
    ]
    members = match_keys.groupBy("group_id").agg(
        F.expr("sort_array(collect_set(league_id)) AS league_ids")
    )
    with warehouse.transaction():
        trials = warehouse.replace("group_trial", trials)
        group_choices = members.join(
            trials.groupBy("group_id").agg(*loss_exprs), "group_id", "left"
        )
        choice_expr = "if(loss_together < loss_alone, 'together', 'alone') AS choice"
        group_choices = warehouse.replace(
            "group_choice", group_choices.selectExpr("*", choice_expr)
        ).drop("league_ids")
    return salted_join(trials, group_choices, ["group_id"], ["match_id"]).select(
        *trials.columns, *group_choices.columns[1:]
    )
