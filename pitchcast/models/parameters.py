"""The long-format parameter table, its JSON serialisation, and the parameters of derived models.

The table has one row per run, `kind` and `team`. For the kinds 'base', 'home' and 'rho', the team is ''; for
'offence' and 'defence', it is the team id as a string or 'Other team'. All values except rho are on the log scale.
A saved run stores them as `[key, value]` pairs, where a key is a shared kind, `["Offence", team]` or
`["Defence", team]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.columns import sql_double_literal, sql_string_literal
from pitchcast.functions.documents import json_value, parse_json_lenient, safe_cast_text
from pitchcast.models.definitions import DerivedModel, Ensemble
from pitchcast.operators.windows import OTHER_TEAM
from pitchcast.runtime import materialize, repartition_by_hash
from pitchcast.sources.schemas import (
    PARAMETER_PAIRS_SCHEMA,
    RUN_KEY,
    RUN_PARAMETERS_SCHEMA,
)

SHARED_KINDS = ("base", "home", "rho")
TEAM_KINDS = ("offence", "defence")


def filter_by_models(df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Return the rows that belong to the given models."""
    return df.filter(f"model IN ({', '.join(map(sql_string_literal, model_names))})")


def case_by_model(exprs: Mapping[str, object]) -> str:
    """Build a SQL CASE expression that selects one of `exprs` by the row's model name."""
    return f"CASE model {' '.join(f'WHEN {sql_string_literal(name)} THEN {expr}' for name, expr in exprs.items())} END"


def build_parameter_rows(
    fits: DataFrame, strengths: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Unpivot the shared parameters in `fits` and the per-team `strengths` into the long-format table."""

    def stack_sql(kinds: Sequence[str]) -> str:
        return f"stack({len(kinds)}, {', '.join(f'{kind!r}, {kind}' for kind in kinds)}) AS (kind, value)"

    shared = fits.selectExpr(*key, "'' AS team", stack_sql(SHARED_KINDS))
    per_team = strengths.selectExpr(*key, "team", stack_sql(TEAM_KINDS))
    return shared.union(per_team).selectExpr(*key, "kind", "team", "value")


def saved_parameters(base_backtest: DataFrame) -> DataFrame:
    """Parse saved run documents into the long-format table."""
    return _decode_pairs(
        base_backtest,
        f"{parse_json_lenient('json', RUN_PARAMETERS_SCHEMA)}.parameters.params",
    )


def decode_parameters(encoded: DataFrame) -> DataFrame:
    """Parse the output of `encode_parameters` back into the long-format table."""
    return _decode_pairs(encoded, parse_json_lenient("params", PARAMETER_PAIRS_SCHEMA))


def encode_parameters(parameters: DataFrame) -> DataFrame:
    """Return one row per run with its pairs serialised as JSON in `params`. Ids are numbers, and NaN becomes null."""
    team = f"if(team = '{OTHER_TEAM}', {json_value('team')}, team)"
    team_keys = (
        f"""WHEN '{kind}' THEN concat('["{kind.capitalize()}",', {team}, ']')"""
        for kind in TEAM_KINDS
    )
    key = f"CASE kind {' '.join(team_keys)} ELSE {json_value('kind')} END"
    value = "if(abs(value) < double('infinity'), string(value), 'null')"
    pairs = f"sort_array(collect_list(concat('[', {key}, ',', {value}, ']')))"
    return parameters.groupBy(*RUN_KEY).agg(
        F.expr(f"concat('[', array_join({pairs}, ','), ']') AS params")
    )


def get_parent_coverage(
    saved_runs: DataFrame, models: Mapping[str, DerivedModel]
) -> DataFrame:
    """Return the `missing` parents for each derived model, league and date on which at least one parent ran."""
    parents = _get_parent_names(models)
    saved_parents = (
        filter_by_models(saved_runs, parents)
        .groupBy("league_id", "date")
        .agg(F.collect_set("model").alias("saved"))
    )
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, array({', '.join(map(sql_string_literal, m.parents))})"
        for name, m in models.items()
    )
    return (
        saved_parents.selectExpr(
            "*", f"stack({len(models)}, {stack_args}) AS (model, parents)"
        )
        .filter("arrays_overlap(parents, saved)")
        .selectExpr(*RUN_KEY, "array_except(parents, saved) AS missing")
    )


def pivot_parameters_by_model(
    parameters: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per league, date, kind and team, with `has_N` and `value_N` for the model at index N."""
    agg_columns = (
        F.expr(expr)
        for index, name in enumerate(models)
        for expr in (
            f"bool_or(model = {sql_string_literal(name)}) AS has_{index}",
            f"max(if(model = {sql_string_literal(name)}, value, NULL)) AS value_{index}",
        )
    )
    return (
        filter_by_models(parameters, models)
        .groupBy("league_id", "date", "kind", "team")
        .agg(*agg_columns)
    )


class ParentParameters:
    """Parent model parameters, pivoted and materialised once in `rows` for reuse across derived models."""

    def __init__(
        self, parameters: DataFrame, models: Mapping[str, DerivedModel]
    ) -> None:
        self._names = _get_parent_names(models)
        partitioned = repartition_by_hash(
            filter_by_models(parameters, self._names), "league_id", "date", "team"
        )
        self.rows = materialize(pivot_parameters_by_model(partitioned, self._names))

    def derive(self, models: Mapping[str, DerivedModel], runs: DataFrame) -> DataFrame:
        """Compute the parameters for the given `runs` of `models`.

        An ensemble has the parameters common to all its members, and a value is null if any member's is. Rho is
        blended by the same formula as the rest, although it is not on the log scale. Rows fan out by model only
        after the join.
        """
        requested_models = runs.groupBy("league_id", "date").agg(
            F.collect_set("model").alias("wanted")
        )
        derived = self.values(
            models, self.rows.join(requested_models, ["league_id", "date"])
        )
        return derived.filter("array_contains(wanted, model)").select(
            *RUN_KEY, "kind", "team", "value"
        )

    def values(self, models: Mapping[str, DerivedModel], df: DataFrame) -> DataFrame:
        """Replace the parent columns in `df` with one row per `model` and its `value`. Other columns are kept."""
        stack_args = ", ".join(
            f"{sql_string_literal(name)}, {self._present_and_value(model)}"
            for name, model in models.items()
        )
        pivot_cols = (
            f"{prefix}_{index}"
            for index in range(len(self._names))
            for prefix in ("has", "value")
        )
        derived = df.selectExpr(
            "*", f"stack({len(models)}, {stack_args}) AS (model, present, value)"
        )
        return derived.filter("present").drop("present", *pivot_cols)

    def _present_and_value(self, model: DerivedModel) -> str:
        index_of = self._names.index
        if isinstance(model, Ensemble):
            present = " AND ".join(f"has_{index_of(name)}" for name in model.parents)
            value = log_mean_exp_sql(
                [
                    (f"value_{index_of(name)}", sql_double_literal(weight))
                    for name, weight in model.members
                ]
            )
            return f"{present}, {value}"
        primary_idx = index_of(model.primary_model)
        rho_idx = index_of(model.rho_model)
        return f"if(kind = 'rho', has_{rho_idx}, has_{primary_idx}), if(kind = 'rho', value_{rho_idx}, value_{primary_idx})"


def log_mean_exp_sql(members: Sequence[tuple[str, str]]) -> str:
    """Build SQL for the weighted log-mean-exp of (value, weight) pairs of SQL expressions."""
    values = ", ".join(value for value, _ in members)
    # Subtract the maximum first so the exponentials do not overflow.
    max_value = f"greatest({values})" if len(members) > 1 else values
    weighted_sum = " + ".join(
        f"({weight}) * exp({value} - {max_value})" for value, weight in members
    )
    return f"({max_value} + ln(({weighted_sum}) / ({' + '.join(weight for _, weight in members)})))"


def _decode_pairs(runs: DataFrame, pairs_sql: str) -> DataFrame:
    """Explode `[key, value]` pairs into rows, ignoring unrecognised keys and keeping the last of any duplicates."""
    cases = [f"WHEN key IN {SHARED_KINDS} THEN array(struct(key AS kind, '' AS team))"]
    for kind in TEAM_KINDS:
        pattern = sql_string_literal(
            rf'^\[\s*"{kind.capitalize()}"\s*,\s*"?0*(-?\d+|{OTHER_TEAM})"?\s*\]$'
        )
        team = f"regexp_extract(key, {pattern})"
        cases.append(
            f"WHEN key RLIKE {pattern} THEN array(struct('{kind}' AS kind, {team} AS team))"
        )
    parsed = (
        runs.selectExpr(*RUN_KEY, f"posexplode({pairs_sql}) AS (position, pair)")
        .selectExpr(
            *RUN_KEY,
            "position",
            "get(pair, 0) AS key",
            f"{safe_cast_text('get(pair, 1)', 'double')} AS value",
        )
        .selectExpr("*", f"inline(CASE {' '.join(cases)} END)")
    )
    return parsed.groupBy(*RUN_KEY, "kind", "team").agg(
        F.expr("max_by(value, position) AS value")
    )


def _get_parent_names(models: Mapping[str, DerivedModel]) -> list[str]:
    return sorted({parent for model in models.values() for parent in model.parents})
