"""Registry of the standard models, keyed by the names their runs are saved under."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pitchcast.models.benchmark import Benchmark
from pitchcast.models.definitions import (
    DerivedModel,
    DixonColes,
    Ensemble,
    TrainingTarget,
    Model,
    RhoTransplant,
)

# Backtests start after the first season of data, which serves as history, and use a two-year lookback window.
BACKTEST_START = "2015-07-01"
BACKTEST_WINDOW = 730

# Eight evenly spaced values from 5% to 95%. Used both as a match's remaining weight after one year, which
# determines the daily decay rates, and as the xG model's weight in an ensemble.
WEIGHT_GRID = tuple(0.05 + 0.9 * step / 7 for step in range(8))
DECAY_RATES = tuple(math.log(weight) / 365 for weight in WEIGHT_GRID)

# Decay rates that the derived models build on, and the names of the models that use them.
GOALS_EPSILON, XG_EPSILON = -0.001568, -0.003234
GOALS_MODEL = f"dixon-coles{GOALS_EPSILON:.6f}"
XG_MODEL = f"dixon-coles-xg{XG_EPSILON:.6f}"
XG_TOTALS_MODEL = f"dixon-coles-xg-totals{XG_EPSILON:.6f}"
TRANSPLANT_MODEL = "dixon-coles-xg-rho-transplant"
BENCHMARK_MODEL = "benchmark"

GOALS_MODELS = {
    f"dixon-coles{e:.6f}": DixonColes(TrainingTarget.GOALS, BACKTEST_WINDOW, e)
    for e in DECAY_RATES
}
XG_MODELS = {
    f"dixon-coles-xg{e:.6f}": DixonColes(TrainingTarget.SHOTS, BACKTEST_WINDOW, e)
    for e in DECAY_RATES
}
ENSEMBLES = {
    f"ensemble-{weight:.5f}": Ensemble(((GOALS_MODEL, 1 - weight), (XG_MODEL, weight)))
    for weight in WEIGHT_GRID
}

REGISTRY: Mapping[str, Model] = {
    BENCHMARK_MODEL: Benchmark(BACKTEST_WINDOW),
    **GOALS_MODELS,
    **XG_MODELS,
    XG_TOTALS_MODEL: DixonColes(TrainingTarget.XG_TOTALS, BACKTEST_WINDOW, XG_EPSILON),
    **ENSEMBLES,
    TRANSPLANT_MODEL: RhoTransplant(primary_model=XG_MODEL, rho_model=GOALS_MODEL),
}


def resolve_model_stages(
    names: Iterable[str] | None = None, registry: Mapping[str, Model] = REGISTRY
) -> list[dict[str, Model]]:
    """Group the named models (default: all) into sequential stages in dependency order, with trained models first.

    Raises `ValueError` for an unknown name, a parent that is unknown or saves no parameters, or a dependency cycle.
    """
    names = list(registry if names is None else names)
    if unknown := [name for name in names if name not in registry]:
        raise ValueError(f"Unknown models: {', '.join(unknown)}")
    pending = {
        name: registry[name]
        for name in names
        if isinstance(registry[name], DerivedModel)
    }
    for name, model in pending.items():
        for parent in model.parents:
            if not isinstance(registry.get(parent), DixonColes | DerivedModel):
                raise ValueError(
                    f"Model {name} is derived from {parent}, which is unknown or has no parameters"
                )

    stages = [{name: registry[name] for name in names if name not in pending}]
    while pending:
        ready = {
            name: model
            for name, model in pending.items()
            if pending.keys().isdisjoint(model.parents)
        }
        if not ready:
            raise ValueError(
                f"Models are derived from each other: {', '.join(pending)}"
            )
        stages.append(ready)
        pending = {name: model for name, model in pending.items() if name not in ready}
    return [stage for stage in stages if stage]
