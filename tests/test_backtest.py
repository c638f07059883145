import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchcast import cli
from pitchcast.models.benchmark import Benchmark
from pitchcast.models.definitions import DixonColes, Ensemble, Forecaster, RhoTransplant
from pitchcast.models.evidence import TrainingData
from pitchcast.models.forecasts import compute_fixture_rates, build_poisson_forecasts
from pitchcast.models.registry import REGISTRY, resolve_model_stages
from pitchcast.operators import skew
from pitchcast.operators.selection import select_finished_matches
from pitchcast.operators.staging import stage_backtest_scoreline, stage_resimulation
from pitchcast.plans import backtest as backtest_job
from pitchcast.plans import end_to_end
from pitchcast.plans.backtest import DocumentRunStore, TableRunStore, backtest
from pitchcast.plans.resimulate import resimulate
from pitchcast.sources.schemas import RUN_KEY
from pitchcast.sources.warehouse import Warehouse
from tests.samples import (
    day,
    make_fixture,
    simulate_league,
    make_match_listing,
    make_page_row,
    make_shot_document,
    shots,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    crash_on_call,
)

MODELS = {
    "naive": Benchmark(),
    "slow": DixonColes(epsilon=0.0),
    "quick": DixonColes(epsilon=-0.05),
    "alone": Ensemble((("slow", 2.0),)),
    "mixed": RhoTransplant("slow", "quick"),
}
SEASON_PAGES = [
    make_page_row(
        0,
        "league/North/2015",
        [make_match_listing(n, datetime=f"2015-08-0{n} 15:00:00") for n in (1, 2, 3)]
        + [{}],
    ),
    *(
        make_page_row(n, f"match/{n}", make_shot_document(xg))
        for n, xg in ((1, "0.5"), (2, ""), (3, "0.3"))
    ),
]


class LatestScoreModel(Forecaster):
    """Custom pandas model that uses the latest score as its goal rates. Only suitable for small training windows."""

    time_window = 10

    def fit(self, windows):
        def get_latest_score(matches: pd.DataFrame) -> pd.DataFrame:
            return matches.nsmallest(1, "days_ago")[
                ["league_id", "date", "home_goals", "away_goals"]
            ]

        schema = "league_id bigint, date date, home_goals double, away_goals double"
        return (
            windows.matches()
            .groupBy("league_id", "date")
            .applyInPandas(get_latest_score, schema)
        )

    def predict(self, fitted, fixtures):
        assert not any("goals" in name for name in fixtures.columns)
        rates_df = fitted.toDF("league_id", "date", "home_rate", "away_rate")
        return build_poisson_forecasts(fixtures.join(rates_df, ["league_id", "date"]))


def test_registry_orders_trained_models_before_derived_models():
    assert [len(stage) for stage in resolve_model_stages()] == [18, 9]
    assert {
        "dixon-coles-0.008207",
        "dixon-coles-xg-0.000141",
        "ensemble-0.56429",
    } < REGISTRY.keys()
    registry = MODELS | {"second": Ensemble((("alone", 1), ("mixed", 1)))}
    assert [
        list(stage) for stage in resolve_model_stages(["second", "alone"], registry)
    ] == [["alone"], ["second"]]


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"models": ["elo"]}, "Unknown models: elo"),
        ({"leagues": ["Atlantis"]}, "Atlantis"),
        ({"registry": {"child": Ensemble((("gone", 1),))}}, "derived from gone"),
        (
            {"registry": MODELS | {"child": Ensemble((("naive", 1),))}},
            "derived from naive",
        ),
        ({"registry": {"self": Ensemble((("self", 1),))}}, "derived from each other"),
    ],
)
def test_invalid_options_are_rejected_before_any_writes(
    make, warehouse, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        backtest(
            DocumentRunStore(warehouse),
            TrainingData(make("fixtures", simulate_league(3, 2))),
            **options,
        )
    assert warehouse.names() == []


def test_resumed_backtest_derives_models_from_saved_fits(make, warehouse):
    store = TableRunStore(warehouse)
    training_data = TrainingData(make("fixtures", simulate_league(4, 4)))
    backtest(store, training_data, ["quick"], start=day(14), registry=MODELS)
    remaining_models = ["slow", "alone", "mixed"]
    with crash_on_call(backtest_job, "derive_and_forecast", 1), pytest.raises(
        SimulatedCrash
    ):
        backtest(store, training_data, remaining_models, registry=MODELS)

    resumed_df = backtest(store, training_data, remaining_models, registry=MODELS)
    assert collect_sorted_rows(resumed_df.groupBy("model").count()) == [
        ("alone", 3),
        ("mixed", 2),
    ]
    assert (
        backtest(store, training_data, remaining_models, registry=MODELS).count() == 0
    )
    assert collect_sorted_rows(warehouse.read("missing_parent")) == [
        (1, "mixed", day(7), "quick")
    ]

    def read_forecasts(model):
        return (
            warehouse.read("model_forecast")
            .where(f"model = '{model}' AND date >= '{day(14)}'")
            .drop("model")
        )

    assert_same_rows(read_forecasts("alone"), read_forecasts("slow"))
    for parent, inherited_cols in (
        ("slow", ["match_id", "home_rate", "away_rate"]),
        ("quick", ["match_id", "rho"]),
    ):
        assert_same_rows(
            read_forecasts("mixed").select(*inherited_cols),
            read_forecasts(parent).select(*inherited_cols),
        )


def test_crash_during_training_preserves_committed_dates(make, warehouse):
    store = TableRunStore(warehouse)
    training_data = TrainingData(make("fixtures", simulate_league(3, 5)))
    with crash_on_call(backtest_job, "train_and_forecast", 2), pytest.raises(
        SimulatedCrash
    ):
        backtest(store, training_data, ["slow"], registry=MODELS, work_per_commit=30)
    assert collect_sorted_rows(store.saved_runs(), "date") == [(day(7),), (day(14),)]
    assert collect_sorted_rows(
        backtest(store, training_data, ["slow"], registry=MODELS), "date"
    ) == [(day(21),), (day(28),)]
    assert collect_sorted_rows(
        warehouse.read("model_forecast").groupBy("date").count(), "count"
    ) == 4 * [(6,)]


def test_refresh_overwrites_documents_and_flattened_rows_for_selected_runs_only(
    make, warehouse
):
    store = DocumentRunStore(warehouse)
    rows = simulate_league(4, 2) + simulate_league(3, 2, league_id=2)
    warehouse.replace("base_league", make("base_league", [(1, "North"), (2, "South")]))
    backtest(
        store,
        TrainingData(make("fixtures", rows)),
        ["naive", "slow", "alone"],
        registry=MODELS,
    )
    before_df = warehouse.read("base_backtest")
    document = json.loads(
        before_df.where("model = 'slow' AND league_id = 1").first().json
    )
    assert list(document) == ["model", "parameters", "predictions"]
    assert list(document["parameters"]) == ["time_window", "epsilon", "params"]
    assert [
        len(prediction["scorelines"]) for prediction in document["predictions"]
    ] == 12 * [676]

    corrected_data = TrainingData(
        make("fixtures", [row | {"home_goals": 7, "away_goals": 7} for row in rows])
    )
    backtest(
        store,
        corrected_data,
        ["naive"],
        leagues=["South"],
        refresh=True,
        registry=MODELS,
    )
    after_df = warehouse.read("base_backtest")
    assert collect_sorted_rows(after_df.exceptAll(before_df), "league_id", "model") == [
        (2, "naive")
    ]
    assert_same_rows(after_df.drop("json"), before_df.drop("json"))
    assert_same_rows(
        warehouse.read("backtest_scoreline"),
        stage_backtest_scoreline(after_df),
        tolerance=0,
    )
    refreshed_df = warehouse.read("backtest_outcome").where(
        "league_id = 2 AND model = 'naive'"
    )
    assert collect_sorted_rows(refreshed_df, "outcome", "probability") == 6 * [
        ("Draw", 1.0)
    ]
    report_df = warehouse.read("backtest_report")
    assert collect_sorted_rows(report_df, *RUN_KEY) == collect_sorted_rows(
        after_df, *RUN_KEY
    )
    assert collect_sorted_rows(
        report_df.where("converged"), "league_id", "model", "matches"
    ) == [(1, "slow", 12), (2, "slow", 6)]


def test_custom_model_has_no_lookahead_leakage(make, warehouse):
    rows = [
        make_fixture(1, 0, score=(1, 0)),
        make_fixture(2, 5, score=(2, 2)),
        make_fixture(3, 9, score=(5, 5)),
        make_fixture(4, 20),
    ]
    backtest(
        TableRunStore(warehouse),
        TrainingData(make("fixtures", rows)),
        registry={"it's mine": LatestScoreModel()},
    )
    assert collect_sorted_rows(
        warehouse.read("model_forecast"), "match_id", "home_rate", "away_rate"
    ) == [(2, 1, 0), (3, 2, 2)]
    assert collect_sorted_rows(
        warehouse.read("model_run"), "model", "settings"
    ) == 2 * [("it's mine", '{"time_window": 10}')]


def test_team_fallback_applies_to_missing_parameters_but_not_nulls(make):
    params_by_team = {
        "": {"base": 0.0, "home": 0.0, "rho": 0.0},
        "Other team": {"offence": 1.0, "defence": 0.0},
        "1": {"offence": 2.0, "defence": 0.0},
        "2": {"offence": 3.0},
        "3": {"offence": None, "defence": 0.0},
    }
    rows = [
        (1, "m", day(0), kind, team, value)
        for team, params in params_by_team.items()
        for kind, value in params.items()
    ]
    fixtures_df = select_finished_matches(
        make(
            "fixtures",
            [make_fixture(home_id, 0, home_id, 9) for home_id in (1, 2, 3, 4)],
        )
    )
    rates_df = compute_fixture_rates(make("model_parameter", rows), fixtures_df).select(
        "match_id", F.round(F.log("home_rate"))
    )
    assert collect_sorted_rows(rates_df) == [(1, 2), (2, 1), (4, 1)]


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_resimulation_is_incremental_and_refresh_skips_rejected_matches(
    make, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    fixtures_df = make(
        "fixtures",
        [make_fixture(1, 0), make_fixture(2, 0), make_fixture(3, 0, season_id=2)],
    )
    initial_shots_df = make("shots", [*shots(1, home=[0.5]), *shots(2, home=[None])])
    revised_shots_df = make("shots", [*shots(1, home=[7.0]), *shots(2, home=[0.25])])
    warehouse.replace("base_season", make("base_season", [(1, "2015"), (2, "2016")]))

    assert collect_sorted_rows(
        resimulate(warehouse, fixtures_df, initial_shots_df, seasons=[2015])
    ) == [(1, True)]
    assert collect_sorted_rows(
        resimulate(warehouse, fixtures_df, initial_shots_df)
    ) == [(3, True)]
    assert collect_sorted_rows(
        warehouse.read("rejected_shot"), "match_id", "reason"
    ) == [(2, "xg_missing")]
    assert collect_sorted_rows(
        resimulate(warehouse, fixtures_df, revised_shots_df, refresh=True)
    ) == [(2, True), (3, False)]
    assert collect_sorted_rows(
        warehouse.read("rejected_shot"), "match_id", "reason"
    ) == [(1, "xg_above_one")]

    flattened_df = warehouse.read("resimulation")
    assert_same_rows(
        flattened_df,
        stage_resimulation(warehouse.read("base_resimulation")),
        tolerance=0,
    )
    one_nil_df = flattened_df.where("home_goals = 1 AND away_goals = 0")
    assert collect_sorted_rows(one_nil_df, "match_id", "probability") == [
        (1, 0.5),
        (2, 0.25),
        (3, 0),
    ]


def test_pipeline_resumes_from_first_incomplete_stage(make, warehouse):
    pages_df = make("site_pages", SEASON_PAGES)
    with crash_on_call(end_to_end, "backtest", 1), pytest.raises(SimulatedCrash):
        end_to_end.pages_to_forecasts(warehouse, pages_df)

    restarted = Warehouse(warehouse.spark, warehouse.root)
    with crash_on_call(end_to_end, "ingest", 1), crash_on_call(
        end_to_end, "resimulate", 1
    ):
        end_to_end.pages_to_forecasts(restarted, pages_df)
        assert collect_sorted_rows(
            restarted.read("backtest_outcome").groupBy("match_id").count()
        ) == [(2, 3), (3, 3)]
        assert collect_sorted_rows(restarted.read("rejected_match"), "reason") == [
            ("no_id",)
        ]
        assert collect_sorted_rows(restarted.read("rejected_shot"), "match_id") == [
            (2,)
        ]
        with pytest.raises(SimulatedCrash):
            end_to_end.pages_to_forecasts(restarted, pages_df)


def test_cli_runs_jobs_in_sequence(spark, make, tmp_path, capsys):
    def run_cli(*args):
        return cli.main(["--warehouse", str(tmp_path / "warehouse"), *args], spark)

    make("site_pages", SEASON_PAGES).write.parquet(
        pages_path := str(tmp_path / "pages")
    )
    assert (
        run_cli("migrate")
        == run_cli("ingest", pages_path)
        == run_cli("resimulate", "--seasons", "2015")
        == 0
    )
    assert (
        run_cli("backtest", "--models", "benchmark", "--leagues", "North")
        == run_cli("leaderboard")
        == 0
    )
    assert "|all  |benchmark|2 " in capsys.readouterr().out
    assert run_cli("rebuild", "shot", "--dependants") == 0
    assert "Rebuilt shot, match_xg" in capsys.readouterr().out
    make(
        "site_pages", [make_page_row(99, "league/South/2016", [make_match_listing(99)])]
    ).write.parquet(new_pages_path := f"{pages_path}-more")
    assert (
        run_cli("--drop-superseded", "update", new_pages_path)
        == run_cli("backlog")
        == 0
    )
    assert {"|match|inserted|1|", "|matches|missing|2|"} <= set(
        capsys.readouterr().out.replace(" ", "").split()
    )
    assert run_cli("check") == 1
    assert "not_null" in capsys.readouterr().out
