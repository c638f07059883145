"""Test corrections with synthetic refetched pages that reschedule a match, invalidate another's xG and add a third."""

import pytest

from pitchcast.plans import corrections, ingest
from pitchcast.plans.end_to_end import pages_to_forecasts
from pitchcast.sources.warehouse import Warehouse
from tests.samples import make_match_listing, make_page_row, make_shot_document
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    crash_on_call,
)


def make_season_page(fetch_id, match_days):
    listings = [
        make_match_listing(match_id, datetime=f"2015-08-{day:02} 15:00:00")
        for match_id, day in match_days.items()
    ]
    return make_page_row(fetch_id, "league/North/2015", listings, hour=fetch_id // 10)


INITIAL_PAGES = [
    make_season_page(0, {n: n for n in range(1, 7)}),
    *(
        make_page_row(n, f"match/{n}", make_shot_document(f"0.{n}"))
        for n in range(1, 7)
    ),
]
CORRECTED_PAGES = [
    *INITIAL_PAGES,
    make_season_page(10, {1: 1, 2: 2, 3: 3, 7: 3, 4: 20, 5: 5, 6: 6}),
    make_page_row(11, "match/5", make_shot_document(""), 1),
]


@pytest.fixture(scope="module")
def finished_runs(spark, make, tmp_path_factory):
    """Build two warehouses from scratch: one from the initial pages and one that also includes the corrections."""
    warehouses = [
        Warehouse(spark, str(tmp_path_factory.mktemp("fresh"))) for _ in range(2)
    ]
    for warehouse, pages in zip(
        warehouses, (INITIAL_PAGES, CORRECTED_PAGES), strict=True
    ):
        pages_to_forecasts(warehouse, make("site_pages", pages))
    return warehouses


@pytest.fixture
def outdated(finished_runs, warehouse):
    """Return a copy of the warehouse built from the initial pages only."""
    warehouse.replace_all(
        **{name: finished_runs[0].read(name) for name in finished_runs[0].names()}
    )
    return warehouse


def assert_same_runs(actual, expected):
    for table in (
        "backtest_scoreline",
        "backtest_outcome",
        "backtest_report",
        "base_backtest",
    ):
        assert_same_rows(
            *(warehouse.read(table).drop("id") for warehouse in (actual, expected))
        )


def test_full_rerun_matches_run_from_scratch(make, outdated, finished_runs):
    pages_to_forecasts(outdated, make("site_pages", CORRECTED_PAGES))
    assert_same_runs(outdated, finished_runs[1])


def test_correction_refits_only_affected_runs_even_after_crash(
    make, outdated, finished_runs
):
    pages_df = make("site_pages", CORRECTED_PAGES)
    with crash_on_call(corrections, "resimulate", 1), pytest.raises(SimulatedCrash):
        corrections.refresh_after_correction(outdated, pages_df)
    report_df = corrections.refresh_after_correction(outdated, pages_df)
    assert collect_sorted_rows(
        report_df.selectExpr("day(date)", "match_id", "action", "changed")
    ) == [
        (2, 2, "kept", 0),
        (3, 3, "kept", 0),
        (3, 7, "kept", 0),
        (4, 4, "retired", 1),
        (5, 5, "refitted", 2),
        (6, 6, "refitted", 3),
        (20, 4, "inserted", 3),
    ]
    assert_same_runs(outdated, finished_runs[1])
    assert_same_rows(
        outdated.read("resimulation"), finished_runs[1].read("resimulation")
    )

    files_before = {
        name: set(outdated.read(name).inputFiles()) for name in outdated.names()
    }
    assert set(
        collect_sorted_rows(
            corrections.refresh_after_correction(outdated, pages_df),
            "action",
            "changed",
        )
    ) == {("kept", 0)}
    assert [
        name
        for name in files_before
        if set(outdated.read(name).inputFiles()) != files_before[name]
    ] == ["correction_report"]


def test_refresh_applies_corrections_landed_by_interrupted_ingest(
    make, outdated, finished_runs
):
    with crash_on_call(ingest, "build_staging", 1), pytest.raises(SimulatedCrash):
        ingest.ingest(outdated, make("site_pages", CORRECTED_PAGES), refresh=True)
    corrections.refresh_after_correction(outdated, make("site_pages", []))
    assert_same_runs(outdated, finished_runs[1])
