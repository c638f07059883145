"""Tests for incremental staging and the crawl backlog. All pages are synthetic."""

import json
from collections import Counter
from unittest import mock

import pytest

from pitchcast.plans import incremental, ingest
from pitchcast.plans.backlog import build_fetch_backlog
from pitchcast.plans.build import build_staging
from pitchcast.plans.incremental import summarize_changes, update_staging
from pitchcast.queries.landing import PAGE_TABLES
from pitchcast.sources.warehouse import Warehouse
from tests.samples import make_match_listing, make_page_row, make_shot_document
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    crash_on_call,
)


def make_player_shots(*players, xg="0.1"):
    return {
        "h": [
            {"id": "1", "xG": xg, "h_a": "h", "player_id": player_id, "player": name}
            for player_id, name in players
        ]
    }


def make_ordered_shots(*xg_digits):
    return {"h": [{"id": digit, "xG": f"0.{digit}", "h_a": "h"} for digit in xg_digits]}


RENAMED_TEAM = {"id": "2", "title": "A new name", "short_title": None}
EARLIER_LISTING = make_match_listing(11, datetime="2015-07-01 15:00:00")
FIRST_CRAWL = [
    make_page_row(
        1,
        "league/North/2015",
        [
            make_match_listing(10),
            make_match_listing(11),
            make_match_listing(12, guest="3"),
            make_match_listing("?"),
        ],
    ),
    make_page_row(
        2,
        "league/South/2015",
        [make_match_listing(20), make_match_listing(21), EARLIER_LISTING],
    ),
    make_page_row(3, "match/10", make_player_shots(("7", "Abe"), ("8", "Only here"))),
    make_page_row(4, "match/11", make_player_shots(("7", "Abraham"))),
    make_page_row(5, "match/12", make_player_shots(("9", "Nine"))),
    make_page_row(6, "match/20", make_ordered_shots("1", "2", "3")),
]
SECOND_CRAWL = [
    make_page_row(
        7,
        "league/North/2015",
        [make_match_listing(10, a=RENAMED_TEAM)] * 2
        + [make_match_listing(12, host="5"), make_match_listing(13)],
        1,
    ),
    make_page_row(
        8, "match/10", make_player_shots(("9", "Nine"), ("9", "Nine"), xg="none"), 1
    ),
    make_page_row(9, "match/20", make_ordered_shots("3", "2", "1"), 1),
    make_page_row(10, "match/21", make_player_shots(("9", "Nine")), 1),
    make_page_row(11, "league/West/2016", None, 1),
]


def get_table_files(warehouse):
    return {name: set(warehouse.read(name).inputFiles()) for name in warehouse.names()}


def assert_matches_full_build(warehouse, rebuild_dir):
    rebuilt_warehouse = Warehouse(warehouse.spark, str(rebuild_dir))
    rebuilt_warehouse.replace_all(
        **{name: warehouse.read(name) for name in PAGE_TABLES}
    )
    build_staging(rebuilt_warehouse)
    for name in rebuilt_warehouse.names():
        assert_same_rows(warehouse.read(name), rebuilt_warehouse.read(name))


def test_incremental_update_is_atomic_idempotent_and_matches_full_build(
    make, warehouse, tmp_path
):
    ingest.ingest(warehouse, make("site_pages", FIRST_CRAWL))
    pages_df = make("site_pages", FIRST_CRAWL + SECOND_CRAWL)
    files_before = get_table_files(warehouse)
    with crash_on_call(incremental._StagingUpdate, "write_log", 1), pytest.raises(
        SimulatedCrash
    ):
        update_staging(warehouse, pages_df)
    assert get_table_files(warehouse) == files_before

    changes_df = update_staging(warehouse, pages_df)
    assert_matches_full_build(warehouse, tmp_path / "fresh")
    assert collect_sorted_rows(summarize_changes(warehouse, changes_df)) == [
        ("match", "", "deleted", 1, 0, 1, 0),
        ("match", "10", "updated", 1, 2, 0, 1),
        ("match", "11", "updated", 2, 1, 1, 0),
        ("match", "12", "updated", 1, 1, 1, 1),
        ("match", "13", "inserted", 0, 1, 0, 1),
        ("match_xg", "10", "updated", 1, 1, 1, 1),
        ("match_xg", "13", "inserted", 0, 1, 0, 1),
        ("match_xg", "21", "updated", 1, 1, 1, 1),
        ("player", "7", "updated", 1, 1, 1, 1),
        ("player", "8", "deleted", 1, 0, 1, 0),
        ("shot", "10", "updated", 2, 2, 2, 2),
        ("shot", "12", "updated", 1, 1, 1, 1),
        ("shot", "21", "inserted", 0, 1, 0, 1),
        ("team", "2", "updated", 1, 1, 1, 1),
        ("team", "3", "deleted", 1, 0, 1, 0),
        ("team", "5", "inserted", 0, 1, 0, 1),
    ]
    player_changes = collect_sorted_rows(
        changes_df.filter("table_name = 'player' AND row_key = '7'"), "copies", "row"
    )
    assert [
        (count_delta, json.loads(row)["name"]) for count_delta, row in player_changes
    ] == [(-1, "Abe"), (1, "Abraham")]

    files_after = get_table_files(warehouse)
    with mock.patch.object(
        ingest, "extract_documents", wraps=ingest.extract_documents
    ) as extract_spy:
        assert update_staging(warehouse, pages_df).isEmpty()
    assert get_table_files(warehouse) == files_after and all(
        call.args[0].isEmpty() for call in extract_spy.call_args_list
    )


def test_single_match_update_rewrites_only_affected_files(
    make, warehouse, tmp_path, no_broadcasts
):
    initial_pages = [
        make_page_row(
            0,
            "league/North/2015",
            [make_match_listing(match_id) for match_id in range(1, 41)],
        )
    ]
    initial_pages += [
        make_page_row(match_id, f"match/{match_id}", make_shot_document())
        for match_id in range(1, 41)
    ]
    with crash_on_call(ingest, "build_staging", 1), pytest.raises(SimulatedCrash):
        ingest.ingest(warehouse, make("site_pages", initial_pages))
    update_staging(warehouse, make("site_pages", []))
    files_before = get_table_files(warehouse)

    update_staging(
        warehouse,
        make(
            "site_pages",
            [
                *initial_pages,
                make_page_row(99, "match/7", make_shot_document("0.9"), 1),
            ],
        ),
    )
    removed_file_counts = Counter(
        {
            name: len(files - set(warehouse.read(name).inputFiles()))
            for name, files in files_before.items()
        }
    )
    assert +removed_file_counts == dict.fromkeys(
        ["base_shots", "base_shots_source", "shot", "match_xg"], 1
    )
    assert len(files_before["shot"]) > 1
    assert_matches_full_build(warehouse, tmp_path / "fresh")


def test_backlog_lists_missing_and_outdated_pages_with_attempt_counts(make, warehouse):
    def make_base_matches_row(row_id, league_id, *matches):
        return row_id, league_id, 1, json.dumps(matches), "old"

    overdue_match = make_match_listing(30, False)
    future_match = make_match_listing(40, False, datetime="2019-01-01 15:00:00")
    stored_rows = [
        make_base_matches_row(1, 1, overdue_match),
        make_base_matches_row(2, 2, future_match),
        make_base_matches_row(3, 3, overdue_match),
        make_base_matches_row(4, 9, make_match_listing(90)),
    ]
    warehouse.replace_all(
        base_league=make("base_league", [(1, "East"), (2, "Far"), (3, "North")]),
        base_season=make("base_season", [(1, "2015")]),
        base_matches=make("base_matches", stored_rows),
    )
    pages = [
        make_page_row(
            1,
            "league/North/2015",
            [
                make_match_listing(10),
                make_match_listing(11),
                make_match_listing(12),
                overdue_match,
            ],
        )
    ]
    pages += [
        make_page_row(2, "match/10", {}),
        *2 * [make_page_row(3, "match/11", None, 5)],
        make_page_row(4, "match/11", [], 5),
    ]
    ingest.ingest(
        warehouse,
        make("site_pages", [*pages, make_page_row(5, "league/Far/2016", None)]),
        refresh=True,
    )
    assert collect_sorted_rows(
        build_fetch_backlog(warehouse).drop("last_fetched_at")
    ) == [
        ("matches", "East/2015", "outdated", 0, None),
        ("matches", "East/2016", "missing", 0, None),
        ("matches", "Far/2016", "missing", 1, "no_data"),
        ("matches", "North/2016", "missing", 0, None),
        ("shots", "11", "missing", 2, "bad_json"),
        ("shots", "12", "missing", 0, None),
    ]
