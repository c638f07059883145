import datetime as dt
import json

import pytest

from pitchcast import __version__
from pitchcast.operators import skew
from pitchcast.plans import build
from pitchcast.plans import ingest as ingest_job
from pitchcast.plans.backfill import insert_by_period
from pitchcast.plans.ingest import ingest
from pitchcast.plans.migrate import migrate
from pitchcast.queries import landing
from pitchcast.sources.schemas import LANDING_KEYS
from tests.samples import make_match_listing, make_page_row, make_shot_document
from tests.support import SimulatedCrash, collect_sorted_rows, crash_on_call

FIRST_CRAWL = [
    make_page_row(
        1,
        "league/North/2015",
        [
            make_match_listing(10),
            make_match_listing(11),
            make_match_listing(12, finished=False),
        ],
    ),
    make_page_row(2, "league/South/2015", [make_match_listing(20)]),
    *2 * [make_page_row(3, "match/10", make_shot_document("0.1"))],
    make_page_row(4, "match/11", make_shot_document("0.2")),
    make_page_row(5, "match/12", make_shot_document("0.3")),
    make_page_row(6, "match/20", make_shot_document("0.4")),
    make_page_row(7, "league/Broken/2016", None),
]
SECOND_CRAWL = [
    make_page_row(
        8,
        "league/North/2015",
        [make_match_listing(10), make_match_listing(11), make_match_listing(12)],
        hour=1,
    ),
    make_page_row(9, "match/10", make_shot_document("0.9"), hour=1),
    make_page_row(10, "match/11", None, hour=1),
]


def read_staged_xg(warehouse):
    return dict(collect_sorted_rows(warehouse.read("shot"), "match_id", "xg"))


def test_ingest_skips_existing_seasons_unless_refresh_is_set(make, warehouse):
    ingest(
        warehouse, make("site_pages", FIRST_CRAWL), leagues=["North"], seasons=[2015]
    )
    assert read_staged_xg(warehouse) == {10: 0.1, 11: 0.2}
    assert collect_sorted_rows(warehouse.read("league"), "name") == [("North",)]
    initial_ids = collect_sorted_rows(warehouse.read("base_shots"), "match_id", "id")

    all_pages_df = make("site_pages", FIRST_CRAWL + SECOND_CRAWL)
    ingest(warehouse, all_pages_df)
    assert read_staged_xg(warehouse) == {10: 0.1, 11: 0.2, 20: 0.4}

    result = ingest(warehouse, all_pages_df, leagues=["North"], refresh=True)
    assert collect_sorted_rows(result.shots, "match_id", "fetch_id", "is_new") == [
        (10, 9, False),
        (11, 4, False),
        (12, 5, True),
    ]
    assert read_staged_xg(warehouse) == {10: 0.9, 11: 0.2, 12: 0.3, 20: 0.4}
    assert (
        collect_sorted_rows(warehouse.read("base_shots"), "match_id", "id")[:2]
        == initial_ids
    )
    assert collect_sorted_rows(warehouse.read("base_matches"), "version") == 2 * [
        (__version__,)
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected_page"), "fetch_id", "reason"
    ) == [(7, "no_data"), (10, "no_data")]


def test_second_ingest_decodes_only_unprocessed_pages(make, warehouse, monkeypatch):
    ingest(warehouse, make("site_pages", FIRST_CRAWL), leagues=["North", "South"])
    assert collect_sorted_rows(warehouse.read("page_status"), "fetch_id") == [
        (fetch_id,) for fetch_id in range(1, 7)
    ]

    decoded_ids = []
    original_extract = ingest_job.extract_documents

    def extract_spy(pages_df):
        decoded_ids.extend(collect_sorted_rows(pages_df, "fetch_id"))
        return original_extract(pages_df)

    monkeypatch.setattr(ingest_job, "extract_documents", extract_spy)
    ingest(warehouse, make("site_pages", FIRST_CRAWL + SECOND_CRAWL))
    assert decoded_ids == [(7,), (8,), (9,), (10,)]


def test_ingest_output_is_unchanged_above_broadcast_threshold(
    make, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    ingest(warehouse, make("site_pages", FIRST_CRAWL + SECOND_CRAWL), refresh=True)
    assert collect_sorted_rows(warehouse.read("shot"), "match_id", "xg") == [
        (10, 0.9),
        (11, 0.2),
        (12, 0.3),
        (20, 0.4),
    ]


def test_ingest_commits_match_lists_and_shots_atomically(make, warehouse):
    pages_df = make("site_pages", FIRST_CRAWL)
    with crash_on_call(ingest_job, "land_documents", 2), pytest.raises(SimulatedCrash):
        ingest(warehouse, pages_df)
    assert warehouse.names() == []
    ingest(warehouse, pages_df)
    assert read_staged_xg(warehouse) == {10: 0.1, 11: 0.2, 20: 0.4}


def test_dimension_registration_from_urls_is_idempotent(
    spark, data_dir, duck, tmp_path
):
    first_run, second_run = (
        collect_sorted_rows(landing.register_dimensions(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    existing_dimensions = duck.sql(
        "SELECT 'league', name, id FROM base_league UNION SELECT 'season', name, id FROM base_season"
    )
    url_dimensions_sql = r"""SELECT unnest(['league', 'season']),
        unnest(string_split(regexp_extract(url, '/league/([^/]+/\d+)', 1), '/')) FROM site_pages
        WHERE contains(url, '/league/')"""
    assert {row[:3] for row in first_run if not row[3]} == set(
        existing_dimensions.fetchall()
    )
    assert {row[:2] for row in first_run} == {
        row[:2] for row in existing_dimensions.fetchall()
    } | set(duck.sql(url_dimensions_sql).fetchall())
    assert len(
        {(dimension, dimension_id) for dimension, _, dimension_id, _ in first_run}
    ) == len(first_run)
    assert second_run == [(*row[:3], False) for row in first_run]


def test_build_writes_only_selected_groups_and_rolls_back_on_failure(make, warehouse):
    def write_base_resimulation(probability):
        document = (
            f'[{{"home_goals": 0, "away_goals": 0, "probability": {probability}}}]'
        )
        warehouse.replace(
            "base_resimulation", make("base_resimulation", [(1, 1, document, "v")])
        )

    write_base_resimulation(0.5)
    build.build_tables(warehouse, ["resimulation"])
    write_base_resimulation(0.7)
    with crash_on_call(build, "build_outcomes", 1), pytest.raises(SimulatedCrash):
        build.build_tables(warehouse, ["resimulation", "backtest"])
    assert warehouse.names() == ["base_resimulation", "resimulation"]
    assert collect_sorted_rows(warehouse.read("resimulation")) == [(1, 0, 0, 0.5)]
    with pytest.raises(ValueError, match="Unknown groups: marts"):
        build.build_tables(warehouse, ["marts"])


def test_full_refresh_repairs_drift_and_archives_orphaned_runs(make, warehouse):
    def make_scoreline_row(model, probability):
        return 1, model, dt.date(2018, 1, 1), 5, 1, 0, probability

    scorelines = [{"home_goals": 1, "away_goals": 0, "probability": 0.5}]
    document = json.dumps({"predictions": [{"match_id": 5, "scorelines": scorelines}]})
    stale_rows = [
        make_scoreline_row("drifted", 0.4),
        make_scoreline_row("drifted", 0.4),
        make_scoreline_row("lost", None),
    ]
    warehouse.replace(
        "base_backtest",
        make(
            "base_backtest", [(1, *make_scoreline_row("drifted", 0)[:3], document, "v")]
        ),
    )
    warehouse.replace("backtest_scoreline", make("backtest_scoreline", stale_rows))

    assert build.rebuild_table(warehouse, "backtest_scoreline") == [
        "backtest_scoreline"
    ]
    with crash_on_call(warehouse, "replace", 3), pytest.raises(SimulatedCrash):
        build.rebuild_table(
            warehouse, "backtest_scoreline", dependants=True, full_refresh=True
        )
    assert warehouse.names() == ["backtest_scoreline", "base_backtest"]
    assert collect_sorted_rows(warehouse.read("backtest_scoreline")) == stale_rows

    for _ in range(2):
        build.rebuild_table(
            warehouse, "backtest_scoreline", dependants=True, full_refresh=True
        )
        assert collect_sorted_rows(warehouse.read("backtest_scoreline")) == [
            make_scoreline_row("drifted", 0.5)
        ]
        assert collect_sorted_rows(warehouse.read("backtest_scoreline_archive")) == [
            make_scoreline_row("lost", None)
        ]
        assert collect_sorted_rows(
            warehouse.read("backtest_outcome"), "outcome", "probability"
        ) == [("Home win", 0.5)]
    with pytest.raises(ValueError, match="Unknown table"):
        build.rebuild_table(warehouse, "base_backtest")


def test_backfill_commits_periods_atomically_in_order_and_resumes(make, warehouse):
    timestamps = [
        "2018-01-01",
        "2018-01-02",
        "2018-02-01",
        "2018-02-01 00:00:00.000001",
        "2018-04-15",
        "2018-04-15",
    ]
    timestamps += ["2018-05-31 23:59:59.998999", "2018-05-31 23:59:59.999"]
    source_df = make(
        "id int, at timestamp_ntz",
        list(enumerate(map(dt.datetime.fromisoformat, timestamps))),
    )

    def run_backfill():
        return insert_by_period(
            warehouse, "t", source_df, "at", "2018-01-01", "2018-06-01", "month"
        )

    # Each period calls attach twice (rows and report), so the fourth call fails midway through the second period.
    with crash_on_call(warehouse, "attach", 4), pytest.raises(SimulatedCrash):
        run_backfill()
    assert collect_sorted_rows(warehouse.read("t"), "id") == [(1,), (2,)]
    assert [(period.start.month, period.rows) for period in run_backfill()] == [
        (2, 1),
        (4, 2),
        (5, 1),
    ]
    assert collect_sorted_rows(warehouse.read("t"), "id") == [
        (row_id,) for row_id in range(1, 7)
    ]
    assert run_backfill() == []
    assert [
        row_count
        for _, _, row_count in collect_sorted_rows(warehouse.read("t_periods"))
    ] == [2, 1, 2, 1]
    assert warehouse.read("t_periods").orderBy("end").first().end == dt.datetime(
        2018, 2, 1
    )


def test_migration_converts_legacy_schemas_and_creates_missing_tables(make, warehouse):
    warehouse.replace_all(
        base_shots=make(
            "match_id int, json struct<h: array<int>>, note string",
            [(5, {"h": [1]}, "x"), (6, {}, "y")],
        ),
        base_league=make("base_league", [(1, "North"), (2, "North")]),
        shot=make("anything int", [(1,)]),
    )
    files_before = {
        name: warehouse.read(name).inputFiles() for name in ("base_league", "shot")
    }

    report = {migration.table_name: migration[1:] for migration in migrate(warehouse)}
    assert report["base_league"] == ("unchanged", "", 2, 1)
    assert report["base_backtest"] == ("created", "", 0, 0)
    assert "cast match_id from int to bigint" in report["base_shots"][1]
    migrated_df = warehouse.read("base_shots")
    assert migrated_df.dtypes == make("base_shots", []).dtypes
    assert collect_sorted_rows(migrated_df.drop("id")) == [
        (5, '{"h":[1]}', "unknown"),
        (6, "{}", "unknown"),
    ]
    assert {
        name: warehouse.read(name).inputFiles() for name in files_before
    } == files_before
    assert {migration.action for migration in migrate(warehouse)} == {"unchanged"}


@pytest.mark.parametrize(
    "schema, row",
    [("match_id double, json string", (1.5, "{}")), ("match_id int", (1,))],
)
def test_lossy_migration_fails_without_modifying_warehouse(
    make, warehouse, schema, row
):
    warehouse.replace("base_shots", make(schema, [row]))
    with pytest.raises(ValueError, match="Cannot migrate base_shots"):
        migrate(warehouse)
    assert warehouse.names() == ["base_shots"]
    assert collect_sorted_rows(warehouse.read("base_shots")) == [row]


def test_current_landing_tables_need_no_migration(spark, data_dir, duck):
    row_counts = {
        table: duck.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for table in LANDING_KEYS
    }
    expected = sorted(
        (table, "unchanged", "", row_count, 0)
        for table, row_count in row_counts.items()
    )
    assert (
        collect_sorted_rows(landing.migrate_landing_tables(spark, data_dir)) == expected
    )
