"""Streaming tests with late, duplicate and out-of-order data. Each query is restarted between input batches."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from pitchcast.operators import staging
from pitchcast.sources.tables import read_table_stream
from pitchcast.sources.warehouse import Warehouse
from pitchcast.streaming import forecasts, pages, shots
from tests import samples
from tests.samples import (
    day,
    make_fixture,
    make_match_listing,
    make_page_row,
    make_shot_document,
)
from tests.support import SimulatedCrash, collect_sorted_rows, crash_on_call


@pytest.fixture
def deliver(spark, make, tmp_path):
    """Provide a function that appends a Parquet file to a table's source directory and returns its stream."""

    def append_batch(table, rows):
        make(table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return read_table_stream(spark, str(tmp_path / table), table)

    return append_batch


def test_late_or_invalid_page_does_not_overwrite_latest_document(deliver, warehouse):
    first_batch = [
        make_page_row(5, "match/1", {}, hour=3),
        make_page_row(1, "match/2", {}),
    ]
    late_batch = [
        make_page_row(9, "match/1", {}, hour=2),
        *2 * [make_page_row(7, "match/1", None, hour=4)],
        make_page_row(2, "match/2", {}),
    ]
    for batch in (first_batch, late_batch):
        pages.land_pages(deliver("site_pages", batch), warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("page_document"), "doc_key", "fetch_id"
    ) == [("1", 5), ("2", 2)]
    assert collect_sorted_rows(warehouse.read("rejected_page"), "fetch_id") == [(7,)]


def test_stream_cleanup_removes_unreferenced_files(spark, deliver, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tidy"), tidy_streams=True)
    for hour in (1, 2):
        pages.land_pages(
            deliver("site_pages", [make_page_row(hour, "match/1", {}, hour=hour)]),
            warehouse,
        ).awaitTermination()
    documents_df = warehouse.read("page_document")
    assert collect_sorted_rows(documents_df, "fetch_id") == [(2,)]
    assert len(list(tmp_path.glob("tidy/page_document/*/*.parquet"))) == len(
        documents_df.inputFiles()
    )


def test_late_page_is_counted_once_in_its_fetch_hour(deliver, warehouse):
    early_page = make_page_row(1, "match/1", {}, hour=1)
    for batch in (
        [early_page, make_page_row(2, "team/1", None, hour=23)],
        [early_page, make_page_row(3, "match/1", None, hour=1)],
    ):
        pages.page_health(deliver("site_pages", batch), warehouse).awaitTermination()
    assert [row[1:] for row in collect_sorted_rows(warehouse.read("page_health"))] == [
        (2, 1, 1, 0, 0),
        (1, 0, 0, 0, 1),
    ]


def test_batch_that_fails_before_commit_is_applied_once_on_restart(
    deliver, make, warehouse
):
    base_matches_df = make(
        "base_matches", [(1, 1, 1, json.dumps([make_match_listing(1)]), "v")]
    )
    shots_stream = deliver(
        "base_shots", [(1, 1, json.dumps(make_shot_document()), "v")]
    )
    with crash_on_call(warehouse, "mark", 1), pytest.raises(StreamingQueryException):
        shots.stage_shots(shots_stream, base_matches_df, warehouse).awaitTermination()
    assert warehouse.read("shot").count() == 0
    shots.stage_shots(shots_stream, base_matches_df, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("shot"), "match_id", "team_id") == [
        (1, 1)
    ]


def test_streaming_into_batch_staged_table_adds_no_duplicates(deliver, make, warehouse):
    staged_row, new_row = (
        (i, i, json.dumps(make_shot_document()), "v") for i in (1, 2)
    )
    base_matches_df = make(
        "base_matches", [(1, 1, 1, json.dumps([make_match_listing(1)]), "v")]
    )
    records_df = staging.parse_shot_records(make("base_shots", [staged_row]))
    warehouse.replace(
        "shot",
        staging.stage_shot(
            records_df,
            staging.get_match_teams(staging.parse_match_records(base_matches_df)),
        ),
    )
    shots.stage_shots(
        deliver("base_shots", [staged_row, new_row]), base_matches_df, warehouse
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.read("shot"), "match_id") == [(1,), (2,)]


def test_replaying_committed_batch_is_idempotent(deliver, warehouse, monkeypatch):
    original_publish = warehouse._commits.publish_text

    def publish_then_crash(name, text):
        original_publish(name, text)
        raise SimulatedCrash

    monkeypatch.setattr(warehouse._commits, "publish_text", publish_then_crash)
    first_batch = [
        *samples.shots(1, home=[0.5]),
        *samples.shots(2, home=[0.5], first_id=2),
    ]
    with pytest.raises(StreamingQueryException):
        shots.live_outcomes(
            deliver("shots", 3 * first_batch), warehouse
        ).awaitTermination()

    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    second_batch = [
        *first_batch,
        *samples.shots(1, away=[0.25], first_id=3),
        *samples.shots(2, away=[None], first_id=4),
    ]
    shots.live_outcomes(
        deliver("shots", second_batch), reopened_warehouse
    ).awaitTermination()
    assert collect_sorted_rows(
        reopened_warehouse.read("live_outcome"),
        "match_id",
        "shots",
        "p_home",
        "p_draw",
        "p_away",
    ) == [
        (1, 2, 0.375, 0.5, 0.125),
        (2, 2, None, None, None),
    ]


def test_forecast_is_scored_whether_it_arrives_before_or_after_result(
    deliver, warehouse
):
    def make_backtest_row(match_id, probability):
        scorelines = [{"home_goals": 2, "away_goals": 0, "probability": probability}]
        document = {"predictions": [{"match_id": match_id, "scorelines": scorelines}]}
        return match_id, 1, "m", day(match_id), json.dumps(document), "v"

    for backtest_row, result_row in (
        (make_backtest_row(1, 1.0), make_fixture(2, 0)),
        (make_backtest_row(2, None), make_fixture(1, 0)),
        (make_backtest_row(3, 1.0), make_fixture(3, 0)),
    ):
        streams = deliver("base_backtest", [backtest_row]), deliver(
            "fixtures", [result_row]
        )
        forecasts.score_forecasts(*streams, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read("forecast_score"), "match_id", "probability"
    ) == [(1, 1), (2, 0), (3, 1)]
    assert collect_sorted_rows(
        warehouse.read("live_leaderboard"), "forecasts", "mean_loss", "last_date"
    ) == [(3, pytest.approx(34.538776 / 3), day(3))]
