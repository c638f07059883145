"""All documents in these tests, including the malformed ones, are synthetic."""

import json

from pitchcast.models.parameters import (
    decode_parameters,
    encode_parameters,
    saved_parameters,
)
from pitchcast.operators import staging
from tests.samples import day, make_fixture, make_match_listing
from tests.support import collect_sorted_rows


def stage_match_records(make, *documents):
    rows = [
        {"league_id": i, "season_id": 1, "json": json.dumps(document)}
        for i, document in enumerate(documents)
    ]
    return staging.parse_match_records(make("base_matches", rows))


def make_backtest_df(make, document):
    return make("base_backtest", [(1, 1, "m", day(0), json.dumps(document), "v")])


def test_invalid_values_are_nulled_and_reported_without_affecting_other_columns(make):
    invalid_listing = make_match_listing(
        2**40,
        datetime="TBC",
        goals={"h": "n/a", "a": 2},
        xG={"h": "NaN", "a": "1e-2"},
        extra=[1],
    )
    records_df = stage_match_records(make, [invalid_listing])
    assert collect_sorted_rows(
        staging.stage_match(records_df),
        "id",
        "kickoff",
        "home_goals",
        "away_goals",
        "home_xg",
        "away_xg",
    ) == [(2**40, None, None, 2, None, 0.01)]
    assert collect_sorted_rows(
        staging.find_rejected_values(records_df), "column_name", "value"
    ) == [
        ("home_goals", "n/a"),
        ("home_xg", "NaN"),
        ("kickoff", "TBC"),
    ]


def test_malformed_array_element_does_not_drop_other_elements(make):
    mixed_listings = [
        make_match_listing(1),
        7,
        None,
        make_match_listing(2, h="n/a"),
        make_match_listing(1),
    ]
    records_df = stage_match_records(
        make, mixed_listings, [], make_match_listing(3), "text"
    )
    assert collect_sorted_rows(records_df, "id", "home_team_id", "away_team_id") == [
        *2 * [(1, 1, 2)],
        (2, None, 2),
        *2 * [(None, None, None)],
    ]


def test_team_deduplication_takes_both_titles_from_first_sorted_record(make):
    titles = [(None, "AAA"), ("b", "BBB"), ("Z", None), ("Z", "ZZZ")]
    listings = [
        make_match_listing(
            1, h={"id": "1", "title": t, "short_title": s}, a={"id": "x"}
        )
        for t, s in titles
    ]
    assert collect_sorted_rows(
        staging.stage_team(stage_match_records(make, listings))
    ) == [(1, "Z", "ZZZ")]


def test_shots_take_match_id_from_document_key_and_side_from_h_a_field(make):
    documents = {
        1: {
            "h": [
                {"id": "1", "h_a": "a", "match_id": "9"},
                {"id": "2", "minute": "90+3"},
            ],
            "a": None,
        },
        2: {
            "a": [
                {"id": "3", "h_a": "h", "player_id": "5", "player": "é"},
                {"player_id": "5", "player": "z"},
            ]
        },
        3: {},
    }
    rows = [
        {"match_id": match_id, "json": json.dumps(document)}
        for match_id, document in documents.items()
    ]
    records_df = staging.parse_shot_records(make("base_shots", rows))
    listings = [
        make_match_listing(1, host=None, guest="1"),
        make_match_listing(1, host="10"),
        make_match_listing(1, host="9", guest="4"),
    ]
    shots_df = staging.stage_shot(
        records_df, staging.get_match_teams(stage_match_records(make, listings))
    )
    assert collect_sorted_rows(
        shots_df, "id", "match_id", "minute", "is_home", "team_id", "opponent_id"
    ) == [
        (1, 1, None, False, 4, 9),
        (2, 1, None, None, None, None),
        (3, 2, None, True, None, None),
        (None, 2, None, None, None, None),
    ]
    assert collect_sorted_rows(staging.stage_player(records_df)) == [(5, "z")]


def test_scorelines_keep_out_of_range_values_and_null_only_type_mismatches(make):
    scorelines = [
        {"home_goals": -1, "away_goals": 0, "probability": 1e-320},
        {"home_goals": "x", "probability": 2},
    ]
    document = {
        "predictions": [
            {"match_id": 1, "scorelines": scorelines},
            {"match_id": 2, "scorelines": []},
            {},
        ]
    }
    staged_df = staging.stage_backtest_scoreline(make_backtest_df(make, document))
    assert [row[3:] for row in collect_sorted_rows(staged_df)] == [
        (1, -1, 0, 1e-320),
        (1, None, None, 2.0),
    ]


def test_match_validation_keeps_latest_complete_listing(make):
    rows = [
        make_fixture(1, 0),
        make_fixture(1, 5),
        make_fixture(1, 9, host=None),
        make_fixture(None, 0),
        make_fixture(2, 0, kickoff=None),
    ]
    matches_df = make("fixtures", [*rows, rows[1]])
    valid_df = staging.select_valid_matches(matches_df)
    assert collect_sorted_rows(valid_df.selectExpr("id", "day(kickoff)")) == [(1, 6)]
    assert collect_sorted_rows(
        staging.find_rejected_matches(matches_df, valid_df).selectExpr(
            "id", "day(kickoff)", "reason"
        )
    ) == [
        (1, 1, "listed_again"),
        (1, 6, "listed_again"),
        (1, 10, "no_home_team_id"),
        (2, None, "no_kickoff"),
        (None, 1, "no_id"),
    ]


def test_saved_parameters_keep_last_value_per_key_and_ignore_unknown_keys(make):
    known_pairs = [
        ["base", 1],
        ["base", None],
        [["Offence", 2**40], 0.1],
        [["Defence", "Other team"], -1e-300],
    ]
    unknown_pairs = [
        ["Rho", 1],
        [["offence", 1], 1],
        [["Offence"], 1],
        [["Offence", 1, 2], 1],
        [None, 1],
        [],
        5,
    ]
    parameters_df = saved_parameters(
        make_backtest_df(make, {"parameters": {"params": known_pairs + unknown_pairs}})
    )
    assert collect_sorted_rows(parameters_df, "kind", "team", "value") == [
        ("base", "", None),
        ("defence", "Other team", -1e-300),
        ("offence", str(2**40), 0.1),
    ]


def test_parameters_serialize_ids_as_numbers_and_nan_as_null(make):
    values = [
        ("defence", "Other team", 1 / 3),
        ("offence", "0", 1e-9),
        ("rho", "", float("nan")),
    ]
    encoded_df = encode_parameters(
        make("model_parameter", [(1, "m", day(0), *value) for value in values])
    )
    expected_pairs = [
        ["rho", None],
        [["Defence", "Other team"], 1 / 3],
        [["Offence", 0], 1e-9],
    ]
    assert json.loads(encoded_df.first().params) == expected_pairs
    assert collect_sorted_rows(
        decode_parameters(encoded_df), "kind", "team", "value"
    ) == [*values[:2], ("rho", "", None)]


def test_invalid_values_are_cast_consistently_whether_or_not_document_matches_schema(
    make,
):
    scoreline_json = '{"home_goals": 0, "away_goals": 0, "probability": "NaN"}'
    documents_df = make(
        "base_resimulation",
        [(1, 1, f"[{scoreline_json}]", "v"), (2, 2, f"[{scoreline_json}, 7]", "v")],
    )
    assert collect_sorted_rows(
        staging.stage_resimulation(documents_df).filter("home_goals = 0")
    ) == [(1, 0, 0, None), (2, 0, 0, None)]

    listings = [
        make_match_listing(match_id, is_result)
        for match_id, is_result in enumerate([True, False, "yes", 1])
    ]
    records_df = staging.parse_match_records(
        make("base_matches", [(1, 1, 1, json.dumps(listings), "v")])
    )
    assert collect_sorted_rows(records_df, "id", "is_result") == [
        (0, True),
        (1, False),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(staging.find_rejected_values(records_df)) == [
        (2, "is_result", "yes"),
        (3, "is_result", "1"),
    ]

    shot_document = {"h": [{"id": "1", "result": {"a": 1}, "situation": "[set] piece"}]}
    records_df = staging.parse_shot_records(
        make("base_shots", [(1, 1, json.dumps(shot_document), "v")])
    )
    assert collect_sorted_rows(records_df, "result", "situation") == [
        (None, "[set] piece")
    ]
    assert collect_sorted_rows(staging.find_rejected_values(records_df)) == [
        (1, "result", '{"a":1}')
    ]
