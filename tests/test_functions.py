import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from pitchcast.functions import columns, dates, documents, scorelines, text, urls
from pitchcast.functions.dates import timestamp_literal as at
from tests import brute_force


@pytest.fixture
def values(spark):
    return lambda *expressions: list(spark.sql("SELECT 1").select(*expressions).first())


def typed_null(data_type="string"):
    return F.lit(None).cast(data_type)


def test_concat_and_surrogate_key_treat_null_as_empty(values):
    a, c = F.lit("a"), F.lit("c")
    assert values(
        text.str_concat(a, typed_null(), F.lit(1)), text.str_concat(typed_null())
    ) == ["a1", ""]
    assert values(
        text.surrogate_key(a, typed_null(), c), text.surrogate_key(a, F.lit(""), c)
    ) == 2 * ["c5fd1b92380c6222ab0ef67839208624"]
    assert values(text.hash_md5(F.lit("ab")), text.hash_md5(typed_null())) == [
        "187ef4436122d1cc2f40dc2b92f0eba0",
        None,
    ]


def test_text_functions_count_code_points_and_search_literally(values):
    text_col = F.lit("a.😀.cd")
    assert values(
        text.str_length(text_col),
        text.str_position(text_col, ".c"),
        text.str_position(text_col, "z"),
    ) == [6, 4, 0]
    assert values(*(text.str_right(text_col, n) for n in (4, 0, -2, 99))) == [
        "😀.cd",
        "",
        "😀.cd",
        "a.😀.cd",
    ]
    assert values(*(text.str_split_part(text_col, ".", n) for n in (2, 4))) == [
        "😀",
        "",
    ]
    assert values(text.str_replace(text_col, ".", "$1")) == ["a$1😀$1cd"]


@pytest.mark.parametrize(
    "url, parts",
    [
        ("https://example.org/a/b/?x=1&ref=feed&y=2", ["example.org", "a/b/", "feed"]),
        ("example.org", ["example.org", "example.org", None]),
        ("http://example.org?ref=a/b#c", ["example.org", "b#c", "a/b#c"]),
        ("http://example.org?href=menu&ref=x", ["example.org", "", "menu"]),
        ("example.org/?ref=", ["example.org", "", None]),
    ],
)
def test_url_parts(values, url, parts):
    url = F.lit(url)
    assert (
        values(urls.url_host(url), urls.url_path(url), urls.url_parameter(url, "ref"))
        == parts
    )


def test_date_diff_across_new_year_crosses_every_boundary_except_week(values):
    before = at("1999-12-31 23:59:59.999999")
    after = at("2000-01-01")
    diffs = values(
        *(dates.date_diff_part(part, before, after) for part in dates.DATE_PARTS)
    )
    assert diffs == [int(part != "week") for part in dates.DATE_PARTS]


def test_week_diff_counts_sunday_boundaries_in_both_directions(values):
    end_dates = [
        "2019-12-24",
        "2019-12-28",
        "2019-12-29",
        "2020-01-04",
        "2020-01-05",
        "1969-12-27",
    ]
    weeks = values(
        *(
            dates.date_diff_part("week", at("2019-12-31"), at(end_date))
            for end_date in end_dates
        )
    )
    assert weeks == [-1, -1, 0, 0, 1, -2610]


def test_calendar_arithmetic_ignores_daylight_saving(values):
    dst_gap_timestamp = at("2018-03-25 02:34:56.789123")
    assert values(
        *(
            dates.date_trunc_part(part, dst_gap_timestamp)
            for part in ("millisecond", "hour", "week", "year")
        )
    ) == [
        dt.datetime(2018, 3, 25, 2, 34, 56, 789000),
        dt.datetime(2018, 3, 25, 2),
        dt.datetime(2018, 3, 19),
        dt.datetime(2018, 1, 1),
    ]
    assert values(dates.date_diff_part("hour", at("2018-03-25"), at("2018-03-26"))) == [
        24
    ]
    assert values(dates.date_add_part("hour", 2, at("2018-03-25"))) == [
        dt.datetime(2018, 3, 25, 2)
    ]


def test_period_ends_and_month_arithmetic(values):
    period_ends = values(
        *(
            dates.last_day_of(part, at("2020-02-02"))
            for part in ("month", "quarter", "year")
        )
    )
    assert period_ends == [
        dt.date(2020, 2, 29),
        dt.date(2020, 3, 31),
        dt.date(2020, 12, 31),
    ]
    assert values(dates.date_add_part("month", 1, at("2018-01-31"))) == [
        dt.datetime(2018, 2, 28)
    ]
    assert values(dates.date_add_part("day", 1, typed_null("date"))) == [None]
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_add_part("fortnight", 1, at("2018-01-31"))


def test_now_utc_ignores_session_time_zone(values):
    assert abs(
        values(dates.now_utc())[0] - dt.datetime.now(dt.UTC).replace(tzinfo=None)
    ) < dt.timedelta(minutes=5)


def test_special_characters_round_trip_through_sql_literal_and_json(values):
    raw_text = '[it\'s \\ a "${env:HOME}"\n]'
    literal = columns.sql_string_literal(raw_text)
    plain, encoded = values(F.expr(literal), F.expr(documents.json_value(literal)))
    assert plain == json.loads(encoded) == raw_text


def test_outcomes_and_losses(values):
    scores = [(2, 1), (0, 0), (0, 3), (None, 1)]
    labels = values(
        *(
            scorelines.scoreline_to_outcome(F.lit(home), F.lit(away))
            for home, away in scores
        )
    )
    assert labels == ["Home win", "Draw", "Away win", None]
    losses = values(*(scorelines.log_loss(F.lit(p)) for p in (1.0, 0.5, 0.0, -1.0)))
    assert losses == pytest.approx([0, math.log(2), 34.538776, 34.538776])


@pytest.mark.parametrize("rates", [(1.5, 1.0, -0.1), (0.0, 2.0, 0.2), (30.0, 0.3, 0.0)])
def test_outcome_probabilities_match_scoreline_grid_sums(values, rates):
    (probabilities,) = values(
        scorelines.poisson_outcome_probabilities(*map(F.lit, rates))
    )
    assert tuple(probabilities) == pytest.approx(
        brute_force.get_outcome_probabilities(brute_force.build_scoreline_grid(*rates)),
        rel=1e-12,
    )
