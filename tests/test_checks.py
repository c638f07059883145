import datetime as dt

import pytest

from pitchcast.operators import checks, validation
from pitchcast.operators.comparison import compare_match_lists
from pitchcast.plans.audit import run_audit
from pitchcast.plans.suites import STANDARD_CHECKS
from tests.samples import day
from tests.support import collect_sorted_rows

SCHEMA = (
    "id int, parent int, share double, label string, first date, last date, spare int"
)
VALID_ROWS = [
    (1, 1, 0.0, "a", day(0), day(1), 1),
    (2, 1, 1.0, "b", day(1), day(9), 2),
    (3, None, None, None, day(9), day(10), None),
]
INVALID_ROWS = [
    (1, 7, -0.5, "x", day(0), day(2), None),
    (1, 7, 1.5, "x", day(1), day(2), None),
    (5, 1, 2.0, "x", day(2), day(2), None),
    (None, 1, 0.5, None, None, day(3), None),
    (None, 1, 0.5, None, None, day(3), None),
]


def build_check_cases(table):
    """Return each check paired with its expected failure count on the dirty table."""
    return [
        (checks.not_null(table, "id"), 2),
        (checks.not_null(table, "id", where="share > 1"), 0),
        (checks.unique(table, "id"), 1),
        (checks.unique_combination(table, ["id", "parent"]), 2),
        (checks.relationships(table, "parent", to="clean"), 2),
        (checks.not_negative(table, "share"), 1),
        (checks.between_0_and_1(table, "share"), 3),
        (checks.accepted_range(table, "share", highest=1.5, inclusive=False), 2),
        (checks.expression_is_true(table, "first < last"), 1),
        (checks.accepted_values(table, "label", ["a", "b"]), 1),
        (checks.not_accepted_values(table, "parent", [7, 8]), 1),
        (checks.at_least_one(table, "spare"), 1),
        (checks.not_constant(table, "label"), 1),
        (checks.not_constant(table, "spare"), 0),
        (checks.recency(table, "last", "week", 1, as_of=day(17)), 1),
        (checks.sequential_values(table, "id"), 2),
        (checks.exclusive_ranges(table, "first", "last"), 4),
        (checks.equal_rowcount(table, "clean"), 2),
        (checks.fewer_rows_than(table, "dirty"), 1),
        (checks.equality(table, "clean"), 8),
        (checks.equality(table, "clean", ["parent"]), 2),
        (checks.cardinality_equality(table, "parent", "clean", "parent"), 4),
    ]


@pytest.mark.parametrize("table", ["clean", "dirty"])
def test_each_check_type_reports_expected_failure_count(make, warehouse, table):
    suite, expected = zip(*build_check_cases(table), strict=True)
    report = run_audit(
        warehouse,
        {"clean": make(SCHEMA, VALID_ROWS), "dirty": make(SCHEMA, INVALID_ROWS)},
        suite,
    )
    assert collect_sorted_rows(report.results, "check", "failures") == [
        (index, failures if table == "dirty" else 0)
        for index, failures in enumerate(expected)
    ]
    assert report.passed == (table == "clean")
    duplicate_ids = collect_sorted_rows(
        warehouse.read("check_failure").filter("check = 2"), "offender"
    )
    assert duplicate_ids == ([('{"id":1,"copies":2}',)] if table == "dirty" else [])


def test_standard_suite_has_41_distinct_checks():
    assert (
        len({(check.table, check.column, check.name) for check in STANDARD_CHECKS})
        == len(STANDARD_CHECKS)
        == 41
    )


def test_finds_sequence_breaks_across_full_bigint_range(make):
    max_id = 2**63 - 1
    ids = [
        -max_id,
        -1,
        0,
        65_535,
        65_536,
        65_536,
        65_536,
        2**40 - 1,
        2**40,
        max_id,
        max_id,
        None,
    ]
    assert collect_sorted_rows(
        validation.find_sequence_breaks(
            make("id bigint", [(value,) for value in ids]), "id"
        )
    ) == [
        (-1, -max_id),
        (65_535, 0),
        *2 * [(65_536, 65_536)],
        (2**40 - 1, 65_536),
        (max_id, 2**40),
        (max_id, max_id),
    ]


def test_finds_timestamp_sequence_breaks_by_date_part(make):
    times = [
        dt.datetime(2018, 3, 24, 22) + dt.timedelta(hours=hours)
        for hours in (0, 2, 4, 6, 7)
    ]
    breaks_df = validation.find_sequence_breaks(
        make("at timestamp_ntz", [(time,) for time in times]), "at", 2, "hour"
    )
    assert collect_sorted_rows(breaks_df) == [(times[4], times[3])]


@pytest.mark.parametrize(
    "gaps, zero_length, failing",
    [
        ("allowed", True, [5]),
        ("allowed", False, [5, 6]),
        ("not_allowed", True, [2, 5]),
        ("required", True, [0, 5]),
    ],
)
def test_exclusive_ranges_applies_gap_and_zero_length_rules(
    make, gaps, zero_length, failing
):
    ranges_df = make(
        "owner int, low int, high int",
        [(1, 0, 2), (1, 2, 4), (1, 5, 7), (1, 6, 6), (2, 1, None)],
    )
    check = checks.exclusive_ranges(
        "t", "low", "coalesce(high, 99)", ["owner"], gaps, zero_length
    )
    assert (
        sorted(row.low for row in check.offenders(ranges_df, {}).collect()) == failing
    )


def test_empty_match_lists_compare_equal_with_no_new_results(make):
    pairs_df = make("season int, stored string, fresh string", [(1, "[]", "[]")])
    assert collect_sorted_rows(compare_match_lists(pairs_df, ["season"]).summary) == [
        (1, 0, 0, 0, 0, 0, 0, 0, 1, 0)
    ]
