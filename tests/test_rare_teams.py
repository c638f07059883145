"""Tests that fixtures are joined to team labels without loading either side entirely into one task."""

from pitchcast.models.forecasts import FIXTURE_COLUMNS, with_rare_teams_grouped
from pitchcast.operators.selection import select_finished_matches
from pitchcast.operators.windows import OTHER_TEAM
from tests.samples import make_fixture
from tests.support import get_physical_plan, collect_sorted_rows


def test_team_label_join_avoids_broadcast_and_partition_coalescing(make):
    finished_matches = select_finished_matches(
        make("fixtures", [make_fixture(i, i, 1, 10 + i) for i in range(7)])
    )
    labeled_fixtures = with_rare_teams_grouped(
        finished_matches.select(*FIXTURE_COLUMNS), finished_matches, 360
    )
    assert "Broadcast" not in get_physical_plan(
        labeled_fixtures
    ) and "ENSURE_REQUIREMENTS" not in get_physical_plan(labeled_fixtures)
    expected = [(i, "1" if i >= 5 else OTHER_TEAM, OTHER_TEAM) for i in range(7)]
    assert (
        collect_sorted_rows(
            labeled_fixtures, "match_id", "home_team_id", "away_team_id"
        )
        == expected
    )
