"""Test how many times a match is replicated when it is shuffled to training blocks."""

from unittest import mock

from pitchcast.models import fitting
from pitchcast.models.definitions import DixonColes
from pitchcast.models.evidence import TrainingData
from pitchcast.operators.selection import select_finished_matches
from tests.samples import make_fixture


def test_match_replication_does_not_grow_with_league_size(make, monkeypatch):
    monkeypatch.setattr(fitting, "_BLOCK_WORK", 1)
    models = {"any": DixonColes(time_window=32)}
    fixtures_df = make(
        "fixtures", [make_fixture(i, i, score=(2, 3)) for i in range(64)]
    )
    plan = fitting.plan_runs(fixtures_df, select_finished_matches(fixtures_df), models)
    with mock.patch.object(
        fitting, "_matches_per_block", wraps=fitting._matches_per_block
    ) as spy:
        assert (
            fitting.fit_strengths(TrainingData(fixtures_df), plan, models).runs.count()
            == 63
        )
    replica_counts_df = (
        fitting._matches_per_block(*spy.call_args.args).groupBy("match_id").count()
    )
    assert max(row["count"] for row in replica_counts_df.collect()) == 3
