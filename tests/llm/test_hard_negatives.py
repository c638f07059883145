import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pitchcast.llm import hard_negatives, queries
from pitchcast.llm.hard_negatives import mine_hard_negatives
from pitchcast.llm.vectors import read_embeddings
from tests.support import collect_sorted_rows

WIDE_SCHEMA = "vec_id bigint, embedding array<float>, label int, number string, score string, slot string, `a.b` string"


def table(make, rows):
    return make(WIDE_SCHEMA, [(*row, "noise", "noise", None, "noise") for row in rows])


def reference_hard_negatives(
    rows, is_anchor, num_positives=5, num_negatives=5, min_percent=80, max_percent=100
) -> list[tuple]:
    """Mine hard negatives by brute force, scanning all rows for each positive's score window."""
    valid_rows = {
        (vec_id, label, tuple(math.floor(256 * value) for value in vector))
        for vec_id, vector, label in rows
        if None not in (vec_id, label, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = {
            (
                -sum(a * b for a, b in zip(anchor_vector, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in valid_rows
        }
        ranked = [
            (vec_id, -score, same_label) for score, vec_id, same_label in sorted(scored)
        ]
        for positive_id, positive_score, _ in [
            row for row in ranked if row[2] and row[0] != anchor_id
        ][:num_positives]:
            lower_bound, upper_bound = (
                min_percent * positive_score,
                max_percent * positive_score,
            )
            candidates = [
                row
                for row in ranked
                if not row[2] and lower_bound <= 100 * row[1] <= upper_bound
            ]
            for rank, (negative_id, score, _) in enumerate(
                candidates[:num_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(triplets)


def test_hard_negatives_query_matches_brute_force(spark, data_dir):
    expected = reference_hard_negatives(
        read_embeddings(spark, data_dir).collect(), lambda vec_id: vec_id % 10 == 0
    )
    assert (
        collect_sorted_rows(queries.hard_negatives(spark, data_dir, anchor_every=10))
        == expected
    )
    assert len(expected) > 1000


@pytest.mark.parametrize("settings", [(5, 5, 80, 100), (3, 2, 0, 95), (2, 7, 50, 130)])
def test_handles_ties_and_duplicate_vectors_across_partitions_and_blocks(
    make, monkeypatch, settings
):
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", 1500)
    monkeypatch.setattr(hard_negatives, "_TILE", (7, 16))
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 4, (400, 3)) / 256
    vectors[::3] = vectors[0]
    ids = rng.permutation(400).tolist()
    labels = rng.integers(0, 25, 400).tolist()
    rows = list(zip(ids, vectors.tolist(), labels, strict=True))
    result_df = mine_hard_negatives(
        table(make, rows).repartition(5), F.expr("vec_id % 8 = 0"), *settings
    )
    expected = reference_hard_negatives(rows, lambda vec_id: vec_id % 8 == 0, *settings)
    assert collect_sorted_rows(result_df) == expected and len(expected) > 100


def test_small_anchor_partitions_are_coalesced_into_bounded_blocks(spark):
    anchors = spark.range(0, 100, 1, 50).selectExpr(
        "id AS label", "monotonically_increasing_id() AS number"
    )
    assert list(map(len, hard_negatives._iter_anchor_blocks(anchors, 45))) == [
        44,
        44,
        12,
    ]


def test_score_window_boundaries(make):
    def make_row(vec_id, score, label):
        return vec_id, [score / 256], label

    positives = [
        make_row(1, 100, 0),
        make_row(2, 90, 0),
        make_row(3, 0, 0),
        make_row(4, -10, 0),
    ]
    negatives = [
        make_row(10 + i, score, 1)
        for i, score in enumerate([101, 100, 90, 90, 80, 79, 72, 71, 0, -9, -10])
    ]
    result_df = mine_hard_negatives(
        table(make, [make_row(0, 1, 0), *positives, *negatives]),
        F.expr("vec_id = 0"),
        negatives=9,
    )
    assert collect_sorted_rows(result_df, "positive_id", "rank", "negative_id") == [
        *((1, rank, 10 + rank) for rank in (1, 2, 3, 4)),
        *((2, rank, 11 + rank) for rank in (1, 2, 3, 4, 5)),
        (3, 1, 18),
    ]


def test_handles_edge_case_rows(make):
    rows = [
        (0, [1.0, 0.5], 0),
        (1, [1.0, 0.5], 0),
        (2, [1.0, 0.25], 1),
        (3, [1.0], 1),
        (4, [1.0, 0.5, 9.0], 2),
    ] * 2
    rows += [
        (2**63 - 1, [1.0, 0.5], 1),
        (-(2**63), [1.0, 0.5], 1),
        (0, [0.5, 1.0], 1),
        (6, [], 0),
        (8, [1.0], 7),
    ]
    rows += [(None, [1.0, 0.5], 1), (10, [1.0, 0.5], None), (12, None, 1)]
    rows += [(14, [1.0, value], 1) for value in (None, math.nan, math.inf, -math.inf)]
    result_df = mine_hard_negatives(
        table(make, rows).repartition(3), F.expr("vec_id % 2 = 0 AND score = 'noise'")
    )
    assert (
        collect_sorted_rows(result_df)
        == reference_hard_negatives(rows, lambda vec_id: vec_id % 2 == 0)
        != []
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0)],
        [(0, [1.0], 0), (1, [1.0], 1)],
        [(0, [1.0], 0), (1, [1.0], 0)],
    ],
)
def test_result_is_empty_without_rows_anchors_positives_or_negatives(make, rows):
    result_df = mine_hard_negatives(table(make, rows), F.expr("vec_id = 0"))
    assert result_df.isEmpty() and result_df.columns[:4] == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
    ]


def test_raises_on_precision_loss_or_invalid_score_window(make):
    embeddings = table(make, [(0, [1.0], 0), (1, [1e9], 0)])
    with pytest.raises(PythonException, match="scored exactly"):
        mine_hard_negatives(embeddings, F.expr("vec_id = 0"))
    with pytest.raises(ValueError, match="min_percent"):
        mine_hard_negatives(embeddings, F.lit(True), min_percent=90, max_percent=80)


@pytest.mark.parametrize("longest", [4095, 20_000])
def test_adjacent_scores_stay_distinct_below_and_above_float32_precision_limit(
    make, longest
):
    rows = [
        (n, [(longest if n % 3 else 4095) / 256, (1 + n % 11) / 256], n % 2)
        for n in range(66)
    ]
    result_df = mine_hard_negatives(
        table(make, rows).repartition(4, F.expr("vec_id % 3")),
        F.expr("vec_id % 11 = 0"),
    )
    assert collect_sorted_rows(result_df) == reference_hard_negatives(
        rows, lambda vec_id: vec_id % 11 == 0
    )
