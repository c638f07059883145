import math

import numpy as np
import pytest

from pitchcast.llm import block_matrices
from pitchcast.llm.queries import whitened_embeddings
from pitchcast.llm.vectors import EMBEDDINGS_SCHEMA
from pitchcast.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from pitchcast.sources.tables import table_path
from tests.llm.corpora import read_table_rows
from tests.support import collect_sorted_rows

WIDE_SCHEMA = "vec_id bigint, embedding array<double>, carried string, block string, `a.b` string, _0 string"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [0.0, 0.0, -math.inf],
]


def reference_whitening(
    train_rows: np.ndarray, rows: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened rows and explained variance ratios using SVD, which avoids forming a scatter matrix."""
    _, singular_values, axes = np.linalg.svd(
        train_rows - train_rows.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(train_rows)
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:components]]
    )
    whitened = (
        (rows - train_rows.mean(axis=0)) @ axes.T / np.sqrt(variances[:components])
    )
    return whitened, variances[:components] / variances.sum()


def test_whitened_embeddings_match_svd_reference(spark, data_dir):
    ids, vectors = zip(*sorted(read_table_rows(data_dir, "embeddings")), strict=True)
    rows = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(rows, axis=0)
    whitened, explained = reference_whitening(distinct, rows, 4)

    result_df = whitened_embeddings(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    actual = {
        name: column.to_numpy()
        for name, column in result_df.orderBy("vec_id", "component").toPandas().items()
    }
    assert actual["vec_id"].tolist() == np.repeat(ids, 4).tolist()
    assert actual["component"].tolist() == [1, 2, 3, 4] * len(ids)
    assert set(actual["n"]) == {len(distinct)}
    assert (
        actual["deviation"][::4].tolist()
        == ((len(distinct) * rows - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert actual["whitened"] == pytest.approx(whitened.ravel(), abs=1e-9)
    assert actual["explained"] == pytest.approx(np.tile(explained, len(ids)), rel=1e-12)
    assert (
        len(set(actual["identity_error"])) == 1 and actual["identity_error"][0] < 1e-12
    )


def test_whitening_is_numerically_stable_across_blocks_tasks_and_panels(
    make, monkeypatch
):
    for name, value in {
        "BLOCK_ENTRIES": 40,
        "TASK_BLOCKS": 2,
        "PANEL_BLOCKS": 21,
    }.items():
        monkeypatch.setattr(block_matrices, name, value)
    rng = np.random.default_rng(1)
    # With an offset this large, multiplying before centring would cause catastrophic cancellation.
    distinct = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 1e8
    rows = np.vstack([distinct, np.repeat(distinct[:1], 100, axis=0)])
    df = make(
        WIDE_SCHEMA,
        [
            {"vec_id": vec_id, "embedding": row}
            for vec_id, row in enumerate(rows.tolist())
        ],
    )

    model = fit_whitening(df.repartition(3))
    actual = np.array(
        [
            row
            for _, row in collect_sorted_rows(
                whiten(df.repartition(3), model), "vec_id", "embedding"
            )
        ]
    )
    assert model.count == 200
    assert actual == pytest.approx(reference_whitening(distinct, rows, 5)[0], abs=1e-5)


def test_scatter_and_projection_limit_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr(block_matrices, "BLOCK_ENTRIES", 20)
    monkeypatch.setattr(block_matrices, "TASK_BLOCKS", 2)
    df = spark.range(0, 600, 1, 2).selectExpr(
        "array(sin(id), cos(id)) AS embedding", "id AS carried"
    )
    tracker = spark.sparkContext.statusTracker()

    def get_max_stage_tasks(job_group, action):
        spark.sparkContext.setJobGroup(job_group, job_group)
        action()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        stages = [
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        return max(tracker.getStageInfo(stage).numTasks for stage in stages)

    with block_matrices.TallMatrix(df) as matrix:
        assert get_max_stage_tasks("scatter", lambda: matrix.scatter(np.zeros(2))) >= 30
        assert (
            get_max_stage_tasks(
                "projection", lambda: matrix.times(np.zeros(2), np.eye(2))
            )
            >= 30
        )


def test_handles_irregular_embeddings_and_column_name_collisions(make):
    valid_vectors = [
        [1.0, 2.0, 0.0],
        [1.0, 2.0, 0.0],
        [3.0, -1.0, 1.0],
        [0.5, 4.0],
        [],
        [-2.0, 0.0, 7.0],
    ]
    ids = [1, 1, None, 4, 5, 5]
    rows = [
        (vec_id, vector, "c", None, "dotted", "zero")
        for vec_id, vector in zip(ids, valid_vectors, strict=True)
    ]
    df = make(
        WIDE_SCHEMA,
        rows
        + [(9, vector, "c", None, "dotted", "zero") for vector in INVALID_EMBEDDINGS],
    )
    padded = np.array([vector + [0] * (3 - len(vector)) for vector in valid_vectors])

    model = fit_whitening(df, components=9, distinct=False)
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns
    assert collect_sorted_rows(whitened_df.drop("embedding")) == collect_sorted_rows(
        df.where("vec_id IS DISTINCT FROM 9").drop("embedding")
    )
    expected = sorted(reference_whitening(padded, padded, 3)[0].tolist())
    assert np.array(
        [row for (row,) in collect_sorted_rows(whitened_df, "embedding")]
    ) == pytest.approx(np.array(expected))
    assert identity_error(whitened_df) < 1e-12 < 1 < identity_error(df)


@pytest.mark.parametrize("count", [0, 30])
def test_model_save_load_round_trip_is_exact(spark, make, tmp_path, count):
    vectors = np.random.default_rng(4).normal(size=(count, 5)).tolist()
    model = fit_whitening(
        make(EMBEDDINGS_SCHEMA, [(0, vector, 0) for vector in vectors]), components=3
    )
    model.save(spark, path := str(tmp_path / "fit"))
    loaded = WhiteningModel.load(spark, path)
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )


def test_handles_equal_and_zero_variances(make):
    square_corners = [(1, [x, y, 5.0], 0) for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    model = fit_whitening(make(EMBEDDINGS_SCHEMA, square_corners))
    assert model.explained == pytest.approx([0.5, 0.5, 0])
    extra_dimension_df = make(
        EMBEDDINGS_SCHEMA, [(1, [*vector, 9.0], 0) for _, vector, _ in square_corners]
    )
    actual = np.array(
        [row.embedding for row in whiten(extra_dimension_df, model).collect()]
    )
    assert actual.T @ actual / 4 == pytest.approx(np.diag([1, 1, 0]))


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        (INVALID_EMBEDDINGS, []),
        ([[]], []),
        ([[0.5]], [(0, 1, 1, 0, 0, 0, 1)]),
    ],
)
def test_handles_empty_and_degenerate_tables(spark, make, tmp_path, vectors, expected):
    make(EMBEDDINGS_SCHEMA, [(0, vector, None) for vector in vectors]).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    assert collect_sorted_rows(whitened_embeddings(spark, str(tmp_path))) == expected


def test_deviations_are_exact_within_int64_and_null_on_overflow(make):
    count = 3_000_000_001
    model = WhiteningModel(
        count, np.array([100.0 * count + 1, 7.0]), 0.0, np.zeros(0), np.zeros((2, 0))
    )
    df = make("embedding array<bigint>", [([101, 0],), ([102, 0],), ([2**62, 0],)])
    assert collect_sorted_rows(df.select(scaled_squared_distance(model))) == [
        ((count - 1) ** 2 + 49,),
        (None,),
        (None,),
    ]
