"""Distributed multiplication of a tall matrix stored as DataFrame rows, using MLlib's `BlockMatrix`.

By default, `BlockMatrix.multiply` is best suited to square matrices. It collects every block index on the driver and
computes each output block in one task, so for a scatter matrix a single task would process all rows. To avoid this,
rows are processed in *panels* with a bounded number of blocks, and the inner dimension of each product is split until
each task holds a few dozen blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pitchcast.llm.batches import lists
from pitchcast.llm.scratch import materialize_sequentially
from pitchcast.llm.vectors import as_matrix
from pitchcast.runtime import snapshot

# A block holds at most 1 MiB of doubles, a task multiplies a few dozen blocks, and a panel is at most 128 GiB.
BLOCK_ENTRIES = 1 << 17
TASK_BLOCKS = 32
PANEL_BLOCKS = 1 << 17

_BLOCK_SCHEMA = "height int, width int, totals array<double>, entries binary"
_BLOCK_INDEX_SCHEMA = StructType().add("row", "long").add("column", "long")
_MLLIB_BLOCK_SCHEMA = (
    StructType().add("index", _BLOCK_INDEX_SCHEMA).add("matrix", MatrixUDT())
)


class TallMatrix:
    """A DataFrame's `embedding` column, materialized in shared scratch storage as blocks of consecutive rows.

    The other column, `carried`, is passed through with each row. Blocks are built within partitions, without a shuffle,
    so duplicate vectors are never grouped together. Blocks with fewer rows or columns are treated as zero-padded.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._carried = rows.schema["carried"].dataType
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "carried", ArrayType(self._carried)
        )
        entries = BLOCK_ENTRIES
        blocks_df = rows.mapInArrow(
            lambda batches: _pack_embedding_blocks(batches, entries), schema
        )
        self._saved = snapshot(
            blocks_df.withColumn("block", F.monotonically_increasing_id()),
            height=F.expr("coalesce(sum(height), 0)"),
            width=F.expr("coalesce(max(width), 0)"),
            block_height=F.max("height"),
            last_block=F.expr("coalesce(max(block), -1)"),
        )
        self.height, self.width = (
            self._saved.metrics["height"],
            self._saved.metrics["width"],
        )

    def __enter__(self) -> TallMatrix:
        return self

    def __exit__(self, *_: object) -> None:
        self._saved.folder.discard()

    def totals(self) -> np.ndarray:
        """Return the sum of each column."""
        column_sums = (
            self._saved.rows.selectExpr("posexplode(totals)")
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return np.array([total for _, total in sorted(column_sums)], np.float64)

    def scatter(self, center: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix `(X - center).T @ (X - center)`, where `X` is this matrix."""
        scatter = np.zeros((len(center), len(center)))
        for panel in self._panels() if scatter.size else ():
            centered = self._centred(panel, center, lanes=1)
            product = _multiply(centered.transpose(), centered, self._tasks(panel))
            scatter += product.toLocalMatrix().toArray()
            product.blocks.cleanShuffleDependencies(blocking=True)
        return scatter

    def times(self, center: np.ndarray, factor: np.ndarray) -> DataFrame:
        """Return each row's `carried` value and `(row - center) @ factor` as `embedding`. `factor` must be small."""
        schema = (
            StructType()
            .add("carried", self._carried)
            .add("embedding", ArrayType(DoubleType()))
        )
        return materialize_sequentially(
            self._spark, schema, self._products(center, factor)
        )

    def _products(self, center: np.ndarray, factor: np.ndarray) -> Iterator[DataFrame]:
        """Yield each panel's product. One block column has no inner dimension to split, so blocks go round-robin into
        zero-filled block columns (`lanes`) and are multiplied by stacked copies of `factor`, with the same result.
        """
        if not factor.size:
            yield self._saved.rows.selectExpr(
                "explode(carried) AS carried", "array_repeat(0D, 0) AS embedding"
            )
            return
        for panel in self._panels():
            lanes = self._tasks(panel)
            lanes_df = self._spark.range(lanes)
            stacked = _build_block_matrix(
                lanes_df,
                lambda lane: ((lane["id"], 0), factor),
                factor.shape,
                (lanes, 1),
            )
            product = _multiply(self._centred(panel, center, lanes), stacked, lanes)
            block_ids_df = self._spark.createDataFrame(
                pa.table({"index": np.arange(len(panel)), "block": panel})
            )
            passthrough_df = (
                self._blocks(panel)
                .select("block", "carried")
                .join(F.broadcast(block_ids_df), "block")
            )
            row_expr = f"transform(sequence(0, {factor.shape[1] - 1}), column -> values[column * size(carried) + row])"
            yield passthrough_df.join(
                _extract_block_values(product).hint("merge"), "index"
            ).selectExpr(
                f"inline(transform(carried, (each, row) -> struct(each AS carried, {row_expr} AS embedding)))"
            )
            product.blocks.cleanShuffleDependencies(blocking=True)

    def _panels(self) -> Iterator[np.ndarray]:
        """Yield all block ids in ascending order, in panels of at most `PANEL_BLOCKS`."""
        block_ids_df = self._saved.rows.select("block").orderBy("block")
        last_id = -1
        while last_id < self._saved.metrics["last_block"]:
            panel = (
                block_ids_df.where(f"block > {last_id}")
                .limit(PANEL_BLOCKS)
                .toArrow()["block"]
                .to_numpy()
            )
            yield panel
            last_id = panel[-1]

    def _blocks(self, panel: np.ndarray) -> DataFrame:
        return self._saved.rows.where(f"block BETWEEN {panel[0]} AND {panel[-1]}")

    def _tasks(self, panel: np.ndarray) -> int:
        return max(
            math.ceil(len(panel) / TASK_BLOCKS),
            min(len(panel), self._spark.sparkContext.defaultParallelism),
        )

    def _centred(
        self, panel: np.ndarray, center: np.ndarray, lanes: int
    ) -> BlockMatrix:
        def center_block(block: dict) -> tuple[tuple[int, int], np.ndarray]:
            matrix = np.frombuffer(block["entries"]).reshape(
                block["height"], block["width"]
            )
            index = int(np.searchsorted(panel, block["block"]))
            return (index, index % lanes), np.pad(
                matrix, [(0, 0), (0, len(center) - block["width"])]
            ) - center

        blocks_df = self._blocks(panel).select("block", "height", "width", "entries")
        return _build_block_matrix(
            blocks_df,
            center_block,
            (self._saved.metrics["block_height"], len(center)),
            (len(panel), lanes),
        )


def _build_block_matrix(
    df: DataFrame, block_fn: Callable, shape: tuple[int, int], grid: tuple[int, int]
) -> BlockMatrix:
    """Build a `grid` of blocks of size `shape`, where `block_fn` maps each row of `df` to a block's index and entries.

    PySpark's `BlockMatrix` passes its blocks to the JVM in the same format, but pickles them element by element.
    """
    schema = to_arrow_schema(_MLLIB_BLOCK_SCHEMA)

    def to_mllib_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                block_index, entries = block_fn(
                    batch.slice(row_index, 1).to_pylist()[0]
                )
                dense_matrix = (
                    1,
                    *entries.shape,
                    None,
                    None,
                    entries.ravel(order="F"),
                    False,
                )
                yield pa.record_batch([[block_index], [dense_matrix]], schema)

    blocks_df = df.mapInArrow(to_mllib_blocks, _MLLIB_BLOCK_SCHEMA)
    size = (shape[0] * grid[0], shape[1] * grid[1])
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks_df, *shape, *size), *shape
    )


def _extract_block_values(matrix: BlockMatrix) -> DataFrame:
    """Return each block's row `index` and column-major `values` for a matrix with a single block column."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    ).toDF("index", "matrix")
    return blocks_df.select(
        F.col("index._1").alias("index"),
        F.unwrap_udt("matrix")["values"].alias("values"),
    )


def _multiply(left: BlockMatrix, right: BlockMatrix, num_splits: int) -> BlockMatrix:
    """Call `BlockMatrix.multiply` with the `numMidDimSplits` argument, which PySpark does not expose."""
    product = left._java_matrix_wrapper.call(
        "multiply", right._java_matrix_wrapper._java_model, num_splits
    )
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _pack_embedding_blocks(
    batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = pc.max(batch["embedding"].value_lengths()).as_py() or 0
        rows_per_block = max(entries // max(width, 1), 1)
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            matrix = as_matrix(rows["embedding"], width)
            yield pa.record_batch(
                {
                    "height": pa.array([len(rows)], pa.int32()),
                    "width": pa.array([width], pa.int32()),
                    "totals": lists([0, width], matrix.sum(axis=0)),
                    "entries": pa.array([matrix.tobytes()]),
                    "carried": lists([0, len(rows)], rows["carried"]),
                }
            )
