"""Read the embeddings table, validate and quantise its vectors, and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.sources.tables import table_path

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
# At this scale, vectors of roughly unit length keep eight bits of precision per element.
QUANTIZATION_SCALE = 256


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table from `data_dir` with its declared schema."""
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        table_path(data_dir, "embeddings")
    )


def is_valid_embedding() -> Column:
    """Return a predicate that is true when `embedding` is non-null and all its elements are finite numbers.

    `array_contains` returns null when it finds no match and an element is null, so `IS FALSE` rejects null elements
    too. Unlike a higher-order function with a lambda, it supports code generation.
    """
    non_finite_checks = (
        f"array_contains(embedding, float('{value}'))"
        for value in ("NaN", "Infinity", "-Infinity")
    )
    return F.expr(f"({' OR '.join(non_finite_checks)}) IS FALSE")


def quantize_embedding(scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantise `embedding` to integers: cast each element to double, multiply by `scale` and round down."""
    return F.expr(
        f"transform(embedding, entry -> floor({scale} * double(entry))) AS embedding"
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row of `width` doubles per vector. Shorter vectors are zero-padded."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(vectors) * width:
        return values.astype(np.float64).reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix
