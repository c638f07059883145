"""PCA whitening: rotate and scale embeddings so that their covariance becomes the identity.

A few directions usually account for most of an encoder's variance and so dominate every similarity. The centred rows
are indexed into a distributed block matrix X, and X^T X gives their scatter matrix. Its eigenvectors are computed
locally, and a second distributed multiplication projects the rows. Only d x d matrices, for d dimensions, and the ids
of one panel of blocks are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.columns import quote_identifier
from pitchcast.llm.block_matrices import TallMatrix
from pitchcast.llm.scratch import low_disk_usage
from pitchcast.llm.vectors import is_valid_embedding

# A variance below this fraction of the total is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12
_MODEL_SCHEMA = "count bigint, totals array<double>, variance double, variances array<double>, components array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors with column sums `totals` and total variance `variance`.

    The columns of `components` are unit eigenvectors of the covariance matrix, and `variances` holds their eigenvalues
    in descending order.
    """

    count: int
    totals: np.ndarray
    variance: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.totals / max(self.count, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.variance or 1)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to multiply centred rows by. Zero-variance components map to 0."""
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet folder, so later vectors and queries can be projected into the same space."""
        fields = vars(self) | {"components": self.components.ravel()}
        spark.createDataFrame(
            pa.table({name: [value] for name, value in fields.items()}), _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by `save`. The round trip is bit-exact."""
        count, totals, variance, variances, components = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        components = np.reshape(components, (len(totals), len(variances)))
        return cls(count, np.array(totals), variance, np.array(variances), components)


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, distinct: bool = True
) -> WhiteningModel:
    """Fit the top `components` principal components (default: all) of the population covariance of `embedding`.

    With `distinct`, vectors are deduplicated so that a heavily duplicated document does not bias the fit. Null vectors
    and those with a null or non-finite element are excluded. Shorter vectors, including empty ones, are zero-padded.
    Each component's largest-magnitude element is positive; components of equal variance form an arbitrary orthonormal
    basis of their eigenspace. An empty input produces no components.
    """
    vectors = embeddings.filter(is_valid_embedding()).select("embedding")
    count, totals, covariance = _compute_moments(
        vectors.distinct() if distinct else vectors
    )
    eigvals, eigvecs = np.linalg.eigh(covariance)
    eigvals = eigvals[::-1][:components]
    eigvecs = eigvecs[:, ::-1][:, :components]
    eigvecs = eigvecs * np.where(
        eigvecs.max(axis=0, initial=0) >= -eigvecs.min(axis=0, initial=0), 1, -1
    )
    variance = float(covariance.trace())
    return WhiteningModel(
        count,
        totals,
        variance,
        np.where(eigvals > _VARIANCE_TOLERANCE * variance, eigvals, 0),
        eigvecs,
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return the rows with a valid vector, replacing `embedding` with one whitened double per component.

    Duplicate rows and all other columns are preserved, whatever their names and values. Elements beyond the fitted
    dimensions had no variance in the fit, so they are ignored.
    """
    other_cols = [name for name in embeddings.columns if name != "embedding"]
    passthrough = F.struct(
        F.lit(True),
        *(
            F.col(quote_identifier(name)).alias(f"_{i}")
            for i, name in enumerate(other_cols)
        ),
    )
    valid_rows = embeddings.filter(is_valid_embedding()).select(
        "embedding", passthrough.alias("carried")
    )
    with low_disk_usage(embeddings.sparkSession), TallMatrix(valid_rows) as matrix:
        pad_width = 0, max(matrix.width - len(model.totals), 0)
        projected = matrix.times(
            np.pad(model.mean, pad_width), np.pad(model.matrix, [pad_width, (0, 0)])
        )
    field_paths = {name: f"carried._{i}" for i, name in enumerate(other_cols)}
    return projected.select(
        *(F.col(field_paths.get(name, name)).alias(name) for name in embeddings.columns)
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute deviation of the `embedding` covariance from the identity, or 0 if it is empty."""
    _, _, covariance = _compute_moments(
        whitened.filter(is_valid_embedding()).select("embedding")
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_squared_distance(model: WhiteningModel) -> Column:
    """Return the exact squared distance of an integer `embedding` from the mean, multiplied by the squared count.

    This allows outlier detection without rounding error. The result is null on 64-bit overflow.
    """
    totals = [int(total) for total in model.totals]
    count = model.count

    def dot_product(other: Column) -> Column:
        products = F.zip_with(
            "embedding",
            other,
            lambda a, b: F.try_multiply(F.zeroifnull(a), F.zeroifnull(b)),
        )
        return F.aggregate(products, F.lit(0).cast("long"), F.try_add).cast(
            "decimal(38, 0)"
        )

    def to_decimal(value: int) -> Column:
        return F.lit(str(value)).try_cast("decimal(38, 0)")

    norm_term = F.try_multiply(to_decimal(count**2), dot_product(F.col("embedding")))
    cross_term = F.try_multiply(
        to_decimal(-2 * count),
        dot_product(F.array(*map(F.lit, totals)).cast("array<bigint>")),
    )
    return F.try_add(
        F.try_add(norm_term, cross_term), to_decimal(sum(total**2 for total in totals))
    ).try_cast("long")


def _compute_moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column sums and population covariance of `vectors`."""
    with low_disk_usage(vectors.sparkSession), TallMatrix(
        vectors.withColumn("carried", F.lit(True))
    ) as matrix:
        totals = matrix.totals()
        divisor = max(matrix.height, 1)
        return matrix.height, totals, matrix.scatter(totals / divisor) / divisor
