"""Arrow UDFs for probability mass functions (PMFs) stored as arrays. Each processes a batch of rows with NumPy.

They only multiply and add, so small tail probabilities keep their relative precision. Spark's built-in array functions
could do the same, but they are interpreted element by element and are several times slower.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.columns import ColumnOrName


def poisson_binomial_pmf(probabilities: ColumnOrName, max_length: int) -> Column:
    """Compute the Poisson binomial PMF of an array of trial probabilities, truncated to `max_length`.

    A null array is treated as having no trials.
    """

    def compute_pmfs(batch: pa.Array) -> pa.Array:
        return poisson_binomial_pmf_arrow(batch, max_length)

    return F.arrow_udf(compute_pmfs, "array<double>")(probabilities)


def poisson_binomial_pmf_arrow(
    probabilities: pa.ListArray, max_length: int | None = None
) -> pa.ListArray:
    """Compute the PMF of the success count for each list of independent trials, truncated to `max_length` if given."""
    trials = _RaggedArray.of(probabilities)
    pmfs = _RaggedArray(
        trials.sizes + 1
        if max_length is None
        else np.minimum(trials.sizes + 1, max_length)
    )
    for row_indices in trials.similar_rows():
        # Apply one trial at a time across all rows. Padded trials have probability 0 and do not affect the result.
        matrix = pmfs.table(row_indices)
        matrix[0] = 1
        for trial_index, probability in enumerate(trials.table(row_indices)):
            partial_pmfs = matrix[: trial_index + 2]
            success_mass = partial_pmfs[:-1] * probability
            partial_pmfs *= 1 - probability
            partial_pmfs[1:] += success_mass
        pmfs.store(row_indices, matrix)
    return pmfs.to_arrow()


def convolve_offset_pmfs(
    offset_pmfs: list[tuple[int, np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Convolve PMFs given as `(offset, probabilities)` pairs, where `offset` is the count at index 0.

    Leading and trailing zeros are trimmed, so the array grows only with the square root of the number of trials.
    """
    if len(offset_pmfs) == 1:
        return offset_pmfs[0]
    (left_offset, left_pmf), (right_offset, right_pmf) = convolve_offset_pmfs(
        offset_pmfs[::2]
    ), convolve_offset_pmfs(offset_pmfs[1::2])
    pmf = np.convolve(left_pmf, right_pmf)
    start, stop = np.flatnonzero(pmf)[[0, -1]]
    return left_offset + right_offset + start, pmf[start : stop + 1]


def convolve_repeated_pmfs(components: ColumnOrName, max_length: int) -> Column:
    """Raise each `pmf` to the convolution power `2 ** doublings`, convolve the results and truncate to `max_length`."""

    def convolve_components(components: pa.StructArray) -> np.ndarray:
        total_pmf = np.ones(1)
        for component in components:
            pmf = component["pmf"].values.to_numpy()
            for _ in range(component["doublings"].as_py()):
                pmf = np.convolve(pmf, pmf)[:max_length]
            total_pmf = np.convolve(total_pmf, pmf)[:max_length]
        return total_pmf

    def convolve_batch(batch: pa.Array) -> pa.Array:
        return pa.array([convolve_components(row.values) for row in batch])

    return F.arrow_udf(convolve_batch, "array<double>")(components)


def convolve(left: ColumnOrName, right: ColumnOrName, max_length: int) -> Column:
    """Convolve two PMFs given as short arrays starting at count 0, and truncate the result to `max_length`."""

    def convolve_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        left_pmfs = _RaggedArray.of(left)
        right_pmfs = _RaggedArray.of(right)
        row_indices = np.arange(len(left))
        result = _RaggedArray(
            np.minimum(left_pmfs.sizes + right_pmfs.sizes - 1, max_length)
        )
        matrix = result.table(row_indices)
        left_matrix = left_pmfs.table(row_indices)
        for count, probability in enumerate(right_pmfs.table(row_indices)):
            shifted = matrix[count : count + len(left_matrix)]
            shifted += probability * left_matrix[: len(shifted)]
        result.store(row_indices, matrix)
        return result.to_arrow()

    return F.arrow_udf(convolve_batch, "array<double>")(left, right)


def with_tail_probabilities(pmf: ColumnOrName) -> Column:
    """Convert a PMF to an array of structs of `pmf`, `cdf` (summed from the left) and `p_value` (from the right)."""

    def compute_tails(batch: pa.Array) -> pa.Array:
        pmfs = _RaggedArray.of(batch)
        cdfs = _RaggedArray(pmfs.sizes)
        p_values = _RaggedArray(pmfs.sizes)
        for row_indices in pmfs.similar_rows():
            matrix = pmfs.table(row_indices)
            lower_tail = matrix.cumsum(axis=0)
            upper_tail = matrix[::-1].cumsum(axis=0)[::-1]
            # Normalise so that the total probability mass is exactly 1.
            cdfs.store(row_indices, lower_tail / lower_tail[-1])
            p_values.store(row_indices, upper_tail / upper_tail[0])
        structs = pa.StructArray.from_arrays(
            [pmfs.values, cdfs.values, p_values.values], ["pmf", "cdf", "p_value"]
        )
        return pa.ListArray.from_arrays(pmfs.offsets, structs)

    return F.arrow_udf(
        compute_tails, "array<struct<pmf: double, cdf: double, p_value: double>>"
    )(pmf)


class _RaggedArray:
    """Variable-length lists of doubles in Arrow's values-and-offsets layout, convertible to and from padded matrices."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray | None = None) -> None:
        self.sizes = sizes
        self.offsets = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
        self.values = np.zeros(self.offsets[-1]) if values is None else values

    @classmethod
    def of(cls, lists: pa.ListArray) -> _RaggedArray:
        return cls(
            lists.value_lengths().fill_null(0).to_numpy(), lists.flatten().to_numpy()
        )

    def similar_rows(self) -> list[np.ndarray]:
        """Bucket row indices by list size to limit padding. Sizes in a bucket differ by less than a factor of two."""
        exponents = np.frexp(self.sizes)[1]
        return [
            np.flatnonzero(exponents == exponent) for exponent in np.unique(exponents)
        ]

    def table(self, row_indices: np.ndarray) -> np.ndarray:
        """Return a zero-padded matrix with one column per selected row."""
        mask, positions = self._cells(row_indices)
        matrix = np.zeros(mask.shape)
        matrix[mask] = self.values[positions]
        return matrix

    def store(self, row_indices: np.ndarray, matrix: np.ndarray) -> None:
        mask, positions = self._cells(row_indices)
        self.values[positions] = matrix[mask]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def _cells(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        element_indices = np.arange(self.sizes[row_indices].max())[:, None]
        mask = element_indices < self.sizes[row_indices]
        return mask, (self.offsets[row_indices] + element_indices)[mask]
