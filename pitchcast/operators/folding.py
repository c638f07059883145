"""Compute full Poisson-binomial distributions by partial aggregation: one scan, one shuffle and no join.

The distribution of a sum is the convolution of its terms' distributions. Each task therefore aggregates its input trials
into one partial PMF per group, and the partial PMFs are convolved in a streaming merge after the shuffle. Probabilities
that underflow to 0 in double precision are trimmed from both tails, so the PMF of n trials spans about 77 standard
deviations rather than n elements, and a skewed group contributes only a small share of the shuffle data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchcast.functions.pmf import poisson_binomial_pmf_arrow, convolve_offset_pmfs

# Maximum number of a group's trials that a task accumulates one at a time. The resulting chunks are then convolved.
TRIALS_PER_CHUNK = 256
_ROWS_PER_BATCH = 1 << 19


def compute_group_pmfs(
    trials: DataFrame,
    keys: list[str],
    probability_col: str,
    sum_exprs: Sequence[str] = (),
    piece: int = TRIALS_PER_CHUNK,
) -> DataFrame:
    """Return one row per group of non-null `keys`, where `pmf[i]` is the probability of `first + i` successes.

    The `trials` column is the group's row count. Rows with an invalid `probability_col` are counted in `missing` or
    `out_of_range` and excluded from the distribution. `sum_exprs` are aliased SQL expressions to sum in the same pass;
    they must be long or double and never null.
    """
    prepared_df = trials.dropna(subset=keys).selectExpr(
        *keys,
        "1L AS trials",
        f"bigint({probability_col} IS NULL) AS missing",
        f"bigint(({probability_col} BETWEEN 0 AND 1) IS FALSE) AS out_of_range",
        *sum_exprs,
        f"if({probability_col} BETWEEN 0 AND 1, double({probability_col}), 0D) AS chance",
    )
    schema = prepared_df.selectExpr(
        "* EXCEPT (chance)", "0L AS first", "cast(NULL AS array<double>) AS pmf"
    ).schema
    partials = prepared_df.mapInArrow(
        partial(_compute_partial_pmfs, keys, piece), schema
    )
    return (
        partials.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(partial(_merge_partial_pmfs, keys), schema)
    )


def _compute_partial_pmfs(
    keys: list[str], piece: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        batch = batch.sort_by([(name, "ascending") for name in (*keys, "chance")])
        group_starts = _find_group_starts(batch, keys)
        index_in_group = np.arange(len(batch)) - np.repeat(
            group_starts, np.diff(group_starts, append=len(batch))
        )
        chunk_starts = np.flatnonzero(index_in_group % piece == 0)
        pmf = poisson_binomial_pmf_arrow(
            pa.ListArray.from_arrays(
                np.append(chunk_starts, len(batch)).astype(np.int32), batch["chance"]
            )
        )
        chunks = _sum_by_group(batch.drop_columns("chance"), keys, chunk_starts) | {
            "first": np.zeros(len(chunk_starts), np.int64),
            "pmf": pmf,
        }
        yield _convolve_chunks(pa.record_batch(chunks), keys)


def _merge_partial_pmfs(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial PMFs sorted by key, buffering each batch's last group because it may continue in the next batch."""
    pending = []
    for batch in batches:
        merged = _convolve_chunks(
            pa.concat_batches(
                [*(buffered.cast(batch.schema) for buffered in pending), batch]
            ),
            keys,
        )
        yield merged.slice(0, len(merged) - 1)
        pending = [merged.take([len(merged) - 1])]
    yield from pending


def _convolve_chunks(chunks: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Convolve consecutive chunks with equal keys into one row. Most groups have one chunk and pass through unchanged."""
    starts = _find_group_starts(chunks, keys)
    support_starts = chunks["first"].to_numpy()
    pmf = chunks["pmf"]
    ends = np.append(starts[1:], len(chunks))
    offsets = pmf.offsets.to_numpy()
    values = pmf.values.to_numpy()
    group_support_starts = support_starts[starts]
    pmf_indices = starts.copy()
    convolved_pmfs = []
    for group in np.flatnonzero(ends - starts > 1):
        chunk_pmfs = [
            (support_starts[row], values[offsets[row] : offsets[row + 1]])
            for row in range(starts[group], ends[group])
        ]
        (group_support_starts[group], group_pmf), pmf_indices[group] = (
            convolve_offset_pmfs(chunk_pmfs),
            len(chunks) + len(convolved_pmfs),
        )
        convolved_pmfs.append(group_pmf)
    pmf = pa.concat_arrays([pmf, pa.array(convolved_pmfs, pmf.type)]).take(pmf_indices)
    return pa.record_batch(
        _sum_by_group(chunks.drop_columns(["first", "pmf"]), keys, starts)
        | {"first": group_support_starts, "pmf": pmf}
    )


def _sum_by_group(batch: pa.RecordBatch, keys: list[str], starts: np.ndarray) -> dict:
    return {
        name: (
            batch[name].take(starts)
            if name in keys
            else np.add.reduceat(batch[name].to_numpy(), starts)
        )
        for name in batch.schema.names
    }


def _find_group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    key_changed = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.append(True, np.any(key_changed, axis=0)))


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches into larger ones so that more of a group's trials are aggregated together."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
