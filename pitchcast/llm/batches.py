"""NumPy views of Arrow batches of text, for the operators that work on bytes inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Work arrays are some dozen times the size of their text, so batches are taken in slices of about this many bytes.
SLICE_BYTES = 1 << 20

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class TextBuffer(NamedTuple):
    """Texts end to end as UTF-8: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """A view of a string or binary array without nulls."""
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64, copy=False)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBuffer:
        """With A-Z in lower case."""
        return TextBuffer(LOWERCASE_TABLE[self.data], self.offsets)


class WordBuffer(NamedTuple):
    """The words of several texts. Those of text `i` are `bounds[i]` up to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextBuffer) -> WordBuffer:
        """Split at ASCII white space. Equal words get the same id, their place in `vocabulary`."""
        inside = ~is_space(texts.data)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[texts.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        coded = (
            TextBuffer(texts.data[inside], lengths_to_offsets(ends - starts))
            .to_arrow()
            .dictionary_encode()
        )
        return cls(
            starts,
            ends,
            np.searchsorted(starts, texts.offsets),
            coded.indices.to_numpy(),
            coded.dictionary,
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every task."""
        return hash_strings(self.vocabulary)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes, or list elements, of `column`. No row is ever cut."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(measure(batch[column]).fill_null(0).to_numpy() + 1)
        cuts = np.append(np.flatnonzero(changes(offsets[:-1] // size)), len(batch))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The XXH3 of each value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit numbers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hash(prefixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from that of all but its last element and that of the last."""
    return splitmix64_mix(prefixes * 0x9E3779B97F4A7C15 + hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of `values` along the first axis; 0 for an empty run."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`lengths[i]` consecutive numbers from each `starts[i]`, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The runs of `values` as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
