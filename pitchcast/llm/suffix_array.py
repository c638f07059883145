"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized with NumPy across all unsorted groups.

Suffixes are bucketed by their leading bytes. Multikey quicksort sorts each bucket to a shallow depth, which separates
nearly all suffixes of typical text. Groups that are still tied have long common prefixes, and are sorted with blind
tries, which inspect only the positions where the suffixes branch.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchcast.llm.batches import changes

SHALLOW_DEPTH = 24
_KEY_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes.

    Returns the sorted offsets and a mask of the suffixes that differ from their predecessor in those bytes.
    `depth` must be at least 8, and every suffix must be at least `depth` bytes long.
    """
    shallow_depth = min(max(shallow_depth, _KEY_BYTES), depth)
    if len(starts) == 0:
        return starts, np.zeros(0, bool)
    keys = sliding_window_view(data, _KEY_BYTES).view(">u8")[:, 0]
    prefixes = keys[starts].astype(np.uint64)
    prefix_order = np.argsort(prefixes)
    suffixes = starts[prefix_order]
    is_group_start = np.append(changes(prefixes[prefix_order]), True)
    _multikey_quicksort(keys, suffixes, is_group_start, shallow_depth)
    if shallow_depth < depth:
        _blind_tries(
            sliding_window_view(data[shallow_depth:], depth - shallow_depth),
            suffixes,
            is_group_start,
        )
    return suffixes, is_group_start[:-1]


def _multikey_quicksort(
    keys: np.ndarray,
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    shallow_depth: int,
) -> None:
    """Partition each group three ways on a pivot's next eight bytes. Only the equal partition advances to later bytes."""
    indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
    matched_bytes = np.full(len(indices), _KEY_BYTES, np.int32)
    rng = np.random.default_rng(0)
    while len(
        indices := indices[
            is_active := (matched_bytes < shallow_depth)
            & _is_tied(is_group_start, indices)
        ]
    ):
        matched_bytes = matched_bytes[is_active]
        suffix_keys = keys[
            suffixes[indices] + np.minimum(matched_bytes, shallow_depth - _KEY_BYTES)
        ].astype(np.uint64)
        pivot_keys = suffix_keys[_choose_group_pivots(is_group_start, indices, rng)]
        partitions = _split_groups(
            suffixes,
            is_group_start,
            indices,
            (suffix_keys >= pivot_keys).view(np.int8) + (suffix_keys > pivot_keys),
            3,
        )
        matched_bytes[partitions == 1] += _KEY_BYTES


def _blind_tries(
    tails: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each tied group with a blind trie, a compacted trie whose nodes store only a skip and a branching byte.

    Each iteration picks one leaf per unsorted subtrie and compares the other suffixes with it once. Suffixes that
    branch off with the same skip and byte form a new subtrie. The sort order is lower branches by ascending skip,
    then the leaf and suffixes equal to it, then higher branches by descending skip.
    """
    indices = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
    width = tails.shape[1]
    rng = np.random.default_rng(0)
    while len(indices):
        active_tails = tails[suffixes[indices]]
        row_indices = np.arange(len(indices))
        leaves = _choose_group_pivots(is_group_start, indices, rng)
        skip = (active_tails != active_tails[leaves]).argmax(axis=1)
        branch_bytes = active_tails[row_indices, skip]
        leaf_bytes = active_tails[leaves, skip]
        node_ranks = np.select(
            [branch_bytes < leaf_bytes, branch_bytes > leaf_bytes],
            [skip, 2 * width - skip],
            width,
        )
        sorted_ranks = (
            _split_groups(
                suffixes,
                is_group_start,
                indices,
                node_ranks << 8 | branch_bytes,
                (2 * width + 1) << 8,
            )
            >> 8
        )
        indices = indices[(sorted_ranks != width) & _is_tied(is_group_start, indices)]


def _is_tied(is_group_start: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return a mask of the `indices` that belong to a group of more than one suffix."""
    return ~(is_group_start[indices] & is_group_start[indices + 1])


def _choose_group_pivots(
    is_group_start: np.ndarray, indices: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each index, return the position in `indices` of its group's random pivot. The choice affects only speed."""
    group_starts = np.flatnonzero(is_group_start[indices])
    sizes = np.diff(group_starts, append=len(indices))
    return np.repeat(
        group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64), sizes
    )


def _split_groups(
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    indices: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
) -> np.ndarray:
    """Sort each group by `labels` (all below `n_labels`), split it where they change, and return the sorted labels."""
    keys = np.cumsum(is_group_start[indices]) * n_labels + labels
    order = np.argsort(keys, kind="stable")
    suffixes[indices] = suffixes[indices[order]]
    is_group_start[indices] = changes(keys[order])
    return labels[order]
