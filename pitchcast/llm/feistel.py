"""A keyed pseudo-random permutation with no lookup table, so each task can compute its row positions independently."""

from __future__ import annotations

import hashlib

import numpy as np

from pitchcast.llm.batches import splitmix64_mix


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of 0 to `size - 1` determined by `key`.

    A balanced Feistel network permutes a domain whose size is the smallest power of four that is at least `size`.
    Out-of-range results are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002), which
    takes fewer than four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only the numbers from 0 to {size - 1} can be permuted")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64_mix(right + subkey) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
