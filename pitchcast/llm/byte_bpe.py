"""Byte-level byte-pair encoding (BPE) for batches of texts, vectorized with NumPy."""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchcast.llm.batches import (
    TextBuffer,
    changes,
    lists,
    lengths_to_offsets,
    ranges,
    splitmix64_mix,
)
from pitchcast.llm.pieces import character_classes, pretokenize, split_coarse_chunks

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_NO_MERGE = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (3, 6, 9, 12, 16, 24, 32, 64, 128, 256, 512)
_LOOKUP_BATCH_SIZE = 1 << 20


class MergeRankTable:
    """An open-addressing hash table that maps pairs of token ids to merge ranks, with vectorized linear probing."""

    def __init__(
        self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray
    ) -> None:
        self._mask = (4 << len(ranks).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_MERGE, np.int32)
        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank in the shape of `left_ids`, or `_NO_MERGE` if the pair is not a token."""
        keys, slots = self._locate(left_ids.ravel(), right_ids.ravel())
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & self._mask
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots].reshape(left_ids.shape)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        return keys, splitmix64_mix(keys.view(np.uint64)).view(np.int64) & self._mask


class ByteBpe:
    """A BPE tokenizer whose token ids are merge ranks. The vocabulary needs all 256 single bytes to encode any text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self.size)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._classes = character_classes()

    @classmethod
    def load(cls, path: str | None = None) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. Defaults to `DEFAULT_RANKS` in $TOKENIZER_DIR."""
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        entries = (
            line.split() for line in ranks_path.read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Chunks and pieces are deduplicated, so each is split and merged only once.

        Texts are always processed whole. In the worst case, a single piece, this uses up to 100 bytes per input byte.
        """
        chunks, text_offsets = split_coarse_chunks(TextBuffer.of(texts))
        pieces, chunk_offsets = pretokenize(
            TextBuffer.of(chunks.dictionary), self._classes
        )
        chunk_tokens = _concat_lists_by_segment(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), chunk_offsets
        )
        return _concat_lists_by_segment(chunk_tokens.take(chunks.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.size)),
            flat_ids,
            None,
        )
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(valid_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary pieces as single tokens. Bucket the rest by length and merge them as matrix rows."""
        data, offsets = TextBuffer.of(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each piece's tokens are written at its byte positions, and unused positions keep the padding id.
        merged = np.full(len(data), self.size, np.int32)
        merged[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(self.size).to_numpy()
        )
        buckets = np.where(
            merged[starts] == self.size, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = ranges(starts[rows], lengths[rows])
            byte_mask = np.arange(width) < lengths[rows, None]
            matrix = np.full((len(rows), width + 2), self.size, np.int32)
            matrix[:, 1:-1][byte_mask] = self._byte_ids[data[positions]]
            merged[positions] = self._merge_rows(matrix)[:, 1:-1][byte_mask]
        rows = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
        positions = ranges(starts[rows], lengths[rows])
        padded_ids = np.insert(
            self._byte_ids[data[positions]],
            lengths_to_offsets(lengths[rows]),
            self.size,
        )
        byte_mask = padded_ids != self.size
        merged[positions] = self._merge_long(padded_ids)[byte_mask]
        token_mask = merged != self.size
        return lists(lengths_to_offsets(token_mask)[offsets], merged[token_mask])

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE to rows padded at both ends. Each iteration merges the leftmost lowest-rank pair in every row.

        The remaining tokens shift left, shrinking the matrix by one column. Rows with no mergeable pair are finished.
        """
        result, rows = np.full_like(ids, self.size), np.arange(len(ids))
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            cols = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), cols]
            active = min_ranks != _NO_MERGE
            result[rows[~active], : ids.shape[1]] = ids[~active]
            ids, ranks, cols, min_ranks, rows = (
                values[active] for values in (ids, ranks, cols, min_ranks, rows)
            )

            row_indices = np.arange(len(rows))
            shift_mask = np.arange(ids.shape[1] - 1) > cols[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[row_indices, cols] = min_ranks
            ranks[row_indices, cols - 1] = self._pairs.ranks(
                ids[row_indices, cols - 1], min_ranks
            )
            ranks[row_indices, cols] = self._pairs.ranks(
                min_ranks, ids[row_indices, cols + 1]
            )
        return result

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE to an array of long, padding-delimited pieces, avoiding the quadratic cost of one pass per merge.

        Each iteration merges the leftmost lowest-rank pair along with any later pairs that would be merged next anyway.
        A doubly linked list avoids shifting tokens and pairs are queued by rank, so the cost of an iteration is
        proportional to the number of merges it applies.
        """
        prev_pos, next_pos = (
            np.arange(shift, len(ids) + shift, dtype=np.int32) for shift in (-1, 1)
        )
        ranks = np.full_like(ids, _NO_MERGE)
        pending_by_rank = defaultdict(list)
        rank_heap = []

        def enqueue_pairs(positions: np.ndarray) -> None:
            ranks[positions] = self._pairs.ranks(
                ids[positions], ids[next_pos[positions]]
            )
            positions = positions[ranks[positions] != _NO_MERGE]
            positions = positions[np.argsort(ranks[positions])]
            starts = np.flatnonzero(changes(ranks[positions])).tolist()
            for rank, (start, end) in zip(
                ranks[positions[starts]].tolist(),
                pairwise([*starts, None]),
                strict=True,
            ):
                if rank not in pending_by_rank:
                    heapq.heappush(rank_heap, rank)
                pending_by_rank[rank].append(positions[start:end])

        for start in range(0, len(ids) - 1, _LOOKUP_BATCH_SIZE):
            enqueue_pairs(
                np.arange(
                    start, min(start + _LOOKUP_BATCH_SIZE, len(ids) - 1), dtype=np.int32
                )
            )
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            pos = np.sort(np.concatenate(pending_by_rank.pop(rank)))
            pos = pos[(ranks[pos] == rank) & changes(pos)]
            # When pairs overlap, as in a run of one repeated character, merge every other pair.
            indices = np.arange(len(pos), dtype=np.int32)
            pos = pos[
                (
                    indices
                    - np.maximum.accumulate(
                        indices * (prev_pos[pos] != np.roll(pos, 1))
                    )
                )
                % 2
                == 0
            ]

            # Stop after the first merge that creates a lower-rank pair, and requeue the remaining merges.
            merged_ids = np.full_like(pos, rank)
            right_pos = next_pos[next_pos[pos]]
            left_ids = np.where(
                pos == np.roll(right_pos, 1), merged_ids, ids[prev_pos[pos]]
            )
            creates_lower_rank = (
                np.minimum(
                    self._pairs.ranks(left_ids, merged_ids),
                    self._pairs.ranks(merged_ids, ids[right_pos]),
                )
                < rank
            )
            stop = (
                creates_lower_rank.argmax() + 1
                if creates_lower_rank.any()
                else len(pos)
            )
            pos, right_pos, deferred_pos = pos[:stop], right_pos[:stop], pos[stop:]

            ids[pos], ids[next_pos[pos]], ranks[next_pos[pos]] = (
                rank,
                self.size,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[right_pos] = right_pos, pos
            enqueue_pairs(
                np.concatenate(
                    [prev_pos[pos], pos, deferred_pos, next_pos[deferred_pos]]
                )
            )
        return ids


def _concat_lists_by_segment(
    list_array: pa.ListArray, segment_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the consecutive lists in each segment into a single list."""
    return lists(list_array.offsets.to_numpy()[segment_offsets], list_array.values)
