"""Pre-tokenization: split texts into the pieces that byte-pair encoding (BPE) processes independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from pitchcast.llm.batches import TextBuffer, changes

# Contractions, words, numbers, other symbols and whitespace. `pretokenize` returns exactly the matches of this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def character_classes() -> np.ndarray:
    """Build a lookup table that maps each code point to one of the pattern's four character classes.

    Libraries support different Unicode versions, so this uses tiktoken, which defines the rank files. With a vocabulary
    of single bytes, it encodes only the characters that match the pattern.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_WHITE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = class_id
    return char_classes


def split_coarse_chunks(texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space that follows a visible ASCII character, a cheap subset of the pattern's boundaries.

    Returns the dictionary-encoded chunks and the offsets that delimit each text's chunks.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (texts.data[1:] == ord(" ")) & (
        texts.data[:-1] - np.uint8(33) < 94
    )
    is_boundary[texts.offsets] = True
    return _split_at_offsets(texts, np.flatnonzero(is_boundary))


def pretokenize(
    texts: TextBuffer, char_classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the matches of `SPLIT_PATTERN` in the same format as `split_coarse_chunks`, using vectorized operations."""
    byte_offsets = np.append(np.flatnonzero(texts.data >> 6 != 0b10), len(texts.data))
    # Pad with three characters so that every lookahead stays in bounds.
    code_points = np.frombuffer(
        (texts.data.tobytes().decode() + "\0" * 3).encode("utf-32-le"), "<u4"
    )
    class_ids = char_classes[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True
    is_boundary = changes(class_ids) | is_text_start

    # Split off the last character of a whitespace run when more text follows. If it is a space, it joins the next piece.
    last_whitespace = np.flatnonzero(
        (class_ids[:-1] == _WHITE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return _split_at_offsets(texts, byte_offsets[is_boundary[: len(byte_offsets)]])


def _split_at_offsets(
    texts: TextBuffer, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    return TextBuffer(
        texts.data, offsets
    ).to_arrow().dictionary_encode(), np.searchsorted(offsets, texts.offsets)
