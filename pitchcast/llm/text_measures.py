"""Text composition and repetition metrics, vectorised over a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from pitchcast.llm.batches import (
    TextBuffer,
    WordBuffer,
    is_space,
    offsets_to_segment_ids,
    segment_sums,
)

_BYTES = np.arange(256, dtype=np.uint8)


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(_BYTES, list(characters.encode()))


_SENTENCE_END = _build_byte_mask(".!?")
_BYTE_CLASSES = {
    "word_chars": ~is_space(_BYTES) & (_BYTES >> 6 != 0b10),
    "n_symbols": _build_byte_mask("#*$%&|<>"),
    "n_punctuation": _build_byte_mask(string.punctuation),
    "n_stops": _build_byte_mask("."),
    "n_commas": _build_byte_mask(","),
    "n_exclamations": _build_byte_mask("!?"),
    "n_digits": _build_byte_mask(string.digits),
    "n_capitals": _build_byte_mask(string.ascii_uppercase),
    "n_non_ascii": _BYTES >= 0xC0,
}


def measure_texts(texts: TextBuffer, words: WordBuffer) -> dict[str, np.ndarray]:
    """Return metrics by name, with one value per text. Words and lines are compared exactly, never by hash alone."""
    num_texts = len(texts.offsets) - 1
    bin_ids = np.repeat(np.arange(num_texts) << 8, np.diff(texts.offsets)) | texts.data
    histograms = np.bincount(bin_ids, minlength=num_texts << 8).reshape(num_texts, 256)
    probs = histograms / np.maximum(np.diff(texts.offsets), 1)[:, None]
    word_lengths = words.ends - words.starts
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_words": np.diff(words.bounds),
        "n_short_words": segment_sums(word_lengths <= 3, words.bounds),
        "n_long_words": segment_sums(word_lengths > 20, words.bounds),
        "byte_entropy": -(
            probs * np.log2(probs, out=np.zeros_like(probs), where=probs > 0)
        ).sum(axis=1),
        **{
            name: histograms[:, mask].sum(axis=1)
            for name, mask in _BYTE_CLASSES.items()
        },
        **_measure_word_repeats(words, num_texts),
        **_measure_lines(texts, words, num_texts),
    }


def _measure_word_repeats(words: WordBuffer, num_texts: int) -> dict[str, np.ndarray]:
    text_ids = offsets_to_segment_ids(words.bounds)
    vocab_size = len(words.vocabulary)
    unigrams = _factorize(text_ids * vocab_size + words.ids)
    trigrams = _factorize(
        _factorize(unigrams[:-2] * vocab_size + words.ids[1:-1]) * vocab_size
        + words.ids[2:]
    )
    valid_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeat_starts = valid_starts[
        np.bincount(trigrams[valid_starts])[trigrams[valid_starts]] > 1
    ]
    repeat_mask = np.zeros(len(text_ids), bool)
    repeat_mask[repeat_starts] = repeat_mask[repeat_starts + 1] = repeat_mask[
        repeat_starts + 2
    ] = True

    frequencies = np.bincount(unigrams)
    unigram_text_ids = np.zeros(len(frequencies), np.int64)
    max_frequencies = np.zeros(num_texts, np.int64)
    unigram_text_ids[unigrams] = text_ids
    np.maximum.at(max_frequencies, unigram_text_ids, frequencies)
    return {
        "n_repeat_words": segment_sums(repeat_mask, words.bounds),
        "n_distinct_words": np.bincount(unigram_text_ids, minlength=num_texts),
        "n_top_word": max_frequencies,
    }


def _measure_lines(
    texts: TextBuffer, words: WordBuffer, num_texts: int
) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines: the total, duplicates of an earlier line, and lines that end a sentence."""
    is_newline = texts.data == 10
    breaks = np.flatnonzero(is_newline)
    offsets = np.union1d(texts.offsets, breaks + 1)
    lines = (
        TextBuffer(texts.data[~is_newline], offsets - np.searchsorted(breaks, offsets))
        .to_arrow()
        .dictionary_encode()
    )
    word_bounds = np.searchsorted(words.starts, offsets)
    has_words = np.diff(word_bounds) > 0
    text_ids = np.searchsorted(texts.offsets, offsets[:-1][has_words], side="right") - 1
    distinct_line_text_ids = np.unique(
        text_ids * len(offsets) + lines.indices.to_numpy()[has_words]
    ) // len(offsets)
    ends_sentence = _SENTENCE_END[
        texts.data[words.ends[word_bounds[1:][has_words] - 1] - 1]
    ]
    line_counts = np.bincount(text_ids, minlength=num_texts)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(distinct_line_text_ids, minlength=num_texts),
        "n_finished_lines": np.bincount(text_ids[ends_sentence], minlength=num_texts),
    }


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
