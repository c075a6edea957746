"""Language-agnostic features that distinguish prose from menus, all-caps text, noise and repetition."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.texts import (
    NOT_SPACE,
    TextBatch,
    build_byte_mask,
    mix64,
    get_parent_indices,
    get_run_offsets,
    get_window_starts,
)

STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "white_space",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    "word_length",
    "line_length",
    "length",
)
# Uppercase letters, digits, prose punctuation, and other ASCII symbols.
_BYTE_CLASSES = [
    build_byte_mask(pattern)
    for pattern in (
        rb"[A-Z]",
        rb"[0-9]",
        rb"""[.,;:?'"()-]""",
        rb"""[^\w\s.,;:?'"()\x80-\xFF-]""",
    )
]
_NON_NEWLINE_BYTES = build_byte_mask(rb"[^\n]")
# Added to each ratio's denominator to avoid extreme values for very short texts.
_SMOOTHING = 4
# Word, line and text lengths beyond which the length features saturate, so that none dominates.
_REFERENCE_LENGTHS = (6, 30, 100)


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return a row of ``STATISTICS`` per full text: square roots of ratios, then lengths, all in [0, 1]."""
    words = texts.words(NOT_SPACE)
    lines = texts.words(_NON_NEWLINE_BYTES)
    n_bytes = np.diff(texts.bounds)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    text_ids, (hashes, _), bigram_starts = (
        get_parent_indices(words.bounds),
        words.hashes(),
        get_window_starts(words.bounds, 2),
    )
    n_word_bytes = np.bincount(text_ids, words.ends - words.starts, texts.size)
    class_offsets = (
        np.searchsorted(np.flatnonzero(texts.matches(byte_mask)), texts.bounds)
        for byte_mask in _BYTE_CLASSES
    )
    ratio_terms = [
        *((np.diff(offsets), n_bytes) for offsets in class_offsets),
        (n_bytes - n_word_bytes, n_bytes),
        (_aggregate_hash_repeats(text_ids, hashes, texts.size, np.maximum), n_words),
        (
            np.bincount(
                text_ids[bigram_starts],
                hashes[bigram_starts] == hashes[bigram_starts + 1],
                texts.size,
            ),
            n_words,
        ),
        (
            _aggregate_hash_repeats(
                text_ids[bigram_starts],
                mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1],
                texts.size,
                np.add,
            ),
            n_words,
        ),
        (
            _aggregate_hash_repeats(
                get_parent_indices(lines.bounds), lines.hashes()[0], texts.size, np.add
            ),
            n_lines,
        ),
    ]
    lengths = [
        n_word_bytes / np.maximum(n_words, 1),
        n_words / np.maximum(n_lines, 1),
        n_words,
    ]
    ratio_features = [
        np.sqrt(count / (total + _SMOOTHING)) for count, total in ratio_terms
    ]
    length_features = [
        length / (length + reference) / 2
        for length, reference in zip(lengths, _REFERENCE_LENGTHS)
    ]
    return np.column_stack([*ratio_features, *length_features])


def _aggregate_hash_repeats(
    text_ids: np.ndarray, hashes: np.ndarray, n_texts: int, agg_func: np.ufunc
) -> np.ndarray:
    """Aggregate each text's hash repeat counts (occurrences after the first) by sum or maximum."""
    shift = np.uint64(64 - max(n_texts, 1).bit_length())
    keys = np.sort(text_ids.view(np.uint64) << shift | hashes >> (64 - shift))
    run_offsets = get_run_offsets(keys)
    repeat_counts = np.zeros(n_texts, np.int64)
    agg_func.at(
        repeat_counts,
        (keys[run_offsets[:-1]] >> shift).view(np.int64),
        np.diff(run_offsets) - 1,
    )
    return repeat_counts
