"""Find long repeated substrings within one task's strings using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by breadth-first
backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform", 2013). The search stops at the minimum
repeat length: adjacent suffixes not yet distinguished share a prefix of at least that length.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.texts import Spans, TextBatch, concat_ranges, flag_run_starts

_END_MARKER = 0
_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 4


def repeated_spans(strings: TextBatch, length: int) -> Spans:
    """Return the merged spans covered by substrings of ``length`` bytes that occur more than once."""
    symbols = to_terminated_symbols(strings)
    suffix_array = build_suffix_array(symbols)
    has_long_lcp = compute_bounded_lcp(symbols[suffix_array - 1], length) == length
    is_repeated = np.zeros(len(symbols) + 1, bool)
    is_repeated[suffix_array[has_long_lcp[:-1] | has_long_lcp[1:]] + 1] = True
    run_starts, run_ends = (
        np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    )
    offsets = strings.bounds + np.arange(strings.size + 1)
    string_ids = np.searchsorted(offsets, run_starts, "right") - 1
    return Spans(
        string_ids,
        run_starts - offsets[string_ids],
        run_ends - 1 + length - offsets[string_ids],
    ).merged()


def to_terminated_symbols(strings: TextBatch) -> np.ndarray:
    """Map bytes to symbols 1 to 256 and terminate each string with an end marker that never matches."""
    return np.insert(
        strings.data.astype(np.uint16) + 1, strings.bounds[1:], _END_MARKER
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. End markers are ordered by position."""
    size = len(symbols)
    bits = size.bit_length()
    # The initial sort keys pack the first few symbols of each suffix, stopping at an end marker.
    padded = np.append(
        symbols, np.full(_INITIAL_PREFIX_LENGTH, _END_MARKER, symbols.dtype)
    )
    keys = np.zeros(size, np.int64)
    in_string = np.ones(size, bool)
    for offset in range(_INITIAL_PREFIX_LENGTH):
        in_string &= padded[offset : offset + size] != _END_MARKER
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size] * in_string

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    positions = np.arange(size)
    prefix_length = _INITIAL_PREFIX_LENGTH
    keys, suffixes = _sort_key_value_pairs(
        keys, _INITIAL_PREFIX_LENGTH * _SYMBOL_BITS, positions, bits
    )
    is_group_start = flag_run_starts(keys) | ~in_string[suffixes]
    while True:
        suffix_array[positions] = suffixes
        rank[suffixes] = group_rank = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffix_array
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys, suffixes = _sort_key_value_pairs(
            group_rank[tied] << bits | rank[suffixes + prefix_length],
            2 * bits,
            suffixes,
            bits,
        )
        is_group_start = flag_run_starts(keys)
        prefix_length = 2 * prefix_length


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, capped at ``limit``, plus a trailing 0.

    An interval covers the suffixes that share a prefix. Prepending a BWT symbol to that prefix gives
    an interval at the next level. The first level at which an interval ends at a position sets the
    LCP there, and only intervals that set a new value are extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    first_column = bwt[symbol_order]
    boundaries = np.append(
        np.flatnonzero(flag_run_starts(first_column) | (first_column == _END_MARKER)),
        size,
    )
    # Find the previous and next row with the same symbol. End markers are never prepended.
    prev_row = np.roll(symbol_order, 1)
    next_row = np.roll(symbol_order, -1)
    prev_row[boundaries[:-1]], next_row[boundaries[1:] - 1] = -1, size
    prev_row[first_column == _END_MARKER], next_row[first_column == _END_MARKER] = (
        size,
        -1,
    )
    prev_row = prev_row[lf_mapping]
    next_row = next_row[lf_mapping]

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[boundaries] = 0
    low = boundaries[:-1].astype(np.int32)
    high = boundaries[1:].astype(np.int32)
    for length in range(1, limit):
        if not len(low):
            break
        widths = high - low
        rows = concat_ranges(low, widths)
        # A symbol's first and last rows bound its new interval. Intervals are disjoint, so sorted bounds align.
        low = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(low, widths)]])
        high = np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(high, widths)]]) + 1
        is_new = lcp[high] == limit
        low, high = low[is_new], high[is_new]
        lcp[high] = length
    return lcp


def _sort_key_value_pairs(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, then value. Pairs that fit in one integer are packed for a much faster sort."""
    if key_bits + value_bits > 63:
        order = np.lexsort([values, keys])
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (2**value_bits - 1)
