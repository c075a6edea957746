"""NumPy-backed text batches for tokenization, hashing and span removal within a task."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a batch's working arrays to stay in the CPU cache.
BATCH_BYTES = 2**20


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


class TextBatch(NamedTuple):
    """Texts stored in one contiguous buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from a string or binary column. Nulls become empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column."""
        return _to_binary_array(self.data, self.bounds).cast(pa.binary())

    def between(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the given byte ranges of ``data``. Ranges may overlap."""
        return map(
            self.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )

    def batches(self, batch_bytes: int = BATCH_BYTES) -> Iterator[TextBatch]:
        """Yield the texts in order as one or more batches, without splitting any text."""
        for start, end in pairwise(get_chunk_offsets(self.bounds, batch_bytes)):
            offsets = self.bounds[start : end + 1]
            yield TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ascii_lower(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def matches(self, byte_mask: bytes) -> np.ndarray:
        """Flag each byte that matches a mask from ``build_byte_mask``."""
        return np.frombuffer(self.data.tobytes().translate(byte_mask), bool)

    def words(self, byte_mask: bytes) -> WordBatch:
        """Tokenize each text into maximal runs of bytes that match a mask from ``build_byte_mask``."""
        is_word_byte = self.matches(byte_mask)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordBatch(self, starts, ends, np.searchsorted(starts, self.bounds))

    def without(self, spans: Spans) -> TextBatch:
        """Return the texts with the byte ``spans`` removed. The spans must already be merged."""
        text_offsets = self.bounds[spans.text]
        boundaries = np.column_stack(
            [text_offsets + spans.start, text_offsets + spans.end]
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        return TextBatch(
            self.data[keep_mask],
            self.bounds - lengths_to_offsets(spans.total_lengths(self.size)),
        )

    def excerpts(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span as a binary column. Spans may overlap."""
        text_offsets = self.bounds[spans.text]
        return pa.array(
            list(self.between(text_offsets + spans.start, text_offsets + spans.end)),
            pa.binary(),
        )


class WordBatch(NamedTuple):
    """Words as ranges of ``texts.data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return the words as a binary column."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        return _to_binary_array(self.texts.data, word_and_gap_offsets).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as ``bytes`` and each word's index in it."""
        encoded = pc.dictionary_encode(self.to_arrow())
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def hashes(self, normalize: Callable[[bytes], bytes | str] = bytes) -> np.ndarray:
        """Return a 128-bit hash of each word after applying ``normalize``, as two rows of 64-bit values."""
        vocabulary, indices = self.distinct()
        digests = b"".join(map(xxhash.xxh3_128_digest, map(normalize, vocabulary)))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(indices, axis=1)

    def in_bytes(self, spans: Spans) -> Spans:
        """Convert word spans to byte spans, from the first word's start to the last word's end."""
        word_offsets = self.bounds[spans.text]
        byte_offsets = self.texts.bounds[spans.text]
        start = self.starts[word_offsets + spans.start]
        end = self.ends[word_offsets + spans.end - 1]
        return Spans(spans.text, start - byte_offsets, end - byte_offsets)


SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    """Half-open ranges of bytes or words, each relative to the start of its ``text``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Spans:
        """Create spans from a column of ``SPANS_TYPE``."""
        start, end = (field.to_numpy() for field in column.flatten().flatten())
        return cls(pc.list_parent_indices(column).to_numpy(), start, end)

    def plus(self, other: Spans) -> Spans:
        """Concatenate these spans with ``other``."""
        return Spans(*map(np.append, self, other))

    def merged(self) -> Spans:
        """Return the spans sorted, with overlapping or adjacent ones merged."""
        if not len(self.text):
            return self
        stride = int(self.end.max()) + 1
        start = np.sort(self.text * stride + self.start)
        end = np.sort(self.text * stride + self.end)
        has_gap = start[1:] > end[:-1]
        text_ids, start = np.divmod(start[np.append(True, has_gap)], stride)
        return Spans(text_ids, start, end[np.append(has_gap, True)] % stride)

    def total_lengths(self, n_texts: int) -> np.ndarray:
        """Return the total span length for each text."""
        return np.bincount(self.text, self.end - self.start, n_texts).astype(np.int64)

    def to_arrow(self, n_texts: int) -> pa.Array:
        """Convert already merged spans to a column of ``SPANS_TYPE``."""
        ranges = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(self.text, np.arange(n_texts + 1)), ranges
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every sliding window that fits within a single segment."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(flag_run_starts(*columns)), len(columns[0]))


def get_chunk_offsets(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return offsets grouping whole segments into one or more chunks of about ``chunk_size`` elements."""
    return (
        get_run_offsets(offsets[:-1] // chunk_size)
        if len(offsets) > 1
        else np.zeros(2, np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
