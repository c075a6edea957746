"""Pre-tokenization: split texts into the words (pre-tokens) within which BPE merges bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tillhouse.llm.texts import TextBatch, lengths_to_offsets

#: The standard byte-level BPE split: English contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE, _LETTER, _NUMBER, _SIGN = range(1, 5)
_CHARACTER_CLASSES = {_WHITE_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}
# Separates the texts in a batch. Decoding never produces this lone surrogate.
_TEXT_SEPARATOR = "\ud800"


def split_words(texts: TextBatch, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all pattern matches as bytes, and the match count per text. Invalid UTF-8 bytes count as symbols."""
    decoded = [
        text.decode(errors="surrogateescape")
        for text in texts.between(texts.bounds[:-1], texts.bounds[1:])
    ]
    if pattern == SPLIT_PATTERN:
        starts = _find_default_word_starts(decoded)
        words = TextBatch(texts.data, np.append(starts, len(texts.data))).to_arrow()
        return words, np.diff(np.searchsorted(starts, texts.bounds))
    matches = [
        [match[0] for match in regex.finditer(pattern, text)] for text in decoded
    ]
    words = [
        word.encode(errors="surrogateescape")
        for text_matches in matches
        for word in text_matches
    ]
    return pa.array(words, pa.binary()), np.int64(list(map(len, matches)))


def _find_default_word_starts(texts: list[str]) -> np.ndarray:
    """Find the byte offsets of ``SPLIT_PATTERN`` matches from adjacent characters, much faster than the regex."""
    joined = _TEXT_SEPARATOR.join(["", *texts, "", ""])
    code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    class_table, width_table = _build_character_tables(
        np.flatnonzero(np.bincount(code_points))
    )
    char_classes = class_table.take(code_points)
    is_start = char_classes != np.roll(char_classes, 1)

    # The last whitespace character before a word is its own pre-token, except a space, which prefixes the word.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE_SPACE) & (char_classes[1:] > _WHITE_SPACE)
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = True, code_points[
        last_whitespace
    ] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches_suffix = code_points[
            apostrophes[:, None] + 1 + np.arange(len(suffix))
        ] == list(map(ord, suffix))
        contraction_starts = apostrophes[matches_suffix.all(axis=1)]
        (
            is_start[contraction_starts + 1],
            is_start[contraction_starts + 1 + len(suffix)],
        ) = (False, True)
    return lengths_to_offsets(width_table.take(code_points))[
        np.flatnonzero(is_start & (char_classes > 0))
    ]


def _build_character_tables(code_points: np.ndarray) -> np.ndarray:
    """Build lookup tables of character class and byte width by code point. The text separator maps to 0.

    Classes come from tiktoken's matcher, because another Unicode version would split new letters differently.
    """
    class_table, width_table = tables = np.zeros((2, code_points[-1] + 1), np.uint8)
    code_points = code_points[code_points != ord(_TEXT_SEPARATOR)]
    class_table[code_points], width_table[code_points] = _SIGN, [
        len(chr(code_point).encode(errors="surrogateescape"))
        for code_point in code_points
    ]
    valid_chars = "".join(map(chr, code_points)).encode(errors="ignore").decode()
    byte_ranks = {bytes([value]): value for value in range(256)}
    for char_class, pattern in _CHARACTER_CLASSES.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            list(map(ord, bytes(matcher.encode_ordinary(valid_chars)).decode()))
        ] = char_class
    return tables
