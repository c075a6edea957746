"""Remove word sequences that occur in an earlier document, pruning candidates by length doubling.

A window of words (an n-gram) can only be repeated if every shorter window inside it is repeated.
Each level keeps the text segments made up of repeated windows, and the next level searches only
those segments for windows twice as long. Only the first level scans the whole corpus, and the
search stops as soon as no segments remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit
from pyspark.sql.types import StructType

from tillhouse.llm.blocks import (
    Blocks,
    exchange_requests,
    extend_schema,
    partition_into_blocks,
    cogroup_blocks,
    find_duplicate_keys,
    is_duplicate_key,
    merge_block_spans,
    store_blocks,
    map_with_responses,
    append_columns,
)
from tillhouse.llm.columns import (
    AliasedTable,
    repartition_if_small,
    require_positive,
    utf8,
)
from tillhouse.llm.texts import (
    NOT_SPACE,
    SPANS_TYPE,
    Spans,
    TextBatch,
    mix64,
    get_run_offsets,
    get_window_starts,
)

BLOCK_BYTES = 8 * 2**20
_MAX_RANK = 2**63 - 1
_SEGMENT_SCHEMA = (
    "block bigint, row bigint, rank bigint, first_word bigint, text binary"
)
_SPAN_SCHEMA = "block bigint, row bigint, start bigint, end bigint"


def remove_repeated_windows(
    docs_df: DataFrame,
    window: int = 13,
    first_length: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization. The length doubles from
    ``first_length`` at each level, capped at ``window``. All matching uses the original input.

    Returns the text column with those words removed, plus ``n_words`` (before removal), ``n_removed``
    and ``removed`` (the removed byte spans). IDs must be integers, and nulls are ordered last. Rows
    with the same ID count as one document and are not deduplicated against each other. Null texts
    and texts shorter than the window are unchanged.
    """
    require_positive(window=window, first_length=first_length, block_bytes=block_bytes)
    aliased = AliasedTable(docs_df)
    corpus = _store_corpus_blocks(aliased, id_column, text_column, block_bytes)
    candidates = _initial_segments(corpus)
    for _, segments in _iter_doubling_levels(candidates, first_length, window):
        candidates = segments

    def remove_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
        words = TextBatch.of(block["text"]).words(NOT_SPACE)
        spans = merge_block_spans(block, matches)
        removed = words.in_bytes(spans)
        return append_columns(
            block,
            kept=pc.if_else(
                block["text"].is_valid(), words.texts.without(removed).to_arrow(), None
            ),
            n_words=np.diff(words.bounds),
            n_removed=spans.total_lengths(block.num_rows),
            removed=removed.to_arrow(block.num_rows),
        )

    passthrough_columns = aliased.rows.drop(aliased.alias(text_column)).columns
    schema = extend_schema(
        corpus.rows,
        passthrough_columns,
        f"kept binary, n_words long, n_removed long, removed {SPANS_TYPE}",
    )
    result_df = cogroup_blocks(
        corpus.rows,
        _find_previously_seen_spans(candidates, window),
        remove_spans,
        schema,
    )
    output_columns = {name: name for name in ("n_words", "n_removed", "removed")}
    return aliased.restore(
        result_df, {text_column: col("kept").cast("string"), **output_columns}
    )


def profile_repeat_lengths(
    docs_df: DataFrame,
    first_length: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the ``documents`` with a repeated window at each ``length``, to help choose a window size.

    The length doubles until no window is repeated. Repeats within a document also count. The counts
    are upper bounds, with a false positive rate of a few unique windows in ten thousand.
    """
    require_positive(first_length=first_length, block_bytes=block_bytes)
    corpus = _initial_segments(
        _store_corpus_blocks(AliasedTable(docs_df), id_column, text_column, block_bytes)
    )
    level_dfs = [corpus.rows.limit(0).select(lit(0).alias("length"), "row")]
    level_dfs += [
        segments.rows.select(lit(length), "row")
        for length, segments in _iter_doubling_levels(corpus, first_length)
    ]
    by_length = reduce(DataFrame.union, level_dfs).groupBy("length")
    return by_length.agg(count_distinct("row").alias("documents"))


def _store_corpus_blocks(
    aliased: AliasedTable, id_column: str, text_column: str, block_bytes: int
) -> Blocks:
    rank = coalesce(aliased[id_column].cast("bigint"), lit(_MAX_RANK))
    ranked_df = repartition_if_small(aliased.rows).withColumns(
        {"rank": rank, "text": utf8(aliased[text_column])}
    )
    return partition_into_blocks(
        ranked_df.drop(aliased.alias(text_column)), "text", block_bytes
    )


def _initial_segments(corpus: Blocks) -> Blocks:
    return Blocks(
        corpus.rows.selectExpr("block", "row", "rank", "0L AS first_word", "text"),
        corpus.size,
    )


def _iter_doubling_levels(
    segments: Blocks, length: int, stop_length: float = np.inf
) -> Iterator[tuple[int, Blocks]]:
    """Yield each doubled length below ``stop_length`` with its repeated segments, until none remain."""
    while segments.size and length < stop_length:
        segments = _find_repeated_segments(segments, length)
        yield length, segments
        length *= 2


def _find_repeated_segments(segments: Blocks, length: int) -> Blocks:
    """Find the maximal subsegments in which every window of ``length`` words is repeated."""
    num_buckets = segments.size

    def get_keys(block: pa.Table) -> np.ndarray:
        return _hash_windows(TextBatch.of(block["text"]), length, lanes=1)[0]

    def extract_segments(block: pa.Table, responses: pa.Table) -> pa.Table:
        is_repeated = is_duplicate_key(get_keys(block), responses, num_buckets)
        words = TextBatch.of(block["text"]).words(NOT_SPACE)
        spans = _merge_windows_into_spans(words.bounds, length, is_repeated)
        source_rows = block.drop_columns("text").take(spans.text)
        return append_columns(
            source_rows,
            first_word=source_rows["first_word"].to_numpy() + spans.start,
            text=words.texts.excerpts(words.in_bytes(spans)),
        )

    responses = find_duplicate_keys(segments, get_keys)
    return store_blocks(
        map_with_responses(
            segments.rows,
            responses,
            extract_segments,
            StructType.fromDDL(_SEGMENT_SCHEMA),
        )
    )


def _find_previously_seen_spans(segments: Blocks, length: int) -> DataFrame:
    """Find the word spans covered by windows that also occur with a smaller ``rank``.

    One half of a window's fingerprint selects its bucket and the other is its key within the bucket.
    Bucket size is constant as the corpus grows, so a window's collision probability stays near 1e-13.
    """
    num_buckets = np.uint64(max(segments.size, 1))

    def build_windows(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        texts = TextBatch.of(block["text"])
        bucket_hash, key = _hash_windows(texts, length, lanes=2)
        offsets = texts.words(NOT_SPACE).bounds
        rank = np.repeat(
            block["rank"].to_numpy(), np.maximum(np.diff(offsets) - length + 1, 0)
        )
        return (
            pa.table(
                {
                    "bucket": (bucket_hash % num_buckets).view(np.int64),
                    "key": key,
                    "rank": rank,
                }
            ),
            offsets,
        )

    def build_requests(block: pa.Table) -> pa.Table:
        return _min_rank_per_key(build_windows(block)[0], ["bucket", "key"])

    def build_responses(requests: pa.Table) -> pa.Table:
        min_ranks = _lookup_ranks(requests["key"], _min_rank_per_key(requests, ["key"]))
        return append_columns(requests.select(["block", "key"]), rank=min_ranks)

    def find_duplicate_spans(block: pa.Table, responses: pa.Table) -> pa.Table:
        windows, offsets = build_windows(block)
        is_duplicate = pc.greater(
            windows["rank"], _lookup_ranks(windows["key"], responses)
        )
        spans = _merge_windows_into_spans(offsets, length, is_duplicate.to_numpy())
        source_rows = block.drop_columns("text").take(spans.text)
        first_word = source_rows["first_word"].to_numpy()
        return append_columns(
            source_rows, start=first_word + spans.start, end=first_word + spans.end
        )

    return map_with_responses(
        segments.rows,
        exchange_requests(segments, build_requests, build_responses),
        find_duplicate_spans,
        StructType.fromDDL(_SPAN_SCHEMA),
    )


def _min_rank_per_key(windows: pa.Table, key_columns: list[str]) -> pa.Table:
    min_ranks = windows.group_by(key_columns, use_threads=False).aggregate(
        [("rank", "min")]
    )
    return min_ranks.rename_columns({"rank_min": "rank"})


def _lookup_ranks(keys: pa.ChunkedArray, min_ranks: pa.Table) -> pa.ChunkedArray:
    return min_ranks["rank"].take(pc.index_in(keys, min_ranks["key"].combine_chunks()))


def _hash_windows(texts: TextBatch, length: int, lanes: int) -> np.ndarray:
    """Return ``lanes`` rows of 64-bit window hashes, each combining the hashes of the window's halves."""
    batch_hashes = []
    for batch in texts.batches():
        words = batch.words(NOT_SPACE)
        hashes, width = words.hashes()[:lanes], 1
        while width < length:
            step = min(width, length - width)
            hashes = mix64(hashes[:, :-step] + np.uint64(width)) + hashes[:, step:]
            width = width + step
        batch_hashes.append(
            hashes.take(get_window_starts(words.bounds, length), axis=1)
        )
    return np.concatenate(batch_hashes, axis=1)


def _merge_windows_into_spans(
    offsets: np.ndarray, length: int, mask: np.ndarray
) -> Spans:
    """Merge each run of consecutive windows selected by ``mask`` into one word span."""
    starts = get_window_starts(offsets, length)[mask]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    run_offsets = get_run_offsets(starts - np.arange(len(starts)), text_indices)
    text_indices = text_indices[run_offsets[:-1]]
    first = starts[run_offsets[:-1]]
    last = starts[run_offsets[1:] - 1]
    return Spans(
        text_indices,
        first - offsets[text_indices],
        last + length - offsets[text_indices],
    )
