"""Exact substring deduplication using suffix arrays over partitions of the corpus.

A suffix array of the whole corpus is too large for one task, and most of it would contain no
repeats. Instead, each window is assigned an anchor: the minimum hash of its shorter substrings (a
minimizer). Equal windows have equal anchors, and consecutive windows sharing one form a segment.

1. Segments with a unique anchor cannot contain a repeat and are filtered out.
2. Identical segments are counted and deduplicated.
3. Segments are grouped by anchor, and ``bwt`` searches many anchors' segments for repeats at once.
4. Skewed anchors, with too many distinct segments for one index, are processed recursively with
   longer anchors. Once the anchor length equals the window length, each anchor has one segment.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import stage
from tillhouse.llm.blocks import (
    Blocks,
    extend_schema,
    partition_into_blocks,
    cogroup_blocks,
    find_duplicate_keys,
    is_duplicate_key,
    releasing_shuffles,
    merge_block_spans,
    map_with_responses,
    append_columns,
)
from tillhouse.llm.bwt import repeated_spans
from tillhouse.llm.columns import (
    AliasedTable,
    repartition_if_small,
    require_positive,
    utf8,
)
from tillhouse.llm.texts import (
    SPANS_TYPE,
    Spans,
    TextBatch,
    get_chunk_offsets,
    concat_ranges,
    get_run_offsets,
    flag_run_starts,
)

BLOCK_BYTES = 8 * 2**20
INDEX_BYTES = 2**20
_LONG_SEGMENT_BYTES = 1024
_HASH_BATCH_SIZE = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15
_SEGMENT_SCHEMA = (
    "block bigint, row bigint, offset bigint, copies bigint, anchor bigint, text binary"
)
_SEGMENT_KEY = ["anchor", "digest"]


def remove_repeated_bytes(
    docs_df: DataFrame,
    min_bytes: int = 200,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first, whether they are in different rows or overlap
    within one row. A duplicate row therefore loses all its text unless it is shorter than
    ``min_bytes``. Matches never cross row boundaries and use the original input. IDs are ignored.

    Adds ``n_bytes`` (before removal), ``n_removed``, ``removed`` (the maximal removed spans) and
    ``kept_bytes`` (the exact remaining bytes). The text column is replaced by the remaining bytes,
    minus any partial UTF-8 characters. A null text stays null and has zero bytes. Each suffix array
    covers at most 1.5 times ``index_bytes``.
    """
    require_positive(
        min_bytes=min_bytes, block_bytes=block_bytes, index_bytes=index_bytes
    )
    aliased = AliasedTable(docs_df)
    encoded_df = repartition_if_small(aliased.rows).withColumn(
        "text", utf8(aliased[text_column])
    )
    corpus = partition_into_blocks(
        encoded_df.drop(aliased.alias(text_column)), "text", block_bytes
    )
    texts = Blocks(
        corpus.rows.selectExpr("block", "row", "1L AS copies", "text"), corpus.size
    )
    anchor_lengths = sorted(
        {max(1, min_bytes * 2 // 5), max(1, min_bytes * 9 // 10), min_bytes}
    )
    with releasing_shuffles(docs_df.sparkSession):
        matches_df = _find_repeated_spans(texts, min_bytes, anchor_lengths, index_bytes)

    def remove_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
        texts = TextBatch.of(block["text"])
        removed = merge_block_spans(block, matches)
        valid_utf8 = texts.without(_align_to_utf8_boundaries(texts, removed)).to_arrow()
        return append_columns(
            block,
            kept=pc.if_else(block["text"].is_valid(), valid_utf8, None),
            n_bytes=np.diff(texts.bounds),
            n_removed=removed.total_lengths(texts.size),
            removed=removed.to_arrow(texts.size),
            kept_bytes=texts.without(removed).to_arrow(),
        )

    added_fields = f"kept binary, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept_bytes binary"
    passthrough_columns = aliased.rows.drop(aliased.alias(text_column)).columns
    result_df = cogroup_blocks(
        corpus.rows,
        matches_df,
        remove_spans,
        extend_schema(corpus.rows, passthrough_columns, added_fields),
    )
    output_columns = {
        name: name for name in ("n_bytes", "n_removed", "removed", "kept_bytes")
    }
    return aliased.restore(
        result_df, {text_column: col("kept").cast("string"), **output_columns}
    )


def _find_repeated_spans(
    texts: Blocks, length: int, anchor_lengths: list[int], index_bytes: int
) -> DataFrame:
    """Find repeated spans (``block``, ``row``, ``start``, ``end``), counting each text ``copies`` times."""
    candidates_df = _find_candidate_segments(
        texts, length, anchor_lengths[0]
    ).withColumn("digest", xxhash64("text"))
    candidates_df = stage(candidates_df)
    segments_df = stage(
        candidates_df.groupBy(*_SEGMENT_KEY, "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    anchor_sizes_df = segments_df.groupBy("anchor").agg(
        F.sum(octet_length("text")).alias("load")
    )
    skewed_anchors_df = stage(anchor_sizes_df.filter(col("load") > index_bytes))

    # Segments overlap, so their total size can exceed the block size by this factor.
    num_buckets = max(texts.size, 1) * (
        2 * length // (length - anchor_lengths[0] + 2) + 1
    )
    if len(anchor_lengths) == 1 or skewed_anchors_df.isEmpty():
        repeats_df = _find_repeats_with_index(
            segments_df, length, num_buckets, index_bytes
        )
    else:
        non_skewed, skewed = (
            lookup(segments_df, skewed_anchors_df, ["anchor"], how, anchor_sizes_df)
            for how in ("anti", "semi")
        )
        skewed = partition_into_blocks(skewed, "text", index_bytes)
        skewed_texts = Blocks(
            skewed.rows.select("block", "row", "copies", "text"), skewed.size
        )
        skewed_spans = _find_repeated_spans(
            skewed_texts, length, anchor_lengths[1:], index_bytes
        ).groupBy("row")
        skewed_spans = skewed_spans.agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        repeats_df = _find_repeats_with_index(
            non_skewed, length, num_buckets, index_bytes
        ).union(
            skewed.rows.join(skewed_spans.hint("merge"), "row").select(
                *_SEGMENT_KEY, "spans"
            )
        )

    occurrences_df = candidates_df.select(*_SEGMENT_KEY, "block", "row", "offset")
    return (
        lookup(
            occurrences_df,
            stage(repeats_df),
            _SEGMENT_KEY,
            counts=segments_df.select(*_SEGMENT_KEY, "copies"),
        )
        .select("block", "row", "offset", inline("spans"))
        .selectExpr(
            "block", "row", "offset + start AS start", "offset + `end` AS `end`"
        )
    )


def _find_candidate_segments(
    texts: Blocks, length: int, anchor_length: int
) -> DataFrame:
    """Return every segment that may contain a repeated window, with its ``offset`` in its ``row``."""
    num_buckets = texts.size

    def get_keys(block: pa.Table) -> np.ndarray:
        spans, anchors = _find_anchored_spans(
            TextBatch.of(block["text"]), length, anchor_length
        )
        return np.append(anchors, anchors[block["copies"].to_numpy()[spans.text] > 1])

    def extract_segments(block: pa.Table, responses: pa.Table) -> pa.Table:
        batch = TextBatch.of(block["text"])
        spans, anchors = _find_anchored_spans(batch, length, anchor_length)
        # Periodic text produces runs of the same anchor. Merge their spans into one segment.
        run_offsets = get_run_offsets(
            spans.text, anchors, spans.start // _LONG_SEGMENT_BYTES
        )
        is_candidate = is_duplicate_key(
            anchors[run_offsets[:-1]], responses, num_buckets
        )
        first = run_offsets[:-1][is_candidate]
        last = run_offsets[1:][is_candidate] - 1
        segments = Spans(spans.text[first], spans.start[first], spans.end[last])
        source_rows = block.drop_columns("text").take(segments.text)
        return append_columns(
            source_rows,
            offset=segments.start,
            anchor=anchors[first],
            text=batch.excerpts(segments),
        )

    return map_with_responses(
        texts.rows,
        find_duplicate_keys(texts, get_keys),
        extract_segments,
        StructType.fromDDL(_SEGMENT_SCHEMA),
    )


def _find_anchored_spans(
    texts: TextBatch, length: int, anchor_length: int
) -> tuple[Spans, np.ndarray]:
    """For each anchor position, return the span of the windows that share it and the anchor's hash."""
    run_starts, anchors = _compute_minimizers(texts.data, length, anchor_length)
    text_indices = np.flatnonzero(np.diff(texts.bounds) >= length)
    first_window = texts.bounds[text_indices]
    last_window = texts.bounds[text_indices + 1] - length
    first, last = (
        np.searchsorted(run_starts, window, "right") - 1
        for window in (first_window, last_window)
    )
    run_indices = concat_ranges(first, last - first + 1)
    text_indices = np.repeat(text_indices, last - first + 1)
    start = np.maximum(run_starts[run_indices], texts.bounds[text_indices])
    end = np.minimum(
        np.append(run_starts[1:], len(texts.data))[run_indices] - 1 + length,
        texts.bounds[text_indices + 1],
    )
    return (
        Spans(
            text_indices,
            start - texts.bounds[text_indices],
            end - texts.bounds[text_indices],
        ),
        anchors[run_indices],
    )


def _compute_minimizers(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes position, and its hash at each."""
    size = _HASH_BATCH_SIZE + length
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(size, dtype=np.uint32)
    position_mask = np.uint32(2 ** size.bit_length() - 1)
    results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[offset : offset + size - 1]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * inverse_powers[: len(prefix_sums) - anchor_length]
        minima = (hashes >> 32).astype(np.uint32) & ~position_mask | positions[
            : len(hashes)
        ]
        width = 1
        while (step := min(width, length - anchor_length + 1 - width)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(flag_run_starts(minima))
        anchor_positions = (minima[run_starts] & position_mask).astype(np.int64)
        results.append(
            np.stack(
                [
                    offset + run_starts,
                    offset + anchor_positions,
                    hashes[anchor_positions].view(np.int64),
                ]
            )
        )
    run_starts, anchor_positions, hashes = np.concatenate(results, axis=1)
    is_new_anchor = flag_run_starts(anchor_positions)
    return run_starts[is_new_anchor], hashes[is_new_anchor]


def _find_repeats_with_index(
    segments_df: DataFrame, length: int, num_buckets: int, index_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each segment, omitting segments that have none."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("anchor")
        anchor_offsets = get_run_offsets(bucket["anchor"].to_numpy())
        chunk_offsets = anchor_offsets[
            get_chunk_offsets(
                TextBatch.of(bucket["text"]).bounds[anchor_offsets],
                -(-index_bytes // 2),
            )
        ]
        return pa.concat_tables(
            search_chunk(bucket[start:end]) for start, end in pairwise(chunk_offsets)
        )

    def search_chunk(chunk: pa.Table) -> pa.Table:
        texts = TextBatch.of(chunk["text"])
        duplicate_indices = np.flatnonzero(chunk["copies"].to_numpy() > 1)
        full_spans = Spans(
            duplicate_indices,
            np.zeros_like(duplicate_indices),
            np.diff(texts.bounds)[duplicate_indices],
        )
        spans = repeated_spans(texts, length).plus(full_spans).merged()
        result = append_columns(
            chunk.select(_SEGMENT_KEY), spans=spans.to_arrow(texts.size)
        )
        return result.take(np.unique(spans.text))

    bucketed_df = segments_df.withColumn(
        "share", pmod(xxhash64("anchor"), lit(num_buckets))
    )
    return bucketed_df.groupBy("share").applyInArrow(
        search_bucket, f"anchor bigint, digest bigint, spans {SPANS_TYPE}"
    )


def _align_to_utf8_boundaries(texts: TextBatch, spans: Spans) -> Spans:
    """Expand the spans so that both ends fall on UTF-8 character boundaries."""
    is_continuation = np.append(texts.data >> 6 == 0b10, False)
    is_continuation[texts.bounds] = False
    offset = texts.bounds[spans.text]
    start = spans.start
    end = spans.end
    for _ in range(3):
        start = start - is_continuation[offset + start]
        end = end + is_continuation[offset + end]
    return Spans(spans.text, start, end).merged()
