"""SimHash near-duplicate detection, based on the Hamming distance between 64-bit fingerprints.

If the bits are split into ``max_distance + 1`` blocks, two fingerprints within that distance match
on at least one block. Only fingerprints that share a block are therefore compared (Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007). Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size without missing any match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    struct,
    xxhash64,
)

from tillhouse.cluster.distribution import count_rows_per_key, lookup
from tillhouse.cluster.scratch import stage
from tillhouse.llm.columns import (
    AliasedTable,
    map_texts,
    repartition_if_small,
    require_positive,
)
from tillhouse.llm.texts import (
    NOT_SPACE,
    TextBatch,
    lengths_to_offsets,
    get_chunk_offsets,
    get_parent_indices,
    concat_ranges,
)
from tillhouse.operators.components import connected_components

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COMPARISONS_PER_BATCH = 2**16
_BUCKET_KEY = ["mask", "bits"]


class SimHashSettings(NamedTuple):
    """Similarity and search settings for near-duplicate detection."""

    shingle_words: int = 3
    max_distance: int = 3
    #: Maximum number of fingerprints compared pairwise in one bucket. Does not affect the result.
    bucket_size: int = 1024


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "bigint",
        text,
    )


def near_duplicate_groups(
    docs_df: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Rows are matched on text only, so rows with the same ID can be in different groups. Empty and
    null texts are duplicates of each other. A group with only null IDs has a null ``component_id``.
    """
    fingerprints_df = _with_fingerprints(
        AliasedTable(docs_df), settings, id_column, text_column
    )
    groups_df = _group_fingerprints(fingerprints_df, settings)
    groups_df = stage(
        groups_df.selectExpr("fingerprint", "copies", "leader.id AS component_id")
    )
    counts_df = groups_df.select("fingerprint", "copies")
    assigned_df = lookup(
        fingerprints_df, groups_df.drop("copies"), ["fingerprint"], counts=counts_df
    )
    return assigned_df.select(
        col("leader.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then arbitrarily.
    """
    aliased = AliasedTable(docs_df)
    leaders_df = _group_fingerprints(
        _with_fingerprints(aliased, settings, id_column, text_column), settings
    ).filter("leads")
    distinct_df = aliased.rows.withColumn(
        "key", _key(aliased, id_column, text_column)
    ).dropDuplicates(["key"])
    return aliased.restore(
        distinct_df.join(leaders_df.select("leader.key"), "key", "semi"), {}
    )


def _key(aliased: AliasedTable, id_column: str, text_column: str) -> Column:
    return concat_ws(":", xxhash64(aliased[text_column]), aliased[id_column])


def _with_fingerprints(
    aliased: AliasedTable, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``leader`` sort key. The smallest key represents its group."""
    require_positive(bucket_size=settings.bucket_size)
    if not 0 <= settings.max_distance < 64:
        raise ValueError(
            f"max_distance must be from 0 to 63, got {settings.max_distance}"
        )
    doc_id = aliased[id_column]
    key = _key(aliased, id_column, text_column)
    sort_key = struct(
        doc_id.isNull().alias("nameless"), doc_id.alias("id"), key.alias("key")
    )
    simhash = fingerprint(aliased[text_column], settings.shingle_words)
    return stage(
        repartition_if_small(aliased.rows).select(
            simhash.alias("fingerprint"), sort_key.alias("leader")
        )
    )


def _group_fingerprints(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row count (``copies``) and group ``leader``.

    ``leads`` is true for the fingerprint of the group's representative row.
    """
    row_count = count("*").alias("copies")
    min_leader = F.min("leader").alias("leader")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(row_count, min_leader)
    )
    components_df = connected_components(
        _build_similarity_edges(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    members_df = stage(components_df.join(distinct_df, "fingerprint"))
    groups_df = stage(
        members_df.groupBy("component")
        .agg(row_count, min_leader)
        .withColumnRenamed("leader", "first")
    )
    with_leader_df = lookup(
        members_df,
        groups_df.drop("copies"),
        ["component"],
        counts=groups_df.drop("first"),
    )
    return distinct_df.join(
        with_leader_df.select("fingerprint", "first"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "copies",
        "coalesce(first = leader, true) AS leads",
        "coalesce(first, leader) AS leader",
    )


def _build_similarity_edges(
    distinct_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build edges (``low``, ``high``) with the same connected components as all near-duplicate pairs."""
    max_distance = settings.max_distance

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["members"]).to_numpy()
            )
            for start, end in pairwise(
                get_chunk_offsets(offsets, _COMPARISONS_PER_BATCH)
            ):
                chunk = members[offsets[start] : offsets[end]]
                roots = chunk[
                    _find_component_roots(
                        chunk, offsets[start : end + 1] - offsets[start], max_distance
                    )
                ]
                yield pa.record_batch(
                    {"low": roots[roots != chunk], "high": chunk[roots != chunk]}
                )

    buckets = reduce(DataFrame.union, _bounded_buckets(distinct_df, settings)).groupBy(
        *_BUCKET_KEY
    )
    candidates_df = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return (
        candidates_df.select("members")
        .mapInArrow(verify_candidates, "low bigint, high bigint")
        .distinct()
    )


def _bounded_buckets(
    distinct_df: DataFrame, settings: SimHashSettings
) -> Iterator[DataFrame]:
    """Bucket fingerprints by their ``bits`` under a ``mask``, so every near-duplicate pair shares a bucket."""
    entries_df, masks = distinct_df.selectExpr("fingerprint", "0L AS mask"), [0]
    while masks:
        extended_masks = (
            f"{mask}L, array({_extend_mask_sql(mask, settings.max_distance + 1)})"
            for mask in masks
        )
        entries_df = entries_df.selectExpr(
            "fingerprint", f"explode(map({', '.join(extended_masks)})[mask]) AS mask"
        )
        entries_df = entries_df.withColumn("bits", expr("fingerprint & mask"))
        should_split = f"count > {settings.bucket_size} AND bit_count(~mask) > {settings.max_distance}"
        oversized_df = stage(
            count_rows_per_key(entries_df, _BUCKET_KEY).filter(should_split)
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if not masks:
            yield entries_df
            return
        yield lookup(
            entries_df, oversized_df.drop("count"), _BUCKET_KEY, "anti", oversized_df
        )
        entries_df = stage(
            lookup(
                entries_df,
                oversized_df.drop("count"),
                _BUCKET_KEY,
                "semi",
                oversized_df,
            )
        )


def _extend_mask_sql(mask: int, num_blocks: int) -> str:
    """Split the unset bits round-robin into blocks and return the mask plus each block as SQL literals."""
    unset_bits = [
        bit
        for bit in (*(2**position for position in range(63)), -(2**63))
        if not mask & bit
    ]
    return ", ".join(
        f"{mask + sum(unset_bits[block::num_blocks])}L" for block in range(num_blocks)
    )


def _find_component_roots(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each bucket and return the smallest index in each member's component."""
    members = members.view(np.uint64)
    roots = np.arange(len(members))
    left = np.arange(len(members))
    num_following = np.repeat(offsets[1:], np.diff(offsets)) - left - 1
    for gap in range(1, int(num_following.max(initial=0)) + 1):
        left = left[num_following[left] >= gap]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + gap]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + gap]]):
            root_pairs = np.stack([roots[matches], roots[matches + gap]])
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    words = texts.ascii_lower().words(NOT_SPACE)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    delimited = TextBatch.of(
        pc.binary_join_element_wise(words.to_arrow(), empty, space)
    )
    shingle_lengths = np.minimum(np.diff(words.bounds), shingle_words)
    shingle_counts = np.diff(words.bounds) - shingle_lengths + (shingle_lengths > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = delimited.between(
        delimited.bounds[starts],
        delimited.bounds[starts + np.repeat(shingle_lengths, shingle_counts)] - 1,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Deriving bit counts from byte histograms is eight times less work than counting bits directly.
    bin_offsets = get_parent_indices(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=texts.size * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
