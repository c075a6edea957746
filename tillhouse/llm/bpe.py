"""Byte-level BPE that tokenizes each distinct word in the corpus only once.

Texts are split into words (pre-tokens) and dictionary-encoded: each block stores its distinct words
and the dictionary index (slot) of every occurrence. The words from all blocks are shuffled by word
and tokenized once each. Their token ids are then joined back to the slots to reassemble each text in
order. Decoding looks up each id in a table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, coalesce, get, lit, transform

from tillhouse.llm.blocks import (
    BlockIdAllocator,
    Blocks,
    exchange_requests,
    extend_schema,
    store_blocks,
    get_bucket_count,
    release_unused_memory,
    map_with_responses,
    append_columns,
)
from tillhouse.llm.columns import (
    AliasedTable,
    repartition_if_small,
    require_positive,
    utf8,
)
from tillhouse.llm.pretokens import SPLIT_PATTERN, split_words
from tillhouse.llm.texts import TextBatch, lengths_to_offsets, get_run_offsets

BLOCK_BYTES = 16 * 2**20


class Vocabulary(NamedTuple):
    """Token ranks, which also serve as token ids, and the pre-tokenization regex that matches words."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, file_name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file of Base64 tokens and ranks. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, file_name
        )
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the text column and replace it with ``token_ids``. No special tokens are used.

    Null or empty text yields an empty array. Rows are encoded independently, so they need no id and may
    be duplicates. Invalid UTF-8 bytes are treated as symbols and survive a round trip. If ``packed`` is
    set, ``packed_ids`` also holds the ids as little-endian unsigned 32-bit integers for training loaders.
    """
    require_positive(block_bytes=block_bytes)
    if missing := [
        value for value in range(256) if bytes([value]) not in vocabulary.ranks
    ]:
        raise ValueError(f"the vocabulary has no token for the bytes {missing}")
    aliased = AliasedTable(docs_df)
    passthrough_columns = aliased.rows.drop(aliased.alias(text_column)).columns
    texts_df = repartition_if_small(aliased.rows).select(
        *passthrough_columns, utf8(aliased[text_column]).alias("text")
    )
    corpus = store_blocks(_split_into_words(texts_df, vocabulary.pattern, block_bytes))
    dictionaries = Blocks(
        corpus.rows.select("block", "words").filter("words IS NOT NULL"), corpus.size
    )

    def assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids_by_slot = responses.sort_by("slot")["ids"].combine_chunks()
        columns = {"token_ids": [], "packed_ids": []}
        for batch in TextBatch.of(block["slots"]).batches():
            slots, offsets = _from_varints(batch)
            ids_per_word = ids_by_slot.take(slots)
            ids = ids_per_word.flatten()
            offsets = ids_per_word.offsets.to_numpy()[offsets].astype(np.int64)
            columns["token_ids"].append(pa.ListArray.from_arrays(offsets, ids))
            packed_bytes = ids.to_numpy().astype("<i4", copy=False).view(np.uint8)
            columns["packed_ids"].append(
                TextBatch(packed_bytes, 4 * offsets).to_arrow()
            )
        return append_columns(
            block,
            **{name: pa.chunked_array(chunks) for name, chunks in columns.items()},
        )

    output_types = {
        "token_ids": "array<int>",
        **({"packed_ids": "binary"} if packed else {}),
    }
    schema = extend_schema(
        texts_df, passthrough_columns, ", ".join(map(" ".join, output_types.items()))
    )
    encoded_df = map_with_responses(
        corpus.rows.drop("words"),
        _tokenize_distinct_words(dictionaries, vocabulary.ranks),
        assemble_token_ids,
        schema,
    )
    return aliased.restore(encoded_df, {name: name for name in output_types})


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Replace the token ids with their decoded bytes. Cast the result to a string to get the text.

    A null or empty array yields empty bytes. A null or unknown id yields the replacement character.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    token_bytes = pa.array(
        [list(map(tokens_by_id.get, range(max(tokens_by_id) + 1)))],
        pa.list_(pa.binary()),
    )
    lookup_df = df.sparkSession.createDataFrame(pa.table({"token_bytes": token_bytes}))
    # The lookup table's size depends on the vocabulary, not the corpus, so send it to every task as an
    # array indexed by id and resolve each row's ids locally, preserving their order.
    aliased = AliasedTable(df)
    joined_df = aliased.rows.withColumn("token_bytes", lookup_df.scalar())
    tokens = transform(
        aliased[ids_column],
        lambda token_id: get("token_bytes", token_id).cast("string"),
    )
    decoded = coalesce(
        array_join(tokens, "", "\N{REPLACEMENT CHARACTER}"), lit("")
    ).cast("binary")
    decoded_df = joined_df.withColumn("decoded", decoded).drop(
        aliased.alias(ids_column)
    )
    return aliased.restore(decoded_df, {output_column: "decoded"})


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word's bytes as token ids by repeatedly merging the lowest-ranked pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, merge_heap = len(word), []
    # Segments form a linked list indexed by start offset. An end of 0 marks one that was merged away.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def push_candidate(start: int, stop: int) -> None:
        if (rank := ranks.get(word[start:stop])) is not None:
            heappush(merge_heap, (rank, start, stop))

    for start in range(size - 1):
        push_candidate(start, start + 2)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = ends[start]
        if 0 < middle < size and ends[middle] == stop:
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if start:
                push_candidate(prev_starts[start], stop)
            if stop < size:
                push_candidate(start, ends[stop])
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def _split_into_words(texts_df: DataFrame, pattern: str, block_bytes: int) -> DataFrame:
    """Replace ``text`` with its word ``slots``. Each block's first row holds the ``words`` dictionary."""
    buckets = get_bucket_count(texts_df.sparkSession)

    def slice_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        allocator = BlockIdAllocator(block_bytes, buckets)
        for batch in batches:
            block_ids = allocator.place(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            yield from (
                (block_ids[start], batch[start:end])
                for start, end in pairwise(get_run_offsets(block_ids))
            )

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, slices in groupby(slice_by_block(batches), itemgetter(0)):
            block = pa.Table.from_batches(batch for _, batch in slices)
            words, slots = _dictionary_encode_words(block["text"], pattern)
            words_column = pa.ListArray.from_arrays(
                [0, *[None] * (block.num_rows - 1), len(words)], words
            )
            block = append_columns(
                block,
                block=np.full(block.num_rows, block_id),
                slots=slots,
                words=words_column,
            )
            yield from release_unused_memory(block.drop_columns("text")).to_batches()

    added_ddl = "block bigint, slots binary, words array<binary>"
    return texts_df.mapInArrow(
        pretokenize, extend_schema(texts_df, texts_df.drop("text").columns, added_ddl)
    )


def _dictionary_encode_words(
    texts: pa.ChunkedArray, pattern: str
) -> tuple[pa.Array, pa.Array]:
    encoded_batches, word_counts = [], []
    for batch in TextBatch.of(texts).batches():
        words, counts = split_words(batch, pattern)
        encoded_batches.append(words.dictionary_encode())
        word_counts.append(counts)
    # Add the empty word so that even a block of empty texts sends a request and gets a response.
    *encoded_batches, sentinel = (
        pa.chunked_array([*encoded_batches, pa.array([b""]).dictionary_encode()])
        .unify_dictionaries()
        .chunks
    )
    words, batch_codes = sentinel.dictionary, [
        batch.indices.to_numpy() for batch in encoded_batches
    ]

    # The most frequent words get the lowest slots, which have the shortest varint encodings.
    frequencies = pa.table(
        {
            "uses": sum(
                np.bincount(codes, minlength=len(words)) for codes in batch_codes
            ),
            "word": words,
        }
    )
    order = pc.sort_indices(
        frequencies, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    slot_by_code = np.argsort(order).astype(np.int32)
    slots = [
        _to_varints(slot_by_code[codes], lengths_to_offsets(counts)).to_arrow()
        for codes, counts in zip(batch_codes, word_counts)
    ]
    return words.take(order), pa.concat_arrays(slots)


def _tokenize_distinct_words(
    dictionaries: Blocks, ranks: Mapping[bytes, int]
) -> DataFrame:
    """Return responses with the token ``ids`` for each ``slot``. All requests for a word share a bucket."""
    buckets = dictionaries.size

    def build_requests(block: pa.Table) -> pa.Table:
        words = block["words"].combine_chunks().flatten()
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.int64
        )
        return pa.table(
            {"bucket": hashes % buckets, "slot": np.arange(len(words)), "word": words}
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        words = requests["word"].combine_chunks().dictionary_encode()
        ids = [
            merge_word(word, ranks)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(ids, pa.list_(pa.int32())).take(words.indices)
        return append_columns(requests.select(["block", "slot"]), ids=ids)

    return exchange_requests(dictionaries, build_requests, handle_requests)


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> TextBatch:
    """Encode integer lists as varints: seven bits per byte, low bits first, plus a continuation bit."""
    byte_offsets = lengths_to_offsets(
        sum(
            (values >= 2**bits for bits in (7, 14, 21, 28)),
            np.ones(len(values), np.int8),
        )
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return TextBatch(data, byte_offsets[offsets])


def _from_varints(encoded: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    last_positions = np.flatnonzero(encoded.data < 128)
    values = encoded.data[last_positions].astype(np.int32)
    pending = np.arange(len(last_positions))
    for lookback in range(1, 5):
        pending = pending[encoded.data[last_positions[pending] - lookback] > 127]
        values[pending] = (
            values[pending] << 7
            | encoded.data[last_positions[pending] - lookback] & 127
        )
    return values, np.searchsorted(last_positions, encoded.bounds)
