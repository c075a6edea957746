"""Benchmark decontamination: remove benchmark passages from training texts in a shuffle-free scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, when

from tillhouse.cluster.scratch import stage
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.columns import (
    AliasedTable,
    map_texts,
    repartition_if_small,
    require_positive,
    utf8,
)
from tillhouse.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Spans,
    TextBatch,
    get_parent_indices,
    get_run_offsets,
)

AUTOMATON_BYTES = 2 * 2**20
_MATCH_FIELDS = f"hits: {SPANS_TYPE}, item_ids: array<string>, longest_match: bigint"
_RESULT_TYPE = f"struct<{_MATCH_FIELDS}, n_words: bigint, n_hit: bigint, removed: {SPANS_TYPE}, kept: binary>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    text_column: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove every word sequence that a text shares with a benchmark item (``item_id``, ``text``).

    A sequence matches if it has at least ``min_words`` words or covers at least the fraction
    ``min_coverage`` of its item. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A to Z lower-cased. All matching is done against the original text.

    Returns the cleaned text column along with ``n_words`` (before removal), ``n_hit``, ``removed``
    (the removed byte spans), ``item_ids`` (as sorted strings) and ``longest_match`` (in words; 0 if
    nothing matches). A null text stays null, and rows are processed independently. Items without words
    match nothing, item ids are deduplicated, and matches of items with a null id are removed but not listed.

    Tasks receive one automaton at a time, built from at most ``automaton_bytes`` of items or from a
    single oversized item. Each additional automaton costs one more pass over the texts but does not
    change the result. An automaton needs about 100x its input size in memory to build, and 10x once built.
    """
    require_positive(
        min_words=min_words, min_coverage=min_coverage, automaton_bytes=automaton_bytes
    )
    aliased = AliasedTable(docs)
    text = aliased[text_column]
    df = repartition_if_small(aliased.rows)
    df = df.withColumn(
        "found", expr("struct(array(), array(), 0)").cast(f"struct<{_MATCH_FIELDS}>")
    )
    for batch_index, batch in enumerate(
        _batch_items_by_size(benchmark, automaton_bytes)
    ):
        if batch_index:
            df = stage(df.withColumn("found", col("found").dropFields("kept")))
        matcher = _Matcher(batch, min_words, Fraction(str(min_coverage)))
        df = df.withColumn(
            "found", map_texts(matcher.findings, _RESULT_TYPE, text, col("found"))
        )

    cleaned_text = when(
        col("found.n_hit") > 0, col("found.kept").cast("string")
    ).otherwise(text.cast("string"))
    outputs = {
        name: f"found.{name}"
        for name in ("n_words", "n_hit", "removed", "item_ids", "longest_match")
    }
    return aliased.restore(df, {text_column: cleaned_text, **outputs})


def _batch_items_by_size(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more batches, fetching about one batch at a time to the driver."""
    aliased = AliasedTable(benchmark)
    items = aliased.rows.select(
        aliased["item_id"].cast("string").alias("id"),
        utf8(aliased["text"]).alias("text"),
    )
    items = items.filter("length(text) > 0")
    ((total_bytes,),) = items.agg(F.sum(length("text"))).collect()
    if (total_bytes or 0) <= max_bytes:
        yield items.collect()
        return
    batch, batch_bytes = [], 0
    for item in (
        items.distinct()
        .repartition(ceil(total_bytes / max_bytes), "id", "text")
        .toLocalIterator()
    ):
        if batch and batch_bytes + len(item.text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item.text)
    yield batch


class _Matcher:
    """A suffix automaton over a batch of benchmark items, with its vocabulary and item id lookup."""

    def __init__(
        self, items: Sequence[Row], min_words: int, min_coverage: Fraction
    ) -> None:
        texts = TextBatch.of(pa.array([item.text for item in items], pa.binary()))
        words = texts.ascii_lower().words(ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.to_arrow())
        sequences = pa.ListArray.from_arrays(words.bounds, encoded.indices).to_pylist()
        window_lengths = [
            min(min_words, ceil(min_coverage * len(sequence))) for sequence in sequences
        ]
        self._ids = [item.id for item in items]
        self._vocabulary = encoded.dictionary
        self._shortest = min(filter(None, window_lengths), default=min_words)
        self._automaton = SuffixAutomaton(sequences, window_lengths)

    def findings(self, texts: TextBatch, previous: pa.StructArray) -> pa.StructArray:
        """Return each text's matches, merged with those of ``previous`` passes, and its cleaned text."""
        words = texts.ascii_lower().words(ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        longest_match = previous.field("longest_match").to_pylist()
        matches, windows_by_text = [], defaultdict(set)
        for text_index, start, end in self._known_runs(word_ids, words.bounds):
            offset = start - int(words.bounds[text_index])
            for stop, window, match_length in self._automaton.scan(
                word_ids[start:end].tolist()
            ):
                matches.append(
                    (
                        text_index,
                        offset + stop - self._automaton.window_length[window],
                        offset + stop,
                    )
                )
                windows_by_text[text_index].add(window)
                longest_match[text_index] = max(longest_match[text_index], match_length)

        item_ids = previous.field("item_ids").to_pylist()
        for text_index, windows in windows_by_text.items():
            ids = {
                self._ids[item_index]
                for window in windows
                for item_index in self._automaton.holders(window)
            }
            item_ids[text_index] = sorted(ids.union(item_ids[text_index]) - {None})
        hits = Spans(*np.array(matches, np.int64).reshape(-1, 3).T)
        hits = hits.plus(Spans.of(previous.field("hits"))).merged()
        removed = words.in_bytes(hits)
        n_hit = hits.total_lengths(texts.size)
        fields = {
            "hits": hits.to_arrow(texts.size),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "longest_match": pa.array(longest_match, pa.int64()),
            "n_words": np.diff(words.bounds),
            "n_hit": n_hit,
            "removed": removed.to_arrow(texts.size),
            "kept": pc.if_else(n_hit > 0, texts.without(removed).to_arrow(), None),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _known_runs(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of in-vocabulary words long enough to match."""
        text_indices = get_parent_indices(text_offsets)
        run_offsets = get_run_offsets(word_ids >= 0, text_indices)
        is_candidate = (np.diff(run_offsets) >= self._shortest) & (
            word_ids[run_offsets[:-1]] >= 0
        )
        starts = run_offsets[:-1][is_candidate]
        ends = run_offsets[1:][is_candidate]
        return zip(text_indices[starts].tolist(), starts.tolist(), ends.tolist())
