import os
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    reference_byte_dedup,
)
from tillhouse.llm import bwt, suffix_dedup
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.texts import TextBatch


def summarise_result(result_df):
    return collect_row_counts(
        result_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes), min_size=1
    ),
    st.integers(1, 12),
)
def test_suffix_array_and_bounded_lcp_match_naive_sort(strings, max_lcp):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), max_lcp)
        for pair in pairwise(sorted(suffixes))
    ]

    symbols = bwt.to_terminated_symbols(TextBatch.of(pa.array(strings)))
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == expected_order
    assert bwt.compute_bounded_lcp(symbols[suffix_array - 1], max_lcp).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@pytest.mark.parametrize("min_bytes", [200, 20, 1])
def test_byte_dedup_matches_brute_force(spark, min_bytes):
    rows = generate_edge_case_corpus(min_bytes)
    result_df = remove_repeated_bytes(create_documents_df(spark, rows), min_bytes)
    assert summarise_result(result_df) == Counter(reference_byte_dedup(rows, min_bytes))


def test_longer_anchors_bound_index_size_for_frequent_passages(wide_spark, monkeypatch):
    def bounded_search(strings, min_length):
        if len(strings.data) > 6000:
            raise MemoryError(f"an index of {len(strings.data)} bytes")
        return original_search(strings, min_length)

    original_search = bwt.repeated_spans
    rng = random.Random(1)
    monkeypatch.setattr(suffix_dedup, "repeated_spans", bounded_search)
    passages = [generate_text(rng, 24), generate_text(rng, 60)]
    texts = [
        f"{rng.randbytes(150).hex()}{rng.choice(passages)}{rng.randbytes(150).hex()}"
        for _ in range(300)
    ]
    rows = list(enumerate(texts + texts[:1] * 150))
    result_df = remove_repeated_bytes(
        create_documents_df(wide_spark, rows), block_bytes=50_000, index_bytes=4000
    )
    assert summarise_result(result_df) == Counter(reference_byte_dedup(rows, 200))


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    rng = random.Random(2)
    shared, shorter, split_text = (rng.randbytes(100).hex() for _ in range(3))
    texts = [
        f"<{shared}>",
        f"[{shared}]",
        f"<{shorter[1:]}>",
        f"[{shorter[1:]}]",
        "y" * 200,
        "z" * 201,
    ]
    texts += [split_text[:100], split_text[100:], split_text]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, list(enumerate(texts)), 1)
    ).orderBy("doc_id")
    assert [row.n_removed for row in result_df.collect()] == [
        200,
        200,
        0,
        0,
        0,
        201,
        0,
        0,
        0,
    ]


def test_drops_partial_utf8_characters_from_text(spark):
    rows = [(1, "1same é"), (2, "2same è"), (3, None)]
    result_df = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), 4
    )
    expected = [(1, "1", b"1\xa9"), (2, "2", b"2\xa8"), (3, None, b"")]
    assert collect_row_counts(result_df, "doc_id", "text", "kept_bytes") == Counter(
        expected
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
