import random
import re
from collections import Counter
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_edge_case_corpus,
    with_conflicting_columns,
)
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.decontamination import decontaminate
from tillhouse.sources.tables import create_local_dataframe


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def normalise_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def reference_decontaminate(text, items, coverage):
    words = normalise_words(text)
    matched_indices = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        length = min(10, ceil(coverage * len(normalise_words(item_text))))
        item_ngrams = set(word_ngrams(normalise_words(item_text), length)) - {()}
        for start in (
            i
            for i, ngram in enumerate(word_ngrams(words, length))
            if ngram in item_ngrams
        ):
            matched_indices.update(range(start, start + length))
            matched_item_ids.add(item_id)
    remaining_words = tuple(
        word for i, word in enumerate(words) if i not in matched_indices
    )
    return (
        len(words),
        len(matched_indices),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        remaining_words,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.lists(st.integers(0, 2), max_size=30),
)
def test_automaton_finds_all_windows_with_longest_match_length(items, text):
    text = [word for word in text if any(word in item for item in items)]
    lengths = [min(4, len(item)) for item in items]
    substrings = {
        ngram
        for item in items
        for length in range(len(item) + 1)
        for ngram in word_ngrams(item, length)
    }
    expected = [
        (
            end,
            item_index,
            max(
                size
                for size in range(end + 1)
                if tuple(text[end - size : end]) in substrings
            ),
        )
        for item_index, (item, length) in enumerate(zip(items, lengths))
        for end, ngram in enumerate(word_ngrams(text, length), length)
        if ngram and ngram in word_ngrams(item, length)
    ]
    automaton = SuffixAutomaton(items, lengths)
    actual = [
        (end, item_index, size)
        for end, window, size in automaton.scan(text)
        for item_index in automaton.holders(window)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "coverage, automaton_bytes", [(1, 10**6), (0.5, 10**6), (1, 800)]
)
def test_decontaminate_matches_brute_force_reference(spark, coverage, automaton_bytes):
    rows = generate_edge_case_corpus()
    rng = random.Random(5)
    items = [
        (n, ", ".join(rows[n][1].split()[n : n + rng.randrange(3, 25)]).title())
        for n in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (100, items[2][1]),
        (3, "ONE"),
        (None, "ab ab"),
        items[4],
    ]
    result = decontaminate(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        10,
        coverage,
        "text",
        automaton_bytes,
    )
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), normalise_words(r.text))
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_decontaminate(text, items, coverage))
        for doc_id, text in rows
    )


def test_removes_only_matched_passage_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "See: B, c-D e! Ends"), (2, None), (3, "b c")])
    )
    result = decontaminate(
        docs, create_benchmark_df(spark, [(7, "a b c d e f")]), min_words=3
    )
    expected = [(1, "See: ! Ends", 4), (2, None, 0), (3, "b c", 0)]
    assert collect_row_counts(result, "doc_id", "text", "longest_match") == Counter(
        expected
    )
    assert_conflicting_columns_preserved(result)


def test_empty_tables(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result = decontaminate(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert collect_row_counts(result, "text", "n_words", "n_hit") == Counter(
        [("a b", 2, 0)]
    )
