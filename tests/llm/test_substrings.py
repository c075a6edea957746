import random
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    reference_window_dedup,
    split_on_whitespace,
)
from tillhouse.llm import blocks
from tillhouse.llm.substrings import remove_repeated_windows, profile_repeat_lengths


def summarise_result(result_df):
    rows = result_df.collect()
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(split_on_whitespace(row.text)),
        )
        for row in rows
    )


@pytest.mark.parametrize("window, first_length", [(13, 4), (8, 1), (3, 4)])
def test_window_dedup_matches_brute_force(spark, window, first_length):
    rows = generate_edge_case_corpus(window)
    result_df = remove_repeated_windows(
        create_documents_df(spark, rows), window, first_length
    )
    assert summarise_result(result_df) == Counter(reference_window_dedup(rows, window))


def test_small_blocks_and_low_fan_out_do_not_change_result(wide_spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    rows = generate_edge_case_corpus()
    result_df = remove_repeated_windows(
        create_documents_df(wide_spark, rows), first_length=7, block_bytes=3000
    )
    assert summarise_result(result_df) == Counter(reference_window_dedup(rows, 13))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (2, "start\ta  b\nc\n\nend "),
        (1, "a b c"),
        (3, None),
        (4, "a b"),
        (5, "c a b"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_windows(
            create_documents_df(spark, rows), 3, 2
        ).collect()
    }
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == dict(rows) | {
        2: "start\t\n\nend "
    }
    assert rows_by_id[2].removed == [(6, 12)]


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 40, 10**9)
    short_text = generate_text(rng, 17, 10**9)
    rows = list(
        enumerate(
            [
                long_text,
                f"x {long_text} y",
                short_text,
                short_text,
                generate_text(rng, 100, 10**9),
            ]
        )
    )
    assert collect_row_counts(
        profile_repeat_lengths(create_documents_df(spark, rows), 8)
    ) == Counter([(8, 4), (16, 4), (32, 2)])


def test_texts_are_not_shuffled(spark):
    result_df = remove_repeated_windows(
        create_documents_df(spark, [(1, "a b"), (2, "a b")]), 2
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "Bucketed: false" not in plan


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b"), (2, "a b")]).selectExpr(
            "*", "'old' AS N_Words"
        )
    )
    result_df = remove_repeated_windows(docs_df, 2)
    assert collect_row_counts(result_df, "doc_id", "text", "n_words") == Counter(
        [(1, "a b", 2), (2, "", 2)]
    )
    assert_conflicting_columns_preserved(result_df)
