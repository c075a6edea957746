import random
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    reference_connected_components,
    generate_edge_case_corpus,
    generate_text,
    reference_simhash_groups,
    with_conflicting_columns,
)
from tillhouse.llm import simhash
from tillhouse.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)


def generate_near_duplicates(num_copies):
    rng = random.Random(3)
    words = generate_text(rng, 300).split()
    edit_positions = rng.sample(range(300), num_copies)
    return [
        (1000 + pos, " ".join([*words[:pos], "changed", *words[pos + 1 :]]))
        for pos in edit_positions
    ]


@pytest.mark.parametrize(
    "closeness", [SimHashSettings(), SimHashSettings(shingle_words=1, max_distance=0)]
)
def test_fingerprints_and_groups_match_brute_force(spark, closeness):
    rows = generate_edge_case_corpus() + generate_near_duplicates(40)
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), closeness
    ).collect()
    expected = reference_simhash_groups(
        rows, closeness.shingle_words, closeness.max_distance
    )
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == Counter(expected)


def test_splitting_oversized_buckets_preserves_components(wide_spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: text.cast("bigint"))
    rng = random.Random(4)
    base_hash = rng.getrandbits(64)
    bit_masks = [2**bit for bit in (63, *rng.sample(range(63), 29))]
    fingerprints = [
        base_hash ^ sum(rng.sample(bit_masks, rng.randrange(3, 7))) for _ in range(400)
    ]
    rows = [
        (doc_id, str(fp - (fp >> 63 << 64))) for doc_id, fp in enumerate(fingerprints)
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(wide_spark, rows), SimHashSettings(bucket_size=60)
    )
    actual = groups_df.groupBy("component_id").agg(collect_list("doc_id")).collect()
    expected = reference_connected_components(fingerprints, 3)
    assert 10 < len(expected) < 390
    assert sorted(
        sorted({fingerprints[i] for i in ids}) for _, ids in actual
    ) == sorted(map(sorted, expected))


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (3, "a b c d"),
        (2, "A  b c d"),
        (2, "A  b c d"),
        (None, "a b c d"),
        (2, "other words here"),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (None, "nor this one"),
        (8, None),
        (9, " "),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [
        (2, "A  b c d"),
        (2, "other words here"),
        (None, "no id"),
        (None, "nor this one"),
        (8, None),
    ]
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected)
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
