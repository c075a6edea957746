import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations
from math import inf

import pytest

from tests.support import (
    assert_same_rows,
    make_basket_lines,
    make_invoice_line,
    collect_tuples,
    run_duckdb_sql,
    create_line_sales,
)
from tillhouse.cluster import scratch
from tillhouse.operators import baskets, itemsets, rules
from tillhouse.operators.rules import MEASURES, RULE_SIDES
from tillhouse.queries import baskets as basket_queries
from tillhouse.queries import baskets_sql
from tillhouse.sources.tables import create_local_dataframe


def subsets(items):
    return [
        subset
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    ]


def enumerate_rules(transactions, min_support, min_confidence):
    """Yield all association rules by brute force, counting every subset of every basket."""
    counts = Counter(
        subset for basket in transactions for subset in subsets(set(basket))
    )
    total = len(transactions)
    for itemset, count in counts.items():
        for antecedent in subsets(itemset)[:-1]:
            consequent = tuple(item for item in itemset if item not in antecedent)
            if (
                count >= Fraction(min_support) * total
                and count >= Fraction(min_confidence) * counts[antecedent]
            ):
                lift = count * total / (counts[antecedent] * counts[consequent])
                yield list(antecedent), list(consequent), count / total, count / counts[
                    antecedent
                ], lift


def generate_random_baskets(seed, count):
    rng = random.Random(seed)
    return [
        rng.choices("ABCDEFGHI", range(9, 0, -1), k=rng.randrange(1, 12))
        for _ in range(count)
    ]


@pytest.mark.parametrize("most_pinned", [scratch.MOST_PINNED_ROWS, 3])
def test_mined_rules_match_brute_force_enumeration(spark, monkeypatch, most_pinned):
    monkeypatch.setattr(scratch, "MOST_PINNED_ROWS", most_pinned)
    transactions = generate_random_baskets(most_pinned, 100)
    rules_df = rules.association_rules(
        itemsets.mine_all_itemsets(
            create_line_sales(spark, make_basket_lines(transactions)), 0.07
        ),
        0.4,
    )
    assert_same_rows(
        rules_df.select(*RULE_SIDES, *MEASURES),
        enumerate_rules(transactions, "0.07", "0.4"),
    )


def test_thresholds_are_inclusive_and_consequents_allow_multiple_items(spark):
    sales_df = create_line_sales(
        spark, make_basket_lines(["ABC", "ABC", "ABC", "AB", "A", "BC", "D", "CD"])
    )
    itemsets_df = itemsets.mine_market_itemsets(
        sales_df, None, None, min_support=0.25, sample_size=100
    )
    counts = {"".join(row.itemsets): row.freq for row in itemsets_df.collect()}
    assert counts == {
        "A": 5,
        "B": 5,
        "C": 5,
        "D": 2,
        "AB": 4,
        "AC": 3,
        "BC": 4,
        "ABC": 3,
    }
    rules_df = rules.association_rules(itemsets_df, 0.6)
    assert rules_df.count() == 12
    assert_same_rows(
        rules_df.filter("size(consequents) = 2").select(
            "antecedents", "confidence", "lift"
        ),
        [(["A"], 0.6, 1.2), (["B"], 0.6, 1.6), (["C"], 0.6, 1.2)],
    )


def test_baskets_exclude_foreign_invoices_and_invoices_without_top_items(spark):
    lines = [
        *make_basket_lines(["AAB", "A", "C"]),
        make_invoice_line("x", "B", customer=2, country="France"),
        make_invoice_line(None, "B"),
    ]
    itemsets_df = itemsets.mine_market_itemsets(
        create_line_sales(spark, lines), item_count=2
    )
    assert_same_rows(itemsets_df, [(["A"], 2, 2), (["B"], 1, 2), (["A", "B"], 1, 2)])


def test_no_rules_without_frequent_itemsets(spark):
    itemsets_df = itemsets.mine_all_itemsets(
        create_line_sales(spark, make_basket_lines("ABC")), 0.5
    )
    assert rules.get_top_rules(rules.association_rules(itemsets_df)).isEmpty()


def create_itemset_counts_df(spark, counts_text, basket_count):
    rows = [
        (list(items), int(freq), basket_count)
        for items, freq in (pair.split("=") for pair in counts_text.split())
    ]
    return create_local_dataframe(
        spark, rows, "itemsets array<string>, freq bigint, baskets bigint"
    )


def test_top_rules_from_known_counts(spark):
    counts = """G=264 R=318 D=388 L=286 F=401 V=270 A=324 W=333 K=407 C=360 P=352 T=462 S=381
        GR=184 DL=160 FV=182 AW=174 CK=162 KP=189 KT=202 KS=166 CP=163 CT=155 PT=192 PS=139 ST=201
        CKP=103 CKT=100 KPT=124 KST=109 PST=104"""
    top_rules_df = rules.get_top_rules(
        rules.association_rules(create_itemset_counts_df(spark, counts, 5000))
    )
    assert [
        ("".join(antecedent), "".join(consequent), *metrics)
        for _, antecedent, consequent, *metrics in top_rules_df.collect()
    ] == [
        ("G", "R", 0.0368, 0.697, 10.9586),
        ("R", "G", 0.0368, 0.5786, 10.9586),
        ("CK", "P", 0.0206, 0.6358, 9.0313),
        ("KT", "P", 0.0248, 0.6139, 8.7196),
        ("P", "KT", 0.0248, 0.3523, 8.7196),
        ("F", "V", 0.0364, 0.4539, 8.4049),
        ("V", "F", 0.0364, 0.6741, 8.4049),
        ("PS", "T", 0.0208, 0.7482, 8.0974),
        ("A", "W", 0.0348, 0.537, 8.0636),
        ("W", "A", 0.0348, 0.5225, 8.0636),
        ("K", "PT", 0.0248, 0.3047, 7.9341),
        ("PT", "K", 0.0248, 0.6458, 7.9341),
        ("CT", "K", 0.02, 0.6452, 7.9258),
        ("CP", "K", 0.0206, 0.6319, 7.7629),
        ("KP", "C", 0.0206, 0.545, 7.5691),
        ("ST", "P", 0.0208, 0.5174, 7.3496),
        ("D", "L", 0.032, 0.4124, 7.2093),
        ("L", "D", 0.032, 0.5594, 7.2093),
        ("PT", "S", 0.0208, 0.5417, 7.1085),
        ("KS", "T", 0.0218, 0.6566, 7.1063),
    ]


def test_metrics_for_rule_with_full_confidence(spark):
    metrics_df = rules.compute_rule_metrics(
        rules.association_rules(create_itemset_counts_df(spark, "A=2 B=4 AB=2", 4), 1)
    )
    assert collect_tuples(metrics_df) == [
        (["A"], ["B"], 0.5, 1.0, 0.5, 1.0, 1.0, 0.0, inf, 0.0)
    ]


def test_sampling_is_deterministic_per_seed(spark):
    lines = make_basket_lines(generate_random_baskets(1, 300))

    def collect_sample(ordered_lines, seed):
        return sorted(
            collect_tuples(
                baskets.sample_baskets(
                    create_line_sales(spark, ordered_lines), 40, seed
                )
            )
        )

    assert len(collect_sample(lines, 1)) == 40
    assert (
        collect_sample(lines, 1)
        == collect_sample(lines[::-1], 1)
        != collect_sample(lines, 2)
    )


def test_sampled_baskets_are_complete_and_representative(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    population = {
        invoice_no: basket
        for invoice_no, basket, _ in run_duckdb_sql(data_dir, baskets_sql.BASKETS)[1]
    }
    sample = dict(collect_tuples(basket_queries.sample_baskets(spark, data_dir)))
    assert len(sample) == 5000
    assert all(
        population[invoice_no] == basket for invoice_no, basket in sample.items()
    )

    sample_counts, population_counts = (
        Counter(chain.from_iterable(dataset.values()))
        for dataset in (sample, population)
    )
    assert all(
        abs(sample_counts[item] / 5000 - population_counts[item] / len(population))
        < 0.02
        for item in population_counts
    )
    percentile_ranks = {
        invoice_no: rank / len(population)
        for rank, invoice_no in enumerate(sorted(population))
    }
    assert all(
        abs(percentile_ranks[invoice_no] - rank / 5000) < 0.02
        for rank, invoice_no in enumerate(sorted(sample))
    )


def test_rules_from_sample_approximate_exact_rules(spark, data_root):
    def index_by_sides(rules_df):
        return {(*map(tuple, row[:2]),): row for row in rules_df.collect()}

    data_dir = str(data_root / "sf0.1")
    estimated = index_by_sides(basket_queries.rules_from_sample(spark, data_dir))
    exact = index_by_sides(
        basket_queries.mine_basket_rules(
            spark, data_dir, min_support=0.01, min_confidence=0.1
        )
    )
    strong_rules = {
        sides
        for sides, rule in exact.items()
        if rule.support >= 0.035 and rule.confidence >= 0.45
    }
    assert strong_rules and strong_rules <= estimated.keys() <= exact.keys()
    for sides, rule in estimated.items():
        assert rule.support == pytest.approx(exact[sides].support, abs=0.02)
        assert rule.confidence == pytest.approx(exact[sides].confidence, abs=0.2)
        assert 0.5 < rule.lift / exact[sides].lift < 2


def test_sample_covering_all_baskets_yields_exact_rules(spark, awkward_dir):
    expected = run_duckdb_sql(awkward_dir, baskets_sql.HOME_MARKET_RULES)[1]
    assert_same_rows(basket_queries.rules_from_sample(spark, awkward_dir), expected)
