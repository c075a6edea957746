"""Association rules and their measures.

A rule states that baskets containing its ``antecedents`` tend to contain its ``consequents``. Each
rule has four basket counts: ``freq`` (both sides), ``antecedent_freq``, ``consequent_freq`` and
``baskets`` (total). Thresholds, sorting and rounding use these exact counts, never doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, expr, greatest, lit

from tillhouse.cluster.distribution import lookup
from tillhouse.functions.exact import (
    ratio,
    ratio_at_least,
    ratio_sort_key,
    rounded_ratio,
    to_wide_decimal,
)
from tillhouse.operators.ordering import top_n

MIN_CONFIDENCE = 0.3
RULE_SIDES = ("antecedents", "consequents")
MEASURES = ("support", "confidence", "lift")


def _get_measure_fractions() -> dict[str, tuple[Column, Column]]:
    joint_freq = to_wide_decimal("freq")
    total = to_wide_decimal("baskets")
    lhs_freq = to_wide_decimal("antecedent_freq")
    rhs_freq = to_wide_decimal("consequent_freq")
    return {
        "support": (joint_freq, total),
        "confidence": (joint_freq, lhs_freq),
        "lift": (joint_freq * total, lhs_freq * rhs_freq),
    }


def with_measures(rules: DataFrame) -> DataFrame:
    """Add ``support``, ``confidence`` and ``lift``; each is null if its denominator is zero."""
    return rules.withColumns(
        {name: ratio(*fraction) for name, fraction in _get_measure_fractions().items()}
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE, by: Sequence[str] = ()
) -> DataFrame:
    """Generate every antecedent/consequent split of the frequent itemsets that meets ``min_confidence``.

    Unlike in MLlib, a consequent may contain multiple items. ``itemsets`` is read three times.
    """
    if not 0 <= min_confidence <= 1:
        raise ValueError(f"min_confidence must be from 0 to 1, got {min_confidence}")
    candidate_rules = (
        itemsets.filter("size(itemsets) > 1")
        .withColumn(
            "split", expr("explode(sequence(1L, shiftleft(1L, size(itemsets)) - 2))")
        )
        .selectExpr(
            *by,
            "filter(itemsets, (item, place) -> getbit(split, place) = 1) AS antecedents",
            "filter(itemsets, (item, place) -> getbit(split, place) = 0) AS consequents",
            "freq",
            "baskets",
        )
    )
    antecedent_counts = itemsets.selectExpr(
        *by, "itemsets AS antecedents", "freq AS antecedent_freq"
    )
    consequent_counts = itemsets.selectExpr(
        *by, "itemsets AS consequents", "freq AS consequent_freq"
    )
    confident_rules = lookup(
        candidate_rules, antecedent_counts, [*by, "antecedents"]
    ).filter(ratio_at_least("freq", "antecedent_freq", min_confidence))
    return with_measures(
        lookup(confident_rules, consequent_counts, [*by, "consequents"])
    )


def compute_rule_metrics(rules: DataFrame) -> DataFrame:
    """Return the rules with the full set of measures. ``conviction`` is infinite when confidence is 1."""
    joint_freq = to_wide_decimal("freq")
    total = to_wide_decimal("baskets")
    lhs_freq = to_wide_decimal("antecedent_freq")
    rhs_freq = to_wide_decimal("consequent_freq")
    leverage_numerator = joint_freq * total - lhs_freq * rhs_freq
    conviction = ratio((total - rhs_freq) * lhs_freq, total * (lhs_freq - joint_freq))
    zhang = ratio(
        leverage_numerator,
        greatest(joint_freq * (total - lhs_freq), lhs_freq * (rhs_freq - joint_freq)),
    )
    return rules.select(
        *RULE_SIDES,
        ratio(lhs_freq, total).alias("antecedent_support"),
        ratio(rhs_freq, total).alias("consequent_support"),
        *MEASURES,
        ratio(leverage_numerator, total * total).alias("leverage"),
        coalesce(conviction, lit(float("inf"))).alias("conviction"),
        coalesce(zhang, lit(0.0)).alias("zhangs_metric"),
    )


def get_top_rules(rules: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top rules ranked by lift, with measures rounded to four decimal places.

    A rule and its reverse have identical lift. Ties are broken by antecedents, then consequents, ascending.
    """
    # Omit the total basket count from lift, since it is a constant factor across rules.
    lift_sort_key = ratio_sort_key(
        "freq", to_wide_decimal("antecedent_freq") * to_wide_decimal("consequent_freq")
    )
    ranked = top_n(
        rules.withColumn("strength", lift_sort_key),
        [desc("strength"), *RULE_SIDES],
        limit,
    )
    measures = [
        rounded_ratio(*fraction, 4).cast("double").alias(name)
        for name, fraction in _get_measure_fractions().items()
    ]
    return ranked.select("rank", *RULE_SIDES, *measures)
