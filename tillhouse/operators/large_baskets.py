"""Item pair counts for very large baskets, computed within tasks to avoid shuffling every pair.

Large baskets contain most of the possible pairs, but callers need only a few per item. Items are
therefore hashed into blocks, and each task receives two blocks with each item's list of large baskets.
It counts co-occurrences and emits only the pairs chosen by a ``PairSelector``. Items with identical
basket lists form an equivalence class and are counted once.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, prod, sqrt
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tillhouse.cluster.distribution import get_shuffle_partitions

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Approximate limit on basket list entries per block, and on precounted pairs per task.
ENTRIES_PER_TASK = 2_000_000


class CandidatePairs(NamedTuple):
    """An equivalence class's items, least frequent first, with ``partners`` and shared large-basket counts."""

    members: np.ndarray
    partners: np.ndarray
    shared: np.ndarray


class PairSelector(Protocol):
    """Selects the pairs to keep. Items are indexed in id order; ``item_counts`` holds their basket counts."""

    def stand_ins(self, members: np.ndarray) -> np.ndarray:
        """Return representative partners for an equivalence class, given its items least frequent first."""

    def choose(
        self, candidates: Iterable[CandidatePairs], item_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the items, partners and shared basket counts of the selected pairs."""


@dataclass(frozen=True)
class TopKSelector:
    """Selects each item's top ``limit`` partners by shared basket count; ties go to the smaller id."""

    limit: int

    def stand_ins(self, members: np.ndarray) -> np.ndarray:
        # Take limit + 1, here and in choose(), since an item may appear among its own partners.
        return np.sort(members)[: self.limit + 1]

    def choose(
        self, candidates: Iterable[CandidatePairs], item_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for members, partners, pair_counts in candidates:
            k = min(self.limit + 1, len(partners))
            top_indices = np.argpartition(
                partners - pair_counts * len(item_counts), k - 1
            )[:k]
            yield members[:, None], partners[top_indices], pair_counts[top_indices]


@dataclass(frozen=True)
class ConnectivitySelector:
    """Selects enough pairs meeting the confidence and lift thresholds to preserve connected components.

    The least frequent item in an equivalence class meets the thresholds most easily. Those items are
    connected by a spanning forest, and every other item needs only one edge.
    """

    baskets: int
    min_confidence: float
    lift_above: float

    def stand_ins(self, members: np.ndarray) -> np.ndarray:
        return members[:1]

    def choose(
        self, candidates: Iterable[CandidatePairs], item_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        components = np.arange(len(item_counts))
        for members, partners, pair_counts in candidates:
            for tied_items in np.split(
                members, np.flatnonzero(np.diff(item_counts[members])) + 1
            ):
                is_linked = self._is_link(
                    pair_counts, item_counts[tied_items[0]], item_counts[partners]
                )
                partners = partners[is_linked]
                pair_counts = pair_counts[is_linked]
                if not len(partners):
                    break
                yield tied_items, partners[0], pair_counts[0]
                if (components[partners] != components[partners[0]]).any():
                    component_ids, first_indices = np.unique(
                        components[partners], return_index=True
                    )
                    components[np.isin(components, component_ids)] = component_ids[0]
                    yield tied_items[0], partners[first_indices], pair_counts[
                        first_indices
                    ]

    def _is_link(
        self,
        pair_counts: np.ndarray,
        item_count: np.ndarray,
        partner_counts: np.ndarray,
    ) -> np.ndarray:
        confidence = Fraction(str(self.min_confidence))
        lift = Fraction(str(self.lift_above))
        antecedent_counts = np.minimum(item_count, partner_counts)
        meets_confidence = (
            _subtract_products(
                [pair_counts, confidence.denominator],
                [antecedent_counts, confidence.numerator],
            )
            >= 0
        )
        exceeds_lift = (
            _subtract_products(
                [pair_counts, self.baskets, lift.denominator],
                [item_count, partner_counts, lift.numerator],
            )
            > 0
        )
        return meets_confidence & exceeds_lift


def _subtract_products(left: list, right: list) -> np.ndarray:
    """Return the exact difference of two integer products, avoiding overflow."""
    fits_int64 = all(
        prod(abs(int(np.max(factor))) for factor in factors) < 2**62
        for factors in (left, right)
    )
    left, right = (
        prod(np.array(f, np.int64 if fits_int64 else object, ndmin=1) for f in factors)
        for factors in (left, right)
    )
    return left - right


def add_large_basket_pairs(
    items: DataFrame, counted_pairs: DataFrame, min_count: int, selector: PairSelector
) -> DataFrame:
    """Add large-basket counts to ``counted_pairs`` and include selected pairs found only in large baskets.

    ``items`` has ``item_id``, its basket count ``holders`` and its ``large`` basket ids in ascending order.
    ``counted_pairs`` has pairs of those items (``low``, ``high``, ``freq``). Both should already be
    materialized.
    """
    ((num_entries,),) = items.agg(F.sum(size("large"))).collect()
    num_tasks = max(
        get_shuffle_partitions(items.sparkSession),
        counted_pairs.count() / ENTRIES_PER_TASK,
    )
    num_blocks = ceil(max(sqrt(num_tasks), num_entries / ENTRIES_PER_TASK))
    build_block_sql = f"pmod(hash({{}}), {num_blocks})".format
    replicated_items = items.selectExpr(
        "*",
        f"{build_block_sql('item_id')} AS own",
        f"explode(sequence(0, {num_blocks - 1})) AS other",
    )
    tiled_items = replicated_items.selectExpr(
        *items.columns,
        "stack(2, own, other, true, other, own, false) AS (a, b, is_left)",
    )
    tiled_pairs = counted_pairs.selectExpr(
        "*", f"{build_block_sql('low')} AS a", f"{build_block_sql('high')} AS b"
    )

    def count_tile_pairs(tile: pa.Table, pairs: pa.Table) -> pa.Table:
        tile = tile.sort_by("item_id")
        ids, item_counts, is_left = (
            tile[name].to_numpy() for name in ("item_id", "holders", "is_left")
        )
        basket_lists = tile["large"].to_numpy()
        low, high, freq = (pairs[name].to_numpy() for name in ("low", "high", "freq"))
        basket_list_pairs = zip(
            basket_lists[np.searchsorted(ids, low)],
            basket_lists[np.searchsorted(ids, high)],
        )
        overlap_counts = np.int64(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in basket_list_pairs
            ]
        )
        results = [[low, high, freq + overlap_counts]]
        item_classes = (
            _group_equivalent_items(np.flatnonzero(mask), basket_lists, item_counts)
            for mask in (is_left, ~is_left)
        )
        candidates = _generate_candidate_pairs(
            *item_classes, basket_lists, min_count, selector
        )
        for item, partner, pair_counts in selector.choose(candidates, item_counts):
            results.append(
                [
                    array.ravel()
                    for array in np.broadcast_arrays(
                        ids[item], ids[partner], pair_counts
                    )
                ]
            )
        left_ids, right_ids, freq = np.hstack(results)
        return pa.table(
            {
                "low": np.minimum(left_ids, right_ids),
                "high": np.maximum(left_ids, right_ids),
                "freq": freq,
            }
        )

    # Fix the partition count because cost scales with the pairs, which adaptive coalescing cannot account for.
    tiled_items, tiled_pairs = (
        df.repartition(num_blocks**2, "a", "b").groupBy("a", "b")
        for df in (tiled_items, tiled_pairs)
    )
    results = tiled_items.cogroup(tiled_pairs).applyInArrow(
        count_tile_pairs, "low bigint, high bigint, freq bigint"
    )
    return (
        results.filter("low < high")
        .groupBy("low", "high")
        .agg(F.max("freq").alias("freq"))
    )


def _group_equivalent_items(
    items: np.ndarray, basket_lists: np.ndarray, item_counts: np.ndarray
) -> list[np.ndarray]:
    item_classes = defaultdict(list)
    for item in items[np.argsort(item_counts[items], kind="stable")]:
        item_classes[basket_lists[item].tobytes()].append(item)
    return list(map(np.array, item_classes.values()))


def _generate_candidate_pairs(
    left: list[np.ndarray],
    right: list[np.ndarray],
    basket_lists: np.ndarray,
    min_count: int,
    selector: PairSelector,
) -> Iterator[CandidatePairs]:
    """Pair each left equivalence class with the right representatives sharing at least ``min_count`` baskets."""
    items_by_basket = defaultdict(list)
    for members in right:
        representatives = selector.stand_ins(members).tolist()
        for basket in basket_lists[members[0]].tolist():
            items_by_basket[basket] += representatives
    items_by_basket = {
        basket: np.array(items) for basket, items in items_by_basket.items()
    }
    for members in left:
        matches = [
            items_by_basket[basket]
            for basket in basket_lists[members[0]].tolist()
            if basket in items_by_basket
        ]
        if len(matches) >= max(min_count, 1):
            pair_counts = np.bincount(np.concatenate(matches))
            if len(partners := np.flatnonzero(pair_counts >= max(min_count, 1))):
                yield CandidatePairs(members, partners, pair_counts[partners])
