"""Exact quantile scoring at scale.

Spark's exact ``percentile`` collects every distinct value in one task. Scoring can avoid it: a
value in the data exceeds an interpolated quantile if and only if it exceeds the lower of the two
values being interpolated. One distributed sort finds those lower values, which then serve as the
bin edges for every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from tillhouse.cluster.distribution import with_group_values
from tillhouse.operators.ordering import with_ranks


class ScoreSpec(NamedTuple):
    """Defines score ``name`` over a numeric ``column``. Nulls are not ranked and get a null score."""

    name: str
    column: str
    #: Give the smallest values the highest score.
    reverse: bool = False
    #: Break ties by row id and bin by rank, so equal values may get different scores.
    split_ties: bool = False


def with_quantile_scores(
    df: DataFrame,
    id_column: str,
    specs: Sequence[ScoreSpec],
    by: Sequence[str] = (),
    bins: int = 4,
) -> DataFrame:
    """Add quantile scores from 1 to ``bins`` within each ``by`` group, using right-closed bins.

    ``df`` is read several times, so it should already be materialized.
    """
    if bins < 2:
        raise ValueError(f"scoring needs at least 2 bins, got {bins}")
    values = array(*(col(spec.column) for spec in specs))
    unpivoted = df.select(*by, id_column, posexplode(values).alias("metric", "value"))
    ranked = with_ranks(
        unpivoted.filter("value IS NOT NULL"),
        ["value", id_column],
        "rank",
        [*by, "metric"],
    )
    edge_candidates = ranked.withColumn(
        "cut", expr(f"explode(sequence(1, {bins - 1}))")
    )
    edge_lists = [
        expr(
            f"collect_list(struct(value, {id_column} AS id)) FILTER (WHERE metric = {metric_index})"
        ).alias(f"_{spec.name}")
        for metric_index, spec in enumerate(specs)
    ]
    edges = (
        edge_candidates.filter(f"rank - 1 = (rank_total - 1) * cut div {bins}")
        .groupBy(*by)
        .agg(*edge_lists)
    )
    score_columns = [_build_score_column(spec, id_column, bins) for spec in specs]
    return with_group_values(df, edges, by).select(*df.columns, *score_columns)


def _build_score_column(spec: ScoreSpec, id_column: str, bins: int) -> Column:
    condition_template = "{edge}.value < {value}"
    if spec.split_ties:
        condition_template += " OR ({edge}.value = {value} AND {edge}.id < {id})"
    bin_index_sql = " + ".join(
        f"int({condition_template})".format(
            edge=f"get(_{spec.name}, {index})", value=spec.column, id=id_column
        )
        for index in range(bins - 1)
    )
    return expr(
        f"{bins} - ({bin_index_sql})" if spec.reverse else f"1 + {bin_index_sql}"
    ).alias(spec.name)
