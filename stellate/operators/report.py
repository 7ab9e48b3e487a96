"""Aggregate reports over the star: group means, ordering, previews.

Means are exact: salaries are summed as DECIMAL(38,2) (wide enough for any
row count a cluster holds), divided by the count with HALF_UP rounding to 6
places, and only then turned into DOUBLE.  Aggregates are written so that
Spark plans a partial (map-side) and a final hash aggregate; a hot group is
therefore combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN_SCALE = 6


def exact_sum(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(c.cast("decimal(38,2)"))


def mean_from_totals(total: Column, count: Column, scale: int = MEAN_SCALE) -> Column:
    """``total / count`` rounded to ``scale`` places as DOUBLE; NULL when count is 0."""
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale).cast("double")


def group_average(df: DataFrame, group: str | Sequence[str], measure: str, alias: str) -> DataFrame:
    """Mean of ``measure`` per group, ignoring NULL measures."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(
        mean_from_totals(exact_sum(measure), F.count(measure)).alias(alias)
    )


def order_by_measure(df: DataFrame, measure: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Sort descending on ``measure`` with NULLs last; ties broken by the given columns."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers])


def preview_limit(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable only when ``order`` is given.

    With an order, Spark plans ``TakeOrderedAndProject``: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def rollup_partials(
    partials: DataFrame,
    group: str | Sequence[str],
    average_alias: str,
    rows_alias: str | None = None,
) -> DataFrame:
    """Group (rows, n, s) totals from ``star.star_partials`` into counts and means."""
    groups = [group] if isinstance(group, str) else list(group)
    aggs = []
    if rows_alias:
        aggs.append(F.sum("rows").alias(rows_alias))
    aggs.append(mean_from_totals(F.sum("s"), F.sum("n")).alias(average_alias))
    return partials.groupBy(*groups).agg(*aggs)
