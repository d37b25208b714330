"""Cubes, grouping sets, ranks and running windows.

Cubes copy every input row once per grouping set, so callers aggregate to
the cube's finest grain first and let the cube work on the small result.
Unpartitioned windows are only applied after such an aggregate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_subsets(columns: list[str]) -> list[list[str]]:
    """Every subset of ``columns``, from the full set down to the empty set."""
    out: list[list[str]] = []
    for size in range(len(columns), -1, -1):
        out.extend(list(c) for c in combinations(columns, size))
    return out


def labelled_cube(df: DataFrame, dims: list[str], labels: dict[str, str],
                  measures: dict[str, Column], fixed: list[str] | None = None,
                  keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Group by ``fixed`` plus every subset of ``dims``.

    A dimension rolled up in a row shows its label from ``labels``; a real
    NULL value stays NULL, because the label depends on ``grouping()`` and
    not on the value. With ``fixed`` keys there is no grand total: the fixed
    keys appear in every grouping set. For each dimension in ``keep_raw`` the
    unlabelled value (NULL when rolled up) is kept as ``__raw_<dim>`` so that
    callers can order by it.
    """
    fixed = fixed or []
    sets = [[F.col(c) for c in fixed + subset] for subset in all_subsets(dims)]
    labelled = [F.when(F.grouping(d) == 1, F.lit(labels[d])).otherwise(F.col(d)).alias(f"__lbl_{d}")
                for d in dims]
    raw = [F.when(F.grouping(d) == 0, F.col(d)).alias(f"__raw_{d}") for d in keep_raw]
    aggs = [c.alias(name) for name, c in measures.items()]
    grouped = df.groupingSets(sets, *[F.col(c) for c in fixed + dims]).agg(*labelled, *aggs, *raw)
    return grouped.select(*fixed, *[F.col(f"__lbl_{d}").alias(d) for d in dims],
                          *measures.keys(), *[f"__raw_{d}" for d in keep_raw])


def running_sum(value: Column, order: list[Column], partition: list[str] | None = None) -> Column:
    """Sum of ``value`` over this row and every earlier row."""
    w = Window.orderBy(*order)
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
    return F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def moving_avg(value: Column, order: list[Column], rows_before: int,
               partition: list[str] | None = None) -> Column:
    """Mean of ``value`` over this row and up to ``rows_before`` earlier rows
    (rows, not calendar periods)."""
    w = Window.orderBy(*order)
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
    return F.avg(value).over(w.rowsBetween(-rows_before, Window.currentRow))


def rank_by(order: list[Column], partition: list[str] | None = None) -> Column:
    """Rank with gaps after ties, optionally within partitions."""
    w = Window.orderBy(*order)
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
    return F.rank().over(w)
