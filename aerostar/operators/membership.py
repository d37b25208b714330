"""Membership tests between a child table and a parent key set.

``NOT IN (subquery)`` treats NULLs in a way no plain anti join does: a NULL
child key is never rejected unless the parent is empty, and a single NULL in
the parent makes the test unknown for every row. Spark plans ``NOT IN`` as a
null-aware anti join that always broadcasts the parent; the operators here
express the same rule with an ordinary left join on the parent's distinct
keys plus two scalar facts about the parent, so a large parent shuffles
instead of being broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_FLAG = "__aerostar_match"


def distinct_keys(parent: DataFrame, parent_key: str, alias: str) -> DataFrame:
    """The parent's distinct non-NULL keys, one row each, with a match flag.

    The distinct runs as a partial aggregate before the shuffle, so only one
    row per key and map task moves, however skewed the parent is.
    """
    return (parent.select(F.col(parent_key).alias(alias))
                  .where(F.col(alias).isNotNull())
                  .distinct()
                  .withColumn(MATCH_FLAG, F.lit(True)))


def not_in_predicate(child_key: Column, matched: Column, parent: DataFrame,
                     parent_key: str) -> Column:
    """TRUE exactly where ``child_key NOT IN (parent.parent_key)`` is TRUE.

    ``matched`` must be TRUE when the child key equals some parent key and
    NULL otherwise. The parent's row count and NULL-key count come from one
    scalar subquery, evaluated once per query.
    """
    stats = parent.select(F.struct(F.count(F.lit(1)).alias("n"),
                                   F.count_if(F.col(parent_key).isNull()).alias("nulls"))).scalar()
    parent_rows, parent_nulls = stats["n"], stats["nulls"]
    return ((parent_rows == 0)
            | (child_key.isNotNull() & (parent_nulls == 0) & matched.isNull()))


def flag_not_in(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                flag: str) -> DataFrame:
    """Add boolean column ``flag``: TRUE where ``child_key NOT IN parent_key``.

    Child rows are neither dropped nor multiplied: the right side holds one
    row per distinct parent key.
    """
    alias = f"__aerostar_parent_{parent_key}"
    keys = distinct_keys(parent, parent_key, alias)
    joined = child.join(keys, F.col(child_key) == F.col(alias), "left")
    predicate = not_in_predicate(F.col(child_key), F.col(MATCH_FLAG), parent, parent_key)
    return joined.withColumn(flag, F.coalesce(predicate, F.lit(False))).drop(alias, MATCH_FLAG)


def semi_join_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key equals some parent key; NULLs never match.

    The parent is reduced to distinct keys first, so a parent with many rows
    per key neither multiplies nor skews the join.
    """
    alias = f"__aerostar_semi_{parent_key}"
    keys = parent.select(F.col(parent_key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return child.join(keys, F.col(child_key) == F.col(alias), "left_semi")


def keep_referenced(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is NULL or equals some parent key.

    The parent is reduced to distinct keys, so repeated parents neither
    multiply nor skew the child. Rows with a NULL key stay out of the join,
    which would send them all to one task.
    """
    matched = semi_join_keys(child.where(F.col(child_key).isNotNull()), child_key, parent, parent_key)
    return matched.unionByName(child.where(F.col(child_key).isNull()))
