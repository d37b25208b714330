"""Table audits: keys, repeated rows and dangling references.

Each audit reports what a database constraint would have refused, without
enforcing anything. All of them are aggregates, so they partial-aggregate on
the map side and shuffle one row per key and task at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators.membership import MATCH_FLAG, distinct_keys


def key_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, null_keys, duplicate_keys and duplicate_rows.

    null_keys counts rows with any key column NULL. Among rows with a full
    key, duplicate_keys counts distinct key values used by more than one row
    and duplicate_rows the rows that carry such a value.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = df.select(*keys, any_null.alias("_null"))
    per_key = (flagged.where(~F.col("_null")).groupBy(*keys)
                      .agg(F.count(F.lit(1)).alias("_n")))
    dup = per_key.agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .cast("long").alias("duplicate_rows"))
    totals = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("_null")).alias("null_keys"))
    return totals.select("rows", "null_keys", dup.select("duplicate_keys").scalar().alias("duplicate_keys"),
                         dup.select("duplicate_rows").scalar().alias("duplicate_rows"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows and repeated_rows over all columns.

    Two NULLs in the same column count as equal; text compares exactly.
    """
    distinct_n = df.distinct().agg(F.count(F.lit(1)).alias("d"))
    return (df.agg(F.count(F.lit(1)).alias("rows"))
              .select("rows", distinct_n.select("d").scalar().alias("distinct_rows"))
              .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def orphan_references(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child_rows, null_refs and orphan_rows (non-NULL references
    equal to no parent value).

    The child is first reduced to one row per key value with its row count
    (a partial aggregate, so a key holding a third of the rows costs one row
    per task), and only those per-key counts meet the parent's distinct keys.
    """
    per_key = child.groupBy(F.col(child_key).alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    keys = distinct_keys(parent, parent_key, "__key")
    joined = per_key.join(keys, "__key", "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("__key").isNotNull() & F.col(MATCH_FLAG).isNull(), F.col("__n"))),
                   F.lit(0)).cast("long").alias("orphan_rows"))
