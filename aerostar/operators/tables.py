"""Row edits expressed as DataFrame transformations.

Stored tables are immutable here: a delete becomes a split into kept and
rejected rows, an update becomes a projection, and a new column a typed NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class Split:
    """Rows a rule keeps and rows it rejects; together they are the input."""

    kept: DataFrame
    rejected: DataFrame


def split_where(df: DataFrame, reject: Column) -> Split:
    """Delete the rows where ``reject`` is TRUE; UNKNOWN rows stay."""
    hit = F.coalesce(reject, F.lit(False))
    return Split(kept=df.where(~hit), rejected=df.where(hit))


def update_where(df: DataFrame, column: str, value: Column, predicate: Column) -> DataFrame:
    """Set ``column`` to ``value`` where ``predicate`` is TRUE."""
    return df.withColumn(column, F.when(F.coalesce(predicate, F.lit(False)), value)
                                  .otherwise(F.col(column)))


def add_null_column(df: DataFrame, column: str, dtype: DataType | str) -> DataFrame:
    """Add a NULL-filled column of the given type."""
    return df.withColumn(column, F.lit(None).cast(dtype))


def looked_up(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join in which the other side's rows are looked up.

    For tables that grow with the business. Both sides are dealt by key, and each
    task keeps its share of ``df`` in a hash table. Without this, Spark may judge a
    table by its compressed files, find it small, and send all its rows through
    the driver; or it sorts the other side, whose frequent keys then fill a task's memory.
    """
    return df.hint("shuffle_hash")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name of a non-empty list of frames."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
