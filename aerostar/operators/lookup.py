"""Point-in-time lookups in a history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_lookup(events: DataFrame, history: DataFrame, key: str, at: str,
                 start: str, end: str, value: str, out: str) -> DataFrame:
    """Attach to each event the history ``value`` in force for its key on ``at``.

    A history row applies when its key equals the event's and
    ``start <= at <= end`` (both ends inclusive); rows with a NULL start or
    end never apply. When several apply, the latest start wins, then the
    largest value, a NULL value ranking lowest. Events keep their rows and
    repeats; ``out`` is NULL when nothing applies.

    The winner depends only on (key, at), so it is resolved once per distinct
    pair. The range condition is bucketed by month: each history row is
    expanded into the months its period touches, pairs and history rows meet
    on (key, month), and only those candidates are tested against the exact
    dates, so no pair is ever compared with history rows of other months. A
    ``max_by`` aggregate picks the winner per pair, and the winners are
    equi-joined back to the events. No event row is multiplied.
    """
    pairs = (events.select(F.col(key).alias("__e_key"), F.col(at).alias("__e_at"))
                   .where(F.col("__e_key").isNotNull() & F.col("__e_at").isNotNull())
                   .distinct()
                   .withColumn("__month", F.trunc("__e_at", "month")))
    months = F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"), F.expr("interval 1 month"))
    hist = (history.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
                   .select(F.col(key).alias("__h_key"), F.col(start).alias("__h_start"),
                           F.col(end).alias("__h_end"), F.col(value).alias("__h_value"),
                           F.explode(months).alias("__month")))
    cond = ((F.col("__e_key") == F.col("__h_key")) & (pairs["__month"] == hist["__month"])
            & (F.col("__h_start") <= F.col("__e_at")) & (F.col("__e_at") <= F.col("__h_end")))
    rank: Column = F.struct(F.col("__h_start"), F.col("__h_value").isNotNull(), F.col("__h_value"))
    best = (pairs.join(hist, cond, "inner")
                 .groupBy("__e_key", "__e_at")
                 .agg(F.max_by(F.col("__h_value"), rank).alias(out)))
    joined = events.join(best, (F.col(key) == F.col("__e_key")) & (F.col(at) == F.col("__e_at")), "left")
    return joined.drop("__e_key", "__e_at")
