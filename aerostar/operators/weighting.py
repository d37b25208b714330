"""Joins on a non-unique dimension column without multiplying fact rows.

When a dimension holds several rows per join value (for example one city
row per airport, joined on the city name), every fact row would repeat once
per dimension row. Reducing the dimension to one row per (join value,
attributes) with a multiplicity count, and weighting the fact's additive
measures by it, gives the same sums and counts while the join output stays
the size of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_multiplicity(dim: DataFrame, columns: list[str], weight: str) -> DataFrame:
    """One row per distinct ``columns`` value, with ``weight`` = its row count.

    NULLs group together, as they would in the dimension itself.
    """
    return dim.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))
