"""Connected components of a link table, without gathering a group anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.lineage import cut


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every linked node: (node, component).

    ``links`` has two columns of ids. The large-star and small-star steps turn
    by turn tie each node to smaller ones, until every component is a star
    around its smallest node; that takes few rounds even for long chains.
    Nodes without links do not appear. Each round is kept in the checkpoint
    folder.
    """
    a, b = links.columns
    stars = cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b > m").union(least.select("a", "m"))
        stars = cut(small.toDF("a", "b").distinct())
