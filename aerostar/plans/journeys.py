"""Shortest trips over the cleaned routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_hops(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Cleaned routes between cleaned airports with a known distance: (source, destination, distance)."""
    known = airports.select("airportid")
    return (routes.where("distance is not null")
            .join(known, F.col("sourceairportid") == F.col("airportid"), "left_semi")
            .join(known, F.col("destairportid") == F.col("airportid"), "left_semi")
            .select(F.col("sourceairportid").alias("source"), F.col("destairportid").alias("destination"), "distance"))


def busiest_origin(hops: DataFrame) -> int | None:
    """The airport that most routes depart from; of several the one with the lowest id."""
    row = hops.groupBy("source").count().orderBy(F.desc("count"), "source").first()
    return row and row["source"]


def shortest_trips(hops: DataFrame, origin: int | None = None) -> DataFrame:
    """The least distance from ``origin`` to every airport in reach, and the fewest legs at that distance.

    Each round extends only the trips that the round before found or improved,
    so its work follows the moving frontier. A trip is better if it is shorter,
    or as short with fewer legs; distances are above 0, so that ends after at
    most as many rounds as the longest best trip has legs. Each round is kept
    in the checkpoint folder. Without any route there is no trip.
    """
    trips = "airportid bigint, distance bigint, legs bigint"
    spark = hops.sparkSession
    origin = busiest_origin(hops) if origin is None else origin
    if origin is None:
        return spark.createDataFrame([], trips)
    hops = hops.groupBy("source", "destination").agg(F.min("distance").alias("hop")).checkpoint()
    best = spark.createDataFrame([(origin, 0, 0)], trips).withColumn("moved", F.lit(True))
    while True:
        frontier = best.where("moved").select(F.col("airportid").alias("source"), "distance", "legs")
        found = frontier.join(hops, "source").select(
            F.col("destination").alias("airportid"), (F.col("distance") + F.col("hop")).alias("distance"), (F.col("legs") + 1).alias("legs"), F.lit(True).alias("moved"))
        # On a tie the trip known before stays, as False comes before True.
        least = F.min(F.struct("distance", "legs", "moved")).alias("trip")
        best = best.withColumn("moved", F.lit(False)).union(found).groupBy("airportid").agg(least).select("airportid", "trip.*").checkpoint()
        if best.where("moved").isEmpty():
            return best.drop("moved")
