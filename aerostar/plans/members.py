"""Analyses of members over time: the tier held at a sale, and changes of tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions import utc_day, year_text
from aerostar.plans.facts import STAGING_SQL


def tiers_by_date(memberships: DataFrame, membership_types: DataFrame) -> DataFrame:
    """The tier that counts for each passenger and date with a sign-up: (passid, day, tier).

    Sign-ups without a date or to an unlisted tier don't count. Of several
    tiers on one date the one with the highest fee wins, then the last id.
    """
    tiers = membership_types.groupBy("membershiptypeid").agg(F.max("membershipfee").alias("fee"))
    return (memberships.where("joindate is not null").join(tiers, "membershiptypeid")
            .groupBy("passid", F.col("joindate").alias("day"))
            .agg(F.max(F.struct("fee", "membershiptypeid"))["membershiptypeid"].alias("tier")))


def ticket_profit_by_member_tier(tickets: DataFrame, legs: DataFrame, passengers: DataFrame, memberships: DataFrame,
                                 membership_types: DataFrame) -> DataFrame:
    """Tickets, people, amount paid and agent profit by the tier each passenger held on the day of the sale.

    ``legs`` are the flights that reach the ticket fact (``facts.flight_legs``).
    A tier lasts until the next sign-up; tickets of passengers without one have
    a NULL tier. Repeated passenger rows multiply tickets, as in the fact.

    Tickets are added up by passenger and day before anything is looked up. So
    a passenger with a tenth of all tickets is as many rows as there are days,
    and sums and sign-ups can be put in order passenger by passenger.
    """
    paid, fare = F.col("totalpaid"), F.col("fare")
    daily = (tickets.select("flightid", "passid", "totalpaid", utc_day("sold_at").alias("day")).where("passid is not null")
             .join(legs.select("flightid", "fare"), "flightid")
             .groupBy("passid", "day").agg(F.count("*").alias("tickets"), F.sum(paid).alias("total_paid"), F.sum(paid - fare).alias("agent_profit")))
    copies = passengers.groupBy("passid").agg(F.count("*").alias("copies"))
    daily = daily.join(copies, "passid").select(
        "passid", "day", F.lit(None).cast("string").alias("tier"),
        *[(F.col(c) * F.col("copies")).cast(t).alias(c) for c, t in (("tickets", "long"), ("total_paid", "decimal(32,2)"), ("agent_profit", "decimal(33,2)"))])
    # A sign-up counts from its own day on, so it comes before that day's tickets.
    events = daily.unionByName(tiers_by_date(memberships, membership_types), allowMissingColumns=True)
    upto = Window.partitionBy("passid").orderBy("day", F.col("tickets").isNotNull())
    held = events.withColumn("membershiptypeid", F.last("tier", ignorenulls=True).over(upto)).where("tickets is not null")
    people = held.groupBy("membershiptypeid", "passid").agg(*[F.sum(c).alias(c) for c in ("tickets", "total_paid", "agent_profit")])
    return people.groupBy("membershiptypeid").agg(
        F.sum("tickets").alias("tickets"), F.count("*").alias("passengers"),
        F.sum("total_paid").cast("decimal(22,2)").alias("total_paid"), F.sum("agent_profit").cast("decimal(23,2)").alias("agent_profit"))


def membership_tier_changes(memberships: DataFrame, passengers: DataFrame, membership_types: DataFrame) -> DataFrame:
    """Passengers who signed up to another tier than on their latest earlier date, by year and pair of tiers.

    A date may have several tiers. Each of them is compared with each tier of
    the date before, and none with those of its own date. Only sign-ups with a
    date, a known passenger and a listed tier count.
    """
    signups = (memberships.where("joindate is not null")
               .join(passengers.select("passid"), "passid", "left_semi").join(membership_types.select("membershiptypeid"), "membershiptypeid", "left_semi"))
    dates = signups.groupBy("passid", "joindate").agg(F.collect_set("membershiptypeid").alias("tiers"))
    before = F.lag("tiers").over(Window.partitionBy("passid").orderBy("joindate"))
    pairs = (dates.withColumn("before", before).withColumn("to_tier", F.explode("tiers")).withColumn("from_tier", F.explode("before"))
             .where("from_tier <> to_tier"))
    people = pairs.groupBy(year_text("joindate").alias("year"), "from_tier", "to_tier", "passid").agg(F.count("*").alias("changes"))
    return people.groupBy("year", "from_tier", "to_tier").agg(F.count("*").alias("passengers"), F.sum("changes").alias("changes"))


# -- SQL statements of the same results, for checking in another engine -------------------

TICKET_PROFIT_BY_MEMBER_TIER_SQL = f"""
WITH {STAGING_SQL},
sold AS (
    SELECT t.passid, CAST(t.sold_at AS DATE) AS day, t.totalpaid, f.fare
    FROM tickets t
    JOIN clean_flights f ON t.flightid = f.flightid
    JOIN clean_routes r ON f.routeid = r.routeid
    JOIN clean_airports s ON r.sourceairportid = s.airportid
    JOIN clean_airports d ON r.destairportid = d.airportid
    JOIN clean_airlines al ON r.airlineid = al.airlineid
    JOIN clean_passengers p ON t.passid = p.passid
),
held AS (
    SELECT passid, joindate, membershiptypeid
    FROM memberships m JOIN (SELECT DISTINCT membershiptypeid, membershipfee FROM membership_types) t USING (membershiptypeid)
    WHERE joindate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passid, joindate ORDER BY membershipfee DESC, membershiptypeid DESC) = 1
)
SELECT h.membershiptypeid, count(*) AS tickets, count(DISTINCT s.passid) AS passengers,
       CAST(sum(s.totalpaid) AS DECIMAL(22,2)) AS total_paid, CAST(sum(s.totalpaid - s.fare) AS DECIMAL(23,2)) AS agent_profit
FROM sold s ASOF LEFT JOIN held h ON s.passid = h.passid AND s.day >= h.joindate
GROUP BY h.membershiptypeid
"""

MEMBERSHIP_TIER_CHANGES_SQL = f"""
WITH {STAGING_SQL},
signups AS (
    SELECT DISTINCT passid, joindate, membershiptypeid FROM memberships
    WHERE joindate IS NOT NULL AND passid IN (SELECT passid FROM clean_passengers)
      AND membershiptypeid IN (SELECT membershiptypeid FROM membership_types)
)
SELECT strftime(b.joindate, '%Y') AS year, a.membershiptypeid AS from_tier, b.membershiptypeid AS to_tier,
       count(DISTINCT b.passid) AS passengers, count(DISTINCT (b.passid, b.joindate)) AS changes
FROM signups b JOIN signups a ON a.passid = b.passid AND a.membershiptypeid <> b.membershiptypeid
 AND a.joindate = (SELECT max(c.joindate) FROM signups c WHERE c.passid = b.passid AND c.joindate < b.joindate)
GROUP BY ALL
"""
