"""Ticket and membership staging, and the facts of both marts.

Staging is a lazy join tree; it is never stored. The ticket staging joins
the large ticket table twice: first to passengers on passid, while its rows are
narrow, and then to the flight legs (flight, route, both airports and airline,
themselves joined once per flight) on flightid. So the tickets of a flight end
up in one place, and the aggregated fact is mostly summed before its shuffle.
Popular flights and the group-booking passenger skew those keys; tickets are
looked up and never sorted, and adaptive execution deals a crowded partition to
as many tasks as its size needs (see ``aerostar.session``). The airport and
airline sides are reference tables of fixed size, which the optimizer broadcasts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import age_band, day_key, fare_class, flight_type, month_key
from aerostar.operators.tables import looked_up
from aerostar.plans.quality import CLEANED_TABLES_SQL as _CLEAN

TRANSACTION_KEYS = ["flightdateid", "class_id", "flighttype_id", "sourceairportid", "destairportid", "airlineid"]
MEMBERSHIP_KEYS = ["joindateid", "passenger_type_id", "membershiptypeid"]
ROUTE_KEYS = ["source_cityid", "dest_cityid", "airlineid"]


def flight_legs(flights: DataFrame, routes: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """One row per cleaned flight whose route, both airports and airline
    survived cleaning: flightid, flightdate, fare, both airport ids, both
    countries and airlineid.

    Route and airport ids are unique (routes and airports have one row per
    id), and airline ids too, so the airline match is a semi join that only
    checks existence.
    """
    src = airports.select(F.col("airportid").alias("__src_id"), F.col("country").alias("sourcecountry"))
    dst = airports.select(F.col("airportid").alias("__dst_id"), F.col("country").alias("destcountry"))
    legs = (flights.select("flightid", "routeid", "flightdate", "fare")
                   .join(looked_up(routes.select("routeid", "sourceairportid", "destairportid", "airlineid")),
                         "routeid", "inner")
                   .join(airlines.select(F.col("airlineid").alias("__al_id")),
                         F.col("airlineid") == F.col("__al_id"), "left_semi")
                   .join(src, F.col("sourceairportid") == F.col("__src_id"), "inner")
                   .join(dst, F.col("destairportid") == F.col("__dst_id"), "inner"))
    return legs.drop("__src_id", "__dst_id", "routeid")


def stage_transactions(tickets: DataFrame, flights: DataFrame, routes: DataFrame, airports: DataFrame,
                       airlines: DataFrame, passengers: DataFrame) -> DataFrame:
    """Each ticket joined to its cleaned flight leg and passenger, with the
    day key, fare class and flight type added. Repeated rows on either side
    multiply; NULL keys never match."""
    legs = flight_legs(flights, routes, airports, airlines)
    return stage_transactions_from_legs(tickets, legs, passengers)


def stage_transactions_from_legs(tickets: DataFrame, legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Ticket staging from prepared flight legs (see ``flight_legs``)."""
    joined = (tickets.select("flightid", "passid", "totalpaid")
              .join(looked_up(passengers.select("passid", "age")), "passid")
              .join(looked_up(legs), "flightid"))
    return joined.select(
        "sourceairportid", "destairportid", day_key("flightdate").alias("flightdateid"),
        "totalpaid", "fare", "sourcecountry", "destcountry", "airlineid", "passid", "flightid", "age",
        fare_class(F.col("totalpaid"), F.col("fare")).alias("class_id"),
        flight_type(F.col("sourcecountry"), F.col("destcountry")).alias("flighttype_id"))


def _matched_signups(memberships: DataFrame, passengers: DataFrame, membership_types: DataFrame) -> DataFrame:
    signups = memberships.select("passid", "membershiptypeid", "joindate", "promotion")
    joined = (signups.join(looked_up(passengers.select("passid", "age")), "passid")
              .join(membership_types.select("membershiptypeid", "membershipfee"), "membershiptypeid", "inner"))
    return joined.select(month_key("joindate").alias("joindateid"), "age", "membershiptypeid",
                         "membershipfee", "passid", age_band(F.col("age")).alias("passenger_type_id"),
                         "promotion")


def stage_memberships(memberships: DataFrame, passengers: DataFrame, membership_types: DataFrame) -> DataFrame:
    """Each sign-up joined to its cleaned passenger and its tier (raw tier
    table, so a tier listed twice doubles its sign-ups), with the month key
    and the passenger's age band. Promoted or not, every match is here."""
    return _matched_signups(memberships, passengers, membership_types).drop("promotion")


def stage_l0_memberships(memberships: DataFrame, passengers: DataFrame, membership_types: DataFrame,
                         promotions: DataFrame) -> DataFrame:
    """Sign-up staging restricted to sign-ups whose promotion code matches a
    promotion exactly, with the promotion id and discount."""
    staged = _matched_signups(memberships, passengers, membership_types)
    promos = promotions.select("promotionid", "discount")
    return (staged.join(promos, F.col("promotion") == F.col("promotionid"), "inner")
                  .select("joindateid", "age", "membershiptypeid", "promotionid", "membershipfee",
                          "passid", "discount", "passenger_type_id"))


def route_fact(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Routes per source city name, destination city name and airline, with
    total distance and service cost. Routes whose airports were removed or
    are unknown drop out; same-named cities in different countries merge."""
    src = airports.select(F.col("airportid").alias("__src_id"), F.col("city").alias("source_cityid"))
    dst = airports.select(F.col("airportid").alias("__dst_id"), F.col("city").alias("dest_cityid"))
    joined = (routes.select("routeid", "sourceairportid", "destairportid", "airlineid", "distance",
                            "servicecost")
                    .join(src, F.col("sourceairportid") == F.col("__src_id"), "inner")
                    .join(dst, F.col("destairportid") == F.col("__dst_id"), "inner"))
    return joined.groupBy(*ROUTE_KEYS).agg(
        F.count("routeid").alias("total_number_of_routes"),
        F.sum("distance").alias("total_route_distance"),
        F.sum("servicecost").alias("total_service_cost"))


def transaction_fact(staged: DataFrame) -> DataFrame:
    """Ticket counts and sums of paid amount, age and agent profit per day
    key, class, flight type, airports and airline."""
    return staged.groupBy(*TRANSACTION_KEYS).agg(
        F.count("passid").alias("total_number_of_transactions"),
        F.count("passid").alias("number_of_passengers"),
        F.sum("totalpaid").alias("total_paid"),
        F.sum("age").alias("total_passenger_age"),
        F.sum(F.col("totalpaid") - F.col("fare")).alias("agent_profit"))


def transaction_fact_from_rows(l0_fact: DataFrame) -> DataFrame:
    """The aggregated ticket fact rolled up from the row-level one.

    The row-level fact carries the six keys, paid amount, age and profit of
    every staged ticket, so grouping it gives exactly the aggregated fact
    without running the ticket join a second time.
    """
    return l0_fact.groupBy(*TRANSACTION_KEYS).agg(
        F.count("passid").alias("total_number_of_transactions"),
        F.count("passid").alias("number_of_passengers"),
        F.sum("totalpaid").alias("total_paid"),
        F.sum("age").alias("total_passenger_age"),
        F.sum("agent_profit").alias("agent_profit"))


def membership_sales_fact(staged: DataFrame) -> DataFrame:
    """Gross (undiscounted) fees and sign-up counts per month, band and tier,
    over every matched sign-up, promoted or not."""
    return staged.groupBy(*MEMBERSHIP_KEYS).agg(
        F.sum("membershipfee").alias("total_membership_sale"),
        F.count("passid").alias("total_number_of_members"))


def l0_route_fact(routes: DataFrame) -> DataFrame:
    """One row per cleaned route, without any airport match."""
    return routes.select("sourceairportid", "destairportid", "airlineid",
                         F.col("distance").alias("route_distance"),
                         F.col("servicecost").alias("service_cost"))


def l0_transaction_fact(staged: DataFrame) -> DataFrame:
    """One row per staged ticket, with agent profit = paid - fare."""
    return staged.select("passid", *TRANSACTION_KEYS, "totalpaid", "age",
                         (F.col("totalpaid") - F.col("fare")).alias("agent_profit"))


def l0_membership_sales_fact(staged_l0: DataFrame) -> DataFrame:
    """One row per promoted sign-up with its net sale, fee x (1 - discount),
    computed exactly in decimals; NULL when the discount is NULL."""
    one = F.lit(Decimal("1.0000"))
    return staged_l0.select("passid", "joindateid", "passenger_type_id", "membershiptypeid", "promotionid",
                            (F.col("membershipfee") * (one - F.col("discount"))).alias("membership_sale"))


# -- SQL statements of staging and facts, for checking in another engine ----------------

# Common table expressions: cleaned tables, staged tickets and sign-ups, and the facts.
STAGING_SQL = _CLEAN + """,
staged_tickets AS (
    SELECT r.sourceairportid, r.destairportid, strftime(f.flightdate, '%d%m%y') AS flightdateid,
           t.totalpaid, f.fare, s.country AS sourcecountry, d.country AS destcountry, al.airlineid,
           t.passid, t.flightid, p.age,
           CASE WHEN t.totalpaid < 1.5 * f.fare THEN 'C3'
                WHEN t.totalpaid < 2 * f.fare THEN 'C2'
                WHEN t.totalpaid >= 2 * f.fare THEN 'C1' END AS class_id,
           CASE WHEN s.country = d.country THEN 'F1' WHEN s.country <> d.country THEN 'F2' END AS flighttype_id
    FROM tickets t
    JOIN clean_flights f ON t.flightid = f.flightid
    JOIN clean_routes r ON f.routeid = r.routeid
    JOIN clean_airports s ON r.sourceairportid = s.airportid
    JOIN clean_airports d ON r.destairportid = d.airportid
    JOIN clean_airlines al ON r.airlineid = al.airlineid
    JOIN clean_passengers p ON t.passid = p.passid
),
staged_signups AS (
    SELECT strftime(m.joindate, '%Y%m') AS joindateid, p.age, m.membershiptypeid, t.membershipfee, m.passid,
           CASE WHEN p.age < 11 THEN 'P1' WHEN p.age >= 11 AND p.age <= 17 THEN 'P2'
                WHEN p.age >= 18 AND p.age <= 60 THEN 'P3' WHEN p.age > 60 THEN 'P4' END AS passenger_type_id,
           m.promotion
    FROM memberships m
    JOIN clean_passengers p ON m.passid = p.passid
    JOIN membership_types t ON m.membershiptypeid = t.membershiptypeid
),
staged_l0_signups AS (
    SELECT s.joindateid, s.age, s.membershiptypeid, pr.promotionid, s.membershipfee, s.passid, pr.discount,
           s.passenger_type_id
    FROM staged_signups s JOIN promotions pr ON s.promotion = pr.promotionid
),
transaction_fact AS (
    SELECT flightdateid, class_id, flighttype_id, sourceairportid, destairportid, airlineid,
           count(passid) AS total_number_of_transactions, count(passid) AS number_of_passengers,
           CAST(sum(totalpaid) AS DECIMAL(22,2)) AS total_paid, CAST(sum(age) AS BIGINT) AS total_passenger_age,
           CAST(sum(totalpaid - fare) AS DECIMAL(23,2)) AS agent_profit
    FROM staged_tickets GROUP BY ALL
),
l0_transaction_fact AS (
    SELECT passid, flightdateid, class_id, flighttype_id, sourceairportid, destairportid, airlineid, totalpaid, age,
           CAST(totalpaid - fare AS DECIMAL(13,2)) AS agent_profit
    FROM staged_tickets
),
membership_sales_fact AS (
    SELECT joindateid, passenger_type_id, membershiptypeid,
           CAST(sum(membershipfee) AS DECIMAL(22,2)) AS total_membership_sale, count(passid) AS total_number_of_members
    FROM staged_signups GROUP BY ALL
),
l0_membership_sales_fact AS (
    SELECT passid, joindateid, passenger_type_id, membershiptypeid, promotionid,
           CAST(membershipfee * (1 - discount) AS DECIMAL(19,6)) AS membership_sale
    FROM staged_l0_signups
),
route_fact AS (
    SELECT s.city AS source_cityid, d.city AS dest_cityid, r.airlineid,
           count(r.routeid) AS total_number_of_routes, CAST(sum(r.distance) AS BIGINT) AS total_route_distance,
           CAST(sum(r.servicecost) AS DECIMAL(22,2)) AS total_service_cost
    FROM clean_routes r
    JOIN clean_airports s ON r.sourceairportid = s.airportid
    JOIN clean_airports d ON r.destairportid = d.airportid
    GROUP BY ALL
),
l0_route_fact AS (
    SELECT sourceairportid, destairportid, airlineid, distance AS route_distance, servicecost AS service_cost
    FROM clean_routes
)"""

STAGED_TICKETS_SQL = f"WITH {STAGING_SQL} SELECT * FROM staged_tickets"
STAGED_SIGNUPS_SQL = (f"WITH {STAGING_SQL} SELECT joindateid, age, membershiptypeid, membershipfee, passid, "
                      "passenger_type_id FROM staged_signups")
STAGED_L0_SIGNUPS_SQL = f"WITH {STAGING_SQL} SELECT * FROM staged_l0_signups"
TRANSACTION_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM transaction_fact"
L0_TRANSACTION_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM l0_transaction_fact"
MEMBERSHIP_SALES_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM membership_sales_fact"
L0_MEMBERSHIP_SALES_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM l0_membership_sales_fact"
ROUTE_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM route_fact"
L0_ROUTE_FACT_SQL = f"WITH {STAGING_SQL} SELECT * FROM l0_route_fact"
