"""Analyses over the marts beyond the six reports.

Point-in-time discounts, service allocation through the bridge weights,
monthly trends, top city pairs, a membership cube, distinct-passenger counts
(exact and approximate), route totals by country pair, a passenger-band
profile, service coverage and an L0-to-L1 reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import age_band, utc_day
from aerostar.operators.lookup import as_of_lookup
from aerostar.operators.olap import labelled_cube, moving_avg, rank_by, running_sum
from aerostar.operators.tables import looked_up
from aerostar.plans.facts import STAGING_SQL, TRANSACTION_KEYS


def discount_as_of(memberships: DataFrame, discount_history_dim: DataFrame) -> DataFrame:
    """Each sign-up with the discount its tier had in force on its join date
    (latest start first, then the largest discount); the sign-up's own
    promotion code plays no part."""
    signups = memberships.select("passid", "membershiptypeid", "joindate", "promotion")
    return as_of_lookup(signups, discount_history_dim, key="membershiptypeid", at="joindate",
                        start="startdate", end="enddate", value="discount", out="discount")


def allocate_by_service(transaction_fact: DataFrame, airline_dim: DataFrame,
                        airline_service_bridge: DataFrame) -> DataFrame:
    """Spread each airline's agent profit over its services with the bridge
    weight 1/n, so service totals add up to the airlines' profit without
    double counting. Profit is reduced to one row per airline before the
    bridge join, so the join grows with airlines x services, not tickets."""
    profit = (transaction_fact.groupBy("airlineid").agg(F.sum("agent_profit").alias("__profit"))
              .where(F.col("__profit").isNotNull()))
    weights = airline_dim.where(F.col("service_weight").isNotNull()).select("airlineid", "service_weight")
    bridge = airline_service_bridge.where(F.col("serviceid").isNotNull()).select("airlineid", "serviceid")
    shares = profit.join(weights, "airlineid", "inner").join(bridge, "airlineid", "inner")
    return (shares.groupBy("serviceid")
                  .agg(F.sum(F.col("__profit").cast("double") * F.col("service_weight")).alias("allocated_profit")))


def _with_year_month(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame) -> DataFrame:
    dates = flight_date_dim.select(F.col("timeid").alias("flightdateid"), "flight_year")
    return (l0_transaction_fact.join(dates, "flightdateid", "inner")
            .withColumn("year_month", F.concat("flight_year", F.substring("flightdateid", 3, 2))))


def airline_monthly_profit_trend(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame) -> DataFrame:
    """Per airline and month: agent profit (unknown counting as 0), its
    running total and the mean of this and up to two earlier months with
    tickets. The window is partitioned by airline, so each task holds one
    airline's months."""
    monthly = (_with_year_month(l0_transaction_fact, flight_date_dim)
               .groupBy("airlineid", "year_month")
               .agg(F.sum(F.coalesce(F.col("agent_profit"), F.lit(0))).cast("decimal(38,2)").alias("profit")))
    order = [F.col("year_month").asc()]
    return monthly.select(
        "airlineid", "year_month", "profit",
        running_sum(F.col("profit"), order, ["airlineid"]).cast("decimal(38,2)").alias("running_profit"),
        moving_avg(F.col("profit").cast("double"), order, 2, ["airlineid"]).alias("moving_avg_profit"))


def top_city_pairs_by_profit(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame, airports: DataFrame,
                             n: int = 10) -> DataFrame:
    """Per flight year, the city pairs with the ``n`` highest agent profits,
    ties at the cut kept. The rank filter lets Spark keep only the top rows
    of each year in every task before the window's shuffle."""
    src = airports.select(F.col("airportid").alias("sourceairportid"), F.col("country").alias("source_country"),
                          F.col("city").alias("source_city"))
    dst = airports.select(F.col("airportid").alias("destairportid"), F.col("country").alias("dest_country"),
                          F.col("city").alias("dest_city"))
    dates = flight_date_dim.select(F.col("timeid").alias("flightdateid"), "flight_year")
    keys = ["flight_year", "source_country", "source_city", "dest_country", "dest_city"]
    pairs = (l0_transaction_fact.select("flightdateid", "sourceairportid", "destairportid", "agent_profit")
             .join(dates, "flightdateid", "inner")
             .join(src, "sourceairportid", "inner")
             .join(dst, "destairportid", "inner")
             .groupBy(*keys)
             .agg(F.sum("agent_profit").cast("decimal(38,2)").alias("profit"),
                  F.count(F.lit(1)).alias("tickets")))
    ranked = pairs.withColumn(
        "profit_rank", rank_by([F.col("profit").desc_nulls_last()], ["flight_year"]).cast("int"))
    return ranked.where(F.col("profit_rank") <= n)


MEMBERSHIP_CUBE_LABELS = {"year": "Any Year", "membershipname": "Any Tier", "pass_type_desc": "Any Band"}


def membership_net_sales_cube(l0_membership_sales_fact: DataFrame, join_date_dim: DataFrame,
                              membership_type_dim: DataFrame, passenger_type_dim: DataFrame) -> DataFrame:
    """Cube of net promoted membership sales over join year, tier name and
    age band, subtotals and grand total included. The fact is reduced to
    one row per (month, tier, band) before the dimension joins and the cube."""
    reduced = (l0_membership_sales_fact.groupBy("joindateid", "membershiptypeid", "passenger_type_id")
               .agg(F.sum("membership_sale").alias("__net"), F.count(F.lit(1)).alias("__n")))
    named = (reduced.join(join_date_dim.select("joindateid", "year"), "joindateid", "inner")
                    .join(membership_type_dim.select("membershiptypeid", "membershipname"), "membershiptypeid",
                          "inner")
                    .join(passenger_type_dim.select(F.col("pass_type_id").alias("passenger_type_id"),
                                                    "pass_type_desc"), "passenger_type_id", "inner"))
    return labelled_cube(named, ["year", "membershipname", "pass_type_desc"], MEMBERSHIP_CUBE_LABELS,
                         {"net_sales": F.sum("__net").cast("decimal(38,6)"),
                          "sign_ups": F.sum("__n").cast("long")})


def distinct_passengers_by_airline_month(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame) -> DataFrame:
    """Tickets and distinct passengers per airline and month. The distinct
    count runs as a two-level aggregate, so a passenger with a huge number
    of tickets contributes one row per group and task, never one hot group."""
    rows = _with_year_month(l0_transaction_fact, flight_date_dim)
    return rows.groupBy("airlineid", "year_month").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("passid").alias("distinct_passengers"))


def approx_distinct_passengers_by_airline_month(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame,
                                                relative_sd: float = 0.01) -> DataFrame:
    """Tickets (exact) and a HyperLogLog++ estimate of distinct passengers
    per airline and month, in one pass with a fixed-size sketch per group.

    Tickets are dealt by group first, so a task holds the sketches of its own
    groups only, and not one for every group there is."""
    rows = (_with_year_month(l0_transaction_fact, flight_date_dim).select("airlineid", "year_month", "passid")
            .repartition("airlineid", "year_month"))
    return rows.groupBy("airlineid", "year_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("passid", relative_sd).cast("double").alias("approx_passengers"))


def route_totals_by_country_pair(l0_route_fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Route count, distance and service cost per source and destination
    country, each route counted once (matched on airport ids)."""
    src = airports.select(F.col("airportid").alias("sourceairportid"), F.col("country").alias("source_country"))
    dst = airports.select(F.col("airportid").alias("destairportid"), F.col("country").alias("dest_country"))
    totals = (l0_route_fact.join(src, "sourceairportid", "inner").join(dst, "destairportid", "inner")
              .groupBy("source_country", "dest_country")
              .agg(F.count(F.lit(1)).alias("routes"), F.sum("route_distance").alias("total_distance"),
                   F.sum("service_cost").cast("decimal(38,2)").alias("total_service_cost")))
    return totals.select("source_country", "dest_country", "routes", "total_distance",
                         F.try_divide(F.col("total_distance").cast("double"), F.col("routes").cast("double"))
                         .alias("avg_distance"), "total_service_cost")


def passenger_band_ticket_profile(staged_transactions: DataFrame) -> DataFrame:
    """Tickets by passenger age band and fare class: count, average paid
    (unknown amounts in the divisor) and distinct passengers."""
    rows = staged_transactions.withColumn("passenger_type_id", age_band(F.col("age")))
    n = F.count(F.lit(1))
    return rows.groupBy("passenger_type_id", "class_id").agg(
        n.alias("tickets"),
        F.try_divide(F.sum("totalpaid").cast("double"), n.cast("double")).alias("avg_total_paid"),
        F.count_distinct("passid").alias("distinct_passengers"))


def service_airline_counts(service_dim: DataFrame, airline_dim: DataFrame,
                           airline_service_bridge: DataFrame) -> DataFrame:
    """For every service, how many airlines of the airline dimension offer it
    (repeated pairs once; 0 when none)."""
    offered = (airline_service_bridge.select("airlineid", "serviceid")
               .join(airline_dim.select("airlineid").distinct(), "airlineid", "left_semi")
               .groupBy("serviceid").agg(F.count_distinct("airlineid").alias("__n")))
    return (service_dim.select("serviceid", "name").join(offered, "serviceid", "left")
            .select("serviceid", "name", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("airlines")))


def reconcile_l0_l1_transactions(l0_transaction_fact: DataFrame, transaction_fact: DataFrame) -> DataFrame:
    """Compare the row-level ticket fact rolled up by its six keys with the
    aggregated fact: totals on both sides and the number of groups present on
    one side only or with different count, paid, age or profit sums."""
    rolled = (l0_transaction_fact.groupBy(*TRANSACTION_KEYS)
              .agg(F.count(F.lit(1)).alias("n"), F.sum("totalpaid").alias("paid"),
                   F.sum("age").alias("age"), F.sum("agent_profit").alias("profit")))
    l1 = transaction_fact.select(*TRANSACTION_KEYS, F.col("total_number_of_transactions").alias("n"),
                                 F.col("total_paid").alias("paid"), F.col("total_passenger_age").alias("age"),
                                 F.col("agent_profit").alias("profit"))
    a, b = rolled.alias("a"), l1.alias("b")
    cond = None
    for k in TRANSACTION_KEYS:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full_outer").select(
        F.col("a.n").isNull().alias("only_b"), F.col("b.n").isNull().alias("only_a"),
        (~F.col("a.n").eqNullSafe(F.col("b.n")) | ~F.col("a.paid").eqNullSafe(F.col("b.paid"))
         | ~F.col("a.age").eqNullSafe(F.col("b.age")) | ~F.col("a.profit").eqNullSafe(F.col("b.profit")))
        .alias("differs"))
    mismatched = joined.agg(F.count_if(F.col("only_a") | F.col("only_b") | F.col("differs")).alias("m"))
    l1_totals = transaction_fact.agg(F.sum("total_number_of_transactions").cast("long").alias("t"),
                                     F.sum("agent_profit").cast("decimal(38,2)").alias("p"))
    return l0_transaction_fact.agg(
        F.count(F.lit(1)).alias("l0_rows"),
        F.sum("agent_profit").cast("decimal(38,2)").alias("l0_agent_profit")
    ).select("l0_rows", l1_totals.select("t").scalar().alias("l1_transactions"), "l0_agent_profit",
             l1_totals.select("p").scalar().alias("l1_agent_profit"),
             mismatched.select("m").scalar().alias("mismatched_groups"))



def _channel(col: str = "channel") -> F.Column:
    """Sales channel with spelling variants folded: trimmed and lower case."""
    return F.lower(F.trim(F.col(col)))


def ticket_channel_monthly_revenue(tickets: DataFrame) -> DataFrame:
    """Per sales channel and sale month (UTC 'YYYYMM'): tickets, refunds
    (negative amounts), amount paid and average paid per ticket.

    Every stored ticket row counts, repeats included; channel spellings such
    as 'Web ' and 'web' fold together, and a NULL channel or sale month forms
    its own group.
    """
    rows = tickets.select(_channel().alias("channel"), F.date_format(utc_day("sold_at"), "yyyyMM").alias("sale_month"),
                          "totalpaid")
    n = F.count(F.lit(1))
    return rows.groupBy("channel", "sale_month").agg(
        n.alias("tickets"),
        F.count_if(F.col("totalpaid") < 0).alias("refunds"),
        F.sum("totalpaid").cast("decimal(38,2)").alias("total_paid"),
        F.try_divide(F.sum("totalpaid").cast("double"), n.cast("double")).alias("avg_paid"))


def ticket_sale_lead_time(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Per sales channel: tickets matched to a cleaned flight with a known
    date, how many were sold after the flight's day, and the mean, least and
    greatest number of days from the sale (UTC day) to the flight.
    """
    sold = tickets.select("flightid", _channel().alias("channel"), utc_day("sold_at").alias("__sold_on"))
    dated = flights.where(F.col("flightdate").isNotNull()).select("flightid", "flightdate")
    lead = F.datediff(F.col("flightdate"), F.col("__sold_on"))
    matched = sold.join(looked_up(dated), "flightid").withColumn("__lead", lead)
    return matched.groupBy("channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("__lead") < 0).alias("sold_after_flight"),
        F.avg("__lead").alias("avg_lead_days"),
        F.min("__lead").cast("int").alias("min_lead_days"),
        F.max("__lead").cast("int").alias("max_lead_days"))



def airport_hub_ranking(l0_route_fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Cleaned airports ranked within their country (exact text, a NULL country
    its own partition) by the cleaned routes departing from or arriving at
    them, each route counted once at each of its two ends.

    Route ends are counted per airport before the airport lookup, so a hub
    holding a large share of all routes costs one partial count per task.
    """
    ends = (l0_route_fact.select(F.col("sourceairportid").alias("airportid"), F.lit(1).alias("__dep"),
                                 F.lit(0).alias("__arr"))
            .unionByName(l0_route_fact.select(F.col("destairportid").alias("airportid"), F.lit(0).alias("__dep"),
                                              F.lit(1).alias("__arr"))))
    per_airport = (ends.where(F.col("airportid").isNotNull()).groupBy("airportid")
                   .agg(F.sum("__dep").cast("long").alias("departures"), F.sum("__arr").cast("long").alias("arrivals")))
    named = per_airport.join(airports.select("airportid", "name", "city", "country"), "airportid", "inner")
    routes = F.col("departures") + F.col("arrivals")
    return named.select(
        "country", "airportid", "name", "city", "departures", "arrivals", routes.alias("routes"),
        rank_by([routes.desc()], ["country"]).cast("int").alias("rank_in_country"))


# -- SQL statements of the analyses, for checking in another engine ---------------------

_DATES = """,
dates AS (
    SELECT strftime(flightdate, '%d%m%y') AS timeid, strftime(flightdate, '%Y') AS flight_year
    FROM (SELECT DISTINCT flightdate FROM clean_flights)
),
history AS (
    SELECT DISTINCT m.membershiptypeid, p.startdate, p.enddate, p.discount
    FROM memberships m JOIN promotions p ON m.promotion = p.promotionid
)"""

DISCOUNT_AS_OF_SQL = f"""
WITH {STAGING_SQL}{_DATES}
SELECT m.passid, m.membershiptypeid, m.joindate, m.promotion,
       (SELECT h.discount FROM history h
        WHERE h.membershiptypeid = m.membershiptypeid AND h.startdate <= m.joindate AND m.joindate <= h.enddate
        ORDER BY h.startdate DESC, h.discount DESC NULLS LAST LIMIT 1) AS discount
FROM memberships m
"""

AIRLINE_MONTHLY_PROFIT_TREND_SQL = f"""
WITH {STAGING_SQL}{_DATES},
monthly AS (
    SELECT t.airlineid, d.flight_year || substr(t.flightdateid, 3, 2) AS year_month,
           CAST(sum(coalesce(t.agent_profit, 0)) AS DECIMAL(38,2)) AS profit
    FROM l0_transaction_fact t JOIN dates d ON d.timeid = t.flightdateid
    GROUP BY ALL
)
SELECT airlineid, year_month, profit,
       CAST(sum(profit) OVER (PARTITION BY airlineid ORDER BY year_month ROWS UNBOUNDED PRECEDING)
            AS DECIMAL(38,2)) AS running_profit,
       CAST(avg(profit) OVER (PARTITION BY airlineid ORDER BY year_month ROWS 2 PRECEDING) AS DOUBLE)
           AS moving_avg_profit
FROM monthly
"""

TOP_CITY_PAIRS_BY_PROFIT_SQL = f"""
WITH {STAGING_SQL}{_DATES},
pairs AS (
    SELECT d.flight_year, s.country AS source_country, s.city AS source_city, a.country AS dest_country,
           a.city AS dest_city, CAST(sum(t.agent_profit) AS DECIMAL(38,2)) AS profit, count(*) AS tickets
    FROM l0_transaction_fact t
    JOIN dates d ON d.timeid = t.flightdateid
    JOIN clean_airports s ON s.airportid = t.sourceairportid
    JOIN clean_airports a ON a.airportid = t.destairportid
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY flight_year ORDER BY profit DESC NULLS LAST) AS INTEGER) AS profit_rank
    FROM pairs
)
SELECT * FROM ranked WHERE profit_rank <= 10
"""

MEMBERSHIP_NET_SALES_CUBE_SQL = f"""
WITH {STAGING_SQL},
join_dates AS (SELECT DISTINCT strftime(joindate, '%Y%m') AS joindateid, strftime(joindate, '%Y') AS year
               FROM memberships),
tiers AS (SELECT DISTINCT membershiptypeid, membershipname, membershipfee FROM membership_types),
bands AS (SELECT * FROM (VALUES ('P1', 'Children'), ('P2', 'Teenager'), ('P3', 'Adult'), ('P4', 'Elder'))
          AS t(pass_type_id, pass_type_desc))
SELECT CASE WHEN GROUPING(j.year) = 1 THEN 'Any Year' ELSE j.year END AS year,
       CASE WHEN GROUPING(t.membershipname) = 1 THEN 'Any Tier' ELSE t.membershipname END AS membershipname,
       CASE WHEN GROUPING(b.pass_type_desc) = 1 THEN 'Any Band' ELSE b.pass_type_desc END AS pass_type_desc,
       CAST(sum(f.membership_sale) AS DECIMAL(38,6)) AS net_sales, count(*) AS sign_ups
FROM l0_membership_sales_fact f
JOIN join_dates j ON j.joindateid = f.joindateid
JOIN tiers t ON t.membershiptypeid = f.membershiptypeid
JOIN bands b ON b.pass_type_id = f.passenger_type_id
GROUP BY CUBE (j.year, t.membershipname, b.pass_type_desc)
"""

DISTINCT_PASSENGERS_BY_AIRLINE_MONTH_SQL = f"""
WITH {STAGING_SQL}{_DATES}
SELECT t.airlineid, d.flight_year || substr(t.flightdateid, 3, 2) AS year_month, count(*) AS tickets,
       count(DISTINCT t.passid) AS distinct_passengers
FROM l0_transaction_fact t JOIN dates d ON d.timeid = t.flightdateid
GROUP BY ALL
"""

ROUTE_TOTALS_BY_COUNTRY_PAIR_SQL = f"""
WITH {STAGING_SQL}
SELECT s.country AS source_country, d.country AS dest_country, count(*) AS routes,
       CAST(sum(r.route_distance) AS BIGINT) AS total_distance,
       CAST(sum(r.route_distance) AS DOUBLE) / count(*) AS avg_distance,
       CAST(sum(r.service_cost) AS DECIMAL(38,2)) AS total_service_cost
FROM l0_route_fact r
JOIN clean_airports s ON s.airportid = r.sourceairportid
JOIN clean_airports d ON d.airportid = r.destairportid
GROUP BY ALL
"""

PASSENGER_BAND_TICKET_PROFILE_SQL = f"""
WITH {STAGING_SQL}
SELECT CASE WHEN age < 11 THEN 'P1' WHEN age >= 11 AND age <= 17 THEN 'P2'
            WHEN age >= 18 AND age <= 60 THEN 'P3' WHEN age > 60 THEN 'P4' END AS passenger_type_id,
       class_id, count(*) AS tickets, CAST(sum(totalpaid) AS DOUBLE) / count(*) AS avg_total_paid,
       count(DISTINCT passid) AS distinct_passengers
FROM staged_tickets
GROUP BY ALL
"""

RECONCILE_L0_L1_TRANSACTIONS_SQL = f"""
WITH {STAGING_SQL},
rolled AS (
    SELECT flightdateid, class_id, flighttype_id, sourceairportid, destairportid, airlineid,
           count(*) AS n, sum(totalpaid) AS paid, sum(age) AS age, sum(agent_profit) AS profit
    FROM l0_transaction_fact GROUP BY ALL
),
cmp AS (
    SELECT a.n AS an, b.total_number_of_transactions AS bn, a.paid AS ap, b.total_paid AS bp,
           a.age AS aa, b.total_passenger_age AS ba, a.profit AS apr, b.agent_profit AS bpr
    FROM rolled a FULL OUTER JOIN transaction_fact b
      ON a.flightdateid IS NOT DISTINCT FROM b.flightdateid AND a.class_id IS NOT DISTINCT FROM b.class_id
     AND a.flighttype_id IS NOT DISTINCT FROM b.flighttype_id
     AND a.sourceairportid IS NOT DISTINCT FROM b.sourceairportid
     AND a.destairportid IS NOT DISTINCT FROM b.destairportid AND a.airlineid IS NOT DISTINCT FROM b.airlineid
)
SELECT (SELECT count(*) FROM l0_transaction_fact) AS l0_rows,
       (SELECT CAST(sum(total_number_of_transactions) AS BIGINT) FROM transaction_fact) AS l1_transactions,
       (SELECT CAST(sum(agent_profit) AS DECIMAL(38,2)) FROM l0_transaction_fact) AS l0_agent_profit,
       (SELECT CAST(sum(agent_profit) AS DECIMAL(38,2)) FROM transaction_fact) AS l1_agent_profit,
       (SELECT count(*) FROM cmp WHERE an IS NULL OR bn IS NULL OR an IS DISTINCT FROM bn
            OR ap IS DISTINCT FROM bp OR aa IS DISTINCT FROM ba OR apr IS DISTINCT FROM bpr) AS mismatched_groups
"""

TICKET_CHANNEL_MONTHLY_REVENUE_SQL = """
SELECT lower(trim(channel)) AS channel, strftime(sold_at, '%Y%m') AS sale_month, count(*) AS tickets,
       count(*) FILTER (WHERE totalpaid < 0) AS refunds, CAST(sum(totalpaid) AS DECIMAL(38,2)) AS total_paid,
       CAST(sum(totalpaid) AS DOUBLE) / count(*) AS avg_paid
FROM tickets
GROUP BY ALL
"""

TICKET_SALE_LEAD_TIME_SQL = f"""
WITH {STAGING_SQL},
matched AS (
    SELECT lower(trim(t.channel)) AS channel, date_diff('day', CAST(t.sold_at AS DATE), f.flightdate) AS lead
    FROM tickets t JOIN clean_flights f ON t.flightid = f.flightid
    WHERE f.flightdate IS NOT NULL
)
SELECT channel, count(*) AS tickets, count(*) FILTER (WHERE lead < 0) AS sold_after_flight,
       avg(lead) AS avg_lead_days, CAST(min(lead) AS INTEGER) AS min_lead_days,
       CAST(max(lead) AS INTEGER) AS max_lead_days
FROM matched
GROUP BY channel
"""

AIRPORT_HUB_RANKING_SQL = f"""
WITH {STAGING_SQL},
ends AS (
    SELECT sourceairportid AS airportid, 1 AS dep, 0 AS arr FROM l0_route_fact
    UNION ALL
    SELECT destairportid, 0, 1 FROM l0_route_fact
),
per_airport AS (
    SELECT airportid, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM ends WHERE airportid IS NOT NULL GROUP BY airportid
)
SELECT a.country, p.airportid, a.name, a.city, p.departures, p.arrivals, p.departures + p.arrivals AS routes,
       CAST(rank() OVER (PARTITION BY a.country ORDER BY p.departures + p.arrivals DESC) AS INTEGER)
           AS rank_in_country
FROM per_airport p JOIN clean_airports a ON a.airportid = p.airportid
"""
