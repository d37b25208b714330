"""The six warehouse reports, as written and as their questions mean them.

Each report takes the warehouse tables it reads plus keyword parameters with
the reports' default values. ``join_strategy="merge"`` asks for every join
with a dimension to run as a sort-merge join; rows are the same either way.

City dimensions hold one row per airport and are joined on the city name,
so a fact row matches every airport row of its city. Instead of multiplying
fact rows, the dimension is reduced to one row per (city, country) with its
airport count, and additive measures are weighted by the counts. The sums
equal those of the multiplied join while the join output stays the size of
the (pre-aggregated) fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import grouped_integer_text, ratio_tenths
from aerostar.operators.olap import labelled_cube, moving_avg, rank_by, running_sum
from aerostar.operators.tables import looked_up
from aerostar.operators.weighting import with_multiplicity
from aerostar.plans.facts import STAGING_SQL


def _dim(df: DataFrame, join_strategy: str | None) -> DataFrame:
    """The dimension side of a join, hinted when a strategy is asked for."""
    return df.hint(join_strategy) if join_strategy else df


def _cents(col) -> F.Column:
    return (col * 100).cast("decimal(38,0)")


# -- report 1 -------------------------------------------------------------

def top_airport_ages(l0_transaction_fact: DataFrame, source_airport_dim: DataFrame,
                     source_city_dim: DataFrame, flight_class_dim: DataFrame,
                     country: str = "Australia", class_name: str = "Business Class", n: int = 3,
                     join_strategy: str | None = None) -> DataFrame:
    """Top ``n`` source airports by average passenger age on one fare class,
    for airports whose city name occurs in ``country``.

    Average = sum of known ages / number of tickets, so unknown ages count in
    the divisor only. An airport abroad whose city name also occurs in the
    country is included; the repetition from several city rows cancels in
    the ratio, so a semi join on the city name is exact. Ranked on the
    unrounded average descending (NULLs first), shown to one decimal, ties
    broken by airport id for the cut.
    """
    classes = _dim(flight_class_dim.where(F.col("class_name") == class_name).select("class_id"),
                   join_strategy)
    cities = _dim(source_city_dim.where(F.col("country") == country).select("city"), join_strategy)
    airports = _dim(source_airport_dim.select("sourceairportid", "city"), join_strategy)
    in_country = airports.join(cities, "city", "left_semi").select("sourceairportid")
    per_airport = (l0_transaction_fact.select("sourceairportid", "class_id", "age", "passid")
                   .join(classes, "class_id", "left_semi")
                   .join(in_country, "sourceairportid", "left_semi")
                   .groupBy("sourceairportid")
                   .agg(F.sum("age").alias("__p"), F.count("passid").alias("__q")))
    value = F.col("__p").cast("double") / F.col("__q").cast("double")
    ranked = per_airport.select(
        "sourceairportid", value.alias("__v"),
        ratio_tenths(F.col("__p"), F.col("__q")).alias("average_age"),
        rank_by([value.desc_nulls_first()]).cast("int").alias("rankage"))
    return (ranked.orderBy(F.col("__v").desc_nulls_first(), F.col("sourceairportid").asc())
                  .limit(n).select("sourceairportid", "average_age", "rankage"))


def top_airport_ages_intended(l0_transaction_fact: DataFrame, airports: DataFrame,
                              flight_class_dim: DataFrame, country: str = "Australia",
                              class_name: str = "Business Class", n: int = 3) -> DataFrame:
    """Top ``n`` airports of ``country`` (the airport's own country, exact
    text) by mean known passenger age on one fare class; airports with no
    known age are left out."""
    classes = flight_class_dim.where(F.col("class_name") == class_name).select("class_id")
    in_country = airports.where(F.col("country") == country).select(F.col("airportid").alias("sourceairportid"))
    per_airport = (l0_transaction_fact.select("sourceairportid", "class_id", "age")
                   .join(classes, "class_id", "left_semi")
                   .join(in_country, "sourceairportid", "left_semi")
                   .where(F.col("age").isNotNull())
                   .groupBy("sourceairportid")
                   .agg(F.sum("age").alias("__p"), F.count("age").alias("__q")))
    value = F.col("__p").cast("double") / F.col("__q").cast("double")
    ranked = per_airport.select(
        "sourceairportid", value.alias("__v"),
        ratio_tenths(F.col("__p"), F.col("__q")).alias("average_age"),
        rank_by([value.desc()]).cast("int").alias("rankage"))
    return (ranked.orderBy(F.col("__v").desc(), F.col("sourceairportid").asc())
                  .limit(n).select("sourceairportid", "average_age", "rankage"))


# -- report 2 -------------------------------------------------------------

def _year_matches(year_col, year: int):
    return year_col.try_cast("int") == F.lit(year)


def new_members(l0_membership_sales_fact: DataFrame, join_date_dim: DataFrame,
                passenger_type_dim: DataFrame, membership_type_dim: DataFrame,
                tier: str = "Gold", band: str = "Adult", year: int = 2013,
                join_strategy: str | None = None) -> DataFrame:
    """Per join month, the sum of passenger ids of promoted sign-ups of one
    tier name, age band and year, ascending by that sum.

    This is the report as written: it sums ids where a count is meant (see
    ``new_members_intended``). Tier rows sharing an id multiply the match,
    which the tier weight reproduces.
    """
    months = _dim(join_date_dim.where(_year_matches(F.col("year"), year)).select("joindateid", "month"),
                  join_strategy)
    bands = _dim(passenger_type_dim.where(F.col("pass_type_desc") == band)
                 .select(F.col("pass_type_id").alias("passenger_type_id")), join_strategy)
    tiers = _dim(with_multiplicity(membership_type_dim.where(F.col("membershipname") == tier),
                                   ["membershiptypeid"], "__w"), join_strategy)
    joined = (l0_membership_sales_fact.select("joindateid", "passenger_type_id", "membershiptypeid", "passid")
              .join(bands, "passenger_type_id", "inner")
              .join(tiers, "membershiptypeid", "inner")
              .join(months, "joindateid", "inner"))
    return (joined.groupBy("month")
                  .agg(F.sum(F.col("passid") * F.col("__w")).cast("long").alias("newly_joined_member"))
                  .orderBy(F.col("newly_joined_member").asc_nulls_last(), "month"))


def new_members_intended(membership_sales_fact: DataFrame, join_date_dim: DataFrame,
                         passenger_type_dim: DataFrame, membership_type_dim: DataFrame,
                         tier: str = "Gold", band: str = "Adult", year: int = 2013) -> DataFrame:
    """Number of new sign-ups per month for one tier name, age band and
    year, promoted or not, in month order."""
    months = join_date_dim.where(_year_matches(F.col("year"), year)).select("joindateid", "month")
    bands = (passenger_type_dim.where(F.col("pass_type_desc") == band)
             .select(F.col("pass_type_id").alias("passenger_type_id")))
    tiers = with_multiplicity(membership_type_dim.where(F.col("membershipname") == tier),
                              ["membershiptypeid"], "__w")
    joined = (membership_sales_fact.select("joindateid", "passenger_type_id", "membershiptypeid",
                                           "total_number_of_members")
              .join(bands, "passenger_type_id", "inner")
              .join(tiers, "membershiptypeid", "inner")
              .join(months, "joindateid", "inner"))
    return (joined.groupBy("month")
                  .agg(F.sum(F.col("total_number_of_members") * F.col("__w")).cast("long")
                       .alias("newly_joined_member"))
                  .orderBy("month"))


# -- report 3 -------------------------------------------------------------

FLIGHT_CUBE_LABELS = {"flight_type": "ANY Types", "flight_class": "ANY Classes",
                      "sourcecountry": "Any Country", "destinationcountry": "Any Country"}
FLIGHT_CUBE_DIMS = ["flight_type", "flight_class", "sourcecountry", "destinationcountry"]


def _flight_cube(weighted: DataFrame) -> DataFrame:
    """Cube over type, class and both countries per flight year, from rows
    already reduced to the cube's finest grain with weighted measures."""
    cube = labelled_cube(
        weighted, FLIGHT_CUBE_DIMS, FLIGHT_CUBE_LABELS,
        {"number_of_transactions": F.sum("__n"), "__profit_cents": F.sum("__profit_cents")},
        fixed=["flight_year"])
    return (cube.select("flight_year", *FLIGHT_CUBE_DIMS,
                        F.col("number_of_transactions").cast("long").alias("number_of_transactions"),
                        ratio_tenths(F.col("__profit_cents"), F.col("number_of_transactions") * 100)
                        .alias("average_agent_profit"))
                .orderBy("flight_year"))


def _fact_by_airports(transaction_fact: DataFrame) -> DataFrame:
    return (transaction_fact.groupBy("flightdateid", "flighttype_id", "class_id", "sourceairportid",
                                     "destairportid")
            .agg(F.sum("total_number_of_transactions").alias("__n"),
                 F.sum(_cents(F.col("agent_profit"))).alias("__profit_cents")))


def _with_names(facts: DataFrame, flight_type_dim: DataFrame, flight_class_dim: DataFrame,
                flight_date_dim: DataFrame, join_strategy: str | None) -> DataFrame:
    types = _dim(flight_type_dim.select(F.col("flighttypeid").alias("flighttype_id"),
                                        F.col("typename").alias("flight_type")), join_strategy)
    classes = _dim(flight_class_dim.select("class_id", F.col("class_name").alias("flight_class")),
                   join_strategy)
    dates = _dim(flight_date_dim.select(F.col("timeid").alias("flightdateid"), "flight_year"), join_strategy)
    return (facts.join(types, "flighttype_id", "inner")
                 .join(classes, "class_id", "inner")
                 .join(dates, "flightdateid", "inner"))


def flight_cube(transaction_fact: DataFrame, source_airport_dim: DataFrame, destination_airport_dim: DataFrame,
                source_city_dim: DataFrame, destination_city_dim: DataFrame, flight_type_dim: DataFrame,
                flight_class_dim: DataFrame, flight_date_dim: DataFrame,
                join_strategy: str | None = None) -> DataFrame:
    """Per flight year, a cube over flight type, class and both countries of
    ticket counts and average agent profit (one decimal), with no grand
    total; countries come from every city row sharing the airport's city
    name, so a ticket between cities of m and n airports counts m x n times."""
    src = _dim(source_airport_dim.select("sourceairportid", F.col("city").alias("__src_city")), join_strategy)
    dst = _dim(destination_airport_dim.select(F.col("destinationairportid").alias("destairportid"),
                                              F.col("city").alias("__dst_city")), join_strategy)
    src_cities = _dim(with_multiplicity(
        source_city_dim.select(F.col("city").alias("__src_city"), F.col("country").alias("sourcecountry")),
        ["__src_city", "sourcecountry"], "__m"), join_strategy)
    dst_cities = _dim(with_multiplicity(
        destination_city_dim.select(F.col("city").alias("__dst_city"),
                                    F.col("country").alias("destinationcountry")),
        ["__dst_city", "destinationcountry"], "__k"), join_strategy)
    facts = (_fact_by_airports(transaction_fact)
             .join(src, "sourceairportid", "inner")
             .join(dst, "destairportid", "inner")
             .join(src_cities, "__src_city", "inner")
             .join(dst_cities, "__dst_city", "inner"))
    named = _with_names(facts, flight_type_dim, flight_class_dim, flight_date_dim, join_strategy)
    weight = F.col("__m") * F.col("__k")
    finest = (named.groupBy("flight_year", *FLIGHT_CUBE_DIMS)
                   .agg(F.sum(F.col("__n") * weight).alias("__n"),
                        F.sum(F.col("__profit_cents") * weight).alias("__profit_cents")))
    return _flight_cube(finest)


def flight_cube_intended(transaction_fact: DataFrame, airports: DataFrame, flight_type_dim: DataFrame,
                         flight_class_dim: DataFrame, flight_date_dim: DataFrame) -> DataFrame:
    """The flight cube with each ticket counted once: countries are those of
    the fact's own source and destination airports."""
    src = airports.select(F.col("airportid").alias("sourceairportid"), F.col("country").alias("sourcecountry"))
    dst = airports.select(F.col("airportid").alias("destairportid"),
                          F.col("country").alias("destinationcountry"))
    facts = (_fact_by_airports(transaction_fact)
             .join(src, "sourceairportid", "inner")
             .join(dst, "destairportid", "inner"))
    named = _with_names(facts, flight_type_dim, flight_class_dim, flight_date_dim, None)
    finest = (named.groupBy("flight_year", *FLIGHT_CUBE_DIMS)
                   .agg(F.sum("__n").alias("__n"), F.sum("__profit_cents").alias("__profit_cents")))
    return _flight_cube(finest)


# -- report 4 -------------------------------------------------------------

PROFIT_CUBE_LABELS = {"airline": "Any Airline", "sourceairport": "Any Source Airport",
                      "destairport": "Any Dest Airport"}


def profit_cube(transaction_fact: DataFrame, airline_dim: DataFrame, source_airport_dim: DataFrame,
                destination_airport_dim: DataFrame, join_strategy: str | None = None) -> DataFrame:
    """Subtotals and total of agent profit over airline, source airport and
    destination airport names (all 8 groupings). Airlines without a service
    are not in the airline dimension and drop out; same names merge. Sorted
    by the unlabelled airline name, NULLs last, so rolled-up rows come last.
    """
    airlines = _dim(airline_dim.select("airlineid", F.col("name").alias("airline")), join_strategy)
    src = _dim(source_airport_dim.select("sourceairportid", F.col("name").alias("sourceairport")),
               join_strategy)
    dst = _dim(destination_airport_dim.select(F.col("destinationairportid").alias("destairportid"),
                                              F.col("name").alias("destairport")), join_strategy)
    by_ids = (transaction_fact.groupBy("airlineid", "sourceairportid", "destairportid")
              .agg(F.sum("agent_profit").alias("__sales")))
    named = (by_ids.join(airlines, "airlineid", "inner")
                   .join(src, "sourceairportid", "inner")
                   .join(dst, "destairportid", "inner"))
    finest = named.groupBy("airline", "sourceairport", "destairport").agg(F.sum("__sales").alias("__sales"))
    cube = labelled_cube(finest, ["airline", "sourceairport", "destairport"], PROFIT_CUBE_LABELS,
                         {"sales": F.sum("__sales").cast("decimal(38,2)")}, keep_raw=("airline",))
    return (cube.orderBy(F.col("__raw_airline").asc_nulls_last())
                .select("airline", "sourceairport", "destairport", "sales"))


# -- report 5 -------------------------------------------------------------

def membership_trend(membership_sales_fact: DataFrame, join_date_dim: DataFrame,
                     membership_type_dim: DataFrame, discount_history_dim: DataFrame,
                     tier_id: str = "M2", year: int = 2009,
                     join_strategy: str | None = None) -> DataFrame:
    """Monthly sales of one tier in one year with running total and
    three-row moving average, as 14-character number text.

    As written, every month is paired with each of the k history rows of
    the tier whose start falls in the same two-digit year: sales is the
    month's gross G times the sum of those discounts (a NULL counting as 1),
    and the running and moving values are taken over k x G. No such history
    row gives no output. The history is reduced to one row (k and the
    discount sum) before the join, so nothing multiplies.
    """
    facts = (membership_sales_fact.where(F.col("membershiptypeid") == tier_id)
             .select("membershiptypeid", "joindateid", "total_membership_sale"))
    months = _dim(join_date_dim.where(_year_matches(F.col("year"), year)).select("joindateid", "month"),
                  join_strategy)
    tiers = _dim(with_multiplicity(membership_type_dim.where(F.col("membershiptypeid") == tier_id),
                                   ["membershiptypeid", "membershipname"], "__w"), join_strategy)
    history = _dim(discount_history_dim
                   .where((F.col("membershiptypeid") == tier_id)
                          & ((F.year("startdate") % 100) == F.lit(year % 100)))
                   .groupBy("membershiptypeid")
                   .agg(F.count(F.lit(1)).alias("__k"),
                        F.sum(F.coalesce(F.col("discount"), F.lit(1))).alias("__s")), join_strategy)
    joined = (facts.join(months, "joindateid", "inner")
                   .join(tiers, "membershiptypeid", "inner")
                   .join(history, "membershiptypeid", "inner"))
    monthly = (joined.groupBy("membershipname", "month")
               .agg(F.sum(F.col("total_membership_sale") * F.col("__w") * F.col("__s")).alias("__sales"),
                    F.sum(F.col("total_membership_sale") * F.col("__w") * F.col("__k")).alias("__kg")))
    order = [F.col("membershipname").asc_nulls_last(), F.col("month").asc_nulls_last()]
    return (monthly.select(
                "membershipname", "month",
                grouped_integer_text(F.col("__sales")).alias("sales"),
                grouped_integer_text(running_sum(F.col("__kg"), order)).alias("cum_sales"),
                grouped_integer_text(moving_avg(F.col("__kg"), order, 2)).alias("moving_month_avg"))
            .orderBy(*order))


def membership_trend_intended(memberships: DataFrame, passengers: DataFrame, membership_types: DataFrame,
                              promotions: DataFrame, tier_id: str = "M2", year: int = 2009) -> DataFrame:
    """Monthly net sales of one tier in one year, with running total and
    three-month moving average, as numbers.

    Net = fee x (1 - d), d being the discount of the sign-up's own promotion
    (no, an unknown or a discountless promotion means full price).
    """
    signups = memberships.where((F.col("membershiptypeid") == tier_id) & (F.year("joindate") == year))
    # Matched as in the sign-up staging: repeated passenger or tier rows multiply.
    with_promo = (signups.select("passid", "membershiptypeid", "joindate", "promotion")
                  .join(looked_up(passengers.select("passid")), "passid", "inner")
                  .join(membership_types.select("membershiptypeid", "membershipname", "membershipfee"),
                        "membershiptypeid", "inner"))
    promos = promotions.select("promotionid", F.col("discount").alias("__d"))
    priced = with_promo.join(promos, F.col("promotion") == F.col("promotionid"), "left")
    net = F.col("membershipfee") * (F.lit(1) - F.coalesce(F.col("__d"), F.lit(0)))
    monthly = (priced.groupBy("membershipname", F.date_format("joindate", "MM").alias("month"))
               .agg(F.sum(net).cast("double").alias("sales")))
    order = [F.col("month").asc()]
    return (monthly.select("membershipname", "month", "sales",
                           running_sum(F.col("sales"), order, ["membershipname"]).alias("cum_sales"),
                           moving_avg(F.col("sales"), order, 2, ["membershipname"]).alias("moving_month_avg"))
            .orderBy("membershipname", "month"))


# -- report 6 -------------------------------------------------------------

def city_route_rank(route_fact: DataFrame, destination_city_dim: DataFrame,
                    join_strategy: str | None = None) -> DataFrame:
    """Cities ranked within each country by route count, joining the route
    fact on the **source** city name (the report says incoming). A city name
    held by k airports in a country counts its routes k times, and
    same-named cities elsewhere contribute their routes too."""
    cities = _dim(with_multiplicity(destination_city_dim.select("city", "country"), ["city", "country"], "__k"),
                  join_strategy)
    by_city = (route_fact.groupBy(F.col("source_cityid").alias("city"))
               .agg(F.sum("total_number_of_routes").alias("__routes")))
    counted = (by_city.join(cities, "city", "inner")
               .groupBy("country", "city")
               .agg(F.sum(F.col("__routes") * F.col("__k")).cast("long").alias("number_incoming_routes")))
    return counted.select(
        "country", "city", "number_incoming_routes",
        rank_by([F.col("number_incoming_routes").desc()], ["country"]).cast("int").alias("rank_by_country"))


def city_route_rank_intended(l0_route_fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Cities ranked within each country by the number of routes arriving
    at any of their airports, each route counted once."""
    dst = airports.select(F.col("airportid").alias("destairportid"), "country", "city")
    counted = (l0_route_fact.select("destairportid")
               .join(dst, "destairportid", "inner")
               .groupBy("country", "city")
               .agg(F.count(F.lit(1)).alias("number_incoming_routes")))
    return counted.select(
        "country", "city", "number_incoming_routes",
        rank_by([F.col("number_incoming_routes").desc()], ["country"]).cast("int").alias("rank_by_country"))


# -- the reports over a set of marts ------------------------------------------------
# ``marts`` is anything with ``table(name)``: lazily built marts or a saved warehouse.

def top_airport_ages_from_marts(marts, join_strategy: str | None = None, **params) -> DataFrame:
    return top_airport_ages(marts.table("l0_transaction_fact"), marts.table("l0_source_airport_dim"),
                            marts.table("l0_source_city_dim"), marts.table("l0_flight_class_dim"),
                            join_strategy=join_strategy, **params)


def new_members_from_marts(marts, join_strategy: str | None = None, **params) -> DataFrame:
    return new_members(marts.table("l0_membership_sales_fact"), marts.table("l0_membership_join_date_dim"),
                       marts.table("l0_passenger_dim"), marts.table("l0_membership_type_dim"),
                       join_strategy=join_strategy, **params)


def flight_cube_from_marts(marts, join_strategy: str | None = None) -> DataFrame:
    return flight_cube(marts.table("transaction_fact"), marts.table("source_airport_dim"),
                       marts.table("destination_airport_dim"), marts.table("source_city_dim"),
                       marts.table("destination_city_dim"), marts.table("flight_type_dim"),
                       marts.table("flight_class_dim"), marts.table("flight_date_dim"), join_strategy=join_strategy)


def profit_cube_from_marts(marts, join_strategy: str | None = None) -> DataFrame:
    return profit_cube(marts.table("transaction_fact"), marts.table("airline_dim"),
                       marts.table("source_airport_dim"), marts.table("destination_airport_dim"),
                       join_strategy=join_strategy)


def membership_trend_from_marts(marts, join_strategy: str | None = None, **params) -> DataFrame:
    return membership_trend(marts.table("membership_sales_fact"), marts.table("membership_join_date_dim"),
                            marts.table("membership_type_dim"), marts.table("membership_discount_dim"),
                            join_strategy=join_strategy, **params)


def city_route_rank_from_marts(marts, join_strategy: str | None = None) -> DataFrame:
    return city_route_rank(marts.table("route_fact"), marts.table("destination_city_dim"),
                           join_strategy=join_strategy)


STANDARD_REPORTS = {
    "report_top_airport_ages": top_airport_ages_from_marts,
    "report_new_members": new_members_from_marts,
    "report_flight_cube": flight_cube_from_marts,
    "report_profit_cube": profit_cube_from_marts,
    "report_membership_trend": membership_trend_from_marts,
    "report_city_route_rank": city_route_rank_from_marts,
}


# -- SQL statements of the reports, for checking in another engine ---------------------
# Joins are written as the reports state them (city and history rows multiply), which
# checks the weighted joins above against a plain reading.

MARTS_SQL = STAGING_SQL + """,
city_dim AS (SELECT city, country, timezone, dst FROM clean_airports),
source_airport_dim AS (
    SELECT airportid AS sourceairportid, name, city FROM clean_airports
    WHERE airportid IN (SELECT sourceairportid FROM clean_routes)
),
destination_airport_dim AS (
    SELECT airportid AS destinationairportid, name, city FROM clean_airports
    WHERE airportid IN (SELECT destairportid FROM clean_routes)
),
flight_type_dim AS (
    SELECT * FROM (VALUES ('F1', 'Domestic'), ('F2', 'International')) AS t(flighttypeid, typename)
),
flight_class_dim AS (
    SELECT * FROM (VALUES ('C1', 'First Class'), ('C2', 'Business Class'), ('C3', 'Economy Class'))
        AS t(class_id, class_name)
),
passenger_dim AS (
    SELECT * FROM (VALUES ('P1', 'Children'), ('P2', 'Teenager'), ('P3', 'Adult'), ('P4', 'Elder'))
        AS t(pass_type_id, pass_type_desc)
),
flight_date_dim AS (
    SELECT strftime(flightdate, '%d%m%y') AS timeid, strftime(flightdate, '%Y') AS flight_year
    FROM (SELECT DISTINCT flightdate FROM clean_flights)
),
membership_type_dim AS (SELECT DISTINCT membershiptypeid, membershipname, membershipfee FROM membership_types),
membership_discount_dim AS (
    SELECT DISTINCT m.membershiptypeid, p.startdate, p.enddate, p.discount
    FROM memberships m JOIN promotions p ON m.promotion = p.promotionid
),
membership_join_date_dim AS (
    SELECT DISTINCT strftime(joindate, '%Y%m') AS joindateid, strftime(joindate, '%Y') AS year,
           strftime(joindate, '%m') AS month
    FROM memberships
)"""

TOP_AIRPORT_AGES_INTENDED_SQL = f"""
WITH {MARTS_SQL},
per_airport AS (
    SELECT t.sourceairportid, sum(t.age) AS p, count(t.age) AS q
    FROM l0_transaction_fact t
    JOIN clean_airports a ON a.airportid = t.sourceairportid
    JOIN flight_class_dim fc ON t.class_id = fc.class_id
    WHERE a.country = 'Australia' AND fc.class_name = 'Business Class' AND t.age IS NOT NULL
    GROUP BY t.sourceairportid
)
SELECT sourceairportid, CAST((20 * p + q) // (2 * q) AS DOUBLE) / 10 AS average_age,
       CAST(rank() OVER (ORDER BY CAST(p AS DOUBLE) / q DESC) AS INTEGER) AS rankage
FROM per_airport
ORDER BY CAST(p AS DOUBLE) / q DESC, sourceairportid
LIMIT 3
"""

MEMBERSHIP_TREND_INTENDED_SQL = f"""
WITH {MARTS_SQL},
monthly AS (
    SELECT t.membershipname, strftime(m.joindate, '%m') AS month,
           CAST(sum(t.membershipfee * (1 - coalesce(pr.discount, 0))) AS DOUBLE) AS sales
    FROM memberships m
    JOIN clean_passengers p ON m.passid = p.passid
    JOIN membership_types t ON m.membershiptypeid = t.membershiptypeid
    LEFT JOIN promotions pr ON m.promotion = pr.promotionid
    WHERE m.membershiptypeid = 'M2' AND year(m.joindate) = 2009
    GROUP BY ALL
)
SELECT membershipname, month, sales,
       sum(sales) OVER (PARTITION BY membershipname ORDER BY month ROWS UNBOUNDED PRECEDING) AS cum_sales,
       avg(sales) OVER (PARTITION BY membershipname ORDER BY month ROWS 2 PRECEDING) AS moving_month_avg
FROM monthly
ORDER BY membershipname, month
"""

CITY_ROUTE_RANK_INTENDED_SQL = f"""
WITH {MARTS_SQL}
SELECT a.country, a.city, count(*) AS number_incoming_routes,
       CAST(rank() OVER (PARTITION BY a.country ORDER BY count(*) DESC) AS INTEGER) AS rank_by_country
FROM l0_route_fact r JOIN clean_airports a ON r.destairportid = a.airportid
GROUP BY a.country, a.city
"""
