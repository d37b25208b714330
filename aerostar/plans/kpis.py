"""The seven headline measures, by any list of fact dimensions.

Aggregated facts hold only sums and counts, so every average is rebuilt as
a ratio of sums; a NULL amount still counts in the divisor. A zero divisor
gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.plans.facts import STAGING_SQL


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _by(fact: DataFrame, by: Sequence[str], *measures: Column) -> DataFrame:
    return fact.groupBy(*by).agg(*measures) if by else fact.agg(*measures)


def avg_total_paid(transaction_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(transaction_fact, by, _ratio(F.sum("total_paid"), F.sum("total_number_of_transactions"))
               .alias("avg_total_paid"))


def avg_agent_profit(transaction_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(transaction_fact, by, _ratio(F.sum("agent_profit"), F.sum("total_number_of_transactions"))
               .alias("avg_agent_profit"))


def avg_passenger_age(transaction_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(transaction_fact, by, _ratio(F.sum("total_passenger_age"), F.sum("number_of_passengers"))
               .alias("avg_passenger_age"))


def total_routes(route_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(route_fact, by, F.sum("total_number_of_routes").cast("long").alias("total_routes"))


def avg_route_distance(route_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(route_fact, by, _ratio(F.sum("total_route_distance"), F.sum("total_number_of_routes"))
               .alias("avg_route_distance"))


def total_service_cost(route_fact: DataFrame, by: Sequence[str] = ("airlineid",)) -> DataFrame:
    return _by(route_fact, by, F.sum("total_service_cost").cast("decimal(38,2)").alias("total_service_cost"))


def avg_membership_sale(membership_sales_fact: DataFrame,
                        by: Sequence[str] = ("membershiptypeid",)) -> DataFrame:
    return _by(membership_sales_fact, by,
               _ratio(F.sum("total_membership_sale"), F.sum("total_number_of_members"))
               .alias("avg_membership_sale"))


def headline(transaction_fact: DataFrame, route_fact: DataFrame, membership_sales_fact: DataFrame) -> DataFrame:
    """All seven measures over the whole warehouse, as one row.

    Each fact is reduced by its own one-row aggregate; the route and
    membership values join the ticket row as scalar subqueries.
    """
    routes = route_fact.agg(F.sum("total_number_of_routes").cast("long").alias("n"),
                            F.sum("total_route_distance").alias("d"),
                            F.sum("total_service_cost").cast("decimal(38,2)").alias("c"))
    members = membership_sales_fact.agg(
        _ratio(F.sum("total_membership_sale"), F.sum("total_number_of_members")).alias("m"))
    n = routes.select("n").scalar()
    return transaction_fact.agg(
        _ratio(F.sum("total_paid"), F.sum("total_number_of_transactions")).alias("avg_total_paid"),
        _ratio(F.sum("agent_profit"), F.sum("total_number_of_transactions")).alias("avg_agent_profit"),
        _ratio(F.sum("total_passenger_age"), F.sum("number_of_passengers")).alias("avg_passenger_age"),
    ).select("avg_total_paid", "avg_agent_profit", "avg_passenger_age",
             n.alias("total_routes"),
             _ratio(routes.select("d").scalar(), n).alias("avg_route_distance"),
             routes.select("c").scalar().alias("total_service_cost"),
             members.select("m").scalar().alias("avg_membership_sale"))


def monthly_dashboard(l0_transaction_fact: DataFrame, flight_date_dim: DataFrame) -> DataFrame:
    """Per flight month: tickets and the three per-ticket averages.

    Tickets with a NULL day key drop; an average with no known value is NULL.
    """
    dates = flight_date_dim.select(F.col("timeid").alias("flightdateid"), "flight_year")
    rows = l0_transaction_fact.join(dates, "flightdateid", "inner")
    n = F.count(F.lit(1))
    return (rows.groupBy("flight_year", F.substring("flightdateid", 3, 2).alias("month"))
                .agg(n.alias("tickets"),
                     _ratio(F.sum("totalpaid"), n).alias("avg_total_paid"),
                     _ratio(F.sum("agent_profit"), n).alias("avg_agent_profit"),
                     _ratio(F.sum("age"), n).alias("avg_passenger_age")))


# -- SQL statements of the measures, for checking in another engine ---------------------

def _by_airline(measure: str, fact: str = "transaction_fact", key: str = "airlineid") -> str:
    return f"WITH {STAGING_SQL} SELECT {key}, {measure} FROM {fact} GROUP BY {key}"


AVG_TOTAL_PAID_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(total_paid) AS DOUBLE) / sum(total_number_of_transactions) AS avg_total_paid")
AVG_AGENT_PROFIT_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(agent_profit) AS DOUBLE) / sum(total_number_of_transactions) AS avg_agent_profit")
AVG_PASSENGER_AGE_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(total_passenger_age) AS DOUBLE) / sum(number_of_passengers) AS avg_passenger_age")
TOTAL_ROUTES_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(total_number_of_routes) AS BIGINT) AS total_routes", "route_fact")
AVG_ROUTE_DISTANCE_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(total_route_distance) AS DOUBLE) / sum(total_number_of_routes) AS avg_route_distance", "route_fact")
TOTAL_SERVICE_COST_BY_AIRLINE_SQL = _by_airline(
    "CAST(sum(total_service_cost) AS DECIMAL(38,2)) AS total_service_cost", "route_fact")
AVG_MEMBERSHIP_SALE_BY_TIER_SQL = _by_airline(
    "CAST(sum(total_membership_sale) AS DOUBLE) / sum(total_number_of_members) AS avg_membership_sale",
    "membership_sales_fact", "membershiptypeid")

HEADLINE_SQL = f"""
WITH {STAGING_SQL}
SELECT CAST(sum(total_paid) AS DOUBLE) / sum(total_number_of_transactions) AS avg_total_paid,
       CAST(sum(agent_profit) AS DOUBLE) / sum(total_number_of_transactions) AS avg_agent_profit,
       CAST(sum(total_passenger_age) AS DOUBLE) / sum(number_of_passengers) AS avg_passenger_age,
       (SELECT CAST(sum(total_number_of_routes) AS BIGINT) FROM route_fact) AS total_routes,
       (SELECT CAST(sum(total_route_distance) AS DOUBLE) / sum(total_number_of_routes) FROM route_fact)
           AS avg_route_distance,
       (SELECT CAST(sum(total_service_cost) AS DECIMAL(38,2)) FROM route_fact) AS total_service_cost,
       (SELECT CAST(sum(total_membership_sale) AS DOUBLE) / sum(total_number_of_members)
        FROM membership_sales_fact) AS avg_membership_sale
FROM transaction_fact
"""

MONTHLY_DASHBOARD_SQL = f"""
WITH {STAGING_SQL},
dates AS (
    SELECT strftime(flightdate, '%d%m%y') AS timeid, strftime(flightdate, '%Y') AS flight_year
    FROM (SELECT DISTINCT flightdate FROM clean_flights)
)
SELECT d.flight_year, substr(t.flightdateid, 3, 2) AS month, count(*) AS tickets,
       CAST(sum(t.totalpaid) AS DOUBLE) / count(*) AS avg_total_paid,
       CAST(sum(t.agent_profit) AS DOUBLE) / count(*) AS avg_agent_profit,
       CAST(sum(t.age) AS DOUBLE) / count(*) AS avg_passenger_age
FROM l0_transaction_fact t JOIN dates d ON d.timeid = t.flightdateid
GROUP BY ALL
"""
