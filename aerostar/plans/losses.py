"""Find the raw rows that the joins keep out of the aggregated facts, with the first reason for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.operators.tables import add_null_column
from aerostar.plans.facts import STAGING_SQL
from aerostar.plans.quality import RULE_COLUMN, Cleaning

COUNTS = "table_name string, reason string, rows bigint, amount decimal(22,2)"


def referred(rows: DataFrame, column: str, name: str, parents: DataFrame, key: str) -> DataFrame:
    """Add to ``reason``, where it is still NULL, what is wrong with a reference.

    It is missing if NULL, unknown if no parent has the key, and rejected if
    none of those that have it was kept. ``parents`` carries the rule that
    rejected a row, as cleaning tags it.
    """
    found = parents.groupBy(F.col(key).alias("__key")).agg(F.bool_or(F.col(RULE_COLUMN).isNull()).alias("__kept"))
    state = (F.when(F.col(column).isNull(), f"{name} missing").when(F.col("__kept").isNull(), f"{name} unknown")
             .when(~F.col("__kept"), f"{name} rejected"))
    return (rows.join(found, F.col(column) == F.col("__key"), "left")
            .withColumn("reason", F.coalesce("reason", state)).drop("__key", "__kept"))


def _with_reason(rows: DataFrame) -> DataFrame:
    return add_null_column(rows, "reason", "string")


def ticket_losses(cleaning: Cleaning) -> DataFrame:
    """Each raw ticket with its ``reason``, NULL if it reaches the fact.

    What lies behind a flight is judged once for each flight, not for each ticket.
    """
    tagged = cleaning.tagged
    routes = _with_reason(tagged("routes").select("routeid", "sourceairportid", "destairportid", "airlineid"))
    for column, name, parents, key in (("sourceairportid", "source airport", "airports", "airportid"),
                                       ("destairportid", "destination airport", "airports", "airportid"), ("airlineid", "airline", "airlines", "airlineid")):
        routes = referred(routes, column, name, tagged(parents), key)
    behind = routes.select(F.col("routeid").alias("__route"), F.col("reason").alias("__behind"))
    flights = referred(_with_reason(tagged("flights").where(F.col(RULE_COLUMN).isNull()).select("flightid", "routeid")), "routeid", "route", tagged("routes"), "routeid")
    flights = (flights.join(behind, F.col("routeid") == F.col("__route"), "left")
               .select(F.col("flightid").alias("__flight"), F.coalesce("reason", "__behind").alias("__behind")))
    tickets = referred(_with_reason(cleaning.raw.tickets), "flightid", "flight", tagged("flights"), "flightid")
    tickets = (tickets.join(flights, F.col("flightid") == F.col("__flight"), "left")
               .withColumn("reason", F.coalesce("reason", "__behind")).drop("__flight", "__behind"))
    return referred(tickets, "passid", "passenger", tagged("passengers"), "passid")


def route_losses(cleaning: Cleaning) -> DataFrame:
    """Each raw route with its ``reason``. The fact needs both its airports, but not its airline."""
    routes = cleaning.tagged("routes").withColumn("reason", F.when(F.col(RULE_COLUMN).isNotNull(), "route rejected")).drop(RULE_COLUMN)
    routes = referred(routes, "sourceairportid", "source airport", cleaning.tagged("airports"), "airportid")
    return referred(routes, "destairportid", "destination airport", cleaning.tagged("airports"), "airportid")


def signup_losses(cleaning: Cleaning) -> DataFrame:
    """Each raw sign-up with its ``reason``."""
    tiers = cleaning.raw.membership_types.withColumn(RULE_COLUMN, F.lit(None).cast("int"))
    signups = referred(_with_reason(cleaning.raw.memberships), "passid", "passenger", cleaning.tagged("passengers"), "passid")
    return referred(signups, "membershiptypeid", "tier", tiers, "membershiptypeid")


def explain_dropped_rows(cleaning: Cleaning, target_dir: str) -> DataFrame:
    """Rows and money by table and first reason; ``loaded`` are those that reach the facts.

    The dropped rows are saved with their reasons in ``target_dir``. What was
    loaded is the whole table less those, so the long joins run once.
    """
    spark = cleaning.raw.tickets.sparkSession
    judged: dict[str, tuple[DataFrame, Column]] = {
        "tickets": (ticket_losses(cleaning), F.col("totalpaid")), "routes": (route_losses(cleaning), F.col("servicecost")),
        "memberships": (signup_losses(cleaning), F.lit(None).cast("decimal(12,2)"))}
    found = []
    for name, (rows, amount) in judged.items():
        rows.where("reason is not null").write.mode("overwrite").parquet(f"{target_dir}/{name}")
        sums = [F.count("*"), F.count(amount), F.coalesce(F.sum(amount), F.lit(0))]
        dropped = spark.read.parquet(f"{target_dir}/{name}").groupBy("reason").agg(*sums).collect()  # one row for each reason
        loaded = [whole - sum(r[i] for r in dropped) for i, whole in enumerate(cleaning.raw.table(name).agg(*sums).first(), 1)]
        found += [(name, reason, n, total if known else None) for reason, n, known, total in [*dropped, ("loaded", *loaded)] if n]
    return spark.createDataFrame(found, COUNTS)


# -- SQL statement of the same counts, for checking in another engine ----------------------

def _state(value: str, name: str, table: str, key: str, clean: str | None = None) -> str:
    return (f"WHEN {value} IS NULL THEN '{name} missing' WHEN {value} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL) THEN '{name} unknown' "
            f"WHEN {value} NOT IN (SELECT {key} FROM {clean or f'clean_{table}'} WHERE {key} IS NOT NULL) THEN '{name} rejected'")


_AIRPORTS = (_state("r.sourceairportid", "source airport", "airports", "airportid") + "\n        "
             + _state("r.destairportid", "destination airport", "airports", "airportid"))

DROPPED_ROW_COUNTS_SQL = f"""
WITH {STAGING_SQL},
judged AS (
    SELECT 'tickets' AS table_name, t.totalpaid AS amount, CASE
        {_state("t.flightid", "flight", "flights", "flightid")}
        {_state("f.routeid", "route", "routes", "routeid")}
        {_AIRPORTS}
        {_state("r.airlineid", "airline", "airlines", "airlineid")}
        {_state("t.passid", "passenger", "passengers", "passid")} ELSE 'loaded' END AS reason
    FROM tickets t LEFT JOIN flights f ON t.flightid = f.flightid LEFT JOIN routes r ON f.routeid = r.routeid
    UNION ALL
    SELECT 'routes', r.servicecost, CASE WHEN r.routeid NOT IN (SELECT routeid FROM clean_routes) THEN 'route rejected'
        {_AIRPORTS} ELSE 'loaded' END
    FROM routes r
    UNION ALL
    SELECT 'memberships', NULL, CASE
        {_state("m.passid", "passenger", "passengers", "passid")}
        {_state("m.membershiptypeid", "tier", "membership_types", "membershiptypeid", "membership_types")} ELSE 'loaded' END
    FROM memberships m
)
SELECT table_name, reason, count(*) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM judged GROUP BY ALL
"""
