"""Data-quality rules for the raw operational tables.

Eight rules run once, in a fixed order and without cascading: each rule sees
the rows that earlier rules of the same table kept, and no rule is re-run
after later deletions (routes of airlines removed by the code rules stay,
flights on aircraft removed by rule 5 stay). Rules 1 and 2 are judged
against the raw parent tables with SQL ``NOT IN`` semantics.

Every table gets one projection that tags each row with the first rule that
rejects it, so kept rows, rejected rows and the per-rule counts all come from
the same plan and always add up to the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions import trimmed_length
from aerostar.operators.membership import flag_not_in, keep_referenced
from aerostar.operators.tables import looked_up, split_where, union_all
from aerostar.sources import RawTables
from aerostar.sources.schemas import REFERENCE_TABLES

RULE_COLUMN = "__rule"


@dataclass(frozen=True)
class Rule:
    order: int
    name: str
    table: str


# The eight cleaning rules, in the order they run.
RULES: tuple[Rule, ...] = (
    Rule(1, "flight_aircraft", "flights"),
    Rule(2, "route_airline", "routes"),
    Rule(3, "route_distance", "routes"),
    Rule(4, "passenger_age", "passengers"),
    Rule(5, "aircraft_iata", "aircrafts"),
    Rule(6, "airline_iata", "airlines"),
    Rule(7, "airline_icao", "airlines"),
    Rule(8, "airport_icao", "airports"),
)
CLEANED_TABLES: tuple[str, ...] = ("flights", "routes", "passengers", "aircrafts", "airlines", "airports")


def _first_rule(*cases: tuple[int, Column]) -> Column:
    """The order of the first rule whose predicate is TRUE, else NULL."""
    expr = None
    for order, predicate in cases:
        hit = F.coalesce(predicate, F.lit(False))
        expr = F.when(hit, F.lit(order)) if expr is None else expr.when(hit, F.lit(order))
    return expr


def tag_flights(flights: DataFrame, raw_aircrafts: DataFrame) -> DataFrame:
    """Rule 1: aircraftid NOT IN (raw aircraft codes)."""
    flagged = flag_not_in(flights, "aircraftid", raw_aircrafts, "iatacode", "__r1")
    return flagged.withColumn(RULE_COLUMN, _first_rule((1, F.col("__r1")))).drop("__r1")


def tag_routes(routes: DataFrame, raw_airlines: DataFrame) -> DataFrame:
    """Rule 2: airlineid NOT IN (raw airline ids); rule 3: distance <= 0."""
    flagged = flag_not_in(routes, "airlineid", raw_airlines, "airlineid", "__r2")
    return flagged.withColumn(
        RULE_COLUMN, _first_rule((2, F.col("__r2")), (3, F.col("distance") <= 0))).drop("__r2")


def tag_passengers(passengers: DataFrame) -> DataFrame:
    """Rule 4: age < 0. Each row is judged on its own."""
    return passengers.withColumn(RULE_COLUMN, _first_rule((4, F.col("age") < 0)))


def tag_aircrafts(aircrafts: DataFrame) -> DataFrame:
    """Rule 5: trimmed code length known and not 3."""
    return aircrafts.withColumn(RULE_COLUMN, _first_rule((5, trimmed_length("iatacode") != 3)))


def tag_airlines(airlines: DataFrame) -> DataFrame:
    """Rule 6: trimmed IATA length known and not 2; rule 7: trimmed ICAO
    length known and not 3."""
    return airlines.withColumn(RULE_COLUMN, _first_rule(
        (6, trimmed_length("iatacode") != 2), (7, trimmed_length("icao") != 3)))


def tag_airports(airports: DataFrame) -> DataFrame:
    """Rule 8: trimmed ICAO length known and not 4."""
    return airports.withColumn(RULE_COLUMN, _first_rule((8, trimmed_length("icao") != 4)))


class Cleaning:
    """The eight rules applied once to a set of raw tables.

    ``kept(table)`` and ``rejected(table)`` are lazy frames with the table's
    own columns; ``tagged(table)`` also carries the rule order of each
    rejected row. ``tables`` holds the raw tables with the six cleaned ones
    swapped in; tickets, memberships and the lookups pass through unchanged.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def _tagged(self) -> dict[str, DataFrame]:
        raw = self.raw
        return {
            "flights": tag_flights(raw.flights, raw.aircrafts),
            "routes": tag_routes(raw.routes, raw.airlines),
            "passengers": tag_passengers(raw.passengers),
            "aircrafts": tag_aircrafts(raw.aircrafts),
            "airlines": tag_airlines(raw.airlines),
            "airports": tag_airports(raw.airports),
        }

    def tagged(self, table: str) -> DataFrame:
        return self._tagged[table]

    def kept(self, table: str) -> DataFrame:
        return split_where(self._tagged[table], F.col(RULE_COLUMN).isNotNull()).kept.drop(RULE_COLUMN)

    def rejected(self, table: str, rule: int | None = None) -> DataFrame:
        hit = F.col(RULE_COLUMN).isNotNull() if rule is None else (F.col(RULE_COLUMN) == rule)
        return split_where(self._tagged[table], hit).rejected.drop(RULE_COLUMN)

    def judged(self, table: str) -> DataFrame:
        """All rows with their ``state``, kept or rejected, and the order and name of the rule that rejected them."""
        names = F.create_map(*[x for r in RULES for x in (F.lit(r.order), F.lit(r.name))])
        rule = F.col(RULE_COLUMN)
        return (self._tagged[table].withColumn("rule_order", rule.cast("int")).withColumn("rule", names[rule])
                .withColumn("state", F.when(rule.isNull(), "kept").otherwise("rejected")).drop(RULE_COLUMN))

    @cached_property
    def tables(self) -> RawTables:
        return self.raw.replace(**{t: self.kept(t) for t in CLEANED_TABLES})

    def summary(self) -> DataFrame:
        """One row per rule: rule_order, rule, table_name, rows_in, rejected_rows.

        One aggregate per table counts its rows and each rule's rejects;
        rows_in of a rule is the table's rows less the earlier rules' rejects.
        """
        parts = []
        for table in CLEANED_TABLES:
            rules = [r for r in RULES if r.table == table]
            counts = self._tagged[table].agg(
                F.count(F.lit(1)).alias("__rows"),
                *[F.count_if(F.col(RULE_COLUMN) == r.order).alias(f"__r{r.order}") for r in rules])
            before = F.lit(0).cast("long")
            for r in rules:
                parts.append(counts.select(
                    F.lit(r.order).cast("int").alias("rule_order"), F.lit(r.name).alias("rule"),
                    F.lit(table).alias("table_name"),
                    (F.col("__rows") - before).alias("rows_in"),
                    F.col(f"__r{r.order}").alias("rejected_rows")))
                before = before + F.col(f"__r{r.order}")
        return union_all(parts)


def clean(raw: RawTables) -> Cleaning:
    """Apply the eight rules once to ``raw``."""
    return Cleaning(raw)


# Parent references followed by the cascading clean: child, column, parent, parent column.
CASCADE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("routes", "airlineid", "airlines", "airlineid"),
    ("routes", "sourceairportid", "airports", "airportid"),
    ("routes", "destairportid", "airports", "airportid"),
    ("flights", "routeid", "routes", "routeid"),
    ("flights", "aircraftid", "aircrafts", "iatacode"),
    ("tickets", "flightid", "flights", "flightid"),
    ("tickets", "passid", "passengers", "passid"),
    ("memberships", "passid", "passengers", "passid"),
)
CASCADE_TABLES: tuple[str, ...] = (
    "aircrafts", "airlines", "airports", "passengers", "routes", "flights", "tickets", "memberships")


@dataclass(frozen=True)
class CascadeResult:
    tables: dict[str, DataFrame]
    passes: list[dict[str, int]]
    summary: DataFrame

    def save(self, target_dir: str) -> None:
        """Write each table to ``<target>/tables``, and to ``<target>/passes`` how many rows each pass removed from which table."""
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{target_dir}/tables/{name}")
        removed = [(number, name, rows) for number, found in enumerate(self.passes, 1) for name, rows in found.items()]
        spark = self.summary.sparkSession
        spark.createDataFrame(removed, "pass int, table_name string, removed_rows bigint").write.mode("overwrite").parquet(f"{target_dir}/passes")


def clean_cascade(raw: RawTables, materialize=None) -> CascadeResult:
    """Remove rows whose references point only to removed or missing parents,
    repeating until a pass removes nothing.

    Starts from the rows kept by the eight rules. A child is re-checked only
    when one of its parents lost rows since the child was last checked, and
    children are visited parents-first, so the loop stops as soon as no
    parent changed. Each changed table is materialized with ``materialize``
    (by default a reliable ``checkpoint`` into the cluster's checkpoint
    folder), which cuts the lineage between passes; the per-pass row counts
    come from the materialized tables.
    """
    if materialize is None:
        def materialize(df: DataFrame) -> DataFrame:
            return df.checkpoint(eager=True)

    cleaning = clean(raw)
    current = {t: cleaning.tables.table(t) for t in CASCADE_TABLES}
    version = {t: 0 for t in CASCADE_TABLES}
    counts: dict[str, int] = {}
    checked: dict[str, dict[str, int]] = {}
    children = sorted({c for c, _, _, _ in CASCADE_REFERENCES}, key=CASCADE_TABLES.index)
    passes: list[dict[str, int]] = []
    while True:
        removed_this_pass: dict[str, int] = {}
        for child in children:
            refs = [r for r in CASCADE_REFERENCES if r[0] == child]
            seen = {p: version[p] for _, _, p, _ in refs}
            if checked.get(child) == seen:
                continue
            if child not in counts:
                counts[child] = current[child].count()
            filtered = current[child]
            for _, column, parent, parent_column in refs:
                keys = current[parent] if parent in REFERENCE_TABLES else looked_up(current[parent])
                filtered = keep_referenced(filtered, column, keys, parent_column)
            filtered = materialize(filtered)
            n = filtered.count()
            checked[child] = seen
            if n != counts[child]:
                removed_this_pass[child] = counts[child] - n
                current[child], counts[child] = filtered, n
                version[child] += 1
        passes.append(removed_this_pass)
        if not removed_this_pass:
            break
    rows_in = {t: raw.table(t).count() for t in CASCADE_TABLES}
    for t in CASCADE_TABLES:
        if t not in counts:
            counts[t] = current[t].count()
    spark = raw.tickets.sparkSession
    summary = spark.createDataFrame(
        [(t, rows_in[t], counts[t]) for t in CASCADE_TABLES],
        "table_name string, rows_in bigint, rows_kept bigint")
    return CascadeResult(tables=current, passes=passes, summary=summary)


# -- SQL statements of the same rules, for checking the jobs in another engine --------
# Common table expressions naming the six cleaned tables (clean_<table>).

CLEANED_TABLES_SQL = """
clean_flights AS (
    SELECT * FROM flights
    WHERE NOT coalesce(aircraftid NOT IN (SELECT iatacode FROM aircrafts), false)
),
clean_routes AS (
    SELECT * FROM routes
    WHERE NOT coalesce(airlineid NOT IN (SELECT airlineid FROM airlines), false)
      AND NOT coalesce(distance <= 0, false)
),
clean_passengers AS (
    SELECT * FROM passengers WHERE NOT coalesce(age < 0, false)
),
clean_aircrafts AS (
    SELECT * FROM aircrafts WHERE NOT coalesce(length(nullif(trim(iatacode), '')) <> 3, false)
),
clean_airlines AS (
    SELECT * FROM airlines
    WHERE NOT coalesce(length(nullif(trim(iatacode), '')) <> 2, false)
      AND NOT coalesce(length(nullif(trim(icao), '')) <> 3, false)
),
clean_airports AS (
    SELECT * FROM airports WHERE NOT coalesce(length(nullif(trim(icao), '')) <> 4, false)
)"""

REJECTED_FLIGHTS_RULE1_SQL = """
SELECT * FROM flights WHERE coalesce(aircraftid NOT IN (SELECT iatacode FROM aircrafts), false)
"""

REJECTED_ROUTES_RULE2_SQL = """
SELECT * FROM routes WHERE coalesce(airlineid NOT IN (SELECT airlineid FROM airlines), false)
"""

REJECTED_ROUTES_RULE3_SQL = """
SELECT * FROM routes
WHERE NOT coalesce(airlineid NOT IN (SELECT airlineid FROM airlines), false) AND distance <= 0
"""

REJECTED_PASSENGERS_RULE4_SQL = "SELECT * FROM passengers WHERE age < 0"

REJECTED_AIRCRAFTS_RULE5_SQL = "SELECT * FROM aircrafts WHERE length(nullif(trim(iatacode), '')) <> 3"

REJECTED_AIRLINES_RULE6_SQL = "SELECT * FROM airlines WHERE length(nullif(trim(iatacode), '')) <> 2"

REJECTED_AIRLINES_RULE7_SQL = """
SELECT * FROM airlines
WHERE NOT coalesce(length(nullif(trim(iatacode), '')) <> 2, false)
  AND length(nullif(trim(icao), '')) <> 3
"""

REJECTED_AIRPORTS_RULE8_SQL = "SELECT * FROM airports WHERE length(nullif(trim(icao), '')) <> 4"

RULE_COUNTS_SQL = f"""
WITH r1 AS ({REJECTED_FLIGHTS_RULE1_SQL}), r2 AS ({REJECTED_ROUTES_RULE2_SQL}),
     r3 AS ({REJECTED_ROUTES_RULE3_SQL}), r4 AS ({REJECTED_PASSENGERS_RULE4_SQL}),
     r5 AS ({REJECTED_AIRCRAFTS_RULE5_SQL}), r6 AS ({REJECTED_AIRLINES_RULE6_SQL}),
     r7 AS ({REJECTED_AIRLINES_RULE7_SQL}), r8 AS ({REJECTED_AIRPORTS_RULE8_SQL})
SELECT 1 AS rule_order, 'flight_aircraft' AS rule, 'flights' AS table_name,
       (SELECT count(*) FROM flights) AS rows_in, (SELECT count(*) FROM r1) AS rejected_rows
UNION ALL SELECT 2, 'route_airline', 'routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM r2)
UNION ALL SELECT 3, 'route_distance', 'routes', (SELECT count(*) FROM routes) - (SELECT count(*) FROM r2),
                 (SELECT count(*) FROM r3)
UNION ALL SELECT 4, 'passenger_age', 'passengers', (SELECT count(*) FROM passengers), (SELECT count(*) FROM r4)
UNION ALL SELECT 5, 'aircraft_iata', 'aircrafts', (SELECT count(*) FROM aircrafts), (SELECT count(*) FROM r5)
UNION ALL SELECT 6, 'airline_iata', 'airlines', (SELECT count(*) FROM airlines), (SELECT count(*) FROM r6)
UNION ALL SELECT 7, 'airline_icao', 'airlines', (SELECT count(*) FROM airlines) - (SELECT count(*) FROM r6),
                 (SELECT count(*) FROM r7)
UNION ALL SELECT 8, 'airport_icao', 'airports', (SELECT count(*) FROM airports), (SELECT count(*) FROM r8)
"""

CASCADE_COUNTS_SQL = f"""
WITH {CLEANED_TABLES_SQL},
c_routes AS (
    SELECT * FROM clean_routes
    WHERE (airlineid IS NULL OR airlineid IN (SELECT airlineid FROM clean_airlines))
      AND (sourceairportid IS NULL OR sourceairportid IN (SELECT airportid FROM clean_airports))
      AND (destairportid IS NULL OR destairportid IN (SELECT airportid FROM clean_airports))
),
c_flights AS (
    SELECT * FROM clean_flights
    WHERE (routeid IS NULL OR routeid IN (SELECT routeid FROM c_routes))
      AND (aircraftid IS NULL OR aircraftid IN (SELECT iatacode FROM clean_aircrafts))
),
c_tickets AS (
    SELECT * FROM tickets
    WHERE (flightid IS NULL OR flightid IN (SELECT flightid FROM c_flights))
      AND (passid IS NULL OR passid IN (SELECT passid FROM clean_passengers))
),
c_memberships AS (
    SELECT * FROM memberships WHERE passid IS NULL OR passid IN (SELECT passid FROM clean_passengers)
)
SELECT 'aircrafts' AS table_name, (SELECT count(*) FROM aircrafts) AS rows_in,
       (SELECT count(*) FROM clean_aircrafts) AS rows_kept
UNION ALL SELECT 'airlines', (SELECT count(*) FROM airlines), (SELECT count(*) FROM clean_airlines)
UNION ALL SELECT 'airports', (SELECT count(*) FROM airports), (SELECT count(*) FROM clean_airports)
UNION ALL SELECT 'passengers', (SELECT count(*) FROM passengers), (SELECT count(*) FROM clean_passengers)
UNION ALL SELECT 'routes', (SELECT count(*) FROM routes), (SELECT count(*) FROM c_routes)
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights), (SELECT count(*) FROM c_flights)
UNION ALL SELECT 'tickets', (SELECT count(*) FROM tickets), (SELECT count(*) FROM c_tickets)
UNION ALL SELECT 'memberships', (SELECT count(*) FROM memberships), (SELECT count(*) FROM c_memberships)
"""
