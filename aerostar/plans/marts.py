"""Lazy access to every warehouse table by its saved name.

``Marts`` builds each table on first use from the raw tables (through the
eight cleaning rules); ``SavedMarts`` reads the same names from a folder
written by ``build_warehouse``. Reports accept either, so a saved warehouse
and a lazy one give the same answers.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.plans import dimensions as dims
from aerostar.plans import facts
from aerostar.plans.quality import Cleaning, clean
from aerostar.sources import RAW_SCHEMAS, RawTables, load_raw_tables

# Tables of the aggregated mart, in build order.
AGGREGATED_TABLES: tuple[str, ...] = (
    "route_fact", "source_city_dim", "destination_city_dim", "source_country_dim",
    "destination_country_dim", "airline_dim", "airline_service_bridge", "service_dim",
    "source_airport_dim", "destination_airport_dim", "flight_type_dim", "flight_class_dim",
    "flight_date_dim", "transaction_fact", "passenger_dim", "membership_type_dim",
    "membership_discount_dim", "membership_join_date_dim", "membership_sales_fact")
# Dimensions copied unchanged into the row-level mart under an 'l0_' prefix.
L0_COPIED_DIMS: tuple[str, ...] = tuple(
    t for t in AGGREGATED_TABLES if t.endswith("_dim") and t != "membership_discount_dim"
) + ("airline_service_bridge",)
# Tables only the row-level mart has.
L0_OWN_TABLES: tuple[str, ...] = (
    "l0_route_fact", "l0_transaction_fact", "l0_membership_discount_dim", "passenger_desc_dim",
    "l0_membership_sales_fact")
SAVED_TABLES: tuple[str, ...] = (
    AGGREGATED_TABLES + tuple(f"l0_{t}" for t in L0_COPIED_DIMS) + L0_OWN_TABLES)


class Marts:
    """Every dimension, fact and staging frame, built lazily from raw tables."""

    def __init__(self, raw: RawTables, cleaning: Cleaning | None = None,
                 cleaned: RawTables | None = None):
        self.raw = raw
        self.cleaning = cleaning or clean(raw)
        # ``cleaned`` may hold already materialized cleaned tables.
        self.clean = cleaned or self.cleaning.tables
        self.spark: SparkSession = raw.tickets.sparkSession

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Marts":
        return cls(load_raw_tables(spark, source_dir))

    # staging -------------------------------------------------------------
    @cached_property
    def staged_transactions(self) -> DataFrame:
        c = self.clean
        return facts.stage_transactions(self.raw.tickets, c.flights, c.routes, c.airports, c.airlines,
                                        c.passengers)

    @cached_property
    def staged_memberships(self) -> DataFrame:
        return facts.stage_memberships(self.raw.memberships, self.clean.passengers, self.raw.membership_types)

    @cached_property
    def staged_l0_memberships(self) -> DataFrame:
        return facts.stage_l0_memberships(self.raw.memberships, self.clean.passengers,
                                          self.raw.membership_types, self.raw.promotions)

    # dimensions and facts -------------------------------------------------
    @cached_property
    def _builders(self):
        c, r = self.clean, self.raw
        return {
            "route_fact": lambda: facts.route_fact(c.routes, c.airports),
            "source_city_dim": lambda: dims.city_dim(c.airports),
            "destination_city_dim": lambda: dims.city_dim(c.airports),
            "source_country_dim": lambda: dims.country_dim(c.airports),
            "destination_country_dim": lambda: dims.country_dim(c.airports),
            "airline_dim": lambda: dims.airline_dim(r.airlines, r.provides),
            "airline_service_bridge": lambda: dims.airline_service_bridge(r.provides),
            "service_dim": lambda: dims.service_dim(r.airline_services),
            "source_airport_dim": lambda: dims.source_airport_dim(c.airports, c.routes),
            "destination_airport_dim": lambda: dims.destination_airport_dim(c.airports, c.routes),
            "flight_type_dim": lambda: dims.flight_type_dim(self.spark),
            "flight_class_dim": lambda: dims.flight_class_dim(self.spark),
            "flight_date_dim": lambda: dims.flight_date_dim(c.flights),
            "transaction_fact": lambda: facts.transaction_fact_from_rows(self.table("l0_transaction_fact")),
            "passenger_dim": lambda: dims.passenger_type_dim(self.spark),
            "membership_type_dim": lambda: dims.membership_type_dim(r.membership_types),
            "membership_discount_dim": lambda: dims.discount_history_dim(r.memberships, r.promotions),
            "membership_join_date_dim": lambda: dims.join_date_dim(r.memberships),
            "membership_sales_fact": lambda: facts.membership_sales_fact(self.staged_memberships),
            "l0_route_fact": lambda: facts.l0_route_fact(c.routes),
            "l0_transaction_fact": lambda: facts.l0_transaction_fact(self.staged_transactions),
            "l0_membership_discount_dim": lambda: dims.l0_discount_dim(r.memberships, r.promotions),
            "passenger_desc_dim": lambda: dims.passenger_id_dim(c.passengers),
            "l0_membership_sales_fact": lambda: facts.l0_membership_sales_fact(self.staged_l0_memberships),
        }

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        return {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name.startswith("l0_") and name[3:] in L0_COPIED_DIMS:
                self._tables[name] = self.table(name[3:])
            elif name in self._builders:
                self._tables[name] = self._builders[name]()
            else:
                raise KeyError(f"unknown warehouse table {name!r}")
        return self._tables[name]

    def store(self, names: Iterable[str], target_dir: str) -> None:
        """Save the tables ``names`` and read them from there from now on, so that several reports share the work."""
        for name in names:
            self.table(name).write.mode("overwrite").parquet(f"{target_dir}/{name}")
            self._tables[name] = self.spark.read.parquet(f"{target_dir}/{name}")


class SavedMarts:
    """Warehouse tables read back from a folder written by ``build_warehouse``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        self.path = warehouse_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        if name not in SAVED_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return self.read(f"marts/{name}")

    def read(self, folder: str) -> DataFrame:
        """All rows saved in ``folder``, those that later loads added included."""
        return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.path}/{folder}")

    def judged(self, table: str) -> DataFrame:
        """The declared columns of a cleaned table's rows, kept and rejected ones, with ``state``, ``rule_order`` and ``rule``."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[table])
        return (self.spark.read.schema(f"{schema}, rule_order int, rule string, load string, state string")
                .parquet(f"{self.path}/cleaning/{table}").drop("load"))

    def cleaned(self, table: str) -> DataFrame:
        """The rows that cleaning kept."""
        return self.judged(table).where(F.col("state") == "kept").drop("state", "rule_order", "rule")
