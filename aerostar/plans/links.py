"""Check that fact rows find exactly one row in each dimension of a saved warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators.tables import union_all

# Each linked fact column with its dimension and that dimension's column. Facts of the
# row-level mart link to the copies with the prefix l0_, but for the passenger ids.
LINKS: dict[str, tuple[str, str]] = {
    "flightdateid": ("flight_date_dim", "timeid"),
    "class_id": ("flight_class_dim", "class_id"),
    "flighttype_id": ("flight_type_dim", "flighttypeid"),
    "sourceairportid": ("source_airport_dim", "sourceairportid"),
    "destairportid": ("destination_airport_dim", "destinationairportid"),
    "airlineid": ("airline_dim", "airlineid"),
    "source_cityid": ("source_city_dim", "city"),
    "dest_cityid": ("destination_city_dim", "city"),
    "joindateid": ("membership_join_date_dim", "joindateid"),
    "passenger_type_id": ("passenger_dim", "pass_type_id"),
    "membershiptypeid": ("membership_type_dim", "membershiptypeid"),
    "passid": ("passenger_desc_dim", "passid"),
}
FACTS = ("route_fact", "transaction_fact", "membership_sales_fact", "l0_route_fact", "l0_transaction_fact", "l0_membership_sales_fact")


def link_audit(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """One row: fact rows, those with a NULL in ``column``, and those whose value no or several rows of ``dim`` have.

    Both sides are counted by value first, so a frequent value is one row in
    the join and no fact row is multiplied.
    """
    values = fact.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    keys = dim.groupBy(F.col(dim_column).alias("key")).agg(F.count("*").alias("matches"))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("long")
    return values.join(keys, F.col("value") == F.col("key"), "left").agg(
        total(F.lit(True)).alias("fact_rows"), total(F.col("value").isNull()).alias("null_rows"),
        total(F.col("value").isNotNull() & F.col("matches").isNull()).alias("missing_rows"), total(F.col("matches") > 1).alias("repeated_rows"))


def check_mart_links(marts) -> DataFrame:
    """``link_audit`` for every linked column of every fact of ``marts``.

    A report that joins the dimension loses the missing rows and counts the
    repeated ones several times.
    """
    checks = []
    for name in FACTS:
        fact = marts.table(name)
        for column in (c for c in fact.columns if c in LINKS):
            dim, key = LINKS[column]
            dim = f"l0_{dim}" if name.startswith("l0_") and column != "passid" else dim
            checks.append(link_audit(fact, column, marts.table(dim), key)
                          .select(F.lit(name).alias("fact_table"), F.lit(column).alias("fact_column"), F.lit(dim).alias("dim_table"), "*"))
    return union_all(checks)
