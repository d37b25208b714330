"""Bring a saved warehouse up to date with newly arrived flights, tickets and sign-ups.

Only rows that the arrivals touch are joined: new tickets with all flights, and
tickets loaded earlier with the new flights, for which they were waiting. All
other raw tables must be as they were when the warehouse was built.

A refresh first works out everything that it will save, and then saves it.
What is worked out lies hidden in the row-level ticket fact's folder, and the
last thing saved is that fact's new part. So a refresh that stopped midway goes
on where it stopped, a repeated one changes nothing, and a full rebuild, which
replaces that folder, starts afresh.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions import utc_day
from aerostar.plans import dimensions as dims
from aerostar.plans import facts
from aerostar.plans.marts import SavedMarts
from aerostar.plans.quality import CLEANED_TABLES, clean
from aerostar.sources import RawTables
from aerostar.sources.saved import read_if_saved

LAST = "marts/l0_transaction_fact"
FLIGHTS = "cleaning/flights"
# The aggregated facts and their keys. All their measures are sums and counts.
SUMMED = {"marts/transaction_fact": facts.TRANSACTION_KEYS, "marts/membership_sales_fact": facts.MEMBERSHIP_KEYS}


def split_by_day(raw: RawTables, since: datetime.date | str) -> tuple[RawTables, RawTables]:
    """``raw`` without, and with only, the flights, tickets and sign-ups of the day ``since`` or later. Rows without a day are in the first."""
    days: dict[str, Column] = {"flights": F.col("flightdate"), "tickets": utc_day("sold_at"), "memberships": F.col("joindate")}
    new = {name: F.coalesce(day >= F.lit(since).cast("date"), F.lit(False)) for name, day in days.items()}
    return (raw.replace(**{name: raw.table(name).where(~is_new) for name, is_new in new.items()}),
            raw.replace(**{name: raw.table(name).where(is_new) for name, is_new in new.items()}))


def summed(fact: DataFrame, more: DataFrame, keys: list[str]) -> DataFrame:
    """An aggregated fact with the groups of another one added."""
    measures = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in fact.schema if f.name not in keys]
    return fact.unionByName(more).groupBy(*keys).agg(*measures).select(fact.columns)


def changes(earlier: RawTables, arrived: RawTables, spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """By folder in ``target``: the rows to add, or for the aggregated facts all rows."""
    saved = SavedMarts(spark, target)
    cleaned = {t: saved.cleaned(t) for t in CLEANED_TABLES}
    judged = clean(arrived)
    new_flights = judged.kept("flights")

    def staged(tickets: DataFrame, flights: DataFrame) -> DataFrame:
        return facts.stage_transactions(tickets, flights, cleaned["routes"], cleaned["airports"], cleaned["airlines"], cleaned["passengers"])

    rows = facts.l0_transaction_fact(staged(arrived.tickets, cleaned["flights"].unionByName(new_flights)).unionByName(staged(earlier.tickets, new_flights)))
    signups = facts.stage_memberships(arrived.memberships, cleaned["passengers"], arrived.membership_types)
    promoted = facts.stage_l0_memberships(arrived.memberships, cleaned["passengers"], arrived.membership_types, arrived.promotions)
    unseen = lambda dim, name: dim.subtract(saved.table(name))
    dates = unseen(dims.flight_date_dim(new_flights), "flight_date_dim")
    months = unseen(dims.join_date_dim(arrived.memberships), "membership_join_date_dim")
    return {
        LAST: rows,
        FLIGHTS: judged.judged("flights"),
        "marts/flight_date_dim": dates, "marts/l0_flight_date_dim": dates,
        "marts/membership_join_date_dim": months, "marts/l0_membership_join_date_dim": months,
        "marts/membership_discount_dim": unseen(dims.discount_history_dim(arrived.memberships, arrived.promotions), "membership_discount_dim"),
        "marts/l0_membership_discount_dim": dims.l0_discount_dim(arrived.memberships, arrived.promotions),
        "marts/l0_membership_sales_fact": facts.l0_membership_sales_fact(promoted),
        "marts/membership_sales_fact": summed(saved.table("membership_sales_fact"), facts.membership_sales_fact(signups), facts.MEMBERSHIP_KEYS),
    }


def refresh_warehouse(earlier: RawTables, arrived: RawTables, target_dir: str, load: str) -> None:
    """Add the flights, tickets and sign-ups of ``arrived`` to the warehouse built from ``earlier``.

    ``load`` names this delivery; a delivery that was added before is not added
    again. Afterwards every saved table holds the rows that a full rebuild
    would give. Readers should wait until the refresh has ended.
    """
    spark, target = arrived.tickets.sparkSession, target_dir.rstrip("/")
    if read_if_saved(spark, f"{target}/{LAST}/load-{load}") is not None:
        return
    pending = f"{target}/{LAST}/_pending-{load}"
    if read_if_saved(spark, f"{pending}/complete") is None:
        found = changes(earlier, arrived, spark, target)
        for folder, rows in found.items():
            rows.write.mode("overwrite").parquet(f"{pending}/{folder}")
        # The aggregated ticket fact takes in the new rows as they were saved, so the large joins run once.
        new = facts.transaction_fact_from_rows(spark.read.parquet(f"{pending}/{LAST}"))
        fact = summed(SavedMarts(spark, target).table("transaction_fact"), new, facts.TRANSACTION_KEYS)
        fact.write.mode("overwrite").parquet(f"{pending}/marts/transaction_fact")
        spark.createDataFrame([(folder,) for folder in [*found, "marts/transaction_fact"]], "folder string").write.mode("overwrite").parquet(f"{pending}/complete")
    folders = sorted((r["folder"] for r in spark.read.parquet(f"{pending}/complete").collect()), key=lambda folder: folder == LAST)
    for folder in folders:
        rows = spark.read.parquet(f"{pending}/{folder}").write.mode("overwrite")
        if folder == FLIGHTS:
            rows.partitionBy("state").parquet(f"{target}/{folder}/load={load}")
        else:
            rows.parquet(f"{target}/{folder}" if folder in SUMMED else f"{target}/{folder}/load-{load}")
