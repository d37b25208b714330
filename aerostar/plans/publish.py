"""Publish a new build of the warehouse to its readers only if it passes its checks.

Every load is built in a folder of its own. Readers look up the version
published last in a small table, to which publishing adds one row. That row is
one file and appears at once, so readers see all tables of a load or none, and a
run that stops midway changes nothing for them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from aerostar.plans.analytics import reconcile_l0_l1_transactions
from aerostar.plans.marts import SAVED_TABLES, SavedMarts
from aerostar.plans.warehouse import build_warehouse
from aerostar.sources import RawTables
from aerostar.sources.saved import read_if_saved


@dataclass(frozen=True)
class Load:
    """What became of one load: the rows of its build, and the checks that it failed."""

    rows: dict[str, int]
    failed: list[str]


def published(spark: SparkSession, root: str) -> SavedMarts | None:
    """The version that readers see, or None before the first."""
    versions = read_if_saved(spark, f"{root}/published")
    last = None if versions is None else versions.orderBy(F.desc("load")).first()
    return last and SavedMarts(spark, last["folder"])


def table_sizes(marts: SavedMarts | None, names: Iterable[str] = SAVED_TABLES) -> dict[str, int]:
    """The number of rows of the saved tables ``names``, by default of all; 0 where nothing is saved."""
    return {name: marts.table(name).count() if marts else 0 for name in names}


def failed_checks(built: SavedMarts, rows: dict[str, int], before: dict[str, int]) -> list[str]:
    """No table may lose all its rows, and both ticket facts must agree. ``before`` has the published rows of at least the tables that are now empty."""
    emptied = [f"{name} is empty" for name in SAVED_TABLES if not rows[name] and before[name]]
    apart = reconcile_l0_l1_transactions(built.table("l0_transaction_fact"), built.table("transaction_fact")).select("mismatched_groups").first()[0]
    return emptied + ([f"{apart} groups of the ticket facts differ"] if apart else [])


def publish_load(raw: RawTables, root: str, load: int) -> Load:
    """Build the warehouse from ``raw`` and publish it as version ``load`` if it passes.

    Failed checks are kept in ``<root>/failed``. A refused build stays in its
    folder for a look at it.
    """
    spark = raw.tickets.sparkSession
    folder = f"{root}/load-{load}-{uuid.uuid4().hex[:8]}"
    rows = {r["table_name"]: r["rows"] for r in build_warehouse(raw, folder).collect()}
    before = table_sizes(published(spark, root), [name for name in SAVED_TABLES if not rows[name]])
    failed = failed_checks(SavedMarts(spark, folder), rows, before)
    if failed:
        spark.createDataFrame([(load, folder, check) for check in failed], "load int, folder string, check string").coalesce(1).write.mode("append").parquet(f"{root}/failed")
    else:
        spark.createDataFrame([(load, folder)], "load int, folder string").coalesce(1).write.mode("append").parquet(f"{root}/published")
    return Load(rows, failed)
