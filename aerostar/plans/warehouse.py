"""The batch runs: build and save the warehouse, run the reports from it,
check that a rebuild reproduces it, and compare join strategies.

Layout of a warehouse folder::

    <target>/cleaning/<table>  the six cleaned tables, parted by load and state: kept, or
                               rejected with rule_order and rule
    <target>/marts/<table>     every aggregated and row-level mart table
    <target>/reports/<name>    saved report results (written by run_reports)

Cleaned tables are written first and read back, so every mart is built from
a materialized input with short lineage; a lost executor recomputes from
those files, not from the raw tables. The row-level ticket fact is written
before the aggregated one, which is rolled up from it, so the large ticket
join runs once per build.
"""

from __future__ import annotations

import contextlib
import io
import posixpath
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostar.plans.marts import L0_COPIED_DIMS, SAVED_TABLES, Marts, SavedMarts
from aerostar.plans.quality import CLEANED_TABLES, clean
from aerostar.sources import RawTables
from aerostar.sources.saved import read_if_saved


def _write(df: DataFrame, path: str, parted_by: Sequence[str] = ()) -> int:
    """Save ``df`` and return its number of rows, counted as they are written."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(*parted_by).parquet(path)
    return written.get["rows"]


def _normalized(path: str) -> str:
    """A comparable form of a local path or a file-system URI."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return posixpath.normpath(parts.path)
    return f"{parts.scheme}://{parts.netloc}{posixpath.normpath(parts.path or '/')}"


def _check_target(raw: RawTables, target_dir: str) -> None:
    """Refuse a target that is, contains or lies in a raw table being read."""
    target = _normalized(target_dir).rstrip("/") + "/"
    for name, df in raw.items():
        for f in df.inputFiles():
            source = _normalized(f)
            folder = posixpath.dirname(source) + "/"
            inside = target.startswith(folder) and posixpath.basename(folder[:-1]) == f"{name}.parquet"
            if (source + "/").startswith(target) or target.startswith(source + "/") or inside:
                raise ValueError(f"target {target_dir!r} holds or lies in a raw table being read ({f})")


def _write_all(frames: dict[str, DataFrame], paths: dict[str, str], parallel: int, parted_by: Sequence[str] = ()) -> dict[str, int]:
    """Write independent frames as concurrent Spark jobs (at most ``parallel``
    at a time), so that small tables do not leave the cluster idle. Returns
    the rows written of each."""
    if parallel <= 1:
        return {name: _write(df, paths[name], parted_by) for name, df in frames.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        writes = {name: pool.submit(_write, df, paths[name], parted_by) for name, df in frames.items()}
        return {name: write.result() for name, write in writes.items()}


def build_warehouse(raw: RawTables, target_dir: str, parallel: int = 4) -> DataFrame:
    """Clean the raw tables once, then build and save every mart table.

    Returns one row per saved mart table with its row count. Earlier versions under ``target_dir`` are replaced; the
    target must not hold any table being read. Tables that do not depend on
    each other are written by up to ``parallel`` concurrent jobs.
    """
    spark = raw.tickets.sparkSession
    target = target_dir.rstrip("/")
    _check_target(raw, target)
    cleaning = clean(raw)
    saved = SavedMarts(spark, target)
    judged = _write_all({table: cleaning.judged(table).withColumn("load", F.lit("first")) for table in CLEANED_TABLES},
                        {table: f"{target}/cleaning/{table}" for table in CLEANED_TABLES}, parallel, ["load", "state"])
    for table in CLEANED_TABLES:
        if judged[table] != (rows := raw.table(table).count()):
            raise RuntimeError(f"cleaning {table} kept or rejected {judged[table]} of {rows} rows")

    cleaned = raw.replace(**{t: saved.cleaned(t) for t in CLEANED_TABLES})
    marts = Marts(raw, cleaning=cleaning, cleaned=cleaned)
    copies = {f"l0_{t}" for t in L0_COPIED_DIMS}
    later = copies | {"transaction_fact"}
    built = {name: marts.table(name) for name in SAVED_TABLES if name not in later}
    rows = _write_all(built, {name: f"{target}/marts/{name}" for name in built}, parallel)

    from aerostar.plans.facts import transaction_fact_from_rows
    rolled = {name: saved.table(name[3:]) for name in copies}
    rolled["transaction_fact"] = transaction_fact_from_rows(saved.table("l0_transaction_fact"))
    rows |= _write_all(rolled, {name: f"{target}/marts/{name}" for name in rolled}, parallel)
    return spark.createDataFrame([(name, rows[name]) for name in SAVED_TABLES], "table_name string, rows bigint")


REPORT_NAMES = ("report_top_airport_ages", "report_new_members", "report_flight_cube",
                "report_profit_cube", "report_membership_trend", "report_city_route_rank")


def report_frames(marts, join_strategy: str | None = None) -> dict[str, DataFrame]:
    """The six reports with default parameters over ``marts``."""
    from aerostar.plans.reports import STANDARD_REPORTS
    return {name: STANDARD_REPORTS[name](marts, join_strategy) for name in REPORT_NAMES}


def ensure_warehouse(spark: SparkSession, warehouse_dir: str, raw: RawTables | None) -> None:
    """Build the warehouse from ``raw`` if the folder holds none."""
    if read_if_saved(spark, f"{warehouse_dir.rstrip('/')}/marts/transaction_fact") is not None:
        return
    if raw is None:
        raise FileNotFoundError(f"no warehouse in {warehouse_dir}, and no raw tables to build one from")
    build_warehouse(raw, warehouse_dir)


def run_reports(spark: SparkSession, warehouse_dir: str, raw: RawTables | None = None,
                parallel: int = 4) -> DataFrame:
    """Answer the six reports from a saved warehouse and save each result
    under ``<warehouse>/reports/<name>`` with each row's ``position`` in the
    report's order; ``read_report`` reads it back in that order.

    When the folder holds no saved warehouse and ``raw`` is given, the
    warehouse is built first. Returns one row per report with its row count.
    """
    target = warehouse_dir.rstrip("/")
    ensure_warehouse(spark, target, raw)
    frames = report_frames(SavedMarts(spark, target))
    rows = _write_all({name: frames[name].withColumn("position", F.monotonically_increasing_id()) for name in REPORT_NAMES},
                      {name: f"{target}/reports/{name}" for name in REPORT_NAMES}, parallel)
    return spark.createDataFrame([(name, rows[name]) for name in REPORT_NAMES], "report_name string, rows bigint")


def read_report(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A saved report in its own order."""
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/reports/{name}").orderBy("position").drop("position")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both tables hold each row equally often (NULLs equal, order ignored)."""
    sides = a.withColumn("__side", F.lit(1)).union(b.withColumn("__side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("__side").alias("__surplus")).where("__surplus <> 0").isEmpty()


def rebuild_check(raw: RawTables, first_dir: str, second_dir: str, parallel: int = 4) -> DataFrame:
    """Build the warehouse twice into separate folders and compare each saved
    table as a multiset of rows (NULLs equal, order ignored)."""
    spark = raw.tickets.sparkSession
    first = build_warehouse(raw, first_dir, parallel)
    build_warehouse(raw, second_dir, parallel)
    a, b = SavedMarts(spark, first_dir), SavedMarts(spark, second_dir)
    rows = {r["table_name"]: r["rows"] for r in first.collect()}

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        same = dict(zip(SAVED_TABLES, pool.map(lambda name: same_rows(a.table(name), b.table(name)), SAVED_TABLES)))
    out = [(name, rows[name], same[name]) for name in SAVED_TABLES]
    return spark.createDataFrame(out, "table_name string, rows bigint, identical boolean")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


def with_saved_plan(report: DataFrame, target_dir: str) -> DataFrame:
    """The rows of ``report``, run once, with the plan that was executed saved as text in ``target_dir``."""
    spark = report.sparkSession
    rows = report.persist()
    rows.count()  # from here on, explain shows the plan after all changes at run time
    spark.createDataFrame([(plan_text(report),)], "plan string").coalesce(1).write.mode("overwrite").text(target_dir)
    return rows


def plan_timings(marts, repeats: int = 1) -> DataFrame:
    """Run reports 3 to 6 with default joins and with sort-merge joins.

    Each run computes every column and leaves the rows with the executors,
    where they are counted. The adaptive plan of that same run is recorded as
    ``explain`` shows it, with its join operators counted. Returns one row per
    report and strategy with the best time.
    """
    spark: SparkSession = marts.spark if hasattr(marts, "spark") else None
    results = []
    for strategy in (None, "merge"):
        frames = report_frames(marts, strategy)
        for name in REPORT_NAMES[2:]:
            df = frames[name]
            best = None
            rows = None
            for _ in range(max(1, repeats)):
                run = df.select("*")
                start = time.perf_counter()
                kept = run.localCheckpoint()
                elapsed = time.perf_counter() - start
                rows = kept.count()
                best = elapsed if best is None else min(best, elapsed)
            plan = plan_text(run)
            tree = plan_text(run, "simple")
            if "== Final Plan ==" in tree:
                tree = tree.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
            results.append((name, strategy or "default", float(best), int(rows),
                            tree.count("SortMergeJoin"), tree.count("BroadcastHashJoin"),
                            tree.count("Exchange hashpartitioning"), plan))
    spark = spark or marts.table("flight_type_dim").sparkSession
    return spark.createDataFrame(results, "report_name string, join_strategy string, seconds double, rows bigint, "
                                          "sort_merge_joins int, broadcast_hash_joins int, "
                                          "shuffle_exchanges int, plan string")


# -- SQL statements of the runs' row counts, for checking in another engine -------------

def _saved_table_sources() -> dict[str, str]:
    """For each saved table, the common table expression (of ``reports.MARTS_SQL``
    plus the two below) whose rows it holds."""
    own = {
        "route_fact": "route_fact", "source_city_dim": "city_dim", "destination_city_dim": "city_dim",
        "source_country_dim": "city_dim", "destination_country_dim": "city_dim", "airline_dim": "airline_pairs",
        "airline_service_bridge": "provides", "service_dim": "airline_services",
        "source_airport_dim": "source_airport_dim", "destination_airport_dim": "destination_airport_dim",
        "flight_type_dim": "flight_type_dim", "flight_class_dim": "flight_class_dim",
        "flight_date_dim": "flight_date_dim", "transaction_fact": "transaction_fact", "passenger_dim": "passenger_dim",
        "membership_type_dim": "membership_type_dim", "membership_discount_dim": "membership_discount_dim",
        "membership_join_date_dim": "membership_join_date_dim", "membership_sales_fact": "membership_sales_fact",
        "l0_route_fact": "l0_route_fact", "l0_transaction_fact": "l0_transaction_fact",
        "l0_membership_discount_dim": "l0_discount_rows", "passenger_desc_dim": "passenger_ids",
        "l0_membership_sales_fact": "l0_membership_sales_fact",
    }
    return {name: own.get(name) or own[name[3:]] for name in SAVED_TABLES}


def _build_counts_sql(extra_column: str = "") -> str:
    from aerostar.plans.reports import MARTS_SQL
    sources = _saved_table_sources()
    selects = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {sources[name]}) AS rows{extra_column}"
        for name in SAVED_TABLES)
    return f"""
WITH {MARTS_SQL},
l0_discount_rows AS (
    SELECT m.membershiptypeid FROM memberships m JOIN promotions p ON m.promotion = p.promotionid
),
passenger_ids AS (SELECT DISTINCT passid FROM clean_passengers),
airline_pairs AS (SELECT DISTINCT a.airlineid, a.name FROM airlines a JOIN provides p ON a.airlineid = p.airlineid)
{selects}
"""


WAREHOUSE_TABLE_COUNTS_SQL = _build_counts_sql()

REBUILD_CHECK_SQL = _build_counts_sql(", true AS identical")
