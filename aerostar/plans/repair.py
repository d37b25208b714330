"""Repair the raw tables instead of deleting from them.

Texts lose outer spaces and settle on one spelling, records that were sent
again become one, and of a passenger's rows only the last correction stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.operators.stored_order import with_stored_place
from aerostar.operators.tables import update_where
from aerostar.sources import TABLE_NAMES, RawTables

CODES = ("iata", "iatacode", "icao", "aircraftid", "membershiptypeid", "promotionid", "promotion")
NAMES = ("country", "nationality", "channel")
# So many corrected spellings may be sent to every executor.
SENT_SPELLINGS = 100_000
COUNTS = "table_name string, rows_in bigint, changed_rows bigint, rows_out bigint"


def mended_text(df: DataFrame, column: str) -> Column:
    """Without outer spaces, an empty text as NULL, and codes in capital letters."""
    text = F.nullif(F.trim(column), F.lit(""))
    return F.upper(text) if column in CODES else text


def spelling_corrections(df: DataFrame, column: str) -> DataFrame:
    """Each spelling that gives way to a more common one equal but for case: (spelling, chosen).

    Of equally common ones the first in code-point order is chosen.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count("*").alias("n"))
    chosen = counts.groupBy(F.lower("spelling").alias("folded")).agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("chosen"))
    return counts.join(chosen, F.lower("spelling") == F.col("folded")).where("spelling <> chosen").select("spelling", "chosen")


def mended(df: DataFrame) -> DataFrame:
    """``df`` with repaired texts, and ``__changed``, whether a row's values changed."""
    texts = [f.name for f in df.schema if f.dataType.typeName() == "string" and not f.name.startswith("__")]
    out = df.select("*", *[F.col(c).alias(f"__raw_{c}") for c in texts]).withColumns({c: mended_text(df, c) for c in texts})
    for column in (c for c in texts if c in NAMES):
        found = spelling_corrections(out, column)
        if (n := found.count()) == 0:
            continue
        out = out.join(F.broadcast(found) if n <= SENT_SPELLINGS else found, F.col(column) == F.col("spelling"), "left")
        out = update_where(out, column, F.col("chosen"), F.col("chosen").isNotNull()).drop("spelling", "chosen")
    changed = F.lit(False)
    for column in texts:
        changed = changed | ~F.col(column).eqNullSafe(F.col(f"__raw_{column}"))
    return out.withColumn("__changed", changed).drop(*[f"__raw_{c}" for c in texts])


def repaired(df: DataFrame, corrected_by: str | None = None) -> DataFrame:
    """Each distinct repaired row once, with ``__rows`` and ``__changes``, the input rows it stands for and those changed, and ``__kept``.

    With the key ``corrected_by``, only the row stored last of those with equal
    keys is kept; ``df`` must then be a stored table.
    """
    columns = df.columns
    counts = [F.count("*").alias("__rows"), F.count_if("__changed").alias("__changes")]
    if corrected_by is None:
        return mended(df).groupBy(*columns).agg(*counts).withColumn("__kept", F.lit(True))
    place = F.max(F.struct("__file", "__row")).alias("__place")
    rows = mended(with_stored_place(df)).groupBy(*columns).agg(*counts, place)
    # A key's distinct rows are its corrections. One aggregate finds the last, whatever number there is.
    last = rows.groupBy(F.col(corrected_by).alias("__key")).agg(F.max("__place").alias("__last"))
    return (rows.join(last, F.col(corrected_by).eqNullSafe(F.col("__key")))
            .withColumn("__kept", F.col("__place") == F.col("__last")).drop("__key", "__place", "__last"))


def repair_sources(raw: RawTables, target_dir: str) -> DataFrame:
    """Save every repaired table under ``<target>/repaired`` and what was dropped under ``<target>/dropped``.

    Dropped rows carry ``dropped_rows``, the number of copies that went.
    Repairing the repaired tables changes nothing. Returns each table's rows
    before, changed rows and rows after.
    """
    spark, target = raw.tickets.sparkSession, target_dir.rstrip("/")
    found = []
    for name in TABLE_NAMES:
        table = raw.table(name)
        repaired(table, "passid" if name == "passengers" else None).write.mode("overwrite").parquet(f"{target}/judged/{name}")
        rows = spark.read.parquet(f"{target}/judged/{name}")
        rows.where("__kept").select(table.columns).write.mode("overwrite").parquet(f"{target}/repaired/{name}.parquet")
        dropped = F.col("__rows") - F.col("__kept").cast("int")
        rows.where(dropped > 0).select(*table.columns, dropped.alias("dropped_rows")).write.mode("overwrite").parquet(f"{target}/dropped/{name}")
        found.append((name, *rows.agg(F.coalesce(F.sum("__rows"), F.lit(0)), F.coalesce(F.sum("__changes"), F.lit(0)), F.count_if("__kept")).first()))
    return spark.createDataFrame(found, COUNTS)


# -- SQL statement of the same counts, for checking in another engine ----------------------

def _repair_counts_sql() -> str:
    from aerostar.sources import RAW_SCHEMAS
    parts, selects = [], []
    for name in TABLE_NAMES:
        fields = RAW_SCHEMAS[name].fields
        texts = [f.name for f in fields if f.dataType.typeName() == "string"]
        mend = {c: f"nullif(trim({c}, ' '), '')" for c in texts}
        mend = {c: f"upper({x})" if c in CODES else x for c, x in mend.items()}
        raw = ", ".join(f"{c} AS raw_{c}" for c in texts)
        parts.append(f"{name}_1 AS (SELECT * {f'REPLACE ({", ".join(f"{x} AS {c}" for c, x in mend.items())})' if texts else ''}{', ' + raw if raw else ''}, "
                     f"row_number() OVER () AS place FROM {name})")
        spelled = [c for c in texts if c in NAMES]
        for c in spelled:
            parts.append(f"{name}_{c} AS (SELECT lower({c}) AS folded, first({c} ORDER BY n DESC, {c}) AS chosen "
                         f"FROM (SELECT {c}, count(*) AS n FROM {name}_1 WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY ALL)")
        chosen = ", ".join(f"(SELECT chosen FROM {name}_{c} WHERE folded = lower(t.{c})) AS {c}" for c in spelled)
        parts.append(f"{name}_2 AS (SELECT * {f'REPLACE ({chosen})' if spelled else ''} FROM {name}_1 t)")
        changed = " OR ".join(f"{c} IS DISTINCT FROM raw_{c}" for c in texts) or "false"
        rows = "SELECT DISTINCT passid" if name == "passengers" else "SELECT DISTINCT " + ", ".join(f.name for f in fields)
        selects.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
                       f"(SELECT count(*) FROM {name}_2 WHERE {changed}) AS changed_rows, (SELECT count(*) FROM ({rows} FROM {name}_2)) AS rows_out")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(selects)


REPAIR_COUNTS_SQL = _repair_counts_sql()
