"""Audits of the raw tables: keys, repeated rows and dangling references.

They report what constraints would have refused, so that a data team sees
re-sent records and broken references before any job keeps or drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.operators.audit import key_audit, orphan_references, repeated_rows
from aerostar.operators.tables import union_all
from aerostar.sources import TABLE_NAMES, RawTables

# Presumed key of each keyed raw table; tickets and memberships have none.
PRESUMED_KEYS: dict[str, list[str]] = {
    "airports": ["airportid"],
    "airlines": ["airlineid"],
    "aircrafts": ["iatacode"],
    "airline_services": ["serviceid"],
    "provides": ["airlineid", "serviceid"],
    "membership_types": ["membershiptypeid"],
    "promotions": ["promotionid"],
    "passengers": ["passid"],
    "routes": ["routeid"],
    "flights": ["flightid"],
}

# Child-to-parent references among the raw tables: child, column, parent, parent column.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("routes", "airlineid", "airlines", "airlineid"),
    ("provides", "airlineid", "airlines", "airlineid"),
    ("routes", "sourceairportid", "airports", "airportid"),
    ("routes", "destairportid", "airports", "airportid"),
    ("flights", "routeid", "routes", "routeid"),
    ("flights", "aircraftid", "aircrafts", "iatacode"),
    ("tickets", "flightid", "flights", "flightid"),
    ("tickets", "passid", "passengers", "passid"),
    ("memberships", "passid", "passengers", "passid"),
    ("provides", "serviceid", "airline_services", "serviceid"),
    ("memberships", "membershiptypeid", "membership_types", "membershiptypeid"),
    ("memberships", "promotion", "promotions", "promotionid"),
)


def source_key_audit(raw: RawTables) -> DataFrame:
    """Per keyed table: rows, rows with a NULL key part, duplicated key
    values and the rows carrying them. Text keys compare exactly."""
    parts = [key_audit(raw.table(t), keys).select(
                 F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                 "rows", "null_keys", "duplicate_keys", "duplicate_rows")
             for t, keys in PRESUMED_KEYS.items()]
    return union_all(parts)


def repeated_row_audit(raw: RawTables) -> DataFrame:
    """Per raw table: rows, distinct rows over all columns and the repeats."""
    return union_all([repeated_rows(raw.table(t)).select(F.lit(t).alias("table_name"), "rows",
                                                         "distinct_rows", "repeated_rows")
                      for t in TABLE_NAMES])


def orphan_reference_audit(raw: RawTables) -> DataFrame:
    """Per reference: child rows, NULL references and non-NULL references
    that match no parent value (exact text, no trimming or case folding)."""
    return union_all([
        orphan_references(raw.table(child), column, raw.table(parent), parent_column).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(parent_column).alias("parent_column"),
            "child_rows", "null_refs", "orphan_rows")
        for child, column, parent, parent_column in REFERENCES])


# -- SQL statements of the audits, for checking in another engine ------------------------

def _key_audit_sql(table: str, keys: list[str]) -> str:
    full = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_columns,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {any_null}) AS null_keys,
       (SELECT count(*) FROM (SELECT {cols} FROM {table} WHERE {full} GROUP BY {cols} HAVING count(*) > 1))
           AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE {full} GROUP BY {cols}
                                         HAVING count(*) > 1)) AS duplicate_rows"""


SOURCE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_key_audit_sql(t, k) for t, k in PRESUMED_KEYS.items())

REPEATED_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in TABLE_NAMES)

ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, '{pcol}' AS parent_column, "
    f"(SELECT count(*) FROM {c}) AS child_rows, (SELECT count(*) FROM {c} WHERE {col} IS NULL) AS null_refs, "
    f"(SELECT count(*) FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)) AS orphan_rows"
    for c, col, p, pcol in REFERENCES)

SOURCE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS columns"
    for t in TABLE_NAMES)
