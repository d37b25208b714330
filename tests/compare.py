"""Row comparison between a Spark result and the same query run by DuckDB.

Rows compare as multisets. Decimals and integers compare exactly, doubles
to nine significant digits, dates and text exactly.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("airports", "airlines", "aircrafts", "airline_services", "provides", "membership_types",
          "promotions", "passengers", "routes", "flights", "tickets", "memberships")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, (int, decimal.Decimal)):
        d = decimal.Decimal(v)
        return ("n", float(f"{float(d):.9g}")) if d != d.to_integral_value() or abs(d) > 2**53 else ("n", int(d))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def diff(spark_rows, duck_result, limit: int = 5) -> str | None:
    """None when both sides hold the same rows, else a short description."""
    cols, drows = duck_result
    a, b = normalized([tuple(r) for r in spark_rows]), normalized(drows)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, duckdb {len(b)} rows; columns {cols}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
