"""Small raw tables built row by row for unit tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from aerostar.sources import RAW_SCHEMAS, TABLE_NAMES, RawTables


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def raw(spark: SparkSession, **tables: list[dict]) -> RawTables:
    return RawTables(**{n: table(spark, n, tables.get(n, [])) for n in TABLE_NAMES})


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frac(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))
