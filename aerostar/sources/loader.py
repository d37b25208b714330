"""Typed loading of the raw tables from Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.sources.schemas import RAW_SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check_declared(name: str, df: DataFrame) -> None:
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    for field in RAW_SCHEMAS[name].fields:
        found = stored.get(field.name)
        if found is None:
            raise SchemaMismatch(f"{name}: declared column {field.name!r} is missing")
        if found != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table and check it against its declared schema.

    The file's own schema is read from the Parquet footer (no data scan);
    declared columns must be present with their declared types, and any
    extra columns pass through unchanged.
    """
    df = spark.read.parquet(path)
    _check_declared(name, df)
    return df


class RawTables:
    """The twelve raw operational tables, typed and unchanged.

    Tables are given directly or read on first use through ``loader``, so a
    job reads (and checks) only the tables it needs.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown raw tables: {sorted(unknown)}")
        self._tables = dict(tables)
        self._loader = loader

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"raw table {name!r} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def items(self):
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def replace(self, **tables: DataFrame) -> "RawTables":
        return RawTables(self._loader, **{**self._tables, **tables})

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to SQL under its own name."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)


def load_raw_tables(spark: SparkSession, source_dir: str,
                    layout: str = "{dir}/{name}.parquet") -> RawTables:
    """The raw tables stored under ``source_dir``, each read on first use.

    ``layout`` maps a table name to its path; the default is one Parquet
    file or folder per table.
    """
    base = source_dir.rstrip("/")
    return RawTables(lambda name: read_table(spark, layout.format(dir=base, name=name), name))


def source_inventory(raw: RawTables) -> DataFrame:
    """One row per raw table: stored name, row count and column count.

    Row counts come from one aggregate per table; nothing is dropped,
    changed or de-duplicated.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), F.col("rows"),
                       F.lit(len(df.columns)).cast("int").alias("columns"))
             for name, df in raw.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
