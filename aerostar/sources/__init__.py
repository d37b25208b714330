"""Raw operational tables: declared schemas and a typed loader."""

from aerostar.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from aerostar.sources.loader import RawTables, load_raw_tables, source_inventory

__all__ = ["RAW_SCHEMAS", "TABLE_NAMES", "RawTables", "load_raw_tables", "source_inventory"]
