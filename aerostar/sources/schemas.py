"""Declared column types of the twelve raw operational tables.

Every column is nullable: the inputs are dirty by design. Extra columns found
in the stored files pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "airports": _schema(
        ("airportid", T.LongType()), ("name", T.StringType()), ("city", T.StringType()),
        ("country", T.StringType()), ("iata", T.StringType()), ("icao", T.StringType()),
        ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
        ("altitude", T.LongType()), ("timezone", T.DoubleType()), ("dst", T.StringType())),
    "airlines": _schema(
        ("airlineid", T.LongType()), ("name", T.StringType()), ("alias", T.StringType()),
        ("iatacode", T.StringType()), ("icao", T.StringType()), ("callsign", T.StringType()),
        ("country", T.StringType()), ("active", T.StringType())),
    "aircrafts": _schema(
        ("iatacode", T.StringType()), ("icao", T.StringType()), ("name", T.StringType())),
    "airline_services": _schema(
        ("serviceid", T.LongType()), ("name", T.StringType()), ("category", T.StringType())),
    "provides": _schema(("airlineid", T.LongType()), ("serviceid", T.LongType())),
    "membership_types": _schema(
        ("membershiptypeid", T.StringType()), ("membershipname", T.StringType()),
        ("membershipfee", MONEY)),
    "promotions": _schema(
        ("promotionid", T.StringType()), ("startdate", T.DateType()),
        ("enddate", T.DateType()), ("discount", FRACTION)),
    "passengers": _schema(
        ("passid", T.LongType()), ("age", T.LongType()), ("nationality", T.StringType())),
    "routes": _schema(
        ("routeid", T.LongType()), ("airlineid", T.LongType()),
        ("sourceairportid", T.LongType()), ("destairportid", T.LongType()),
        ("distance", T.LongType()), ("servicecost", MONEY), ("codeshare", T.StringType()),
        ("stops", T.LongType()), ("equipment", T.StringType())),
    "flights": _schema(
        ("flightid", T.LongType()), ("routeid", T.LongType()), ("aircraftid", T.StringType()),
        ("flightdate", T.DateType()), ("fare", MONEY), ("flightno", T.StringType())),
    "tickets": _schema(
        ("flightid", T.LongType()), ("passid", T.LongType()), ("totalpaid", MONEY),
        ("sold_at", T.TimestampType()), ("channel", T.StringType())),
    "memberships": _schema(
        ("passid", T.LongType()), ("membershiptypeid", T.StringType()),
        ("joindate", T.DateType()), ("promotion", T.StringType())),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Reference tables keep a fixed size whatever the volume of activity, so a
# join may broadcast them; activity tables grow with the business.
REFERENCE_TABLES = frozenset({
    "airports", "airlines", "aircrafts", "airline_services", "provides",
    "membership_types", "promotions"})
