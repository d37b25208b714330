"""Cleaning rules, NOT IN semantics and classifiers on hand-built rows.

All rows here (airlines, airports, tickets, passengers, sign-ups) are made up for the tests.
"""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from aerostar.functions import age_band, fare_class, flight_type, trimmed_length
from aerostar.operators.membership import flag_not_in
from aerostar.plans.quality import RULES, clean, clean_cascade
from tests.builders import money, raw


def _not_in(spark, parent_keys):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(k,) for k in parent_keys], "p long")
    flagged = flag_not_in(child, "k", parent, "p", "rejected")
    return sorted((r["k"] is None, r["k"]) for r in flagged.where("rejected").collect())


def test_not_in_rejects_unmatched_non_null_keys(spark):
    assert _not_in(spark, [1]) == [(False, 2)]


def test_not_in_with_null_parent_rejects_nothing(spark):
    assert _not_in(spark, [1, None]) == []


def test_not_in_with_empty_parent_rejects_everything(spark):
    assert _not_in(spark, []) == [(False, 1), (False, 2), (True, None)]


def test_distance_and_age_rules(spark):
    tables = raw(spark,
                 routes=[{"routeid": i, "airlineid": 1, "distance": d} for i, d in enumerate([-1, 0, 1, None])],
                 airlines=[{"airlineid": 1, "iatacode": "QF", "icao": "QFA"}],
                 passengers=[{"passid": i, "age": a} for i, a in enumerate([-1, 0, None])])
    c = clean(tables)
    assert sorted(r["distance"] for r in c.kept("routes").collect() if r["distance"] is not None) == [1]
    assert c.kept("routes").count() == 2
    assert sorted((r["age"] is None, r["age"]) for r in c.kept("passengers").collect()) == [(False, 0), (True, None)]


def test_airline_code_rules_keep_padded_blank_and_null(spark):
    codes = ["QF", "  QF  ", "Q", "QFA", "   ", None]
    tables = raw(spark, airlines=[{"airlineid": i, "iatacode": c, "icao": "QFA"} for i, c in enumerate(codes)])
    rejected = sorted(r["iatacode"] for r in clean(tables).rejected("airlines", 6).collect())
    assert rejected == ["Q", "QFA"]


def test_trimmed_length_counts_characters_and_blank_is_null(spark):
    df = spark.createDataFrame([("  ÉCO ",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(trimmed_length("s")).collect()] == [3, None, None]


def test_rules_do_not_cascade(spark):
    # A route whose airline fails the code rule stays; the airline itself goes.
    tables = raw(spark,
                 airlines=[{"airlineid": 7, "iatacode": "XXX", "icao": "ABC"}],
                 routes=[{"routeid": 1, "airlineid": 7, "distance": 100}])
    c = clean(tables)
    assert c.kept("routes").count() == 1
    assert c.kept("airlines").count() == 0


def test_kept_plus_rejected_equals_input(spark, tiny_dir):
    from aerostar.sources import load_raw_tables
    tables = load_raw_tables(spark, tiny_dir)
    c = clean(tables)
    for table in {r.table for r in RULES}:
        assert c.kept(table).count() + c.rejected(table).count() == tables.table(table).count()
    summary = {r["rule_order"]: r for r in c.summary().collect()}
    assert summary[3]["rows_in"] == summary[2]["rows_in"] - summary[2]["rejected_rows"]


def test_cascade_removes_children_of_removed_parents(spark):
    tables = raw(spark,
                 airlines=[{"airlineid": 1, "iatacode": "AA", "icao": "AAA"},
                           {"airlineid": 2, "iatacode": "BAD", "icao": "BBB"}],
                 airports=[{"airportid": 10, "icao": "KAAA"}, {"airportid": 11, "icao": "KBBB"}],
                 aircrafts=[{"iatacode": "A01"}],
                 routes=[{"routeid": 100, "airlineid": 1, "sourceairportid": 10, "destairportid": 11, "distance": 5},
                         {"routeid": 101, "airlineid": 2, "sourceairportid": 10, "destairportid": 11, "distance": 5},
                         {"routeid": 102, "airlineid": None, "sourceairportid": 10, "destairportid": None,
                          "distance": 5}],
                 flights=[{"flightid": 1000, "routeid": 100, "aircraftid": "A01"},
                          {"flightid": 1001, "routeid": 101, "aircraftid": "A01"},
                          {"flightid": 1002, "routeid": None, "aircraftid": None}],
                 passengers=[{"passid": 5, "age": 30}, {"passid": 6, "age": -3}],
                 tickets=[{"flightid": 1000, "passid": 5}, {"flightid": 1001, "passid": 5},
                          {"flightid": 1000, "passid": 6}, {"flightid": None, "passid": None},
                          {"flightid": 1000, "passid": 5}],
                 memberships=[{"passid": 5}, {"passid": 6}, {"passid": None}])
    result = clean_cascade(tables)
    kept = {r["table_name"]: r["rows_kept"] for r in result.summary.collect()}
    assert kept == {"aircrafts": 1, "airlines": 1, "airports": 2, "passengers": 1, "routes": 2, "flights": 2,
                    "tickets": 3, "memberships": 2}
    assert result.passes[-1] == {}


def test_fare_class_boundaries(spark):
    rows = [(money(100), money(p)) for p in (149.99, 150, 199.99, 200, None)] + [(money(-100), money(-180))]
    df = spark.createDataFrame(rows, "fare decimal(12,2), paid decimal(12,2)")
    got = [r[0] for r in df.select(fare_class(F.col("paid"), F.col("fare"))).collect()]
    assert got == ["C3", "C2", "C2", "C1", None, "C3"]


def test_flight_type(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), ("A", None)], "s string, d string")
    assert [r[0] for r in df.select(flight_type(F.col("s"), F.col("d"))).collect()] == ["F1", "F2", None]


def test_age_bands_on_decimals(spark):
    ages = [Decimal(a) if a is not None else None for a in ("10", "11", "17", "17.5", "18", "60", "61", None)]
    df = spark.createDataFrame([(a,) for a in ages], "age decimal(5,1)")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == ["P1", "P2", "P2", None, "P3", "P3", "P4", None]
