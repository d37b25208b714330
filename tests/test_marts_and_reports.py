"""Dimensions, facts and reports on hand-built rows.

All rows here (airlines, airports, tickets, passengers, sign-ups) are made up for the tests.
"""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from aerostar.plans import analytics, reports
from aerostar.plans.marts import Marts
from tests.builders import frac, money, raw

D = datetime.date


def _membership_world(spark):
    return raw(spark,
               passengers=[{"passid": 7, "age": 30}, {"passid": 9, "age": 40}],
               membership_types=[{"membershiptypeid": "M2", "membershipname": "Gold", "membershipfee": money(400)}],
               promotions=[{"promotionid": "PR1", "startdate": D(2013, 1, 1), "enddate": D(2013, 12, 31),
                            "discount": frac(0.25)}],
               memberships=[{"passid": 7, "membershiptypeid": "M2", "joindate": D(2013, 3, 5), "promotion": "PR1"},
                            {"passid": 9, "membershiptypeid": "M2", "joindate": D(2013, 3, 9), "promotion": None}])


def test_gross_and_net_membership_sales(spark):
    m = Marts(_membership_world(spark))
    l1 = m.table("membership_sales_fact").agg(F.sum("total_membership_sale"), F.sum("total_number_of_members"))
    assert tuple(l1.first()) == (Decimal("800.00"), 2)
    l0 = [r["membership_sale"] for r in m.table("l0_membership_sales_fact").collect()]
    assert l0 == [Decimal("300.000000")]


def test_new_members_sums_ids_where_intended_counts(spark):
    world = _membership_world(spark).replace()
    world = world.replace(memberships=world.memberships.withColumn("promotion", F.lit("PR1")))
    m = Marts(world)
    written = reports.new_members(m.table("l0_membership_sales_fact"), m.table("membership_join_date_dim"),
                                  m.table("passenger_dim"), m.table("membership_type_dim"))
    intended = reports.new_members_intended(m.table("membership_sales_fact"), m.table("membership_join_date_dim"),
                                            m.table("passenger_dim"), m.table("membership_type_dim"))
    assert [tuple(r) for r in written.collect()] == [("03", 16)]
    assert [tuple(r) for r in intended.collect()] == [("03", 2)]


def _trend(spark, discounts, gross):
    fact = spark.createDataFrame([(f"2009{m}", "P3", "M2", money(g)) for m, g in gross],
                                 "joindateid string, passenger_type_id string, membershiptypeid string, "
                                 "total_membership_sale decimal(22,2)").withColumn("total_number_of_members", F.lit(1))
    dates = spark.createDataFrame([(f"2009{m}", "2009", m) for m, _ in gross],
                                  "joindateid string, year string, month string")
    tiers = spark.createDataFrame([("M2", "Gold", money(400))],
                                  "membershiptypeid string, membershipname string, membershipfee decimal(12,2)")
    history = spark.createDataFrame([("M2", D(2009, 1 + i, 1), D(2009, 2 + i, 1), frac(d) if d is not None else None)
                                     for i, d in enumerate(discounts)],
                                    "membershiptypeid string, startdate date, enddate date, discount decimal(5,4)")
    out = reports.membership_trend(fact, dates, tiers, history)
    return [(r["month"], r["sales"].strip(), r["cum_sales"].strip(), r["moving_month_avg"].strip())
            for r in out.collect()]


def test_membership_trend_as_written(spark):
    got = _trend(spark, [0.1, 0.2], [("01", 1000), ("02", 2000), ("04", 3000), ("05", 4000)])
    assert got == [("01", "300", "2,000", "2,000"), ("02", "600", "6,000", "3,000"),
                   ("04", "900", "12,000", "4,000"), ("05", "1,200", "20,000", "6,000")]


def test_membership_trend_null_discount_counts_as_one(spark):
    assert _trend(spark, [None], [("01", 1000)]) == [("01", "1,000", "1,000", "1,000")]


def test_membership_trend_without_history_is_empty(spark):
    assert _trend(spark, [], [("01", 1000)]) == []


def _route_world(spark):
    # City X has two airports, city Y one; three routes go from X to Y.
    airports = [{"airportid": 1, "city": "X", "country": "C", "icao": "KAAA", "name": "X1"},
                {"airportid": 2, "city": "X", "country": "C", "icao": "KBBB", "name": "X2"},
                {"airportid": 3, "city": "Y", "country": "C", "icao": "KCCC", "name": "Y1"}]
    routes = [{"routeid": i, "airlineid": 1, "sourceairportid": 1, "destairportid": 3, "distance": 10}
              for i in range(3)]
    return raw(spark, airports=airports, routes=routes,
               airlines=[{"airlineid": 1, "iatacode": "AA", "icao": "AAA", "name": "Air"}])


def test_city_route_rank_counts_source_city_per_airport(spark):
    m = Marts(_route_world(spark))
    written = {(r["city"], r["number_incoming_routes"]) for r in
               reports.city_route_rank(m.table("route_fact"), m.table("destination_city_dim")).collect()}
    intended = {(r["city"], r["number_incoming_routes"]) for r in
                reports.city_route_rank_intended(m.table("l0_route_fact"), m.clean.airports).collect()}
    assert written == {("X", 6)}
    assert intended == {("Y", 3)}


def test_flight_cube_multiplies_city_airports(spark):
    # One ticket from a 2-airport city to a 3-airport city, with profit 10.
    airports = ([{"airportid": i, "city": "S", "country": "A", "icao": f"KS{i:02d}", "name": f"S{i}"} for i in (1, 2)]
                + [{"airportid": i, "city": "T", "country": "B", "icao": f"KT{i:02d}", "name": f"T{i}"}
                   for i in (3, 4, 5)])
    world = raw(spark, airports=airports,
                airlines=[{"airlineid": 1, "iatacode": "AA", "icao": "AAA", "name": "Air"}],
                aircrafts=[{"iatacode": "A01"}],
                routes=[{"routeid": 1, "airlineid": 1, "sourceairportid": 1, "destairportid": 3, "distance": 10}],
                flights=[{"flightid": 1, "routeid": 1, "aircraftid": "A01", "flightdate": D(2009, 5, 3),
                          "fare": money(100)}],
                passengers=[{"passid": 1, "age": 30}],
                tickets=[{"flightid": 1, "passid": 1, "totalpaid": money(110)}])
    m = Marts(world)
    cube = reports.flight_cube(m.table("transaction_fact"), m.table("source_airport_dim"),
                               m.table("destination_airport_dim"), m.table("source_city_dim"),
                               m.table("destination_city_dim"), m.table("flight_type_dim"),
                               m.table("flight_class_dim"), m.table("flight_date_dim")).collect()
    assert len(cube) == 16
    assert {r["number_of_transactions"] for r in cube} == {6}
    assert {r["average_agent_profit"] for r in cube} == {10.0}
    intended = reports.flight_cube_intended(m.table("transaction_fact"), m.clean.airports,
                                            m.table("flight_type_dim"), m.table("flight_class_dim"),
                                            m.table("flight_date_dim")).collect()
    assert {r["number_of_transactions"] for r in intended} == {1}


def test_profit_cube_keeps_real_null_names(spark):
    fact = spark.createDataFrame([(1, 10, 20, money(5))],
                                 "airlineid long, sourceairportid long, destairportid long, agent_profit decimal(23,2)")
    airlines = spark.createDataFrame([(1, None, 1.0, "3")],
                                     "airlineid long, name string, service_weight double, storegrouplist string")
    src = spark.createDataFrame([(10, "S")], "sourceairportid long, name string")
    dst = spark.createDataFrame([(20, "T")], "destinationairportid long, name string")
    rows = reports.profit_cube(fact, airlines, src, dst).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r["airline"] is None) == 4
    assert sum(1 for r in rows if r["airline"] == "Any Airline") == 4


def test_discount_as_of_prefers_latest_start_then_largest(spark):
    signups = spark.createDataFrame(
        [(1, "M2", D(2009, 3, 1), None), (2, "M2", D(2009, 3, 1), None), (3, "M2", D(2010, 1, 1), None),
         (4, "M2", None, None), (5, "M9", D(2009, 3, 1), None)],
        "passid long, membershiptypeid string, joindate date, promotion string")
    history = spark.createDataFrame(
        [("M2", D(2009, 1, 1), D(2009, 6, 1), frac(0.30)), ("M2", D(2009, 2, 1), D(2009, 3, 1), frac(0.05)),
         ("M2", D(2009, 2, 1), D(2009, 4, 1), None), ("M2", None, D(2009, 4, 1), frac(0.9))],
        "membershiptypeid string, startdate date, enddate date, discount decimal(5,4)")
    got = {r["passid"]: r["discount"] for r in analytics.discount_as_of(signups, history).collect()}
    assert got == {1: frac(0.05), 2: frac(0.05), 3: None, 4: None, 5: None}


def test_allocation_preserves_airline_totals(spark, tiny_dir):
    m = Marts.from_dir(spark, tiny_dir)
    allocated = analytics.allocate_by_service(m.table("transaction_fact"), m.table("airline_dim"),
                                              m.table("airline_service_bridge"))
    total = allocated.agg(F.sum("allocated_profit")).first()[0]
    allocating = (m.table("transaction_fact").groupBy("airlineid").agg(F.sum("agent_profit").alias("p"))
                  .join(m.table("airline_dim").where("service_weight is not null"), "airlineid", "left_semi")
                  .join(m.table("airline_service_bridge").where("serviceid is not null"), "airlineid", "left_semi")
                  .agg(F.sum("p")).first()[0])
    assert abs(total - float(allocating)) < 1e-6 * abs(float(allocating))


def test_bridge_weights_sum_to_one_per_airline(spark, tiny_dir):
    m = Marts.from_dir(spark, tiny_dir)
    sums = (m.table("airline_service_bridge").where("serviceid is not null")
            .join(m.table("airline_dim"), "airlineid").groupBy("airlineid").agg(F.sum("service_weight").alias("w")))
    assert sums.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0


def test_approx_distinct_within_ten_percent(spark, tiny_dir):
    from aerostar import entrypoints as E
    exact = E.distinct_passengers_by_airline_month(spark, tiny_dir)
    approx = E.approx_distinct_passengers_by_airline_month(spark, tiny_dir)
    joined = exact.join(approx, ["airlineid", "year_month"], "full_outer")
    assert joined.where(F.col("approx_passengers").isNull() | F.col("distinct_passengers").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_passengers") - F.col("distinct_passengers"))
                        > 0.1 * F.col("distinct_passengers")).count() == 0


def test_cube_levels_add_up(spark, tiny_dir):
    from aerostar import entrypoints as E
    cube = E.report_profit_cube(spark, tiny_dir)
    total = cube.where("airline = 'Any Airline' and sourceairport = 'Any Source Airport' "
                       "and destairport = 'Any Dest Airport'").first()["sales"]
    by_airline = cube.where("airline <> 'Any Airline' and sourceairport = 'Any Source Airport' "
                            "and destairport = 'Any Dest Airport'").agg(F.sum("sales")).first()[0]
    assert total == by_airline
