"""Refreshing, repairing and checking saved tables, and analyses over stored order and routes."""

import datetime
import heapq
import os
import random
from collections import Counter

import duckdb
import pytest


from aerostar import entrypoints as E
from aerostar.operators import stored_order
from aerostar.plans import links, members, publish, refresh, repair
from aerostar.plans.arrivals import late_ticket_arrivals
from aerostar.plans.journeys import shortest_trips
from aerostar.plans.marts import SAVED_TABLES, Marts, SavedMarts
from aerostar.plans.requests import DEFAULT_REQUESTS, Request, run_report_requests
from aerostar.plans.warehouse import build_warehouse, report_frames
from aerostar.sources import load_raw_tables
from tests.builders import raw, table
from tests.compare import normalized


def rows(df):
    return normalized(df.collect())


def files_under(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files}


def test_refreshed_warehouse_equals_a_full_rebuild(spark, odd_dir, scratch):
    whole = load_raw_tables(spark, odd_dir)
    earlier, arrived = refresh.split_by_day(whole, "2012-06-01")
    build_warehouse(earlier, f"{scratch}/refreshed")
    refresh.refresh_warehouse(earlier, arrived, f"{scratch}/refreshed", "2012-06-01")
    build_warehouse(whole, f"{scratch}/rebuilt")
    refreshed, rebuilt = SavedMarts(spark, f"{scratch}/refreshed"), SavedMarts(spark, f"{scratch}/rebuilt")
    for name in SAVED_TABLES:
        assert rows(refreshed.table(name)) == rows(rebuilt.table(name)), name
    assert rows(refreshed.judged("flights")) == rows(rebuilt.judged("flights"))
    before = files_under(scratch)
    refresh.refresh_warehouse(earlier, arrived, f"{scratch}/refreshed", "2012-06-01")
    assert files_under(scratch) == before


def test_refresh_goes_on_where_it_stopped(spark, tiny_dir, scratch, monkeypatch):
    whole = load_raw_tables(spark, tiny_dir)
    earlier, arrived = refresh.split_by_day(whole, "2014-06-01")
    build_warehouse(earlier, scratch)
    saved = SavedMarts(spark, scratch)
    tickets = saved.table("transaction_fact").selectExpr("sum(total_number_of_transactions)").first()[0]
    with monkeypatch.context() as broken:
        # The row-level fact is saved last; stop just before it, when the aggregated one is already new.
        broken.setattr(refresh, "sorted", lambda folders, key: [f for f in sorted(folders, key=key) if f != refresh.LAST], raising=False)
        refresh.refresh_warehouse(earlier, arrived, scratch, "a")
    refresh.refresh_warehouse(earlier, arrived, scratch, "a")
    after = saved.table("transaction_fact").selectExpr("sum(total_number_of_transactions)").first()[0]
    assert tickets < after == saved.table("l0_transaction_fact").count()


def dijkstra(hops, origin):
    best, queue = {}, [((0, 0), origin)]
    while queue:
        trip, airport = heapq.heappop(queue)
        if airport not in best:
            best[airport] = trip
            for source, destination, distance in hops:
                if source == airport:
                    heapq.heappush(queue, ((trip[0] + distance, trip[1] + 1), destination))
    return {(airport, *trip) for airport, trip in best.items()}


def test_shortest_trips_equal_dijkstra(spark):
    rng = random.Random(1)
    # Few distances make many ties; cycles, loops and parallel routes occur, and some airports are out of reach.
    hops = [(rng.randrange(40), rng.randrange(40), rng.randrange(1, 5)) for _ in range(90)] + [(3, 3, 1), (1, 2, 9), (1, 2, 2), (90, 91, 1)]
    hops += [(100 + i, 101 + i, 1) for i in range(12)] + [(0, 100, 1), (0, 112, 13)]
    df = spark.createDataFrame(hops, "source bigint, destination bigint, distance bigint")
    assert {tuple(r) for r in shortest_trips(df, 0).collect()} == dijkstra(hops, 0)
    busiest = min(Counter(h[0] for h in hops).items(), key=lambda c: (-c[1], c[0]))[0]
    assert {tuple(r) for r in shortest_trips(df).collect()} == dijkstra(hops, busiest)
    assert shortest_trips(df.limit(0)).count() == 0


def test_late_arrivals_do_not_depend_on_files(spark, tiny_dir, scratch, monkeypatch):
    monkeypatch.setattr(stored_order, "CHUNK_ROWS", 300)
    source = os.path.join(tiny_dir, "tickets.parquet")
    whole = rows(late_ticket_arrivals(spark.read.parquet(source)))
    con = duckdb.connect()
    os.makedirs(f"{scratch}/split")
    for i, (a, b) in enumerate([(0, 1), (1, 700), (700, 701), (701, 10**9)]):
        con.execute(f"COPY (SELECT * FROM read_parquet('{source}') LIMIT {b - a} OFFSET {a}) TO '{scratch}/split/part-{i}.parquet'")
    assert rows(late_ticket_arrivals(spark.read.parquet(f"{scratch}/split"))) == whole


def test_tiers_taken_on_one_date_are_changes_from_the_date_before_only(spark):
    day = lambda n: datetime.date(2010, 1, n)
    signups = [(1, "A", day(1)), (1, "B", day(2)), (1, "A", day(2)), (1, "B", day(2)), (1, "C", day(3)), (1, "C", day(4)),
               (2, "A", day(1)), (2, "B", day(9)), (2, "zz", day(5)), (3, "A", day(1)), (3, "B", None), (9, "A", day(1)), (9, "B", day(2))]
    found = members.membership_tier_changes(
        table(spark, "memberships", [{"passid": p, "membershiptypeid": t, "joindate": d} for p, t, d in signups]),
        table(spark, "passengers", [{"passid": p} for p in (1, 1, 2, 3)]),
        table(spark, "membership_types", [{"membershiptypeid": t} for t in "AABC"]))
    assert {tuple(r) for r in found.collect()} == {("2010", "A", "B", 2, 2), ("2010", "A", "C", 1, 1), ("2010", "B", "C", 1, 1)}


def test_repairing_repaired_tables_changes_nothing(spark, odd_dir, scratch):
    first = repair.repair_sources(load_raw_tables(spark, odd_dir), f"{scratch}/one").collect()
    again = repair.repair_sources(load_raw_tables(spark, f"{scratch}/one/repaired"), f"{scratch}/two").collect()
    assert [(r["table_name"], r["rows_out"], 0, r["rows_out"]) for r in first] == [tuple(r) for r in again]
    dropped = {r["table_name"]: spark.read.parquet(f"{scratch}/one/dropped/{r['table_name']}").agg({"dropped_rows": "sum"}).first()[0] or 0 for r in first}
    assert dropped == {r["table_name"]: r["rows_in"] - r["rows_out"] for r in first}


def test_the_passenger_row_stored_last_is_the_correction(spark, scratch):
    people = [(1, 30, "France"), (1, 31, "france"), (2, 5, " "), (1, 30, "France"), (2, 6, "France")]
    made = raw(spark, passengers=[{"passid": p, "age": a, "nationality": n} for p, a, n in people])
    made.passengers.coalesce(1).write.parquet(f"{scratch}/passengers")
    repaired = repair.repair_sources(made.replace(passengers=spark.read.parquet(f"{scratch}/passengers")), f"{scratch}/out")
    assert ("passengers", 5, 2, 2) in {tuple(r) for r in repaired.collect()}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/repaired/passengers.parquet").collect()} == {(1, 30, "France"), (2, 6, "France")}


def test_link_audit_counts_missing_and_repeated_matches(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",), ("c",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("c",), ("c",), (None,), ("d",)], "key string")
    assert tuple(links.link_audit(fact, "k", dim, "key").first()) == (7, 1, 1, 3)
    assert tuple(links.link_audit(fact.limit(0), "k", dim, "key").first()) == (0, 0, 0, 0)


def test_requests_are_answered_from_saved_tables_alone(spark, tiny_dir, scratch):
    build_warehouse(load_raw_tables(spark, tiny_dir), scratch)
    saved = SavedMarts(spark, scratch)
    found = run_report_requests(saved, [*DEFAULT_REQUESTS, Request("kpi_total_routes", {"by": []}), Request("kpi_total_routes", {"by": ["airlineid", "dest_cityid"]})])
    assert all(f"{scratch}/marts/" in file for file in found.inputFiles())
    answers = {}
    for r in found.collect():
        answers.setdefault(r["request"], {})[r["label"]] = r["value"]
    assert answers[7] == pytest.approx({str(r["serviceid"]): r["allocated_profit"] for r in E.allocate_by_service(spark, tiny_dir).collect()})
    routes = saved.table("route_fact").collect()
    by_city = Counter()
    for r in routes:
        by_city[r["dest_cityid"]] += r["total_number_of_routes"]
    assert answers[5] == by_city and answers[8] == {None: by_city.total()} and sum(answers[9].values()) == by_city.total()
    with pytest.raises(ValueError, match="request 1 names 'unheard_of'"):
        run_report_requests(saved, [Request("unheard_of")])


def test_merge_reports_save_a_plan_without_other_joins(spark, tiny_dir, scratch):
    for study in (E.report_flight_cube_merge, E.report_profit_cube_merge, E.report_membership_trend_merge, E.report_city_route_rank_merge):
        assert study(spark, tiny_dir, f"{scratch}/{study.__name__}").columns
        plan = "\n".join(r[0] for r in spark.read.text(f"{scratch}/{study.__name__}").collect())
        assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan, study.__name__


def test_cascade_saves_its_tables_and_passes(spark, tiny_dir, scratch):
    kept = {r["table_name"]: (r["rows_in"], r["rows_kept"]) for r in E.clean_cascade(spark, tiny_dir, scratch).collect()}
    assert {name: spark.read.parquet(f"{scratch}/tables/{name}").count() for name in kept} == {name: n for name, (_, n) in kept.items()}
    assert spark.read.parquet(f"{scratch}/passes").where("removed_rows > 0").count() > 0


def test_a_refused_load_changes_nothing_for_readers(spark, tiny_dir, scratch):
    whole = load_raw_tables(spark, tiny_dir)
    assert publish.published(spark, scratch) is None
    first = publish.publish_load(whole, scratch, 1)
    seen = publish.published(spark, scratch)
    # A delivery without tickets, made up for the test.
    second = publish.publish_load(whole.replace(tickets=whole.tickets.limit(0)), scratch, 2)
    assert first.failed == [] and second.failed == ["transaction_fact is empty", "l0_transaction_fact is empty"]
    assert publish.published(spark, scratch).path == seen.path and publish.table_sizes(seen) == first.rows
    failed = spark.read.parquet(f"{scratch}/failed").collect()
    assert {r["check"] for r in failed} == set(second.failed)
    # Rows are counted while they are written, those of empty tables too.
    assert publish.table_sizes(SavedMarts(spark, failed[0]["folder"])) == second.rows
    assert publish.table_sizes(seen, ["transaction_fact"]) == {"transaction_fact": first.rows["transaction_fact"]}


def test_plan_study_runs_each_report_once_and_shares_the_facts(spark, tiny_dir):
    runs = E.report_plan_timings(spark, tiny_dir).collect()
    rows = {name: report.count() for name, report in report_frames(Marts.from_dir(spark, tiny_dir)).items()}
    assert len(runs) == 8 and all(r["rows"] == rows[r["report_name"]] for r in runs)
    for r in runs:
        assert "isFinalPlan=true" in r["plan"] and "tickets.parquet" not in r["plan"], r["report_name"]
        assert r["join_strategy"] == "default" or r["sort_merge_joins"], r["report_name"]
