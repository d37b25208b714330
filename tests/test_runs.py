"""Warehouse runs, streams with restarts, row order and plan shape."""

import os
import shutil

import pyarrow.parquet as pq

from aerostar import entrypoints as E
from aerostar.plans import facts
from aerostar.plans.marts import SAVED_TABLES, Marts, SavedMarts
from aerostar.plans.warehouse import build_warehouse, plan_text, read_report, rebuild_check, report_frames, run_reports, same_rows
from aerostar.sources import load_raw_tables
from aerostar.streaming import jobs
from aerostar.streaming.jobs import (StreamPaths, read_rows, read_stream, read_summed, stream_l0_transaction_fact,
                                     stream_membership_sales_fact, stream_transaction_fact)


def _multiset(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _split_into_files(source_file: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(source_file)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_saved_warehouse_gives_same_reports_as_lazy(spark, tiny_dir, scratch):
    raw = load_raw_tables(spark, tiny_dir)
    counts = {r["table_name"]: r["rows"] for r in build_warehouse(raw, scratch).collect()}
    assert set(counts) == set(SAVED_TABLES)
    lazy, saved = report_frames(Marts(raw)), report_frames(SavedMarts(spark, scratch))
    for name in lazy:
        assert _multiset(lazy[name]) == _multiset(saved[name]), name
    ran = {r["report_name"]: r["rows"] for r in run_reports(spark, scratch).collect()}
    assert ran == {name: lazy[name].count() for name in lazy}
    for name in ("report_flight_cube", "report_profit_cube", "report_new_members"):
        saved_rows = [tuple(r) for r in read_report(spark, scratch, name).collect()]
        assert saved_rows == [tuple(r) for r in saved[name].collect()], name


def test_rebuild_is_identical(spark, tiny_dir, scratch):
    raw = load_raw_tables(spark, tiny_dir)
    result = rebuild_check(raw, os.path.join(scratch, "a"), os.path.join(scratch, "b")).collect()
    assert len(result) == len(SAVED_TABLES)
    assert all(r["identical"] for r in result)


def test_same_rows_counts_repeats_and_nulls_on_both_sides(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "id int, name string")

    whole = table((1, None), (1, None), (None, "a"))
    assert same_rows(whole, table((None, "a"), (1, None), (1, None)))
    for other in (table((1, None), (None, "a")), table((1, None), (None, "a"), (None, "a")), table()):
        assert not same_rows(whole, other) and not same_rows(other, whole)
    assert same_rows(table(), table())
    compared = whole.join(table((1, None)), "id", "left_semi")
    assert same_rows(compared, compared)


def test_build_refuses_a_target_holding_raw_tables(spark, tiny_dir, scratch):
    # The raw tables are copied into the scratch folder, which is then given as the target.
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name in ("airports", "airlines", "aircrafts", "airline_services", "provides", "membership_types",
                 "promotions", "passengers", "routes", "flights", "tickets", "memberships"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), source)
    raw = load_raw_tables(spark, source)
    for target in (scratch, source, "file://" + scratch):
        try:
            build_warehouse(raw, target)
        except ValueError:
            continue
        raise AssertionError(f"build_warehouse accepted {target}, which holds its own input")


def test_ticket_fact_stream_survives_restart(spark, tiny_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    raw = load_raw_tables(spark, tiny_dir)
    arriving = os.path.join(scratch, "arriving")
    os.makedirs(arriving)
    files = _split_into_files(os.path.join(tiny_dir, "tickets.parquet"), scratch, 4)
    paths = StreamPaths(checkpoint=os.path.join(scratch, "ckpt"), target=os.path.join(scratch, "fact"))
    l0_paths = StreamPaths(checkpoint=os.path.join(scratch, "ckpt-l0"), target=os.path.join(scratch, "l0"))

    def run_available():
        stream = read_stream(spark, "tickets", arriving, max_files_per_trigger=1)
        stream_transaction_fact(stream, raw, paths).awaitTermination()
        stream = read_stream(spark, "tickets", arriving, max_files_per_trigger=1)
        stream_l0_transaction_fact(stream, raw, l0_paths).awaitTermination()

    for f in files[:2]:
        os.rename(f, os.path.join(arriving, os.path.basename(f)))
    run_available()
    # A run that stopped while it wrote its third batch has left a folder without data.
    for target in (paths.target, l0_paths.target):
        os.makedirs(os.path.join(target, "batch=2", "_temporary"))
    for f in files[2:]:
        os.rename(f, os.path.join(arriving, os.path.basename(f)))
    run_available()
    expected = facts.transaction_fact(Marts(raw).staged_transactions)
    merged = spark.read.parquet(f"{paths.target}_merged")
    assert {r["upto"] for r in merged.select("upto").distinct().collect()} == {1, 3}
    assert _multiset(merged.where("upto = 3").drop("upto")) == _multiset(expected)
    assert _multiset(read_summed(spark, paths.target, facts.TRANSACTION_KEYS)) == _multiset(expected)
    assert _multiset(read_rows(spark, l0_paths.target)) == _multiset(Marts(raw).table("l0_transaction_fact"))


def test_registered_stream_goes_on_where_it_stopped(spark, tiny_dir, scratch):
    source = os.path.join(scratch, "source")
    shutil.copytree(tiny_dir, source)
    os.chmod(source, 0o755)
    tickets = os.path.join(source, "tickets.parquet")
    files = _split_into_files(tickets, scratch, 2)
    os.remove(tickets)
    os.makedirs(tickets)
    shutil.copy(files[0], tickets)
    first = E.stream_l0_transaction_fact(spark, source)
    saved = {f for f in first.inputFiles()}
    shutil.copy(files[1], tickets)
    second = E.stream_l0_transaction_fact(spark, source)
    assert saved < {f for f in second.inputFiles()}
    assert _multiset(second) == _multiset(Marts(load_raw_tables(spark, tiny_dir)).table("l0_transaction_fact"))


def test_membership_stream_matches_batch_fact(spark, tiny_dir, scratch):
    raw = load_raw_tables(spark, tiny_dir)
    arriving = os.path.join(scratch, "arriving")
    os.makedirs(arriving)
    for f in _split_into_files(os.path.join(tiny_dir, "memberships.parquet"), scratch, 3):
        os.rename(f, os.path.join(arriving, os.path.basename(f)))
    paths = StreamPaths(checkpoint=os.path.join(scratch, "ckpt"), target=os.path.join(scratch, "fact"))
    stream = read_stream(spark, "memberships", arriving, max_files_per_trigger=1)
    stream_membership_sales_fact(stream, raw, paths).awaitTermination()
    expected = Marts(raw).table("membership_sales_fact")
    assert _multiset(read_summed(spark, paths.target, facts.MEMBERSHIP_KEYS)) == _multiset(expected)


def test_report_row_orders(spark, tiny_dir):
    new = [r["newly_joined_member"] for r in E.report_new_members(spark, tiny_dir).collect()]
    assert new == sorted(new)
    intended = [r["month"] for r in E.report_new_members_intended(spark, tiny_dir).collect()]
    assert intended == sorted(intended)
    years = [r["flight_year"] for r in E.report_flight_cube(spark, tiny_dir).collect()]
    assert years == sorted(years)
    airlines = [r["airline"] for r in E.report_profit_cube(spark, tiny_dir).collect()]
    named = [a for a in airlines if a not in (None, "Any Airline")]
    assert named == sorted(named)
    assert airlines[len(named):] and all(a in (None, "Any Airline") for a in airlines[len(named):])


def test_merge_variants_plan_sort_merge_joins(spark, tiny_dir):
    for job in (E.report_flight_cube_merge, E.report_profit_cube_merge, E.report_membership_trend_merge,
                E.report_city_route_rank_merge):
        assert "SortMergeJoin" in plan_text(job(spark, tiny_dir), "simple"), job.__name__


def test_no_cartesian_products_or_python_udfs(spark, tiny_dir):
    for job in (E.report_flight_cube, E.report_profit_cube, E.report_membership_trend, E.report_city_route_rank,
                E.report_top_airport_ages, E.report_new_members, E.clean_all, E.discount_as_of,
                E.top_city_pairs_by_profit, E.kpi_headline):
        plan = plan_text(job(spark, tiny_dir), "simple")
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(E.report_city_route_rank(spark, tiny_dir), "simple")
    for line in plan.splitlines():
        if "FileScan parquet" in line and "routes.parquet" in line:
            assert "equipment" not in line and "codeshare" not in line


def test_top_k_keeps_only_the_top_rows_per_task_before_shuffling(spark, tiny_dir):
    plan = plan_text(E.top_city_pairs_by_profit(spark, tiny_dir), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan
