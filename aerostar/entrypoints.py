"""Runnable jobs: each takes a session and the folder of raw tables.

These are the functions a scheduler or notebook calls. Each loads the raw
tables lazily (only the footers are read up front), builds what the job
needs through the library, and returns the result DataFrame without
collecting it. Jobs that write (the warehouse build, the report run and the
streams) write under the session's shared checkpoint folder unless a target
is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerostar.plans import analytics, arrivals, facts, journeys, kpis, links, losses, members, repair, reports, requests
from aerostar.plans.audits import orphan_reference_audit, repeated_row_audit, source_key_audit
from aerostar.plans.marts import Marts, SavedMarts
from aerostar.plans import quality, warehouse
from aerostar.plans.quality import clean
from aerostar.plans.requests import DEFAULT_REQUESTS, Request
from aerostar.session import lasting_dir, shared_dir
from aerostar.sources import load_raw_tables, source_inventory
from aerostar.streaming import jobs
from aerostar.streaming.jobs import StreamPaths, read_stream


def _marts(spark: SparkSession, source_dir: str) -> Marts:
    return Marts.from_dir(spark, source_dir)


# -- sources and cleaning ------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = load_raw_tables(spark, source_dir)
    raw.register_views()
    return source_inventory(raw)


def _rejected(spark: SparkSession, source_dir: str, table: str, rule: int) -> DataFrame:
    return clean(load_raw_tables(spark, source_dir)).rejected(table, rule)


def clean_flight_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "flights", 1)


def clean_route_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "routes", 2)


def clean_route_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "routes", 3)


def clean_passenger_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "passengers", 4)


def clean_aircraft_iata(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "aircrafts", 5)


def clean_airline_iata(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "airlines", 6)


def clean_airline_icao(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "airlines", 7)


def clean_airport_icao(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(spark, source_dir, "airports", 8)


def clean_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(load_raw_tables(spark, source_dir)).summary()


# -- dimensions ----------------------------------------------------------------

def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("source_city_dim")


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("source_country_dim")


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("airline_dim")


def bridge_airline_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("airline_service_bridge")


def dim_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("service_dim")


def dim_source_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("source_airport_dim")


def dim_destination_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("destination_airport_dim")


def dim_flight_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("flight_date_dim")


def dim_membership_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("membership_type_dim")


def dim_discount_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("membership_discount_dim")


def dim_join_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("membership_join_date_dim")


def dim_l0_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("l0_membership_discount_dim")


def dim_passenger_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("passenger_desc_dim")


# -- staging and facts -----------------------------------------------------------

def stage_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).staged_transactions


def stage_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).staged_memberships


def stage_l0_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).staged_l0_memberships


def fact_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("route_fact")


def fact_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.transaction_fact(_marts(spark, source_dir).staged_transactions)


def fact_membership_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("membership_sales_fact")


def fact_l0_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("l0_route_fact")


def fact_l0_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("l0_transaction_fact")


def fact_l0_membership_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).table("l0_membership_sales_fact")


# -- reports ---------------------------------------------------------------------

def report_top_airport_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_airport_ages_from_marts(_marts(spark, source_dir))



def report_top_airport_ages_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.top_airport_ages_intended(m.table("l0_transaction_fact"), m.clean.airports,
                                             m.table("l0_flight_class_dim"))


def report_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.new_members_from_marts(_marts(spark, source_dir))



def report_new_members_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.new_members_intended(m.table("membership_sales_fact"), m.table("membership_join_date_dim"),
                                        m.table("passenger_dim"), m.table("membership_type_dim"))



def report_flight_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.flight_cube_from_marts(_marts(spark, source_dir))


def _merge_study(spark: SparkSession, source_dir: str, name: str, plan_dir: str | None) -> DataFrame:
    """A report with sort-merge joins. The executed plan is saved as text, by default in the shared folder that later runs find again."""
    report = reports.STANDARD_REPORTS[name](_marts(spark, source_dir), join_strategy="merge")
    return warehouse.with_saved_plan(report, plan_dir or f"{lasting_dir(spark, 'plans', source_dir)}/{name}")


def report_flight_cube_merge(spark: SparkSession, source_dir: str, plan_dir: str | None = None) -> DataFrame:
    return _merge_study(spark, source_dir, "report_flight_cube", plan_dir)


def report_flight_cube_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.flight_cube_intended(m.table("transaction_fact"), m.clean.airports, m.table("flight_type_dim"),
                                        m.table("flight_class_dim"), m.table("flight_date_dim"))



def report_profit_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_cube_from_marts(_marts(spark, source_dir))


def report_profit_cube_merge(spark: SparkSession, source_dir: str, plan_dir: str | None = None) -> DataFrame:
    return _merge_study(spark, source_dir, "report_profit_cube", plan_dir)



def report_membership_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.membership_trend_from_marts(_marts(spark, source_dir))


def report_membership_trend_merge(spark: SparkSession, source_dir: str, plan_dir: str | None = None) -> DataFrame:
    return _merge_study(spark, source_dir, "report_membership_trend", plan_dir)


def report_membership_trend_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.membership_trend_intended(m.raw.memberships, m.clean.passengers, m.raw.membership_types,
                                             m.raw.promotions)



def report_city_route_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.city_route_rank_from_marts(_marts(spark, source_dir))


def report_city_route_rank_merge(spark: SparkSession, source_dir: str, plan_dir: str | None = None) -> DataFrame:
    return _merge_study(spark, source_dir, "report_city_route_rank", plan_dir)


def report_city_route_rank_intended(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.city_route_rank_intended(m.table("l0_route_fact"), m.clean.airports)


# -- audits and cascading clean ----------------------------------------------------

def audit_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_key_audit(load_raw_tables(spark, source_dir))


def audit_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_row_audit(load_raw_tables(spark, source_dir))


def audit_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_reference_audit(load_raw_tables(spark, source_dir))


def clean_cascade(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Save the cascaded tables and the rows that each pass removed, and return what was kept of each table."""
    found = quality.clean_cascade(load_raw_tables(spark, source_dir))
    found.save(target_dir or shared_dir(spark, "cascade"))
    return found.summary


# -- headline measures -----------------------------------------------------------

def kpi_avg_total_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_total_paid(_marts(spark, source_dir).table("transaction_fact"))


def kpi_avg_agent_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_agent_profit(_marts(spark, source_dir).table("transaction_fact"))


def kpi_avg_passenger_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_passenger_age(_marts(spark, source_dir).table("transaction_fact"))


def kpi_total_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_routes(_marts(spark, source_dir).table("route_fact"))


def kpi_avg_route_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_route_distance(_marts(spark, source_dir).table("route_fact"))


def kpi_total_service_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.total_service_cost(_marts(spark, source_dir).table("route_fact"))


def kpi_avg_membership_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.avg_membership_sale(_marts(spark, source_dir).table("membership_sales_fact"))


def kpi_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return kpis.headline(m.table("transaction_fact"), m.table("route_fact"), m.table("membership_sales_fact"))


def kpi_monthly_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return kpis.monthly_dashboard(m.table("l0_transaction_fact"), m.table("l0_flight_date_dim"))


# -- analyses ------------------------------------------------------------------------

def discount_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.discount_as_of(m.raw.memberships, m.table("membership_discount_dim"))


def allocate_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.allocate_by_service(m.table("transaction_fact"), m.table("airline_dim"),
                                         m.table("airline_service_bridge"))


def airline_monthly_profit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.airline_monthly_profit_trend(m.table("l0_transaction_fact"), m.table("l0_flight_date_dim"))


def top_city_pairs_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.top_city_pairs_by_profit(m.table("l0_transaction_fact"), m.table("l0_flight_date_dim"),
                                              m.clean.airports)


def membership_net_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.membership_net_sales_cube(m.table("l0_membership_sales_fact"),
                                               m.table("l0_membership_join_date_dim"),
                                               m.table("l0_membership_type_dim"), m.table("l0_passenger_dim"))


def distinct_passengers_by_airline_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.distinct_passengers_by_airline_month(m.table("l0_transaction_fact"),
                                                          m.table("l0_flight_date_dim"))


def approx_distinct_passengers_by_airline_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.approx_distinct_passengers_by_airline_month(m.table("l0_transaction_fact"),
                                                                 m.table("l0_flight_date_dim"))


def route_totals_by_country_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.route_totals_by_country_pair(m.table("l0_route_fact"), m.clean.airports)


def passenger_band_ticket_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.passenger_band_ticket_profile(_marts(spark, source_dir).staged_transactions)


def service_airline_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.service_airline_counts(m.table("service_dim"), m.table("airline_dim"),
                                            m.table("airline_service_bridge"))


def reconcile_l0_l1_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.reconcile_l0_l1_transactions(m.table("l0_transaction_fact"),
                                                  facts.transaction_fact(m.staged_transactions))


def airport_hub_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.airport_hub_ranking(m.table("l0_route_fact"), m.clean.airports)


def ticket_channel_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ticket_channel_monthly_revenue(load_raw_tables(spark, source_dir).tickets)


def ticket_sale_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return analytics.ticket_sale_lead_time(m.raw.tickets, m.clean.flights)


def ticket_profit_by_member_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    legs = facts.flight_legs(m.clean.flights, m.clean.routes, m.clean.airports, m.clean.airlines)
    return members.ticket_profit_by_member_tier(m.raw.tickets, legs, m.clean.passengers, m.raw.memberships, m.raw.membership_types)


def membership_tier_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _marts(spark, source_dir)
    return members.membership_tier_changes(m.raw.memberships, m.clean.passengers, m.raw.membership_types)


def late_ticket_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return arrivals.late_ticket_arrivals(load_raw_tables(spark, source_dir).tickets)


def shortest_trips_from_airport(spark: SparkSession, source_dir: str, origin: int | None = None) -> DataFrame:
    m = _marts(spark, source_dir)
    return journeys.shortest_trips(journeys.usable_hops(m.clean.routes, m.clean.airports), origin)


# -- batch runs ----------------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return warehouse.build_warehouse(load_raw_tables(spark, source_dir), target_dir or shared_dir(spark, "warehouse"))


def run_report_requests(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                        report_requests: Sequence[Request] = DEFAULT_REQUESTS) -> DataFrame:
    """Answer the requests from a saved warehouse, which is built only if there is none."""
    target = warehouse_dir or lasting_dir(spark, "warehouse", source_dir)
    warehouse.ensure_warehouse(spark, target, load_raw_tables(spark, source_dir))
    return requests.run_report_requests(SavedMarts(spark, target), report_requests)


def explain_dropped_rows(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return losses.explain_dropped_rows(clean(load_raw_tables(spark, source_dir)), target_dir or shared_dir(spark, "dropped"))


def repair_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return repair.repair_sources(load_raw_tables(spark, source_dir), target_dir or shared_dir(spark, "repaired"))


def check_mart_links(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Check a saved warehouse, or one built for the purpose."""
    target = warehouse_dir or shared_dir(spark, "warehouse")
    if warehouse_dir is None:
        warehouse.build_warehouse(load_raw_tables(spark, source_dir), target)
    return links.check_mart_links(SavedMarts(spark, target))


def run_reports(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return warehouse.run_reports(spark, warehouse_dir or lasting_dir(spark, "warehouse", source_dir), raw=load_raw_tables(spark, source_dir))


def warehouse_rebuild_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.rebuild_check(load_raw_tables(spark, source_dir), shared_dir(spark, "rebuild-a"),
                         shared_dir(spark, "rebuild-b"))


def report_plan_timings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The facts are computed and saved once; the timed runs read them, as reports from a saved warehouse do."""
    m = _marts(spark, source_dir)
    m.store(("transaction_fact", "membership_sales_fact", "route_fact"), shared_dir(spark, "plan-timings"))
    return warehouse.plan_timings(m)


# -- streams -------------------------------------------------------------------------

# A backlog is worked off in micro-batches of so many files.
FILES_PER_BATCH = 64


def _stream_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    base = source_dir.rstrip("/")
    # The brackets make the table's own file or folder a pattern, which a stream may read.
    return read_stream(spark, table, f"{base}/{table}.parque[t]", base_path=base, max_files_per_trigger=FILES_PER_BATCH)


def _stream_paths(spark: SparkSession, name: str, source_dir: str) -> StreamPaths:
    """The same folders on every call, so that a stream goes on where it stopped."""
    root = lasting_dir(spark, name, source_dir)
    return StreamPaths(checkpoint=f"{root}/checkpoint", target=f"{root}/table")


def stream_clean_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-clean-flights", source_dir)
    raw = load_raw_tables(spark, source_dir)
    jobs.stream_clean_flights(_stream_source(spark, source_dir, "flights"), raw.aircrafts, paths).awaitTermination()
    return jobs.read_clean_flights(spark, paths.target)


def stream_transaction_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-transaction-fact", source_dir)
    raw = load_raw_tables(spark, source_dir)
    jobs.stream_transaction_fact(_stream_source(spark, source_dir, "tickets"), raw, paths).awaitTermination()
    return jobs.read_summed(spark, paths.target, facts.TRANSACTION_KEYS)


def stream_l0_transaction_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-l0-transaction-fact", source_dir)
    raw = load_raw_tables(spark, source_dir)
    jobs.stream_l0_transaction_fact(_stream_source(spark, source_dir, "tickets"), raw, paths).awaitTermination()
    return jobs.read_rows(spark, paths.target)


def stream_membership_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream-membership-sales-fact", source_dir)
    raw = load_raw_tables(spark, source_dir)
    jobs.stream_membership_sales_fact(_stream_source(spark, source_dir, "memberships"), raw, paths).awaitTermination()
    return jobs.read_summed(spark, paths.target, facts.MEMBERSHIP_KEYS)
