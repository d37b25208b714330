"""Answer lists of reports, measures and analyses, each with its own parameters, from saved tables.

A request names a query and its parameters. Whatever the query's own columns
are, its answer has one form: a label and a number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.operators.tables import union_all
from aerostar.plans import analytics, kpis, reports


@dataclass(frozen=True)
class Request:
    query: str
    params: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Answer:
    """How a query is run on saved tables, and which of its columns are the label and the value."""

    run: Callable[..., DataFrame]
    label: str | None
    value: Column | str


def _measure(measure: Callable[..., DataFrame], fact: str) -> Answer:
    """A headline measure; its label is what it is grouped by."""
    return Answer(lambda marts, **params: measure(marts.table(fact), **params), None, measure.__name__)


def _new_members_intended(marts, **params) -> DataFrame:
    return reports.new_members_intended(*map(marts.table, ("membership_sales_fact", "membership_join_date_dim", "passenger_dim", "membership_type_dim")), **params)


def _allocate_by_service(marts) -> DataFrame:
    return analytics.allocate_by_service(*map(marts.table, ("transaction_fact", "airline_dim", "airline_service_bridge")))


def answers() -> dict[str, Answer]:
    """The queries that a request may name."""
    sales = F.replace(F.trim("sales"), F.lit(","), F.lit(""))  # a number written with commas between thousands
    return {
        "report_top_airport_ages": Answer(reports.top_airport_ages_from_marts, "sourceairportid", "average_age"),
        "report_new_members": Answer(reports.new_members_from_marts, "month", "newly_joined_member"),
        "report_new_members_intended": Answer(_new_members_intended, "month", "newly_joined_member"),
        "report_membership_trend": Answer(reports.membership_trend_from_marts, "month", sales),
        "kpi_avg_total_paid": _measure(kpis.avg_total_paid, "transaction_fact"),
        "kpi_avg_agent_profit": _measure(kpis.avg_agent_profit, "transaction_fact"),
        "kpi_avg_passenger_age": _measure(kpis.avg_passenger_age, "transaction_fact"),
        "kpi_total_routes": _measure(kpis.total_routes, "route_fact"),
        "kpi_avg_route_distance": _measure(kpis.avg_route_distance, "route_fact"),
        "kpi_total_service_cost": _measure(kpis.total_service_cost, "route_fact"),
        "kpi_avg_membership_sale": _measure(kpis.avg_membership_sale, "membership_sales_fact"),
        "allocate_by_service": Answer(_allocate_by_service, "serviceid", "allocated_profit"),
    }


DEFAULT_REQUESTS: tuple[Request, ...] = (
    Request("report_top_airport_ages", {"country": "Canada", "class_name": "Economy Class", "n": 5}),
    Request("report_new_members_intended", {"tier": "Silver", "band": "Elder", "year": 2011}),
    Request("report_membership_trend", {"tier_id": "M1", "year": 2012}),
    Request("kpi_avg_agent_profit", {"by": ["class_id"]}),
    Request("kpi_total_routes", {"by": ["dest_cityid"]}),
    Request("kpi_avg_membership_sale", {"by": ["joindateid"]}),
    Request("allocate_by_service"),
)


def answer(marts, number: int, request: Request) -> DataFrame:
    """The result rows of one request: (request, query_name, label, value).

    Measures grouped by several columns have their values, parted by commas, as
    the label; a total over everything has a NULL label.
    """
    known = answers()
    if request.query not in known:
        raise ValueError(f"request {number} names {request.query!r}; known are {', '.join(known)}")
    found = known[request.query]
    rows = found.run(marts, **request.params)
    labels = [found.label] if found.label else [c for c in rows.columns if c != found.value]
    label = F.col(labels[0]).cast("string") if len(labels) == 1 else F.concat_ws(", ", *labels) if labels else F.lit(None).cast("string")
    value = F.col(found.value) if isinstance(found.value, str) else found.value
    return rows.select(F.lit(number).cast("int").alias("request"), F.lit(request.query).alias("query_name"), label.alias("label"), value.cast("double").alias("value"))


def run_report_requests(marts, requests: Sequence[Request] = DEFAULT_REQUESTS) -> DataFrame:
    """The answers to all ``requests``, numbered from 1. A request without result rows adds none."""
    none = marts.spark.createDataFrame([], "request int, query_name string, label string, value double")
    return union_all([none, *(answer(marts, number, request) for number, request in enumerate(requests, 1))])
