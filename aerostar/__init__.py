"""aerostar: a Spark-native warehouse and reporting engine for air-travel data.

The package cleans raw operational tables (airlines, airports, routes, flights,
tickets, passengers and memberships), models them as an aggregated and a
row-level star schema, and answers analytical questions with cubes, rankings,
running totals and moving averages. Every job is a composition of DataFrame
transformations, so Spark's optimizer plans the joins, shuffles and scans.
"""

from aerostar.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
