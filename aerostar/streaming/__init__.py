"""Structured Streaming versions of the cleaning rule and the facts.

Streams read arriving Parquet files of an activity table, join them to
static cleaned reference data, and write results that survive stops and
restarts: progress lives in a checkpoint folder, and every micro-batch has a
folder of its own that a repeated run replaces.
"""
