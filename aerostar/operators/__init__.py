"""Reusable DataFrame operators that take column names as arguments."""
