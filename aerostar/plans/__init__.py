"""Warehouse jobs: cleaning, marts, reports, measures and runs."""
