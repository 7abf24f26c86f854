"""Reusable DataFrame operators built from Spark's joins, aggregates and windows."""
