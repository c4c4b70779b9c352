"""Materialized tables that are updated incrementally from a stream and can be read at any time."""
