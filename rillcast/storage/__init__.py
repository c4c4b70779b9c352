"""Parquet storage with idempotent writes."""
