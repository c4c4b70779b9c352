"""Predefined pipelines that run on a data directory; see :mod:`rillcast.sources.captures`.

A plan is a function of ``(spark, data_dir)`` that returns a batch DataFrame. Streaming plans run their job to
completion in a new workspace and read back its output. A constant ending in ``_SQL`` is the DuckDB reference
query for the plan above it, used to verify the result independently.
"""
