"""Structured Streaming jobs, their sinks and the tables they maintain."""
