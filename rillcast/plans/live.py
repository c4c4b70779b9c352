"""Helper for populating a live table from a captured topic."""

from typing import TypeVar

from pyspark.sql import SparkSession

from rillcast.session import new_workspace_path
from rillcast.sources.captures import stream_capture
from rillcast.streaming.live.base import AggregateTable, MergedTable

LiveTable = TypeVar("LiveTable", bound=MergedTable | AggregateTable)


def stream_capture_to_live_table(
    spark: SparkSession,
    data_dir: str,
    capture_name: str,
    table_cls: type[LiveTable],
    **table_kwargs,
) -> LiveTable:
    """Create a ``table_cls`` live table in a new workspace and stream the entire capture into it."""
    workspace = new_workspace_path(spark, table_cls.__name__.lower())
    table = table_cls(spark, f"{workspace}/table", **table_kwargs)
    table.follow(
        stream_capture(spark, data_dir, capture_name), f"{workspace}/checkpoint"
    ).wait()
    return table
