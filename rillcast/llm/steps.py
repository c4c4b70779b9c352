"""Materialization and cleanup of intermediate tables in multi-step jobs."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rillcast.session import (
    session_defaults,
    write_and_read_parquet,
    new_workspace_path,
)
from rillcast.storage.filesystem import FileSystem

_own_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("own_tables")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared workspace and clean up its upstream shuffle files.

    After an executor loss, only the current step is recomputed. A materialized aggregate also gets its own exchange
    before a downstream join, which adaptive query execution needs in order to split skewed partitions.
    """
    path = new_workspace_path(df.sparkSession, name)
    _own_tables.get([]).append((df.sparkSession, path))
    with session_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_and_read_parquet(df, path)


def frees_intermediates(operator: Callable) -> Callable:
    """Delete an operator's :func:`stored` tables when it returns or raises, except those that its result reads."""

    @wraps(operator)
    def wrapper(*args, **kwargs):
        tables, result = [], None
        token = _own_tables.set(tables)
        try:
            result = operator(*args, **kwargs)
            return result
        finally:
            _own_tables.reset(token)
            input_dirs = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if isinstance(result, DataFrame)
                else set()
            )
            for spark, path in tables:
                if path.split("/")[-1] in input_dirs:
                    _own_tables.get([]).append((spark, path))
                else:
                    FileSystem(spark, path).remove(path)

    return wrapper
