"""Helpers for measuring a streaming job's work and simulating file loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter, SparkSession

from rillcast.streaming.jobs import Job


def count_spark_jobs(spark: SparkSession, job: Job) -> int:
    """Wait for a single-query streaming job to finish and return the number of Spark jobs it ran."""
    job.wait()
    [query] = job.queries.values()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))


@contextmanager
def count_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every ``count()`` call in the ``with`` block."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_count = dataframe_cls.count

    def capture_plan_and_count(df) -> int:
        plans.append(
            df.groupBy().count()._jdf.queryExecution().executedPlan().toString()
        )
        return original_count(df)

    with patch.object(dataframe_cls, "count", capture_plan_and_count):
        yield plans


@contextmanager
def losing_a_file(folder: str) -> Iterator[None]:
    """Simulate data loss by deleting one non-empty file after each Parquet write under ``folder``."""
    original_parquet = DataFrameWriter.parquet

    def write_and_delete_file(writer, path: str) -> None:
        original_parquet(writer, path)
        if path.startswith(folder):
            next(
                file
                for file in Path(path).rglob("*.parquet")
                if pq.read_metadata(file).num_rows
            ).unlink()

    with patch.object(DataFrameWriter, "parquet", write_and_delete_file):
        yield
