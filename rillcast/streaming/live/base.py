"""Base classes for maintaining a table from a stream, by stateless merge or by stateful aggregation.

The stored data depends on a table's settings, such as its window width, so always reopen it with the same settings.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.storage.commits import Delivery
from rillcast.storage.tables import Table, keep_latest_by_key
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.sinks import write_batches


class MergedTable(ABC):
    """A table that stores a partial aggregate of each micro-batch and merges them on read.

    The query is stateless, and the result does not depend on how rows are batched or how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self.combine)

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate an input batch to one row per key."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of several batches into one row per key."""

    def merge(self, batch_df: DataFrame, delivery: Delivery | None = None) -> bool:
        """Merge an input batch into the table. Skip it and return False if ``delivery`` has already been committed."""
        return self.table.merge(self.summarize(batch_df), delivery)

    def follow(
        self, stream: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> Job:
        """Start a job that merges each micro-batch of a stream into the table."""
        return write_batches(stream, self.merge, "append", checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()


class AggregateTable(ABC):
    """A table that materializes a streaming aggregation. Each micro-batch upserts only the keys that it changed."""

    keys: Sequence[str]
    large_state = False

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, lambda df: keep_latest_by_key(df, self.keys))

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by ``keys``."""

    def follow(
        self, stream: DataFrame, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
    ) -> Job:
        """Start a job that updates the table. Aggregation state is stored in ``checkpoint`` and survives a restart."""
        return write_batches(
            self.aggregate(stream),
            self.table.merge,
            "update",
            checkpoint,
            trigger,
            self.large_state,
        )

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()


def newest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the ordering and value columns of each key's latest row by ``order_by``, plus any extra aggregates."""
    latest_row = F.max_by(
        F.struct(*order_by, *value_columns), F.struct(*order_by)
    ).alias("winner")
    return (
        df.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .select("*", "winner.*")
        .drop("winner")
    )
