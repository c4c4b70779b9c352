"""Exact counts over high-cardinality keys, too large to publish as a full snapshot on every trigger."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.functions.times import HOUR, MINUTE
from rillcast.operators.counting import (
    WATERMARK_DELAY,
    closed_windows,
    count_by,
    window_counts,
)
from rillcast.operators.parsing import (
    EVENT_TIME,
    parse_events,
    parse_timestamped_events,
)
from rillcast.streaming.jobs import AVAILABLE_NOW, Job, Trigger
from rillcast.streaming.live.base import AggregateTable
from rillcast.streaming.sinks import append_events


class SensorCounts(AggregateTable):
    """The event count (``total``) per ``id`` and ``type``."""

    keys = ("id", "type")
    large_state = True

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return count_by(parse_events(stream), self.keys)


class WindowCounts(AggregateTable):
    """The event count (``total``) per type and tumbling window. Late events always update their window."""

    keys = ("window_start", "window_end", "type")
    large_state = True

    def __init__(self, spark: SparkSession, path: str, width: timedelta = HOUR):
        super().__init__(spark, path)
        self.width = width

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return window_counts(parse_timestamped_events(stream, "type"), self.width)


def append_closed_windows(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    width: timedelta = 10 * MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> Job:
    """Append each window's counts once, when the watermark has passed its end, and evict its state.

    State stays bounded at the cost of dropping late events for closed windows.
    """
    total = F.count("*").alias("total")
    counts = closed_windows(
        parse_timestamped_events(records, "type"),
        EVENT_TIME,
        width,
        delay,
        ["type"],
        total,
    )
    return append_events(counts, path, checkpoint, trigger)
