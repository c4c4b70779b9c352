"""Builders for small test inputs."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rillcast.session import create_report_df
from rillcast.sources.topics import Topic, publish_keyed

START = datetime(2025, 3, 1)
RECORDS_SCHEMA = "msg_key binary, msg_value binary, topic string, partition_id bigint, msg_offset bigint, msg_time timestamp"


def at(**timedelta_kwargs) -> datetime:
    """Return ``START`` plus the given offset, as a naive UTC datetime."""
    return START + timedelta(**timedelta_kwargs)


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame, interpreting datetimes as UTC."""
    utc_rows = (
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    )
    return create_report_df(spark, utc_rows, schema)


def records(
    spark: SparkSession, lines: Iterable[str | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame with one keyless record per line, timestamped one second apart."""
    rows = [
        (
            None,
            None if line is None else line.encode(),
            "feed",
            0,
            offset,
            at(seconds=offset),
        )
        for offset, line in enumerate(lines, first_offset)
    ]
    return frame(spark, rows, RECORDS_SCHEMA)


def send(topic: Topic, *lines: str | None) -> None:
    """Publish lines as keyless messages."""
    publish_keyed(
        frame(topic.spark, [(line,) for line in lines], "value string"),
        None,
        "value",
        topic,
    )
